"""Token counts over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Separators: space, tab, newline, carriage return, form feed and vertical tab.
WHITESPACE = "[ \\t\\n\\r\\f\\u000B]+"


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every whitespace-separated token, case and punctuation kept.

    Tokens are exploded in the JVM and counted with partial aggregation, so
    a very frequent token is summed on each task before the shuffle.
    """
    tokens = docs.select(F.explode(F.split(F.col(text_col), WHITESPACE)).alias("word"))
    return tokens.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
    SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\v]+')) AS word FROM documents
) WHERE word <> '' GROUP BY word
"""
