"""Cleans a corpus of documents for training, stage by stage, and encodes what is left.

Each stage takes ``(spark, docs, data_dir)``: the documents that the stage before kept
(doc_id, text and any other columns) and the folder with the tables ``labels`` and
``benchmark``.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm import byte_bpe, jobs
from tripstack.llm.decontaminate import is_contaminated, with_benchmark_text
from tripstack.llm.line_dedup import LineIndex
from tripstack.llm.line_quality import quality_score
from tripstack.llm.simhash import near_duplicate_groups
from tripstack.session import new_run_dir, stored, table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    field = jobs.fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.filter(quality_score(F.col("text"), field) >= jobs.MIN_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without long lines that many of them share; a null text stays null."""
    kept = LineIndex.of(docs).clean(docs)
    kept = kept.withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept_text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest id, a null being smaller still, of each group of near-duplicates.

    Rows are numbered first, so those that share an id or have none are judged each by
    its own text, and of rows that repeat in full one stays.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered_docs")
    groups = near_duplicate_groups(rows.select("row", "doc.text"), "row").select("row", "component_id")
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    marked = with_benchmark_text(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return marked.filter(~is_contaminated(F.col("found.n_words"), F.col("found.n_hit"))).select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = byte_bpe.encode_documents(texts, jobs.vocabulary(), decoded=True)
    same = F.col("decoded") == F.encode("text", "UTF-8")
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table in the session's shared folder."""
    root, docs = new_run_dir(spark, "corpus"), spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
