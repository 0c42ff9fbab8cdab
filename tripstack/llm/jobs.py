"""One function per corpus job: ``(spark, data_dir)`` to a DataFrame over whole tables.

``data_dir`` holds Parquet tables named ``documents`` (doc_id, text, ...), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding).  The results carry counts and SHA-256 digests in
place of texts; the operators that the jobs call return the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.byte_bpe import encode_documents, read_ranks
from tripstack.llm.decontaminate import is_contaminated, with_benchmark_text
from tripstack.llm.line_dedup import LineIndex
from tripstack.llm.line_quality import LineField, fit_line_quality, quality_score
from tripstack.llm.periodic_runs import find_runs
from tripstack.llm.personal_data import BASE_KINDS, KINDS, describe, find_personal_data
from tripstack.llm.ranked_search import search
from tripstack.llm.simhash import near_duplicate_groups
from tripstack.llm.substring_dedup import drop_repeated_passages
from tripstack.llm.token_counts import count_tokens
from tripstack.llm.token_files import read_token_files, write_token_files
from tripstack.llm.top_k import quantised, top_k
from tripstack.llm.url_filter import judge_urls
from tripstack.session import new_run_dir, table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
#: Documents with a lower quality score are bad.
MIN_QUALITY = 0.3
#: One document in so many is held out from training, by a checksum of its id.
HELD_OUT = 5
#: One vector in so many is a query of the similarity search.
QUERY_EVERY = 100
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in a folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure on."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT == 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """The quality classifier, fitted without the held-out documents."""
    return fit_line_quality(docs, labels.filter(~held_out(F.col("doc_id"))))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, and how many stood in passages that occur earlier in the corpus."""
    kept = drop_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, and how many went as boilerplate that other documents share."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = LineIndex.of(docs).clean(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document and what it predicts: 1 good, 0 bad."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    field = fit_quality(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages, the items they come from, and the verdict."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_text(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found.n_words"), F.col("found.n_hit")).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and the bytes they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode_documents(docs, vocabulary(tokenizer_dir), decoded=True)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind of what is certain, and the places of all."""
    spans = find_personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda x: x["base"])
    found = F.transform(base, lambda x: x["kind"])
    counts = [(F.size(found) - F.size(F.array_remove(found, KINDS.index(kind)))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return spans.select("doc_id", *counts, F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be crawled, by rule or else by the learned classifier."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def unigram_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document under a unigram model, to plan training budgets."""
    docs = _table(spark, data_dir, "documents")
    counted = docs.select("doc_id", count_tokens(F.col("text"), vocabulary(tokenizer_dir)).alias("counts"))
    return counted.select("doc_id", "counts.n_pretokens", "counts.n_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id in its group of near-duplicates."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = quantised(_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("id") % QUERY_EVERY == 0))


def packed_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, size and checksum of each document in a corpus that was packed into token files."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{new_run_dir(spark, 'token_files')}/tokens"
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often and how strongly each document repeats itself, and a digest of its text without repeats.

    The strongest run has the most periods; of equal ones, the first counts, then the one with
    the shortest period.  A document without runs has nulls for it.
    """
    found = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda x: F.struct((x["length"] / x["period"]).alias("periods"), (-x["start"]).alias("s"), (-x["period"]).alias("p"), x["length"].alias("length"))))
    listed = F.transform("runs", lambda x: F.concat_ws(",", *(x[k].cast("string") for k in ("start", "length", "period"))))
    return found.select("doc_id", "runs", "collapsed", best.alias("best"), listed.alias("listed")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        "best.length",
        (-F.col("best.p")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.p")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("listed", lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
