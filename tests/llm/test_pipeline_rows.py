"""Pipeline stages on repeated and missing ids, repeated rows, odd texts and empty tables."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, row string, doc int"


@pytest.fixture(scope="module")
def prose() -> list[str]:
    r = random.Random(6)
    return [" ".join("".join(r.choices("aeioutnsr", k=5)) for _ in range(400)) for _ in range(6)]


def test_near_duplicates_are_judged_by_row(spark, prose):
    a, b, c, d, e, f = prose
    rows = [
        (3, a), (9, a + " end"), (9, b),  # a near copy shares its id with a text of its own
        (4, c), (4, c),  # a repeated row
        (None, d), (None, d), (None, e), (1, e),  # without ids
        (7, None), (8, ""), (6, f),
    ]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(3, a), (9, b), (4, c), (None, d), (None, e), (7, None), (6, f)]
    assert sorted(((x.doc_id, x.text) for x in kept.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").collect() == []


def test_benchmark_and_token_stages_keep_odd_rows(spark, prose):
    root = tempfile.mkdtemp(prefix="tripstack-benchmark-")
    spark.createDataFrame([(1, prose[0]), (None, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = [(1, prose[0]), (1, prose[1]), (None, prose[2]), (None, prose[2]), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(((i, text, "x", 1) for i, text in rows[1:]), key=str)
    tokens = corpus_pipeline.encode_documents(spark, kept, root).collect()
    assert len(tokens) == 5 and all(x.round_trip for x in tokens)
    assert corpus_pipeline.encode_documents(spark, docs.limit(0), root).collect() == []
