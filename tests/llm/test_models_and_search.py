"""Classifiers, personal data, address rules and vector search on rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripstack.llm import jobs
from tripstack.llm.line_quality import fit_line_quality, quality_score
from tripstack.llm.personal_data import describe, find_personal_data
from tripstack.llm.top_k import BitSlicedIndex, quantised, top_k
from tripstack.llm.url_filter import held_out_verdicts, judge_urls


def test_quality_on_held_out_documents(spark, sf01):
    scored = jobs.document_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held = scored.filter("held_out").join(labels, "doc_id")
    right = held.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()
    right = {x.quality: x.share for x in right}
    assert right[1] > 0.95 and right[0] > 0.6
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some text")], "doc_id long, text string")
    field = fit_line_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [x[0] for x in docs.select(quality_score(F.col("text"), field)).collect()] == [0.5] * 3


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, found: str) -> bool:
    digits = [int(x) for x in re.sub("[^0-9]", "", found)]
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind != "ip" or all(int(x) <= 255 for x in found.split(".")),
        "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_personal_data(spark):
    r = random.Random(3)
    parts = ["1", "23", "4111111111111111", "a", "@", ".", " ", "-", "+", "(", ")", "b.c", "é", "😀", "\n", "255", "x@y.z", "_"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(1500)]
    # Made-up addresses, numbers and credentials.
    texts += [None, "1 " * 20_000, "a@b" + ".c" * 20_000, "9" * 30_000, "mail: jo (at) site (dot) com", "password=abcdef0123456789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    base = F.filter("spans", lambda x: x["base"])
    got = find_personal_data(docs).select("doc_id", describe(base).alias("base"), describe(F.col("spans")).alias("spans")).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        want = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if _valid(kind, m[0])]
        assert row.base == ",".join(x for *_, x in sorted(want))
        assert set(filter(None, row.base.split(","))) <= set(row.spans.split(","))


def test_url_rules_and_verdicts(spark):
    # Made-up addresses: long ones are blocked, short ones allowed.
    urls = [f"http://{'a' * (i % 7)}b.bad.net/{'x/' * 9}{i}?a=1&b=2" for i in range(60)] + [f"https://s{i}.good.org/fr/{i}" for i in range(60)]
    fixed = {
        None: ("", "", None),
        "no scheme": ("", "", None),
        "HTTP://Www.Example.COM/De/x?y#z": ("www.example.com", "/De/x", None),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/"),
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/"),
        "http://a.example.net": ("a.example.net", "", None),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    }
    rows = list(enumerate([*fixed, *urls]))
    got = {x.page_id: x for x in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), jobs.URL_RULES).collect()}
    for i, want in enumerate(fixed.values()):
        assert (got[i].host, got[i].path, got[i].rule) == want
    assert all(x.verdict in ("allow", "block") for x in got.values()) and len(got) == len(rows)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), jobs.URL_RULES).count() == 0


def test_url_trees_learn_from_the_address_and_not_from_its_own_label(spark):
    # Made-up addresses: of the .com pages only long ones under /de/ have a rule, which blocks them.
    long, r = "buy-cheap-pills-now-", random.Random(4)
    urls = [f"http://{long}{r.randrange(99)}.example.com/de/{i}" for i in range(300)]
    urls += [f"http://s{r.randrange(99)}.example.org/fr/{i}" for i in range(300)]
    urls += [f"http://{long * (i % 2)}s{r.randrange(99)}.example.{'com' if i % 4 < 2 else 'org'}/en/{i}" for i in range(1200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {x.page_id: x.verdict for x in judge_urls(pages, jobs.URL_RULES).collect()}
    assert sum(got[i] == ("block" if long in url else "allow") for i, url in enumerate(urls)) > 0.98 * len(urls)
    held = held_out_verdicts(pages, jobs.URL_RULES).collect()
    assert sum(x["count"] for x in held) > 60 and all(x.judged == x.learned for x in held)


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.125, (3000, 24))
    vectors[100:900] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [None] * 24), (5002, [float("nan")] * 24), (5003, [float("inf")] * 24), (5004, [0.5] * 3), (5100, [900.0] * 24)]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    scaled = {i: np.floor(1024 * np.pad(v, (0, 24 - len(v)))).astype(int) for i, v in rows if i < 5000 or i in (5004, 5100)}
    ids = np.array(list(scaled))
    matrix, want = np.array(list(scaled.values())), set()
    for q in ids[ids % 100 == 0]:
        scores = matrix @ scaled[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        want |= {(int(q), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)}
    got = top_k(table, table.filter("id % 100 = 0"), block_rows=700).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_top_k_with_null_ids(spark):
    rows = [(None, [3.0, 0.0]), (None, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0])]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    unit = 1024 * 1024
    got = top_k(table, table.filter("id = 1 or id is null and vector[0] = 1024"), k=3, block_rows=2).collect()
    want = {(1, 1, None, 3 * unit), (1, 2, 2, 2 * unit), (1, 3, None, unit), (None, 1, 2, 2 * unit), (None, 2, 1, unit)}
    assert set(map(tuple, got)) == want and len(got) == len(want)


@pytest.mark.parametrize("most", [0, 31, 32, 503, 504, 510, 511, 512, 1008, 1022, -512, -513, -528, -529])
def test_slices_hold_any_largest_component(most):
    rows = np.random.default_rng(1).integers(-abs(most) // 2, abs(most) // 2 + 1, (300, 8))
    rows[7, 3] = most
    ids, scores = BitSlicedIndex(np.arange(300), rows).top(7, rows[7], 10)
    want = rows @ rows[7]
    best = [i for i in np.lexsort((np.arange(300), -want)) if i != 7][:10]
    assert ids.tolist() == best and scores.tolist() == want[best].tolist()


def test_pipeline_keeps_columns_and_round_trips(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() > 50 and tokens.filter("not round_trip").count() == 0
