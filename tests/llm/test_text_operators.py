"""Each corpus operator against a brute-force version on rows made up for the test."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tripstack.llm import byte_bpe, jobs, pretokens, substring_dedup
from tripstack.llm.decontaminate import find_benchmark_text, with_benchmark_text
from tripstack.llm.line_dedup import CuckooFilter, LineIndex
from tripstack.llm.simhash import near_duplicate_groups
from tripstack.llm.substring_dedup import drop_repeated_passages
from tripstack.llm.token_counts import UnigramCounts, count_tokens

SCHEMA = "doc_id long, text string, block string, shard int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def _words(text: str | None) -> list[str]:
    return [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Random prose with copies, near copies, shared passages and lines, and odd texts."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("aeiouthnsré", k=r.randint(1, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(w + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for w in r.choices(vocabulary, k=n))

    passage, line = prose(45).replace("\n", " "), "This line stands in many documents, always the same."
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "x" * 50_000, "again and " * 3000, "\n" * 500]
    for i in range(120):
        text = prose(r.randint(1, 300))
        if i % 6 == 0:
            text += " " + passage + " " + prose(10)
        if i % 5 == 0:
            text = r.choice([line, f"  {line.upper()}\t"]) + "\n" + text + "\n" + line
        texts.append(text)
        if i % 9 == 0:
            texts += [text, text, text.replace(text.split()[0], "changed", 1)]
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, nothing):
    seen, want = set(), {}
    for i, text in rows:
        words = _words(text)
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert sum(x[1] for x in want.values()) > 6000
    for block_bytes in (20_000, 1 << 23):
        got = drop_repeated_passages(docs, block_bytes=block_bytes).collect()
        assert {x.doc_id: tuple(x)[1:] for x in got} == want
    assert drop_repeated_passages(nothing).count() == 0


def test_repeats_within_blocks_are_dealt_over_all_shards():
    shards, window, cell_bits, shard_bits = set(), 20, 14, 2
    for block in range(8):
        docs = pa.table({"id": [block], "text": ["again and " * 100], "block": pa.array([block], pa.int32())})
        flags = substring_dedup._merge_sketches(substring_dedup._sketch(window, cell_bits, shard_bits)(docs))
        found = substring_dedup._suspects(window, cell_bits, shard_bits)(docs, flags).to_pylist()
        shards |= {(x["shard"], x["block"]) for x in found if x["local"]}
    assert shards == {(block % 4, block) for block in range(8)}


def _without_shared_lines(rows):
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[line.strip(SPACE).translate(LOWER)].add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [x.strip(SPACE).translate(LOWER) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 40 or len(held[k]) < 5 or max(held[k]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return want


def _cleaned(index, docs):
    return {x.doc_id: (x.n_lines, x.n_dropped, x.kept_text) for x in index.clean(docs).collect()}


def test_line_index_adds_and_takes_out_documents(spark, docs, rows, nothing):
    part, rest = docs.filter("doc_id % 3 = 0"), docs.filter("doc_id % 3 <> 0")
    index = LineIndex.empty(spark, shards=4).insert(part).insert(rest)
    want = _without_shared_lines(rows)
    assert sum(x[1] for x in want.values()) > 20
    assert _cleaned(index, docs) == want
    assert _cleaned(index.delete(part.select("doc_id")), rest) == _without_shared_lines([x for x in rows if x[0] % 3])
    assert _cleaned(LineIndex.empty(spark).insert(nothing), nothing) == {}


def test_line_index_takes_a_document_once(spark, docs, rows):
    index = LineIndex.of(docs, portions=3)
    again = index.insert(docs.filter("doc_id % 2 = 0"))
    assert sorted(map(tuple, again.counts.collect())) == sorted(map(tuple, index.counts.collect()))
    assert again.refs.count() == again.refs.distinct().count() == index.refs.count() > 100
    assert _cleaned(again, docs.selectExpr("*", "1 AS __keys", "2 AS id", "3 AS doc", "4 AS `a.b`")) == _without_shared_lines(rows)


def test_line_index_of_repeated_and_missing_ids(spark):
    line = "A line that is long enough to count as boilerplate."
    rows = [(None, line), (None, line), (1, line), (1, line), (2, line), (3, line), (4, f"{line}\nmore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(x.doc_id, x.n_dropped, x.kept_text) for x in LineIndex.of(docs).clean(docs).collect()]
    assert sorted(got, key=str) == sorted([(i, 1, "") for i in (None, None, 1, 1, 2, 3)] + [(4, 0, f"{line}\nmore")], key=str)
    assert {x.n_dropped for x in LineIndex.of(docs.filter("doc_id > 0")).clean(docs).collect()} == {0}


def test_cuckoo_filter_never_forgets():
    r = random.Random(1)
    hashes = [r.getrandbits(64) for _ in range(5000)]
    held = CuckooFilter(5000)
    assert all(map(held.insert, hashes))
    for h in hashes[:2500]:
        held.delete(h)
    held = CuckooFilter(raw=held.to_bytes())
    assert held.count == 2500 and held.might_hold(np.array(hashes[2500:], np.uint64)).all()
    assert held.might_hold(np.array([r.getrandbits(64) for _ in range(5000)], np.uint64)).mean() < 0.01


def test_benchmark_passages(spark, docs, rows):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = [(i, text) for i, text in rows if len(_words(text)) > 60]
    items = [(1, " ".join(_words(long[0][1])[5:40]).upper()), (2, "two WORDS!"), (3, None), (4, ""), (None, "one"), (5, long[1][1][:200]), (5, long[1][1][:200])]
    windows = defaultdict(set)
    for i, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(i)
    want = {}
    for i, text in rows:
        words = pattern.findall((text or "").translate(LOWER))
        hit, found = [0] * len(words), set()
        for size in {len(x) for x in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit[at : at + size], found = [1] * size, found | own
        want[i] = (len(words), sum(hit), sorted(str(x) for x in found - {None}))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = docs.select("doc_id", find_benchmark_text(F.col("text"), benchmark).alias("x")).collect()
    assert {r.doc_id: tuple(r.x) for r in got} == want and sum(x[1] for x in want.values()) > 60
    for block_bytes in (100, 1 << 20):
        got = with_benchmark_text(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc.doc_id: tuple(r.found) for r in got} == want and len(got) == len(rows)


def _fingerprint(text: str | None) -> int:
    words = _words((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, rows, nothing):
    prints = {i: _fingerprint(text) for i, text in rows}
    group = {i: i for i in prints}
    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {x.doc_id: (x.fingerprint, x.component_id) for x in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert len(set(group.values())) < len(group) - 40
    assert near_duplicate_groups(nothing).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def test_tokens_and_round_trip(spark, docs, rows, tokenizer):
    r = random.Random(2)
    parts = ["'", "s", "re", "'ll", "'d", " ", "  ", "\n", " ", "\x85", "12", "!?", "é", "日本", "😀", "<|endoftext|>", "A"]
    odd = [(10_000 + i, "".join(r.choices(parts, k=r.randint(0, 25))), "", 0) for i in range(2000)]
    every = docs.unionByName(spark.createDataFrame(odd, SCHEMA))
    words = jobs.vocabulary()
    encoded = byte_bpe.encode_documents(every, words, decoded=True)
    again = byte_bpe.decode(F.slice("token_ids", 2, 3), F.slice("token_offsets", 2, 3), words)
    texts = dict(rows) | {x[0]: x[1] for x in odd}
    for row in encoded.withColumn("middle", again).collect():
        ids = tokenizer.encode_ordinary(texts[row.doc_id] or "")
        assert row.token_ids == ids and row.decoded == (texts[row.doc_id] or "").encode()
        assert row.middle == tokenizer.decode_bytes(ids[1:4])


def test_unigram_counts(docs, rows):
    words = jobs.vocabulary()
    scores = UnigramCounts(words).scores

    def count(piece: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(piece) + 1):
            best.append(max((best[i][0] + scores[piece[i:end]], best[i][1] - 1) for i in range(max(0, end - 128), end) if piece[i:end] in scores))
        return -best[-1][1]

    got = {x.doc_id: tuple(x.c) for x in docs.select("doc_id", count_tokens(F.col("text"), words).alias("c")).collect()}
    for i, text in rows[:60]:
        pieces = pretokens.split([text or ""])[0]
        known = {x: count(x.encode()) for x in set(pieces)}
        assert got[i] == (len(pieces), sum(map(known.get, pieces)))
