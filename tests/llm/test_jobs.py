"""Corpus jobs against brute force in every column, over a small folder of tables made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripstack.llm import jobs, range_coder, token_files
from tripstack.llm.ranked_search import search
from tripstack.llm.token_files import read_token_files, write_token_files

# Addresses, cards and phone numbers are invented.
PRIVATE = [
    "mail a.b@example.com and x@y.example.org, from 10.0.0.1 or 300.1.1.1", "call +49 (30) 1234-5678 or +1 23",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112, ip 1.2.3.4 1.2.3.4.5", "a@b a@b.c +123456789012345678 +12 345 678 901",
]
ODD = [None, "", " \n\t ", "one", "é\x1cü <|endoftext|> x", "tab\t  \n  end  ", "w " * 30_000, "a b c " * 9, "x" * 40_000, "ÀB àb"]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    r = random.Random(8)
    vocabulary = ["".join(r.choices("aeiouthnsréAB", k=r.randint(1, 6))) for _ in range(150)]
    found = ODD + PRIVATE * 2
    for _ in range(80):
        words, gaps = r.choices(vocabulary, k=r.randint(1, 120)), [" ", " ", "  ", "\n", ", ", "\r\n"]
        if r.random() < 0.4:
            gaps = [" ", "\t", "\n "]
            words += (r.choices(vocabulary, k=r.randint(1, 9)) * 12)[: r.randint(20, 60)] + words[:5]
        found += ["".join(w + r.choice(gaps) for w in words)] * r.choice([1, 1, 1, 25 if r.random() < 0.05 else 2])
    shared = "This line stands on many pages, in this case or another."
    found += [f"{i}\n \t{shared.upper() if i % 2 else shared}\n{shared}" for i in range(7)]
    return [(7 * i + 1, x) for i, x in enumerate(found)]


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    root = tempfile.mkdtemp(prefix="tripstack-corpus-")
    rows = [(i, x, "clash", 1) for i, x in texts]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, bag string, n int").repartition(5).write.parquet(f"{root}/documents.parquet")
    items = [(1, texts[30][1]), (2, texts[40][1][:90] + " one ONE"), (3, None), (4, "nowhere-to-be-found"), (5, texts[30][1]), (None, "one")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(x: str) -> str:
        return re.sub("[^0-9]", "", x)

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m[0]))


def test_personal_data_report(spark, folder, texts):
    got = {x.doc_id: x for x in jobs.personal_data_report(spark, folder).collect()}
    names, total = ("email", "ip", "card", "phone"), Counter()
    for i, text in texts:
        spans = _base_spans(text or "")
        counts = Counter(kind for _, kind, _ in spans)
        total += counts
        base = [f"{names[kind]}:{start}:{end}" for start, kind, end in spans]
        assert tuple(got[i])[:6] == (i, *(counts[k] for k in range(4)), _sha(",".join(base)))
        assert set(base) <= set(got[i].spans.split(",")) | {""}
    assert len(got) == len(texts) and len(set(total.values())) > 1 and min(total[k] for k in range(4)) > 0


def test_line_dedup(spark, folder, texts):
    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders, dropped = {}, 0
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    got = {x.doc_id: tuple(x) for x in jobs.line_dedup(spark, folder).collect()}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        dropped += len(lines) - len(kept)
        assert got[i] == (i, len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    assert len(got) == len(texts) and dropped > 0


def test_packed_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    tokenizer.encode_special_tokens = True
    want, start = [], 0
    for i, text in sorted(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.packed_tokens(spark, folder).collect())) == want


def test_token_files_of_odd_tables(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    root = tempfile.mkdtemp(prefix="tripstack-tokens-")
    rows = [(None, "b"), (2, "a"), (2, "a"), (1, None)]
    for name, table in (("odd", rows), ("none", [])):
        write_token_files(spark.createDataFrame(table, "doc_id long, text string"), f"{root}/{name}", tokenizer)
    got = [(x.doc_id, x.start, x.n_tokens) for x in read_token_files(spark, f"{root}/odd").collect()]
    assert sorted(got, key=lambda x: x[1]) == [(None, 0, 2), (1, 2, 1), (2, 3, 2), (2, 5, 2)]
    assert read_token_files(spark, f"{root}/none").collect() == []


def test_words_are_encoded_as_in_their_text(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), encoding="utf-8") as file:
        words = token_files._Words(file.read(), 7)
    monkeypatch.setattr(token_files, "KEPT_WORDS", 20)
    # Made up: every white space and some control characters, between words and in rows.
    spaces = [chr(x) for x in [*range(1, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]]
    texts = [f"a{x} b {x}c{x}{x}  d.\n{x}\n é{x} \t{x}'s" for x in spaces] + ["", None, " ", "\n", "x", "<|endoftext|> x", "»  x ”  y 水 z 😀 "]
    for part in (texts, texts[::-1], texts[:9], [None]):
        ids, lengths = words.encode(pa.array([None, *part], pa.string())[1:])
        want = [words.tokenizer.encode(x or "", add_special_tokens=False).ids + [7] for x in part]
        assert lengths.tolist() == [len(x) for x in want] and ids.tolist() == sum(want, [])


def test_range_coder_comes_near_the_entropy():
    shares = np.random.default_rng(5).pareto(1, 4000) + 0.1
    ids = np.random.default_rng(6).choice(4000, 200_000, p=shares / shares.sum())
    counts = np.bincount(ids, minlength=4000)
    known = counts[counts > 0] / len(ids)
    blocks = range_coder.encode(ids, 4000, counts)
    assert 8 * sum(map(len, blocks)) < 1.1 * len(ids) * -(known * np.log2(known)).sum()
    assert (range_coder.decode(blocks[3:5], 4000, counts) == ids[3 * range_coder.BLOCK_IDS : 5 * range_coder.BLOCK_IDS]).all()


@pytest.mark.parametrize("alphabet", [1, 2, 300, 60_000])
def test_range_coder_round_trip(alphabet):
    r = np.random.default_rng(alphabet)
    for n in (1, 63, 64, 65, range_coder.BLOCK_IDS, 3 * range_coder.BLOCK_IDS + 17):
        ids = np.minimum(r.zipf(1.3, n) - 1, alphabet - 1)
        ids[n // 2 :] = ids[: n - n // 2]
        blocks = range_coder.encode(ids, alphabet)
        assert (range_coder.decode(blocks, alphabet) == ids).all()
        assert (range_coder.decode(blocks[-1:], alphabet) == ids[(len(blocks) - 1) * range_coder.BLOCK_IDS :]).all()
    assert sum(map(len, blocks)) < n * 2
    blocks[1] = blocks[1][:-1] + bytes([blocks[1][-1] ^ 1])
    with pytest.raises(ValueError, match="block 1 is damaged"):
        range_coder.decode(blocks, alphabet)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda x: (x[0], x[2]))


def test_repetition_report(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got, total = {x.doc_id: tuple(x) for x in jobs.repetition_report(docs).collect()}, 0
    for i, text in texts:
        words = [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else _runs(words)
        total += len(runs)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2])) if runs else None
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        strongest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert got[i] == (i, len(runs), *strongest, _sha(listed), _sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert total > 15 and jobs.repetition_report(docs.limit(0)).collect() == []


def _terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [x.translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})) for x in found]


def test_ranked_documents(spark, folder, texts):
    docs = [(i, Counter(_terms(text))) for i, text in texts]
    n, total = sum(1 for _, bag in docs if bag), sum(bag.total() for _, bag in docs)
    held, want = Counter(t for _, bag in docs for t in bag), []
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    for item in items.collect():
        scores = []
        for i, bag in docs:
            m = 75 + 25 * bag.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in bag}
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in _terms(item.text) if t in bag)
            scores += [(-score, i)] if score > 0 else []
        want += [(item.item_id, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20])]
    assert len(want) > 50
    assert sorted(map(tuple, jobs.ranked_documents(spark, folder).collect()), key=str) == sorted(want, key=str)
    table = spark.read.parquet(f"{folder}/documents.parquet")
    assert sorted(map(tuple, search(table, items, block_bytes=400).collect()), key=str) == sorted(want, key=str)
    assert search(table.limit(0), items).collect() == search(table, items.limit(0)).collect() == []
