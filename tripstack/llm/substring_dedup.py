"""Removal of passages that repeat anywhere earlier in the corpus.

A window is a run of consecutive words of one document.  A word goes if any
window that covers it has the same words as a window that starts earlier: in a
document with a smaller id, or further up in the same document.

Almost all windows of a corpus occur once, so exact grouping of all of them
would move far more data than it decides on.  A count-min sketch thins them out:

1. Every block of documents counts its windows in the cells of a sketch.  The
   partial sketches, kept as sorted cell numbers, are merged per range of
   cells, and each block gets back one bit per cell: counted once, or more
   often.  Counts only err upwards, so no repeated window is lost.
2. Windows whose cells are counted more than once in every row of the sketch are
   grouped exactly by a 128-bit fingerprint, of which each block sends its
   earliest window only.  All but the earliest window of the corpus are
   reported back to their blocks.
3. Each block drops the covered words.

The sketch is as wide as the corpus needs and is never held in one place: it is
dealt over the tasks by cell range.  A passage that occurs in a large share of
all documents costs one entry per block.  The shuffled texts are written once
and read by all three steps.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm import scan

WINDOW_WORDS = 20
#: Bytes of text in one block; a task holds one block at a time.
BLOCK_BYTES = 8 << 20
#: Sketch cells per window in each of the two rows, at least.
CELLS_PER_WINDOW = 4

_IS_WORD = scan.word_bytes(scan.WHITE_SPACE)
_ROWS = (scan.SpanHash(0xD6E8FEB86659FD93), scan.SpanHash(0xA0761D6478BD642F))

_CELLS = "shard int, block int, cells binary"
_FLAGS = "block int, shard int, flags binary"
_CANDIDATES = "shard int, block int, low binary, high binary, id binary, at binary, local binary"
_LATER = "block int, at binary"
_RESULT = "id long, n_words long, n_removed long, kept_text string"


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` holds the words that stay, joined by one space.  A null or empty
    text has no words and an empty ``kept_text``; a null id sorts before all
    others.  Rows that share an id count as parts of one document in the order of
    their texts, without windows across them, and each gives a row.  Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    expected = max(1 << 14, size // 6)
    cell_bits = math.ceil(math.log2(CELLS_PER_WINDOW * expected))
    shard_bits = max(0, math.ceil(math.log2(blocks)) - 1)
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    cells = blocked.groupBy("block").applyInArrow(_sketch(window, cell_bits, shard_bits), _CELLS)
    flags = cells.groupBy("shard").applyInArrow(_merge_sketches, _FLAGS)
    candidates = (
        blocked.groupBy("block").cogroup(flags.groupBy("block")).applyInArrow(_suspects(window, cell_bits, shard_bits), _CANDIDATES)
    )
    later = candidates.groupBy("shard").applyInArrow(_all_but_earliest, _LATER)
    kept = blocked.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(_rewrite(window), _RESULT)
    return kept.withColumnRenamed("id", id_col)


def _in_order(table: pa.Table) -> pa.Table:
    """The documents of a block by id, then text, so that every step numbers their words alike."""
    keys = [("id", "ascending"), ("text", "ascending")]
    return table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))


def _windows(table: pa.Table, window: int):
    """Word number in the block, two hashes and document row of every window."""
    data, offsets = scan.text_bytes(table["text"])
    found, seen = [], 0
    for i, j in scan.pieces(offsets):
        part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        starts, ends, first = scan.words(part, own, _IS_WORD)
        row = np.repeat(np.arange(j - i), np.diff(first))
        at = np.flatnonzero(np.arange(len(starts)) + window <= first[row + 1])
        if len(at):
            hashed = scan.word_hashes(part, starts, ends)
            found.append((at + seen, *(h(hashed, at, at + window) for h in _ROWS), row[at] + i))
        seen += len(starts)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _shard_edges(cells: np.ndarray, cell_bits: int, shard_bits: int) -> np.ndarray:
    bounds = np.arange((1 << shard_bits) + 1, dtype=np.uint64) << np.uint64(cell_bits - shard_bits)
    return np.searchsorted(cells, bounds)


def _sketch(window: int, cell_bits: int, shard_bits: int):
    """Partial sketch of a block: for each row and cell range the sorted cells, at most two of a kind."""

    def run(table: pa.Table) -> pa.Table:
        _, *hashes, _ = _windows(_in_order(table), window)
        block, shards, raw = table["block"][0].as_py(), [], []
        for row, h in enumerate(hashes):
            cells = np.sort(h >> np.uint64(64 - cell_bits))
            more = np.ones(len(cells), bool)
            more[2:] = cells[2:] != cells[:-2]
            cells = cells[more]
            edges = _shard_edges(cells, cell_bits, shard_bits)
            for k in np.flatnonzero(np.diff(edges)):
                own = cells[edges[k] : edges[k + 1]]
                steps = np.diff(own, prepend=np.uint64(int(k) << (cell_bits - shard_bits)))
                shards.append((row << shard_bits) + int(k))
                raw.append(scan.to_planes(steps, "<u4" if cell_bits - shard_bits <= 32 else "<u8"))
        return pa.table({"shard": pa.array(shards, pa.int32()), "block": pa.array([block] * len(raw), pa.int32()), "cells": pa.array([_tagged(x, cell_bits - shard_bits) for x in raw], pa.binary())})

    return run


def _tagged(raw: bytes, span_bits: int) -> bytes:
    return (b"4" if span_bits <= 32 else b"8") + raw


def _cells_of(raw: bytes) -> np.ndarray:
    """Sorted cells of a partial sketch, relative to the start of their range."""
    return np.cumsum(scan.from_planes(raw[1:], f"<u{raw[:1].decode()}"), dtype=np.uint64)


def _merge_sketches(table: pa.Table) -> pa.Table:
    """For each block, one bit per distinct cell of its partial sketch: counted more than once overall."""
    partial = [_cells_of(x) for x in table["cells"].to_pylist()]
    merged = np.sort(np.concatenate(partial))
    repeated = merged[1:][merged[1:] == merged[:-1]]
    flags = []
    for cells in partial:
        own = np.unique(cells)
        flags.append(np.packbits(_among(own, repeated)).tobytes())
    return pa.table({"block": table["block"], "shard": table["shard"], "flags": pa.array(flags, pa.binary())})


def _among(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _suspects(window: int, cell_bits: int, shard_bits: int):
    """Windows estimated repeated, the earliest of each kind in its block; later ones of the block are ``local``."""

    def run(docs: pa.Table, flags: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _no_rows(_CANDIDATES)
        docs = _in_order(docs)
        at, low, high, row = _windows(docs, window)
        bits = dict(zip(flags["shard"].to_pylist(), flags["flags"].to_pylist()))
        maybe = np.ones(len(at), bool)
        for sketch_row, h in enumerate((low, high)):
            own = h >> np.uint64(64 - cell_bits)
            cells = np.unique(own)
            edges = _shard_edges(cells, cell_bits, shard_bits)
            often = np.zeros(len(cells), bool)
            for k in np.flatnonzero(np.diff(edges)):
                packed = np.frombuffer(bits[(sketch_row << shard_bits) + int(k)], np.uint8)
                often[edges[k] : edges[k + 1]] = np.unpackbits(packed, count=int(edges[k + 1] - edges[k]))
            maybe &= _among(own, cells[often])
        at, low, high, row = (x[maybe] for x in (at, low, high, row))
        order = np.lexsort((at, high, low))
        at, low, high, row = (x[order] for x in (at, low, high, row))
        again = np.zeros(len(at), bool)
        again[1:] = (low[1:] == low[:-1]) & (high[1:] == high[:-1])
        block = docs["block"][0].as_py()
        ids = docs["id"].fill_null(-(1 << 63)).to_numpy()
        # Local positions only pass through to their own block, so they are dealt evenly over the shards.
        rows = [(block % (1 << shard_bits), block, b"", b"", b"", b"", scan.to_planes(np.sort(at[again]), "<u4"))]
        at, low, high, row = (x[~again] for x in (at, low, high, row))
        edges = _shard_edges(low >> np.uint64(64 - cell_bits), cell_bits, shard_bits)
        for k in np.flatnonzero(np.diff(edges)):
            own = slice(edges[k], edges[k + 1])
            rows.append((int(k), block, scan.to_planes(low[own], "<u8"), scan.to_planes(high[own], "<u8"), scan.to_planes(ids[row[own]], "<i8"), scan.to_planes(at[own], "<u4"), b""))
        return _table(rows, _CANDIDATES)

    return run


def _all_but_earliest(table: pa.Table) -> pa.Table:
    """Word numbers, by block, of every window that another block or place has earlier."""
    columns = {name: table[name].to_pylist() for name in ("block", "low", "high", "id", "at", "local")}
    rows = [(block, local) for block, local in zip(columns["block"], columns["local"]) if local]
    kinds = {"low": "<u8", "high": "<u8", "id": "<i8", "at": "<u4"}
    low, high, ids, at = (np.concatenate([scan.from_planes(x, kind) for x in columns[name]]) for name, kind in kinds.items())
    block = np.repeat(columns["block"], [len(x) // 4 for x in columns["at"]])
    order = np.lexsort((at, ids, high, low))
    later = np.zeros(len(order), bool)
    a, b = order[1:], order[:-1]
    later[1:] = (low[a] == low[b]) & (high[a] == high[b])
    at, block = at[order[later]], block[order[later]]
    order = np.lexsort((at, block))
    at, block = at[order], block[order]
    edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
    rows += [(int(block[i]), scan.to_planes(at[i:j], "<u4")) for i, j in zip(edges, edges[1:])]
    return _table(rows, _LATER)


def _rewrite(window: int):
    """The documents of a block without the words that the reported windows cover."""

    def run(docs: pa.Table, later: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _no_rows(_RESULT)
        docs = _in_order(docs)
        data, offsets = scan.text_bytes(docs["text"])
        raw = data.tobytes()
        texts = [raw[i:j].split() for i, j in zip(offsets, offsets[1:])]
        first = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
        covered = np.zeros(first[-1] + 1, np.int32)
        for at in later["at"].to_pylist():
            at = scan.from_planes(at, "<u4").astype(np.int64)
            covered += np.bincount(at, minlength=len(covered)).astype(np.int32)
            covered -= np.bincount(at + window, minlength=len(covered)).astype(np.int32)
        stays = np.cumsum(covered)[:-1] == 0
        n_kept = np.diff(np.concatenate([[0], np.cumsum(stays)])[first])
        kept = [b" ".join(x if n == len(x) else compress(x, stays[i : i + len(x)].tolist())) for x, i, n in zip(texts, first, n_kept)]
        n_words = np.diff(first)
        return pa.table({"id": docs["id"], "n_words": n_words, "n_removed": n_words - n_kept, "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return run


_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [x.split() for x in schema.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], _ARROW[kind]) for i, (_, kind) in enumerate(fields)], names=[name for name, _ in fields])


def _no_rows(schema: str) -> pa.Table:
    return _table([], schema)
