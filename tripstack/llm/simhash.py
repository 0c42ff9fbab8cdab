"""Near-duplicate groups by SimHash fingerprints and pigeonring filtering.

A fingerprint bit is set if it is set in over half of the hashes of the text's word
shingles.  Two fingerprints link if at most ``max_bits`` bits differ.

The 64 bits form a ring of ``max_bits + 1`` segments.  If two fingerprints link, some
segment begins a chain in which the first segment, the first two, the first three and so
on never differ in more than their share of ``max_bits``: no bit in the first, one in
the first two.  So it is enough to compare fingerprints that agree in one segment and
differ in one bit of the next at most, and to go on only while the longer chains keep
their budgets.  With 64 bits and four of them free, a random pair meets once in millions.

Equal fingerprints are one entry, whatever number of documents has them.  Within a
bucket the links found are only as many as it takes to connect it, so large groups of
copies do not multiply.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm import scan
from tripstack.llm.components import connected_components
from tripstack.session import new_run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Bucket entries that one task compares, on average.
SHARD_ENTRIES = 1 << 20
#: Buckets of more fingerprints are searched from one neighbour to the next instead of pair by pair.
SMALL_BUCKET = 32

_NO_ID = -(1 << 63)


def _shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts, and how many each text has."""
    split = [x.translate(scan.LOWER_ASCII).split() for x in texts]
    n_words = np.array([len(x) for x in split], np.int64)
    flat = list(chain.from_iterable(split))
    raw = b" ".join(flat)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1)])
    count = np.where(n_words > 0, np.maximum(1, n_words - width + 1), 0)
    first = np.repeat(np.cumsum(n_words) - n_words - np.cumsum(count) + count, count) + np.arange(count.sum())
    last = first + np.repeat(np.minimum(n_words, width), count)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(starts[first].tolist(), (starts[last] - 1).tolist())), np.uint64, len(first))
    return hashes, count


def _majority_bits(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in over half of them; an empty run has none."""
    prints = np.zeros(len(count), np.uint64)
    full = np.flatnonzero(count)
    if not len(full):
        return prints
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.uint64)
    starts = (np.cumsum(count) - count)[full]
    cuts = np.union1d(starts, np.arange(0, len(hashes), 255))  # byte sums of up to 255 rows do not overflow
    sums = np.add.reduceat(bits, cuts, axis=0).view(np.uint8).astype(np.int32)
    sums = np.add.reduceat(sums, np.searchsorted(cuts, starts), axis=0)
    prints[full] = np.packbits(2 * sums > count[full, None], axis=1).view(np.uint64).ravel()
    return prints


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text's word shingles, as a long with the same bits.

    A text of fewer words than ``width`` is one shingle; null and empty texts give 0.
    """

    @F.arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        data, offsets = scan.text_bytes(column)
        raw, out = data.tobytes(), [np.zeros(0, np.uint64)]
        for i, j in scan.pieces(offsets):
            cuts = offsets[i : j + 1].tolist()
            out.append(_majority_bits(*_shingle_hashes([raw[a:b] for a, b in zip(cuts, cuts[1:])], width)))
        return pa.array(np.concatenate(out).view(np.int64))

    return run(text)


class Ring:
    """The segments of a fingerprint and the budgets of their chains."""

    def __init__(self, max_bits: int):
        self.max_bits, n = max_bits, max_bits + 1
        edges = [64 * i // n for i in range(n + 1)]
        self.segments = [((1 << b) - (1 << a), a, b) for a, b in zip(edges, edges[1:])]

    def keys(self, prints: np.ndarray):
        """Bucket key and position of each entry: a segment with the next one, and that with one more bit set.

        Of two fingerprints that differ in one bit there, only the one without it gets
        the changed key, which is the other's own.
        """
        for i, (mask, low, high) in enumerate(self.segments):
            near, start, stop = self.segments[(i + 1) % len(self.segments)]
            own = prints & np.uint64(mask | near)
            everyone = np.arange(len(prints))
            yield i, own, everyone
            for bit in range(start, stop) if self.max_bits else ():
                unset = everyone[(prints >> np.uint64(bit)) & np.uint64(1) == 0]
                yield i, own[unset] | np.uint64(1 << bit), unset

    def link(self, chain_start: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs link, going on along the ring from the chain's start while it keeps its budgets."""
        differ, n = a ^ b, len(self.segments)
        masks = np.array([[sum(self.segments[(i + k) % n][0] for k in range(length)) for length in range(1, n + 1)] for i in range(n)], np.uint64)
        alive = np.arange(len(a))
        for length in range(1, n + 1):
            bits = np.bitwise_count(differ[alive] & masks[chain_start[alive], length - 1])
            alive = alive[bits <= length * self.max_bits // n]
        linked = np.zeros(len(a), bool)
        linked[alive] = True
        return linked


def _entries(ring: Ring, shards: int):
    """Bucket entries of all fingerprints, packed for the task that compares them."""

    def run(batches):
        for batch in batches:
            prints, ids = batch["print"].to_numpy().view(np.uint64), batch["id"].to_numpy()
            found = [(np.full(len(at), i, np.uint8), key, at) for i, key, at in ring.keys(prints)]
            start, key, at = (np.concatenate(x) for x in zip(*found))
            shard = scan.mix(key + start * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            start, key, at, shard = (x[order] for x in (start, key, at, shard))
            flipped = key & ~prints[at]
            flipped = np.where(flipped > 0, 1 + np.bitwise_count(flipped - (flipped > 0)), 0).astype(np.uint8)
            edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]])) if len(shard) else []
            rows = [slice(a, b) for a, b in zip(edges, edges[1:])]
            yield pa.record_batch(
                {
                    "shard": pa.array([int(shard[x.start]) for x in rows], pa.int32()),
                    "start": pa.array([start[x].tobytes() for x in rows], pa.binary()),
                    "flipped": pa.array([flipped[x].tobytes() for x in rows], pa.binary()),
                    "print": pa.array([prints[at[x]].tobytes() for x in rows], pa.binary()),
                    "id": pa.array([scan.to_planes(ids[at[x]], "<i8") for x in rows], pa.binary()),
                }
            )

    return run


def _links(ring: Ring):
    """Links between the fingerprints of each bucket, at least as many as connect all that are linked there."""
    masks = np.array([m | ring.segments[(i + 1) % len(ring.segments)][0] for i, (m, *_) in enumerate(ring.segments)], np.uint64)

    def run(table: pa.Table) -> pa.Table:
        raw = {name: b"".join(table[name].to_pylist()) for name in ("start", "flipped", "print")}
        start, flipped = (np.frombuffer(raw[x], np.uint8) for x in ("start", "flipped"))
        prints = np.frombuffer(raw["print"], np.uint64)
        ids = np.concatenate([scan.from_planes(x, "<i8") for x in table["id"].to_pylist()])
        bit = np.where(flipped > 0, np.uint64(1) << (np.maximum(flipped, 1) - 1).astype(np.uint64), np.uint64(0))
        key = (prints & masks[start]) | bit
        order = np.lexsort((prints, key, start))
        start, key, prints, ids = (x[order] for x in (start, key, prints, ids))
        head = np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] != start[:-1])])
        bucket = np.cumsum(head) - 1
        size = np.bincount(bucket)
        found = [_within(prints[a:b], ids[a:b], ring.max_bits) for a, b in _large(np.flatnonzero(head), size)]
        small = np.flatnonzero((size[bucket] <= SMALL_BUCKET) & (size[bucket] > 1))
        for lag in range(1, SMALL_BUCKET):
            small = small[small + lag < len(bucket)]
            small = small[bucket[small] == bucket[small + lag]]
            if not len(small):
                break
            hit = small[ring.link(start[small], prints[small], prints[small + lag])]
            found.append((ids[hit], ids[hit + lag]))
        a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (zip(*found) if found else ((), ())))
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return run


def _large(starts: np.ndarray, size: np.ndarray):
    return [(int(starts[i]), int(starts[i] + size[i])) for i in np.flatnonzero(size > SMALL_BUCKET)]


def _within(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked fingerprints of one bucket; each is reached once."""
    left, right = [], []
    while len(prints):
        reached, prints, ids = [(prints[0], ids[0])], prints[1:], ids[1:]
        while reached and len(prints):
            own, i = reached.pop()
            near = np.bitwise_count(prints ^ own) <= max_bits
            if near.any():
                reached += zip(prints[near], ids[near])
                left.append(np.full(near.sum(), i))
                right.append(ids[near])
                prints, ids = prints[~near], ids[~near]
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``fingerprint`` (16 hex digits) and ``component_id`` for each document.

    The component is the smallest id that links lead to, over any number of documents
    and the document itself included.  Texts without words have the fingerprint zero and
    link like all others.  A null id counts as smaller than any other and its component
    is null; rows that repeat an id are grouped each by its own text.
    """
    spark, root = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    docs.select(ids.alias("id"), fingerprint(F.col(text_col), width).alias("print")).write.parquet(f"{root}/prints")
    prints = spark.read.parquet(f"{root}/prints")
    prints.groupBy("print").agg(F.min("id").alias("id")).write.parquet(f"{root}/distinct")
    distinct = spark.read.parquet(f"{root}/distinct")

    ring = Ring(max_bits)
    per_print = len(ring.segments) * (1 + 64 / len(ring.segments) / 2)
    shards = max(1, math.ceil(distinct.count() * per_print / SHARD_ENTRIES))
    entries = distinct.mapInArrow(_entries(ring, shards), "shard int, start binary, flipped binary, print binary, id binary")
    links = entries.groupBy("shard").applyInArrow(_links(ring), "a long, b long")
    components = connected_components(links)

    distinct.join(components, "id", "left").select("print", F.coalesce("component", "id").alias("component")).write.parquet(f"{root}/components")
    grouped = prints.join(spark.read.parquet(f"{root}/components"), "print")
    return grouped.select(
        F.expr(f"nullif(id, {_NO_ID + 1} - 1)").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.expr(f"nullif(component, {_NO_ID + 1} - 1)").alias("component_id"),
    )
