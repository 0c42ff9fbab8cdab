"""Exact top-k inner products with a bit-sliced index.

The index keeps each component of the vectors in ``SLICE_BITS`` bits, one bitmap over
the rows of a block for each component and bit.  A query adds these slices with bitmap
arithmetic, each as often as the query's component says, to the slices of a coarse
score for all rows at once.  Going from the most significant slice down, it finds the
k-th largest coarse score and then all rows that could reach it in truth: what a row lost
to rounding can change its score by a known amount at most.  Only these boundary rows
are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
SLICE_BITS = 6
BLOCK_ROWS = 1 << 14
QUERY_CHUNK = 128

_VECTORS = "id long, vector array<long>"
_HITS = "query_id long, vec_id long, score long"
_NO_ID = -(1 << 63)


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, the components times ``SCALE`` rounded down; without invalid vectors.

    A vector that is null, or that holds a null or a component that is not finite, takes
    no part.
    """
    x = F.col(vector_col).cast("array<double>")
    valid = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    return vectors.filter(F.coalesce(valid, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * SCALE).cast("long")).alias("vector")
    )


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(lengths), max(width, lengths.max(initial=1))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


class BitSlicedIndex:
    """Slices of a block of vectors, and what scores them exactly."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.half = 1 << (SLICE_BITS - 1)
        low, high, self.shift = int(self.rows.min(initial=0)), int(self.rows.max(initial=0)), 0
        while not -self.half <= self._rounded(low) <= self._rounded(high) < self.half:
            self.shift += 1
        coarse = self._rounded(self.rows)
        self.lost = math.ceil(np.sqrt((((self.rows - (coarse << self.shift)).astype(float)) ** 2).sum(axis=1)).max(initial=0))
        padded = np.zeros((rows.shape[1], -(-len(ids) // 64) * 64), np.uint8)
        padded[:, : len(ids)] = (coarse + self.half).T
        self.slices = np.stack([np.packbits(padded >> b & 1, axis=1, bitorder="little").view(np.uint64) for b in range(SLICE_BITS)], axis=1)
        self.everyone = np.packbits(np.arange(padded.shape[1]) < len(ids), bitorder="little").view(np.uint64)

    def _rounded(self, components):
        """Components in units of the lowest slice."""
        return (components + (1 << self.shift >> 1)) >> self.shift

    def _coarse_scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the coarse score of all rows, lowest first, up to a constant that makes it positive.

        A negative component adds the opposite levels, which are the slices' complements.
        """
        columns: list[list[np.ndarray]] = [[] for _ in range(SLICE_BITS + 80)]
        weights = np.abs(query)
        for place in range(int(weights.max(initial=0)).bit_length()):
            on = weights >> place & 1 == 1
            plus, minus = self.slices[on & (query > 0)], ~self.slices[on & (query < 0)]
            for b in range(SLICE_BITS):
                columns[place + b] += [plus[:, b], minus[:, b]]
        total = []
        for i, column in enumerate(columns[:-1]):
            maps = np.concatenate(column) if column else self.slices[:0, 0]
            while len(maps) > 1:
                if len(maps) == 2:
                    a, b = maps[:1], maps[1:]
                    columns[i + 1].append(a & b)
                    maps = a ^ b
                else:
                    n = len(maps) // 3
                    a, b, c = maps[:n], maps[n : 2 * n], maps[2 * n : 3 * n]
                    either = a ^ b
                    columns[i + 1].append(a & b | either & c)
                    maps = np.concatenate([either ^ c, maps[3 * n :]])
            total.append(maps[0] if len(maps) else np.zeros_like(self.everyone))
        top = max((i + 1 for i, x in enumerate(total) if x.any()), default=0)
        return total[:top]

    def _kth_largest(self, slices: list[np.ndarray], k: int) -> int:
        value, above, equal = 0, 0, self.everyone
        for i in reversed(range(len(slices))):
            ones = equal & slices[i]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                value, equal = value | 1 << i, ones
            else:
                above, equal = above + n, equal & ~slices[i]
        return value

    def _at_least(self, slices: list[np.ndarray], value: int) -> np.ndarray:
        """Numbers of the rows whose sum is ``value`` or more."""
        if value <= 0:
            return np.arange(len(self.ids))
        above, equal = np.zeros_like(self.everyone), self.everyone
        for i in reversed(range(len(slices))):
            if value >> i & 1:
                equal = equal & slices[i]
            else:
                above, equal = above | equal & slices[i], equal & ~slices[i]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own; equal scores by smaller id."""
        near = np.arange(len(self.ids))
        if len(near) > k + 1:
            slices = self._coarse_scores(query)
            slack = 2 * (math.ceil(math.sqrt(float((query.astype(float) ** 2).sum()))) + 1) * (self.lost + 1)
            own = np.count_nonzero(self.ids == query_id)
            near = self._at_least(slices, self._kth_largest(slices, min(len(near), k + own)) - (slack >> self.shift) - 1)
        near = near[self.ids[near] != query_id]
        scores = self.rows[near] @ query
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors.

    Both sides are tables of :func:`quantised`.  A query never finds the vectors of its
    own id, finds all others if they are fewer than k, and takes the smaller id of equal
    scores.  A null id counts as one id, smaller than all others.  A shorter vector counts
    as ending in zeros.  Each block of vectors is indexed where it meets a chunk of queries,
    and gives k rows per query at most.
    """
    vectors, queries = (x.withColumn("id", F.coalesce("id", F.lit(_NO_ID))) for x in (vectors, queries))
    n_rows, n_queries = vectors.count(), queries.count()
    blocks, chunks = max(1, math.ceil(n_rows / block_rows)), max(1, math.ceil(n_queries / QUERY_CHUNK))
    pair = F.col("chunk") * blocks + F.col("block")
    left = vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks))).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    right = queries.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(chunks))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    left, right = (x.select(pair.alias("pair"), "id", "vector") for x in (left, right))
    hits = left.groupBy("pair").cogroup(right.groupBy("pair")).applyInArrow(_search(k), _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    query_id, vec_id = (F.nullif(F.col(x), F.lit(_NO_ID)).alias(x) for x in ("query_id", "vec_id"))
    return ranked.select(query_id, "rank", vec_id, "score")


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if vectors.num_rows and queries.num_rows:
            asked = _matrix(queries["vector"])
            rows = _matrix(vectors["vector"], asked.shape[1])
            index = BitSlicedIndex(vectors["id"].to_numpy(), rows)
            asked = np.pad(asked, ((0, 0), (0, rows.shape[1] - asked.shape[1])))
            for i, query in zip(queries["id"].to_pylist(), asked):
                ids, scores = index.top(i, query, k)
                found.append((np.full(len(ids), i), ids, scores))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return run
