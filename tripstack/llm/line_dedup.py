"""Reversible removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case.  A key of at least ``MIN_CHARS`` characters that at least ``MIN_DOCS``
documents hold is boilerplate: it stays in the document with the largest id only.

:class:`LineIndex` keeps what decides this, so that documents can be added and
taken out again without reading the rest of the corpus:

``refs``
    one row for each key and document that holds it;
``counts``
    the exact reference-count table: documents per key and the largest id;
``filters``
    a cuckoo filter of the known keys for each shard.  New documents probe it
    first: a key that the filter does not know is new for certain and goes
    straight into the tables; only the others are looked up there.  A key whose
    last document goes is deleted from its filter again.

All three are tables of the session's shared folder, written anew by every
change, so a lost executor costs a re-read at most.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.scan import LOWER_ASCII, WHITE_SPACE
from tripstack.session import new_run_dir

MIN_CHARS = 40
MIN_DOCS = 5
#: Keys in a filter's shard when an index is first filled.
SHARD_KEYS = 1 << 17
#: Parts in which a whole corpus is put into an index.
PORTIONS = 2

_TRIM = WHITE_SPACE.decode()


def line_key(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit key of a line, or None if it is too short to count as boilerplate."""
    line = line.strip(_TRIM)
    return xxhash.xxh3_128_digest(line.encode().translate(LOWER_ASCII)) if len(line) >= min_chars else None


class CuckooFilter:
    """Set of 64-bit hashes with insertion, deletion and no false negatives.

    Each hash leaves a 16-bit fingerprint in one of two buckets of four slots.  A
    hash must be inserted once only and deleted only if it was inserted.
    """

    SLOTS = 4

    def __init__(self, capacity: int = 0, raw: bytes | None = None):
        size = self.SLOTS << max(2, (int(capacity / (self.SLOTS * 0.85))).bit_length())
        self.slots = array("H", bytes(2 * size) if raw is None else raw)
        self.count = sum(map(bool, self.slots)) if raw else 0
        self.mask = len(self.slots) // self.SLOTS - 1

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def room_for(self, more: int) -> bool:
        return self.count + more <= 0.9 * len(self.slots)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 + 1)) & self.mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self.slots
        for i in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
            if slots[i] == old:
                slots[i] = new
                return True
        return False

    def insert(self, h: int) -> bool:
        """Add a hash; False if no place was found, after which the filter must be built anew."""
        mark, bucket = (h >> 48) or 1, h & self.mask
        self.count += 1
        if self._swap(bucket, 0, mark):
            return True
        for kick in range(500):
            bucket = self._other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return True
            i = bucket * self.SLOTS + kick % self.SLOTS
            mark, self.slots[i] = self.slots[i], mark
        return False

    def delete(self, h: int) -> None:
        mark, bucket = (h >> 48) or 1, h & self.mask
        self.count -= self._swap(bucket, mark, 0) or self._swap(self._other(bucket, mark), mark, 0)

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash: False if it was never inserted."""
        marks = np.maximum(hashes >> np.uint64(48), np.uint64(1))
        first = hashes & np.uint64(self.mask)
        second = (first ^ (marks * np.uint64(0x5BD1E995) + np.uint64(1))) & np.uint64(self.mask)
        table, marks = np.frombuffer(self.slots, np.uint16).reshape(-1, self.SLOTS), marks.astype(np.uint16)[:, None]
        return (table[first.astype(np.int64)] == marks).any(axis=1) | (table[second.astype(np.int64)] == marks).any(axis=1)


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    """The low 64 bits of each key."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[::2]


def _filter_row(shard, raw: bytes | None) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([raw], pa.binary())})


def _build_filter(keys: pa.Table) -> pa.Table:
    """One shard's filter from all its keys, as large as it takes."""
    hashes, capacity = _hashes(keys["key"]).tolist(), keys.num_rows
    while True:
        built = CuckooFilter(capacity)
        if all(map(built.insert, hashes)):
            return _filter_row(keys["shard"][0].as_py(), built.to_bytes())
        capacity *= 2


def _change_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """One shard's filter after keys came (+1) and went (-1); null if it has no room and must be built anew."""
    if not changes.num_rows:
        return stored
    shard = changes["shard"][0].as_py()
    if not stored.num_rows:
        return _filter_row(shard, None)
    held = CuckooFilter(raw=stored["filter"][0].as_py())
    hashes, signs = _hashes(changes["key"]), changes["sign"].to_numpy()
    for h in hashes[signs < 0].tolist():
        held.delete(h)
    new = hashes[signs > 0].tolist()
    fits = held.room_for(len(new)) and all(map(held.insert, new))
    return _filter_row(shard, held.to_bytes() if fits else None)


def _probe(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """The keys of one shard with ``known``: False if the index cannot have them."""
    hashes = _hashes(keys["key"])
    known = CuckooFilter(raw=stored["filter"][0].as_py()).might_hold(hashes) if stored.num_rows and len(hashes) else np.zeros(len(hashes), bool)
    return keys.select(["key", "n_docs", "last_id"]).append_column("known", pa.array(known))


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which long lines; every change returns a new index.

    A document is what shares an id: rows that repeat an id count once.  A null id
    counts as a document of its own, smaller than all others.  Null and empty texts
    hold no long line.
    """

    refs: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int = MIN_CHARS
    shards: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = MIN_CHARS, shards: int = 0) -> LineIndex:
        """An index without documents; without ``shards``, the first ones decide how many it has."""
        tables = ("key binary, id long", "key binary, n_docs long, last_id long", "shard int, filter binary")
        return cls(*(spark.createDataFrame([], schema) for schema in tables), min_chars, shards)

    @classmethod
    def of(cls, docs: DataFrame, portions: int = PORTIONS, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """An index of a whole corpus, put in by portions so that each one's new lines skip the lookup."""
        index, portion = cls.empty(docs.sparkSession), F.pmod(F.xxhash64(_id(id_col)), F.lit(portions))
        for i in range(portions):
            index = index.insert(docs.filter(portion == i), id_col, text_col)
        return index

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with documents added; lines that it holds of a document already change nothing."""
        spark, root = docs.sparkSession, new_run_dir(docs.sparkSession, "line_index")
        texts = docs.select(_id(id_col).alias("id"), F.col(text_col).alias("text"))
        texts.mapInArrow(_long_lines(self.min_chars), "key binary, id long").distinct().write.parquet(f"{root}/refs")
        refs = spark.read.parquet(f"{root}/refs")
        if not self.shards:
            return replace(self, shards=1 + refs.count() // SHARD_KEYS)._insert(refs, root)
        return self._insert(refs, root)

    def _insert(self, refs: DataFrame, root: str) -> LineIndex:
        spark = refs.sparkSession
        added = _count(refs).withColumn("shard", self._shard())
        added.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(
            _probe, "key binary, n_docs long, last_id long, known boolean"
        ).write.parquet(f"{root}/added")
        added = spark.read.parquet(f"{root}/added")
        new, maybe = (added.filter(x).drop("known") for x in (~F.col("known"), F.col("known")))
        refs.join(maybe.select("key"), "key", "left_semi").join(self.refs, ["key", "id"], "left_semi").write.parquet(f"{root}/again")
        again = spark.read.parquet(f"{root}/again")
        refs = refs.join(again, ["key", "id"], "left_anti")
        both = self.counts.unionByName(maybe).unionByName(_count(again).withColumn("n_docs", -F.col("n_docs"))).groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))
        came = new.select("key").unionByName(maybe.join(self.counts, "key", "left_anti").select("key"))
        return self._stored(root, self.refs.unionByName(refs), new.unionByName(both), came.withColumn("sign", F.lit(1)))

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids the only column of ``ids`` holds."""
        root = new_run_dir(ids.sparkSession, "line_index")
        gone = ids.select(_id(ids.columns[0]).alias("id")).distinct()
        refs = self.refs.join(gone, "id", "left_anti").select("key", "id")
        touched = self.refs.join(gone, "id", "left_semi").select("key").distinct()
        again = _count(refs.join(touched, "key", "left_semi"))
        went = touched.join(again, "key", "left_anti").withColumn("sign", F.lit(-1))
        return self._stored(root, refs, self.counts.join(touched, "key", "left_anti").unionByName(again), went)

    def clean(self, docs: DataFrame, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The indexed documents with ``n_lines``, ``n_dropped`` and ``kept_text`` added.

        A null text is one empty line.  All other columns stay as they are, whatever
        they are called, but for earlier ones of these three names.
        """
        often = self.counts.filter(F.col("n_docs") >= min_docs).select("key", "last_id")
        drops = self.refs.join(often, "key").filter(F.col("id") != F.col("last_id"))
        drops = drops.groupBy("id").agg(F.collect_list("key").alias("keys"))
        joined = docs.select(F.struct("*").alias("doc"), _id(id_col).alias("id")).join(drops, "id", "left")
        joined = joined.select("doc", _without_lines(self.min_chars)(F.col("doc")[text_col], F.col("keys")).alias("kept"))
        added = ("n_lines", "n_dropped", "kept_text")
        return joined.select(*(F.col("doc")[x].alias(x) for x in docs.columns if x not in added), *(f"kept.{x}" for x in added))

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards or 1)).cast("int")

    def _stored(self, root: str, refs: DataFrame, counts: DataFrame, changes: DataFrame) -> LineIndex:
        """The new index, its counts and filters written; ``changes`` has the keys that came and went."""
        read = counts.sparkSession.read.parquet
        counts.write.parquet(f"{root}/counts")
        counts = read(f"{root}/counts")
        changes = changes.withColumn("shard", self._shard())
        schema = "shard int, filter binary"
        changes.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(_change_filter, schema).write.parquet(f"{root}/changed")
        changed = read(f"{root}/changed")
        full = counts.withColumn("shard", self._shard()).join(F.broadcast(changed.filter("filter is null")), "shard", "left_semi")
        full.groupBy("shard").applyInArrow(_build_filter, schema).write.parquet(f"{root}/built")
        return LineIndex(refs, counts, changed.filter("filter is not null").unionByName(read(f"{root}/built")), self.min_chars, self.shards)


def _id(column: str):
    return F.coalesce(F.col(column).cast("long"), F.lit(-(1 << 63)))


def _count(refs: DataFrame) -> DataFrame:
    return refs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))


def _long_lines(min_chars: int):
    """The distinct keys of each document."""

    def run(batches):
        for batch in batches:
            keys, ids = [], []
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                own = {line_key(x, min_chars) for x in (text or "").split("\n")} - {None}
                keys += own
                ids += [i] * len(own)
            yield pa.record_batch({"key": pa.array(keys, pa.binary()), "id": pa.array(ids, pa.int64())})

    return run


def _without_lines(min_chars: int):
    @F.arrow_udf("n_lines long, n_dropped long, kept_text string")
    def run(texts: pa.Array, drops: pa.Array) -> pa.Array:
        n_lines, n_dropped, kept = [], [], []
        for text, keys in zip(texts.to_pylist(), drops.to_pylist()):
            lines = (text or "").split("\n")
            stay = [x for x in lines if line_key(x, min_chars) not in keys] if keys and (keys := set(keys)) else lines
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
            kept.append("\n".join(stay))
        return pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())], ["n_lines", "n_dropped", "kept_text"])

    return run
