"""Finds passages of benchmark items in documents with Wu-Manber multi-pattern search.

Both sides are sequences of words: runs of letters, digits and non-ASCII characters,
A-Z in lower case.  The patterns are all windows of 13 words of an item; a shorter item
is one pattern.  A search looks at the last two words of the window at its position:

* the shift table says how far these two words are from the end of any pattern, and
  the search jumps so far, mostly over the whole window;
* without a shift, the bucket of patterns that end in these words and begin as the
  window does is compared with the window, word for word.

Many stretches of text are searched side by side, each at its own position.

A benchmark of any size is searched in blocks of items, one after another, so that a task
holds the tables of one block only.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm import scan
from tripstack.session import new_run_dir

WINDOW_WORDS = 13
#: Most bytes of benchmark text that :func:`find_benchmark_text` sends to every task.
MAX_BENCHMARK_BYTES = 64 << 20
#: Bytes of benchmark text that :func:`with_benchmark_text` searches at once, on average.
BLOCK_BYTES = 1 << 20
#: Words that are hashed at once.
HASHED_WORDS = 1 << 17
#: Window positions that one search covers.
STRETCH = 256

_LOWER = np.frombuffer(scan.LOWER_ASCII, np.uint8)
_IS_WORD = scan.word_bytes(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_PAIR = np.uint64(0x9FB21C651E98DF25)


class _Words:
    """The words of several texts and their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = _LOWER[data]
        self.starts, self.ends, self.first = scan.words(data, offsets, _IS_WORD)
        hashes = [np.zeros(0, np.uint64)]
        for i in range(0, len(self.starts), HASHED_WORDS):  # the hash tables take many times the bytes hashed at once
            starts, ends = self.starts[i : i + HASHED_WORDS], self.ends[i : i + HASHED_WORDS]
            hashes.append(scan.word_hashes(data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]))
        self.hashes = np.concatenate(hashes)
        self.raw = data.tobytes()

    def pair(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of the two words at each place, or of the only one where patterns have no more."""
        return self.hashes[at] if size == 1 else scan.mix(self.hashes[at] * _PAIR + self.hashes[at + 1])

    def window(self, at: int, size: int) -> bytes:
        return b" ".join([self.raw[a:b] for a, b in zip(self.starts[at : at + size], self.ends[at : at + size])])


class Patterns:
    """Shift table and buckets for patterns of equal length."""

    def __init__(self, size: int, windows: dict[bytes, list[int]]):
        self.size, self.block = size, min(2, size)
        self.texts, self.items = list(windows), list(windows.values())
        ends = np.cumsum([len(x) for x in self.texts])
        words = _Words(np.frombuffer(b"".join(self.texts), np.uint8), np.concatenate([[0], ends]))
        at = words.first[:-1]
        places = np.arange(size - self.block + 1)
        keys = words.pair(at[:, None] + places, self.block).ravel()
        shifts = np.tile(places[::-1], len(at))
        order = np.lexsort((shifts, keys))
        self.keys, least = np.unique(keys[order], return_index=True)
        self.shifts = shifts[order][least]
        both = self._both(words, at)
        self.order = np.argsort(both, kind="stable")
        self.buckets = both[self.order]

    def _both(self, words: _Words, at: np.ndarray) -> np.ndarray:
        return words.pair(at + self.size - self.block, self.block) + words.pair(at, self.block) * np.uint64(3)

    def search(self, words: _Words):
        """Word number and pattern number of every occurrence."""
        room = np.maximum(0, np.diff(words.first) - self.size + 1)
        count = -(-room // STRETCH)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(words.first[:-1], count) + nth * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(words.first[:-1] + room, count))
        while len(at):
            keys = words.pair(at + self.size - self.block, self.block)
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            shift = np.where(self.keys[found] == keys, self.shifts[found], self.size - self.block + 1)
            tested = at[shift == 0]
            both = self._both(words, tested)
            low = np.searchsorted(self.buckets, both)
            hit = self.buckets[np.minimum(low, len(self.buckets) - 1)] == both
            for start, i, key in zip(tested[hit].tolist(), low[hit].tolist(), both[hit]):
                text = words.window(start, self.size)
                while i < len(self.buckets) and self.buckets[i] == key:
                    if self.texts[self.order[i]] == text:
                        yield start, int(self.order[i])
                    i += 1
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]


@lru_cache(maxsize=1)
def _patterns(items: tuple[str | None, ...], window: int) -> list[Patterns]:
    """Searchers for the windows of all items, one for each length."""
    by_size = defaultdict(lambda: defaultdict(list))
    words = _Words(*scan.text_bytes(pa.array(items, pa.string())))
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        size = min(window, int(b - a))
        for at in range(a, b - size + 1 if size else a):
            own = by_size[size][words.window(at, size)]
            if i not in own:
                own.append(i)
    return [Patterns(size, windows) for size, windows in by_size.items()]


def find_benchmark_text(
    text: Column, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS
) -> Column:
    """Struct for each text: ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any pattern that occurs, ``items`` has the ids of
    the items with occurring patterns, as sorted strings.  Null and empty texts have no
    words; an item without words matches nothing, and one with a null id hits words but
    is not listed.  Raises ValueError if the benchmark has over ``MAX_BENCHMARK_BYTES``;
    :func:`with_benchmark_text` takes any size.
    """
    items, size = _items(benchmark, item_col, item_text_col)
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} can travel to every task")
    return _search(text, items, window).dropFields("words")


def with_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc``, a struct of all columns of a document, and ``found`` as of :func:`find_benchmark_text`.

    The benchmark may have any size.  Each of its blocks is searched in a pass of its own
    over the texts, and what the passes find is merged by text.
    """
    items, size = _items(benchmark, item_col, item_text_col)
    blocks, text = max(1, math.ceil(size / block_bytes)), F.col(text_col)
    doc = F.struct(*docs.columns).alias("doc")
    if blocks == 1:
        return docs.select(doc, _search(text, items, window).dropFields("words").alias("found"))
    root, key = new_run_dir(docs.sparkSession, "benchmark"), F.sha2(text, 256).alias("key")
    items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).write.parquet(f"{root}/items")
    items = docs.sparkSession.read.parquet(f"{root}/items")
    for block in range(blocks):
        own = items.filter(F.col("block") == block).select("id", "text")
        hits = docs.select(key, _search(text, own, window, places=True).alias("found")).filter("found.n_hit > 0")
        hits.select("key", "found.words", "found.items").dropDuplicates(["key"]).write.parquet(f"{root}/hits/block={block}")
    hits = docs.sparkSession.read.parquet(f"{root}/hits").groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    counted = docs.select(doc, key, _search(text, items.select("id", "text").limit(0), window)["n_words"].alias("n_words"))
    none = F.array().cast("array<string>")
    found = F.struct("n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
    return counted.join(hits, "key", "left").select("doc", found.alias("found"))


def _items(benchmark: DataFrame, item_col: str, item_text_col: str) -> tuple[DataFrame, int]:
    """Ids and texts of the benchmark, and the bytes of all texts."""
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    return items, items.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _search(text: Column, items: DataFrame, window: int, places: bool = False) -> Column:
    """What the items hit in each text; ``words`` has the numbers of the hit words if ``places`` are asked for."""
    rows = sorted(set(map(tuple, items.collect())), key=lambda x: (x[0] or "", x[1] or ""))
    ids, texts = tuple(x[0] for x in rows), tuple(x[1] for x in rows)

    @F.arrow_udf("n_words long, n_hit long, items array<string>, words array<int>")
    def run(column: pa.Array) -> pa.Array:
        data, offsets = scan.text_bytes(column)
        n_words, n_hit, found, hit_words = [], [], [], []
        for i, j in scan.pieces(offsets):
            words = _Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            edges = np.zeros(len(words.starts) + 1, np.int64)
            own = [set() for _ in range(i, j)]
            for patterns in _patterns(texts, window):
                for at, k in patterns.search(words):
                    edges[at] += 1
                    edges[at + patterns.size] -= 1
                    own[np.searchsorted(words.first, at, side="right") - 1].update(patterns.items[k])
            hit = np.cumsum(edges)[:-1] > 0
            covered = np.concatenate([[0], np.cumsum(hit)])
            n_words.append(np.diff(words.first))
            n_hit.append(np.diff(covered[words.first]))
            found += [sorted({ids[k] for k in x} - {None}) for x in own]
            hit_words += [np.flatnonzero(hit[a:b]) if places else [] for a, b in zip(words.first, words.first[1:])]
        counts = [pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)) for x in (n_words, n_hit)]
        lists = [pa.array(found, pa.list_(pa.string())), pa.array(hit_words, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays([*counts, *lists], ["n_words", "n_hit", "items", "words"])

    return run(text)


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A document is contaminated if benchmark passages make up a twentieth of its words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
