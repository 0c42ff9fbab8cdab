"""Ranks all documents by how well their words match each of a set of short texts.

Rare words count for more, repeats for less and less, and long documents have to repeat a
word more often.  All of it is whole-number arithmetic, so ranks never depend on the order
in which Spark adds up.

A document's score depends only on how often it has the words of the searched items and on
its length.  Many documents agree in both: copies, and all that differ in other words.  They
form one class, found by a hash and then by the whole counts, which is scored once.  Its
members with the smallest ids stand for the rest, as no others can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.llm import scan
from tripstack.session import stored

#: Bytes of item text, on average, that are searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Scores and parts of scores that a task works out at once, on average.
CELLS = 1 << 21
#: Stands for no document.
_NOBODY = np.iinfo(np.int64).min

_LOWER = np.frombuffer(scan.LOWER_ASCII, np.uint8)
_IS_WORD = scan.word_bytes(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of several texts, and the number of the first one of each."""
    data = _LOWER[data]
    starts, ends, first = scan.words(data, offsets, _IS_WORD)
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = pa.py_buffer(data[_IS_WORD[data]])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), letters]).dictionary_encode(), first


class _Items:
    """The items of one block: their distinct terms, and which items hold each how often."""

    def __init__(self, texts: list[str | None]):
        terms, first = _terms(*scan.text_bytes(pa.array(texts, pa.string())))
        self.count, self.vocabulary = len(texts), terms.dictionary
        places = terms.indices.to_numpy()
        held = Counter((int(t), i) for i, (a, b) in enumerate(zip(first, first[1:])) for t in places[a:b])
        rows = np.array([(t, i, n) for (t, i), n in sorted(held.items())], np.int64).reshape(-1, 3)
        self.items, self.repeats = rows[:, 1], rows[:, 2]
        self.first = np.searchsorted(rows[:, 0], np.arange(len(self.vocabulary) + 1))
        self.longest = int(np.diff(first).max(initial=0))


def _bags(text: Column, items: _Items) -> Column:
    """Struct for each text: its number of terms, and which terms of the items it has how often."""
    vocabulary = items.vocabulary

    @F.arrow_udf("n long, bag binary")
    def run(column: pa.Array) -> pa.Array:
        data, offsets = scan.text_bytes(column)
        sizes, bags = [pa.array([], pa.int64())], [pa.array([], pa.binary())]
        for i, j in scan.pieces(offsets):
            terms, first = _terms(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            known = pc.index_in(terms.dictionary, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
            term = known[terms.indices.to_numpy()] if len(known) else np.zeros(0, np.int64)
            doc = np.repeat(np.arange(j - i), np.diff(first))[term >= 0]
            cells, counts = np.unique(doc * len(vocabulary) + term[term >= 0], return_counts=True)
            doc, term = np.divmod(cells, max(1, len(vocabulary)))
            edges = pa.py_buffer((8 * np.searchsorted(doc, np.arange(j - i + 1))).astype(np.int32))
            bags.append(pa.BinaryArray.from_buffers(pa.binary(), j - i, [None, edges, pa.py_buffer(np.column_stack([term, counts]).astype("<u4"))]))
            sizes.append(pa.array(np.diff(first).astype(np.int64)))
        return pa.StructArray.from_arrays([pa.concat_arrays(sizes), pa.concat_arrays(bags)], ["n", "bag"])

    return run(text)


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of all entries of a column of bags."""
    data, offsets = scan.text_bytes(bags)
    pairs = np.frombuffer(data.tobytes(), "<u4").astype(np.int64).reshape(-1, 2)
    return np.repeat(np.arange(len(bags)), np.diff(offsets) // 8), pairs[:, 0], pairs[:, 1]


def _document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the items occurs."""

    def run(batches):
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(_entries(batch["bag"])[1], minlength=terms)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["term", "n"])

    counts = np.zeros(terms, np.int64)
    for row in bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def _best(table: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` rows of each item, by falling score (column 1), then by smallest id (column 2)."""
    table = table[np.lexsort((table[:, 2], -table[:, 1], table[:, 0]))]
    nth = np.arange(len(table)) - np.searchsorted(table[:, 0], table[:, 0])
    return table[nth < k]


def _score(items: _Items, weights: np.ndarray, k: int):
    """Function for ``mapInArrow``: the ``k`` best documents of each item among a task's classes."""
    # Sums of doubles are exact up to 2**53; an item would need this many terms to go beyond.
    parts = (0,) if items.longest < 100_000 else (0, 24)

    def scores(row: np.ndarray, term: np.ndarray, gain: np.ndarray, rows: int) -> np.ndarray:
        holders = items.first[term + 1] - items.first[term]
        at = np.arange(holders.sum()) + np.repeat(items.first[term] - (np.cumsum(holders) - holders), holders)
        cells, gain = np.repeat(row * items.count, holders) + items.items[at], np.repeat(gain, holders) * items.repeats[at]
        total = np.zeros(rows * items.count, np.int64)
        for shift in parts:
            part = gain if len(parts) == 1 else gain >> 24 if shift else gain & (1 << 24) - 1
            total += np.bincount(cells, part, len(total)).astype(np.int64) << shift
        return total.reshape(rows, items.count)

    def run(batches):
        # Item, score, and the ids of the class in ascending order.
        best, least = np.zeros((0, k + 2), np.int64), np.ones(items.count, np.int64)
        for batch in batches:
            row, term, count = _entries(batch["bag"])
            gain = 1_000_000_000 * count // (1000 * count + 12 * batch["m"].to_numpy()[row]) * weights[term]
            ids, edges = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
            work = items.count + np.bincount(row, items.first[term + 1] - items.first[term], batch.num_rows)
            for i, j in scan.pieces(np.concatenate([[0], np.cumsum(work)]), CELLS):
                own = slice(*np.searchsorted(row, (i, j)))
                table = scores(row[own] - i, term[own], gain[own], j - i)
                if j - i > k:
                    least = np.maximum(least, np.partition(table, -k, axis=0)[-k])
                at, item = np.nonzero(table >= least)
                new = _best(np.column_stack([item, table[at, item], ids[edges[i + at]], i + at]), k)
                at = edges[new[:, 3]][:, None] + np.arange(k)
                members = np.where(at < edges[new[:, 3] + 1][:, None], ids[np.minimum(at, len(ids) - 1)], _NOBODY)
                best = _best(np.concatenate([best, np.column_stack([new[:, :2], members])]), k)
        item, score, ids = np.repeat(best[:, 0], k), np.repeat(best[:, 1], k), best[:, 2:].ravel()
        rows = _best(np.column_stack([item, score, ids])[ids != _NOBODY], k)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in rows.T], names=["item", "score", "doc_id"])

    return run


def _search_block(texts: DataFrame, items: _Items, k: int) -> DataFrame:
    """The best documents of each task for the items of one block."""
    bags = texts.select("doc_id", _bags(F.col("text"), items).alias("found")).select("doc_id", "found.*")
    bags = stored(bags, "word_bags")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    documents, terms = total["documents"], total["terms"] or 1
    found = _document_counts(bags, len(items.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)

    bags = bags.where(F.col("doc_id").isNotNull() & (F.octet_length("bag") > 0)).select("doc_id", "bag", F.expr(f"75 + ({25 * documents}L * n) div {terms}L").alias("m"))
    same = ["key", "m", "bag"]
    first = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    classes = bags.withColumn("key", F.xxhash64("m", "bag")).withColumn("nth", first).where(F.col("nth") <= k)
    classes = classes.groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("ids"))
    return classes.select("m", "bag", "ids").mapInArrow(_score(items, weights, k), "item long, score long, doc_id long")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case.  Only
    documents with a score above 0 are ranked; equal scores rank by ascending id.  Null and
    empty texts have no terms.  Documents without an id count in the statistics but are not
    listed; repeated documents and items are listed as often as they occur.  Items of any
    total size are searched in blocks, each in a pass over the documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = max(1, math.ceil(size / block_bytes)), []
    if blocks > 1:
        rows = stored(rows.withColumn("block", F.floor(F.rand(0) * blocks)), "search_items")
    for block in range(blocks):
        own = (rows.where(F.col("block") == block) if blocks > 1 else rows).select("id", "text").collect()
        if own:
            names = docs.sparkSession.createDataFrame([(i, x["id"]) for i, x in enumerate(own)], f"item long, item_id {rows.schema['id'].dataType.simpleString()}")
            best = _search_block(texts, _Items([x["text"] for x in own]), k)
            rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
            best = best.withColumn("rank", rank).where(F.col("rank") <= k)
            found.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return rows.limit(0).select(F.col("id").alias("item_id"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, found)
