"""Finds stretches of text that repeat themselves, such as a sentence said over and over.

A run is a stretch of words with a period: words so many places apart are equal.  Every run
of three periods or more covers two neighbouring points of a grid whose step follows the
period, so it shows where the words from a grid point on equal those a period later.  How
far they do is a question about common prefixes of suffixes:

* only suffixes at places of a difference cover are sorted, about a third of all;
* from any two places, the same few words further on lead to two sorted suffixes;
* from there, the answer is the least common prefix between neighbours in sorted order,
  which a sparse table holds for every stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstack.llm import scan

#: Words and periods that a run has at least.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Pairs of places that are compared at once.
PAIRS = 1 << 20

#: Differences between these numbers give every remainder of division by 13.
_COVER, _CYCLE = (0, 1, 3, 9), 13
_COVERED = np.isin(np.arange(_CYCLE), _COVER)
#: Steps that lead from two remainders to places of the cover.
_STEPS = np.array([[next(d for d in range(_CYCLE) if _COVERED[(a + d) % _CYCLE] and _COVERED[(b + d) % _CYCLE]) for b in range(_CYCLE)] for a in range(_CYCLE)])
#: Words that are compared before anything is sorted; every grid step is as long.
_FIRST_WORDS = 8

_IS_WORD = scan.word_bytes(scan.WHITE_SPACE)


class CommonPrefixes:
    """How many words two places of the same document have in common from there on."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray):
        """``ends`` has the end of its document for each word."""
        self.codes, self.ends = codes, ends
        at = np.flatnonzero(_COVERED[np.arange(len(codes)) % _CYCLE])
        self.number = np.zeros(len(codes), np.int64)
        self.number[at] = np.arange(len(at))
        places = at[:, None] + np.arange(_CYCLE)
        block = np.where(places < ends[at, None], codes[np.minimum(places, len(codes) - 1)], -1)
        keys = np.column_stack([ends[at], block])
        order = np.lexsort(keys.T[::-1])
        rank = np.empty(len(at), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum((keys[order[1:]] != keys[order[:-1]]).any(axis=1))])
        levels, size = [], _CYCLE
        while rank.max() + 1 < len(at):
            levels.append((size, rank))
            later = at + size
            inside = later < ends[at]
            second = np.where(inside, rank[self.number[np.where(inside, later, 0)]] + 1, 0)
            rank = np.unique(rank * (len(at) + 1) + second, return_inverse=True)[1]
            size *= 2
        self.rank, order = rank, np.argsort(rank)
        a, b = at[order[:-1]], at[order[1:]]
        common = np.zeros(len(a), np.int64)
        for size, rank in reversed(levels):
            inside = (np.maximum(a, b) + common < ends[a]) & (ends[a] == ends[b])
            i, j = (self.number[np.where(inside, x + common, 0)] for x in (a, b))
            common += np.where(inside & (rank[i] == rank[j]), size, 0)
        common += self._direct(a + common, b + common, ends[a], np.where(ends[a] == ends[b], _CYCLE, 0))
        self.least = [common]
        while 2 << len(self.least) - 1 <= len(common):
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _direct(self, a: np.ndarray, b: np.ndarray, end: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from both places on, compared one after another."""
        common = np.zeros(len(a), np.int64)
        for k in range(_CYCLE):
            open_ = np.flatnonzero((common == k) & (k < most) & (np.maximum(a, b) + k < end))
            common[open_] += self.codes[a[open_] + k] == self.codes[b[open_] + k]
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of places ``a`` and later places ``b``."""
        step, end = _STEPS[a % _CYCLE, b % _CYCLE], self.ends[a]
        common = self._direct(a, b, end, step)
        on = np.flatnonzero((common == step) & (b + step < end))
        low, high = (self.rank[self.number[x[on] + step[on]]] for x in (a, b))
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            own = level == k
            common[on[own]] += np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return common


def _grid(periods: np.ndarray) -> np.ndarray:
    """Grid step for each period: half the words in which a run equals itself a period later."""
    return np.maximum((MIN_WORDS - periods) // 2, (MIN_PERIODS - 1) * periods // 2)


def _suspects(codes: np.ndarray, first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid places and periods where some words equal those a period later.

    Documents come by falling length, so those long enough for a period are in front.
    """
    lengths = np.diff(first)
    periods = np.arange(1, lengths[0] // MIN_PERIODS + 1)
    long_enough = np.searchsorted(-lengths, -np.maximum(MIN_WORDS, MIN_PERIODS * periods), side="right")
    counts = -(-first[long_enough] // _grid(periods))
    total, places, found = np.cumsum(counts), [], []
    i = 0
    while i < len(periods):
        j = max(i + 1, int(np.searchsorted(total, total[i] - counts[i] + PAIRS, side="right")))
        period = np.repeat(periods[i:j], counts[i:j])
        at = (np.arange(len(period)) - np.repeat(total[i:j] - counts[i:j] - (total[i] - counts[i]), counts[i:j])) * _grid(period)
        keep = at + period + _FIRST_WORDS <= ends[at]
        at, period = at[keep], period[keep]
        for k in range(_FIRST_WORDS):
            keep = codes[at + k] == codes[at + period + k]
            at, period = at[keep], period[keep]
        places.append(at)
        found.append(period)
        i = j
    return np.concatenate(places), np.concatenate(found)


def _runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of document, start, length and period of every run, sorted; documents come by falling length."""
    none = np.zeros((0, 4), np.int64)
    if len(first) < 2 or first[1] < MIN_WORDS:
        return none
    ends = np.repeat(first[1:], np.diff(first))
    at, period = _suspects(codes, first, ends)
    if not len(at):
        return none
    # Only documents with a suspect are sorted, side by side.
    doc = np.searchsorted(first, at, side="right") - 1
    docs, doc = np.unique(doc, return_inverse=True)
    lengths = np.diff(first)[docs]
    begins = np.cumsum(lengths) - lengths
    own = np.arange(lengths.sum()) + np.repeat(first[docs] - begins, lengths)
    at += (begins - first[docs])[doc]
    codes, ends, starts = codes[own], np.repeat(begins + lengths, lengths), np.repeat(begins, lengths)
    on = CommonPrefixes(codes, ends)(at, at + period)
    back, last = np.zeros(len(at), np.int64), len(codes) - 1
    inner = np.flatnonzero(at > starts[at])
    if len(inner):
        before = CommonPrefixes(codes[::-1], last + 1 - starts[::-1])
        back[inner] = before(*(last - x + 1 for x in (at[inner] + period[inner], at[inner])))
    length = back + on + period
    keep = (back < _grid(period)) & (length >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
    rows = np.column_stack([docs[doc], at - back - begins[doc], length, period])[keep]
    # A multiple of the smallest period gives the same stretch again.
    rows = rows[np.lexsort(rows.T[[3, 2, 1, 0]])]
    return rows[np.concatenate([[True], (rows[1:, :3] != rows[:-1, :3]).any(axis=1)])[: len(rows)]]


def _scan(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Words of each text, its runs, and the text without repeats."""
    starts, ends, first = scan.words(data, offsets, _IS_WORD)
    n_words = np.diff(first)
    inside = np.zeros(len(data) + 1, np.int32)
    inside[starts] += 1
    inside[ends] -= 1
    letters = np.cumsum(inside)[:-1] > 0
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data[letters])])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)

    order = np.argsort(-n_words, kind="stable")
    sorted_first = np.concatenate([[0], np.cumsum(n_words[order])])
    by_length = np.arange(len(codes)) + np.repeat(first[order] - sorted_first[:-1], n_words[order])
    runs = _runs(codes[by_length], sorted_first)
    runs[:, 0] = order[runs[:, 0]]
    runs = runs[np.lexsort(runs.T[[3, 1, 0]])]

    repeated = np.zeros(len(codes) + 1, np.int64)
    begin = first[runs[:, 0]] + runs[:, 1]
    np.add.at(repeated, begin + runs[:, 3], 1)
    np.add.at(repeated, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(repeated)[:-1] == 0)
    inside[:] = 0
    inside[starts[kept]] += 1
    inside[ends[kept]] -= 1
    letters = np.cumsum(inside)[:-1] > 0
    # One separator stays behind each kept word that another one of the text follows.
    doc = np.searchsorted(first, kept, side="right") - 1
    gaps = ends[kept[:-1][doc[:-1] == doc[1:]]]
    letters[gaps] = True
    data = data.copy()
    data[gaps] = 0x20
    sizes = np.concatenate([[0], np.cumsum(letters)])[offsets]
    text = pa.LargeStringArray.from_buffers(len(n_words), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[letters]))
    return n_words, runs, text.cast(pa.string())


def find_runs(text: Column) -> Column:
    """Struct for each text: ``n_words``, ``runs`` and ``collapsed``.

    Words are what stands between white space.  A run has ``start`` (the number of its first
    word, from 0), ``length`` and its smallest ``period`` in words; it has 24 words and three
    periods or more, and cannot be made longer on either side.  Runs come by start, then period.
    ``collapsed`` has the words, joined by one space, without those that only repeat a run's
    first period.  Null and empty texts have no words and no runs; texts of any length are
    searched whole.
    """

    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def run(column: pa.Array) -> pa.Array:
        data, offsets = scan.text_bytes(column)
        parts = [pa.array([], pa.int64())], [np.zeros((0, 4), np.int64)], [pa.array([], pa.string())]
        for i, j in scan.pieces(offsets):
            n_words, runs, collapsed = _scan(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            runs[:, 0] += i
            for part, new in zip(parts, (pa.array(n_words.astype(np.int64)), runs, collapsed)):
                part.append(new)
        runs = np.concatenate(parts[1])
        edges = pa.array(np.searchsorted(runs[:, 0], np.arange(len(column) + 1)).astype(np.int32))
        items = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in runs.T[1:]], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(parts[0]), pa.ListArray.from_arrays(edges, items), pa.concat_arrays(parts[2])], ["n_words", "runs", "collapsed"]
        )

    return run(text)
