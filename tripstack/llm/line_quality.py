"""Document quality from a linear-chain conditional random field over its lines.

Each line is good or bad.  What speaks for either are surface features of the line and
of its neighbours, and which label the lines around it have.  Forward and backward
passes give each line's probability of being good; a document's score is their mean,
weighted by the lines' lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm import scan

#: Labelled documents that the field is fitted on, at most.
TRAINING_DOCS = 6000
#: Lines of a document that form one chain in training; scoring takes whole documents.
TRAINING_CHAIN = 64
#: Shares of all lines at which a feature's bins end.
BIN_EDGES = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98)

_IS_LINE = scan.word_bytes(b"\n")
_IS_WORD = scan.word_bytes(scan.WHITE_SPACE)
_UPPER, _LOWER, _DIGIT, _SPACE, _WIDE = ([*range(a, b)] for a, b in ((65, 91), (97, 123), (48, 58), (9, 33), (128, 256)))
_MARKS = [x for x in range(33, 127) if not chr(x).isalnum()]
_CLASSES = np.zeros((6, 256), np.int32)
for _i, _bytes in enumerate((_UPPER, _LOWER, _DIGIT, _SPACE, _WIDE, _MARKS)):
    _CLASSES[_i, _bytes] = 1


def _line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line that is not empty, and each document's first line.

    A document without such lines has one of length 1 with no features.
    """
    starts, ends, first = scan.words(data, offsets, _IS_LINE)
    length = np.maximum(ends - starts, 1)

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[ends] - total[starts]

    upper, lower, digit, space, wide, marks = (count(x[data]) for x in _CLASSES)
    begins, stops, _ = scan.words(data, offsets, _IS_WORD)
    hashes = scan.word_hashes(data, begins, stops)
    word = np.searchsorted(begins, starts), np.searchsorted(begins, ends)
    n_words = np.maximum(word[1] - word[0], 1)
    repeats = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[: len(hashes) + 1]
    same_mark = np.zeros(len(data), bool)
    same_mark[1:] = (data[1:] == data[:-1]) & (_CLASSES[5][data[1:]] > 0)
    short = np.concatenate([[0], np.cumsum(stops - begins == 1)])
    features = np.stack(
        [
            np.log2(length),
            upper / np.maximum(upper + lower, 1),
            digit / length,
            space / length,
            wide / length,
            marks / n_words,
            (repeats[word[1]] - repeats[word[0]]) / n_words,
            count(same_mark) / n_words,
            (short[word[1]] - short[word[0]]) / n_words,
            (length - space) / n_words,
        ],
        axis=1,
    )
    empty = np.flatnonzero(np.diff(first) == 0)
    features = np.insert(features, first[empty], 0, axis=0)
    length = np.insert(length, first[empty], 1)
    return features, length, first + np.concatenate([[0], np.cumsum(np.diff(first) == 0)])


def _with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and of the line after; its own at an end."""
    before, after = np.arange(len(features)) - 1, np.arange(len(features)) + 1
    before[first[:-1]] += 1
    after[first[1:] - 1] -= 1
    return np.concatenate([features, features[before], features[after]], axis=1)


def _soft(x: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Log odds that a step along the chain passes on; ``t[i, j]`` is the weight of label i beside label j."""
    return np.logaddexp(t[0, 1], x + t[1, 1]) - np.logaddexp(t[0, 0], x + t[1, 0])


def _passes(odds: np.ndarray, first: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log odds of each line, its own included, and backward ones without; documents side by side."""
    n_lines = np.diff(first)
    order = np.argsort(-n_lines, kind="stable")
    heads, tails, alive = first[:-1][order], first[1:][order] - 1, -n_lines[order]
    forward, backward = odds.copy(), np.zeros_like(odds)
    for step in range(1, int(n_lines.max(initial=0))):
        n = np.searchsorted(alive, -step)
        at = heads[:n] + step
        forward[at] += _soft(forward[at - 1], t)
        at = tails[:n] - step
        backward[at] = _soft(backward[at + 1] + odds[at + 1], t.T)
    return forward, backward


@dataclass(frozen=True)
class LineField:
    """A fitted field: bin edges and a weight per bin for each feature, and the transition weights."""

    edges: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") + i * (edges.shape[1] + 1) for i, (e, x) in enumerate(zip(edges, features.T))], axis=1)

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, first: np.ndarray, rounds: int = 250, decay: float = 1e-4) -> LineField:
        """Maximise the likelihood of the lines' labels by gradient steps with momentum."""
        edges = np.quantile(features, BIN_EDGES, axis=0).T + 1e-9
        bins = cls.bins(features, edges)
        size = features.shape[1] * (len(BIN_EDGES) + 1)
        theta, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
        inner = np.ones(len(good), bool)
        inner[first[1:] - 1] = False
        here = np.flatnonzero(inner)
        seen = np.bincount(2 * good[here] + good[here + 1], minlength=4)
        for step in range(1, rounds + 1):
            t = theta[size:].reshape(2, 2)
            odds = theta[bins].sum(axis=1)
            forward, backward = _passes(odds, first, t)
            p = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
            slope = np.bincount(bins.ravel(), np.repeat(good - p, bins.shape[1]), minlength=size)
            a, b = forward[here], (odds + backward)[here + 1]
            joint = np.stack([i * a + j * b + t[i, j] for i in (0, 1) for j in (0, 1)])
            joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
            slope = np.concatenate([slope, seen - (joint / joint.sum(axis=0)).sum(axis=1)]) / len(good) - decay * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(edges, theta[:size], theta[size:].reshape(2, 2))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Length-weighted share of good lines of each document."""
        features, length, first = _line_features(data, offsets)
        odds = self.weights[self.bins(_with_neighbours(features, first), self.edges)].sum(axis=1)
        forward, backward = _passes(odds, first, self.transitions)
        p = length / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        return np.add.reduceat(p, first[:-1]) / np.add.reduceat(length, first[:-1])


def fit_line_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineField:
    """Fit the field on labelled documents; every line takes its document's label (1: good).

    Of more than ``TRAINING_DOCS`` labelled documents, those with the smallest hashes of
    their ids are taken.  Rows with a null id or label teach nothing.  Without any
    labelled document every text scores one half.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("good")).dropna()
    sample = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    chains = texts.select("id", "good", "text").mapInArrow(_training_rows, "id long, good int, n_lines int, features binary").collect()
    chains.sort(key=lambda x: (x.id, x.good, x.n_lines, x.features))
    if not chains:
        return LineField(np.zeros((1, 1)), np.zeros(2), np.zeros((2, 2)))
    features = np.concatenate([np.frombuffer(x.features, np.float32).reshape(x.n_lines, -1) for x in chains]).astype(float)
    n_lines = np.array([x.n_lines for x in chains])
    pieces = np.concatenate([np.minimum(TRAINING_CHAIN, n - np.arange(0, n, TRAINING_CHAIN)) for n in n_lines])
    good = np.repeat([x.good for x in chains], n_lines)
    return LineField.fit(features, good, np.concatenate([[0], np.cumsum(pieces)]))


def _training_rows(batches):
    for batch in batches:
        features, _, first = _line_features(*scan.text_bytes(batch["text"]))
        rows = _with_neighbours(features, first).astype(np.float32)
        packed = [rows[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pa.record_batch({"id": batch["id"].cast(pa.int64()), "good": batch["good"], "n_lines": pa.array(np.diff(first), pa.int32()), "features": pa.array(packed, pa.binary())})


def quality_score(text: Column, field: LineField) -> Column:
    """Score of a text from 0 to 1; higher is better.  Null and empty texts count as one empty line."""

    @F.arrow_udf("double")
    def run(column: pa.Array) -> pa.Array:
        data, offsets = scan.text_bytes(column)
        out = [np.zeros(0)]
        for i, j in scan.pieces(offsets):
            out.append(field.scores(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
        return pa.array(np.concatenate(out))

    return run(text)
