"""Word scanning and hashing over the raw bytes of Arrow text columns.

The corpus operators run these helpers inside Spark tasks.  They look at a whole
batch of documents as one byte array, so the cost per word is a few array
operations instead of Python objects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes of space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Translation table that lower-cases A-Z and leaves every other byte alone.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def word_bytes(separators: bytes) -> np.ndarray:
    """Boolean table over byte values: True where the byte belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column and the offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def pieces(offsets: np.ndarray, limit: int = 1 << 20):
    """Ranges of consecutive documents of about ``limit`` bytes; a longer document is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, j
        i = j


def text_lists(column: pa.Array, limit: int = 1 << 19):
    """The texts of an Arrow column as lists of about ``limit`` bytes together; null is empty."""
    for i, j in pieces(text_bytes(column)[1], limit):
        yield column.slice(i, j - i).fill_null("").to_pylist()


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Start and end byte of every word, and the number of the first word of each document.

    The last array has one entry more than there are documents.  Words never
    reach over a document's end.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SpanHash:
    """64-bit polynomial hash of any span of an array from two prefix sums."""

    def __init__(self, base: int):
        self.base = base | 1
        self.power = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def _tables(self, n: int) -> None:
        while len(self.power) < n:
            k = len(self.power)
            up, down = (np.uint64(pow(b, k, 1 << 64)) for b in (self.base, pow(self.base, -1, 1 << 64)))
            self.power = np.concatenate([self.power, self.power * up])
            self.inverse = np.concatenate([self.inverse, self.inverse * down])

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._tables(len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * self.power[: len(values)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverse[starts])


_BYTES = SpanHash(0x9E3779B97F4A7C15)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    return _BYTES(data.astype(np.uint64) + np.uint64(1), starts, ends)


def to_planes(values: np.ndarray, kind: str) -> bytes:
    """Numbers as bytes, all lowest bytes first and all highest last, so that small numbers compress well."""
    values = np.ascontiguousarray(values, dtype=kind)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(raw: bytes, kind: str) -> np.ndarray:
    """The numbers that :func:`to_planes` stored."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)
