"""Arithmetic coding of token ids with predictions that are mixed from three contexts.

Ids are coded in blocks that share only how often each id occurs in all of them: each
carries its own checksum and can be read alone.  Before an id is coded, three predictions are
mixed into one distribution over the alphabet:

* order 0: how often each id occurs; without counts, Zipf's law is assumed;
* order 1: the id that followed the last one before;
* order 2: the id that followed the last two before.

Each prediction holds a part of the coder's range that follows its weight, and an id is
coded in the part of the highest order that foresaw it.  A context's weight grows each time
its prediction comes true and shrinks each time it fails.  The blocks are coded side by side, one id of each at a time, so the cost of a step
is a few array operations for all blocks together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

#: Ids of a block; only the last one of a sequence has fewer.
BLOCK_IDS = 4096
#: Blocks that are coded side by side.
MOST_LANES = 2048
#: Most ids an alphabet may have.
MAX_ALPHABET = 1 << 19

#: Records in a context's table.
_RECORDS = 256
#: Share of the range in 64ths that a context gets by its record of right predictions.
_WEIGHT = np.array([0, 16, 30, 42, 50, 55, 58, 60])
_SECOND = np.repeat(_WEIGHT, 8)
_FIRST = (64 - _SECOND) * np.tile(_WEIGHT, 8) >> 6
#: The coder's range lies between two powers of two, and whole words of 32 bits leave it.
_LEAST, _WORD, _LOW_MASK = np.uint64(1 << 31), np.uint64(32), np.uint64((1 << 31) - 1)


class _Mixer:
    """Predictions for the next id of each of several blocks."""

    def __init__(self, lanes: int, counts: np.ndarray):
        # Every id has a part of the order-0 range.  The range is a power of two.
        bits = max(16, len(counts).bit_length() + 1)
        counts = counts.astype(np.float64)
        self.sizes = 1 + (counts / counts.sum() * ((1 << bits) - 2 * len(counts))).astype(np.int64)
        self.sizes[np.argmax(self.sizes)] += (1 << bits) - self.sizes.sum()
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.owners = np.repeat(np.arange(len(counts), dtype=np.int32), self.sizes)
        self.total_bits = np.uint64(bits + 6)
        self.second, self.foreseen, self.others = _SECOND << bits, (_FIRST + _SECOND) << bits, 64 - _FIRST - _SECOND
        # The id that followed a context last (-1: none), and in three bits how far to trust it; order 1, then order 2.
        self.records, self.table = np.arange(2 * lanes).reshape(2, lanes) * _RECORDS, np.full(2 * lanes * _RECORDS, -8, np.int32)
        self.at = self.records.copy()
        self.last = np.zeros(lanes, np.int32)

    def predict(self) -> None:
        """Look up what both contexts expect, and how much of the range they get."""
        self.found = self.table.take(self.at)
        self.guess, self.trust = self.found >> 3, self.found & 7
        trust = self.trust[1] << 3 | self.trust[0]
        self.above, self.both, self.rest = self.second.take(trust), self.foreseen.take(trust), self.others.take(trust)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and size of the part of the range in which each block's id is coded."""
        begin, size = self.begins.take(ids) * self.rest + self.both, self.sizes.take(ids) * self.rest
        first, second = (x.nonzero()[0] for x in self.guess == ids)
        begin[first], size[first] = self.above[first], self.both[first] - self.above[first]
        begin[second], size[second] = 0, self.above[second]
        return begin, size

    def find(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id whose part of the range holds each block's point, with that part."""
        key = (np.maximum(point - self.both, 0) / self.rest).astype(np.int64)  # exact for numbers this small
        ids = self.owners.take(key)
        begin, size = self.begins.take(ids) * self.rest + self.both, self.sizes.take(ids) * self.rest
        first = (point < self.both).nonzero()[0]
        ids[first], begin[first], size[first] = self.guess[0][first], self.above[first], self.both[first] - self.above[first]
        second = first[point[first] < self.above[first]]
        ids[second], begin[second], size[second] = self.guess[1][second], 0, self.above[second]
        return ids, begin, size

    def learn(self, ids: np.ndarray) -> None:
        """Take note of each block's next id."""
        missed = np.where(self.trust > 1, self.found - (self.trust + 1 >> 1), ids << 3 | 1)
        self.table[self.at] = np.where(self.guess == ids, self.found + (self.trust < 7), missed)
        np.add(self.records[0], ids & _RECORDS - 1, out=self.at[0])
        np.add(self.records[1], self.last * 403 + ids * 311 >> 4 & _RECORDS - 1, out=self.at[1])
        self.last = ids


def _encode_lanes(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Code the rows of a matrix of ids, each into words of its own."""
    lanes, steps = ids.shape
    mixer, columns = _Mixer(lanes, counts), np.ascontiguousarray(ids.T)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 63) - 1, np.uint64)
    # The next place of each block's words, which lie side by side.
    words, place = np.zeros((steps + 2, lanes), np.uint64), np.arange(lanes)
    flat = words.ravel()
    for own in columns:
        mixer.predict()
        begin, width = mixer.interval(own)
        unit = size >> mixer.total_bits
        low += unit * begin.view(np.uint64)
        size = unit * width.view(np.uint64)
        short = (size < _LEAST).nonzero()[0]
        if len(short):
            out = low[short]
            flat[place[short]] = out >> np.uint64(31)
            place[short] += lanes
            low[short] = (out & _LOW_MASK) << _WORD
            size[short] <<= _WORD
        mixer.learn(own)
    for word in (low >> np.uint64(31), (low & _LOW_MASK) << np.uint64(1)):
        flat[place] = word
        place += lanes
    return [_carried(words[: n // lanes, i]) for i, n in enumerate(place)]


def _carried(words: np.ndarray) -> bytes:
    """Words of 32 bits as bytes, after each one's 33rd bit has been added to the word before."""
    total = int.from_bytes(words.astype(">u4").tobytes()) + (int.from_bytes((words >> _WORD).astype(">u4").tobytes()) << 32)
    return total.to_bytes(4 * len(words))


def _decode_lanes(coded: list[bytes], steps: int, counts: np.ndarray) -> np.ndarray:
    """The matrix of ids that :func:`_encode_lanes` coded."""
    lanes, width = len(coded), max(map(len, coded)) // 4 + 2
    words = np.frombuffer(b"".join(x.ljust(4 * width, b"\0") for x in coded), ">u4").astype(np.uint64)
    # The range has 63 bits, so every word that follows the first 63 straddles two stored ones.
    nexts = (words[:-1] & np.uint64(1)) << np.uint64(31) | words[1:] >> np.uint64(1)
    at = np.arange(lanes) * width
    point, size = (words[at] << np.uint64(31)) | (words[at + 1] >> np.uint64(1)), np.full(lanes, (1 << 63) - 1, np.uint64)
    mixer, columns = _Mixer(lanes, counts), np.empty((steps, lanes), np.int32)
    for step in range(steps):
        mixer.predict()
        unit = size >> mixer.total_bits
        own, begin, width = mixer.find((point // unit).view(np.int64))
        point -= unit * begin.view(np.uint64)
        size = unit * width.view(np.uint64)
        short = (size < _LEAST).nonzero()[0]
        if len(short):
            at[short] += 1
            point[short] = point[short] << _WORD | nexts[at[short]]
            size[short] <<= _WORD
        mixer.learn(own)
        columns[step] = own
    return columns.T


def _lanes(blocks: int) -> Iterator[tuple[int, int]]:
    """Equal ranges of blocks that are coded side by side."""
    parts = -(-blocks // MOST_LANES)
    return ((i * blocks // parts, (i + 1) * blocks // parts) for i in range(parts))


def _counts(alphabet: int, counts: np.ndarray | None) -> np.ndarray:
    if alphabet > MAX_ALPHABET:
        raise ValueError(f"an alphabet of {alphabet} ids is over the limit of {MAX_ALPHABET}")
    return 1 / np.arange(1, alphabet + 1) if counts is None else counts


def encode(ids: np.ndarray, alphabet: int, counts: np.ndarray | None = None) -> list[bytes]:
    """Blocks of ids below ``alphabet``: number of ids, checksum (4 bytes each) and code.

    ``counts`` says how often each id occurs, and decoding needs the same.
    """
    counts = _counts(alphabet, counts)
    steps = min(BLOCK_IDS, len(ids))
    count = -(-len(ids) // BLOCK_IDS)
    rows = np.zeros(count * steps, np.int32)
    rows[: len(ids)] = ids
    rows, out = rows.reshape(count, steps), []
    for i, j in _lanes(count):
        out += _encode_lanes(rows[i:j], counts)
    sizes = [min(BLOCK_IDS, len(ids) - i) for i in range(0, len(ids), BLOCK_IDS)]
    return [n.to_bytes(4) + zlib.crc32(code).to_bytes(4) + code for n, code in zip(sizes, out)]


def decode(blocks: list[bytes], alphabet: int, counts: np.ndarray | None = None) -> np.ndarray:
    """The ids of whole blocks in order; a block whose checksum differs raises ValueError."""
    counts = _counts(alphabet, counts)
    sizes = [int.from_bytes(x[:4]) for x in blocks]
    for number, block in enumerate(blocks):
        if zlib.crc32(block[8:]) != int.from_bytes(block[4:8]):
            raise ValueError(f"token block {number} is damaged")
    out = [np.zeros(0, np.int32)]
    for i, j in _lanes(len(blocks)):
        steps = max(sizes[i:j])
        rows = _decode_lanes([x[8:] for x in blocks[i:j]], steps, counts)
        out += [row[:n] for row, n in zip(rows, sizes[i:j])]
    return np.concatenate(out)
