"""Byte-level BPE encoding and decoding with a public vocabulary file.

Texts are cut into pre-tokens (see :mod:`tripstack.llm.pretokens`), and each distinct
pre-token is merged once per task and kept.  The encoding retains where in the text's
UTF-8 bytes each token begins, so any range of tokens can be decoded into its place.
"""

from __future__ import annotations

import base64
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.llm import pretokens, scan

#: Distinct pre-tokens that a task keeps; beyond it, the kept ones are forgotten.
KEPT_PIECES = 400_000
#: Bytes from which on a pre-token is merged in passes, as its length squared would count otherwise.
LONG_PIECE = 200


def read_ranks(path: str) -> bytes:
    """The vocabulary file's content, for the functions of this module."""
    with open(path, "rb") as file:
        return file.read()


class Merges(dict):
    """Token ids of pre-tokens, worked out on first use."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines()) if a}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[piece] = ids = self.merge(piece.encode())
        return ids

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank until no pair is in the vocabulary."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        never = len(ranks) + 256
        cuts = list(range(len(piece) + 1))
        pairs = [ranks.get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < never:
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(piece[cuts[i] : cuts[i + 2]], never)
            if i:
                pairs[i - 1] = ranks.get(piece[cuts[i - 1] : cuts[i + 1]], never)
        return tuple([ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])])

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same for pieces of any length: joins all places of the lowest pair in one pass."""
        ranks = self.ranks
        parts = [piece[i : i + 1] for i in range(len(piece))]
        never = len(ranks) + 256
        while len(parts) > 1:
            pairs = [ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            lowest = min(pairs)
            if lowest == never:
                break
            joined, i, n = [], 0, len(pairs)
            while i <= n:
                if i < n and pairs[i] == lowest:
                    joined.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    joined.append(parts[i])
                    i += 1
            parts = joined
        return tuple(ranks[x] for x in parts)


@cache
def _merges(vocabulary: bytes) -> Merges:
    return Merges(vocabulary)


@cache
def _token_bytes(vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in id order, and where each begins."""
    ranks = _merges(vocabulary).ranks
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in tokens])])


def _encode(texts: list[str], vocabulary: bytes) -> tuple[pa.ListArray, pa.ListArray]:
    """Token ids of each text, and the byte at which each token begins."""
    merges, (_, begins) = _merges(vocabulary), _token_bytes(vocabulary)
    rows = [np.fromiter(chain.from_iterable(map(merges.__getitem__, x)), np.int32) for x in pretokens.split(texts)]
    ends = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    ids = np.concatenate([*rows, np.zeros(0, np.int32)])
    at = np.concatenate([[0], np.cumsum(begins[ids + 1] - begins[ids])])
    offsets = at[:-1] - np.repeat(at[ends[:-1]], np.diff(ends))
    return tuple(pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (ids, offsets))


def _decode(ids: pa.ListArray, offsets: pa.ListArray, vocabulary: bytes) -> pa.BinaryArray:
    """The bytes of each row's tokens, every token put where its offset says."""
    data, begins = _token_bytes(vocabulary)
    out = []
    for own, at in zip(ids, offsets):
        own, at = (x.values.to_numpy() if x.is_valid and len(x) else np.zeros(0, np.int32) for x in (own, at))
        lengths = begins[own + 1] - begins[own]
        out.append(data[np.repeat(begins[own] - (at - at[:1]), lengths) + np.arange(lengths.sum())].tobytes())
    return pa.array(out, pa.binary())


def encode_documents(docs: DataFrame, vocabulary: bytes, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """All columns of the documents with ``token_ids`` and ``token_offsets``, and with ``decoded`` if asked for.

    An offset is the byte of the text at which a token begins; ``decoded`` has the bytes
    that the tokens give again.  A null text is an empty one, which has no tokens.
    Strings that look like special tokens are ordinary text.  Earlier columns with
    these three names are replaced.  Results leave a task in small batches, so its memory
    does not depend on how many documents Spark hands over at once.
    """
    added = {"token_ids": T.ArrayType(T.IntegerType()), "token_offsets": T.ArrayType(T.IntegerType())}
    if decoded:
        added["decoded"] = T.BinaryType()
    kept = [x for x in docs.columns if x not in ("token_ids", "token_offsets", "decoded")]
    schema = T.StructType([docs.schema[x] for x in kept] + [T.StructField(name, kind) for name, kind in added.items()])

    def run(batches):
        for batch in batches:
            start = 0
            for texts in scan.text_lists(batch[text_col]):
                ids, offsets = _encode(texts, vocabulary)
                columns = batch.select(kept).slice(start, len(texts)).columns + [ids, offsets]
                columns += [_decode(ids, offsets, vocabulary)] if decoded else []
                start += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names=kept + list(added))

    return docs.select(*dict.fromkeys([*kept, text_col])).mapInArrow(run, schema)


def decode(ids: Column, offsets: Column, vocabulary: bytes) -> Column:
    """The bytes of consecutive tokens of a text, from the first one's offset on; null gives none."""

    @F.arrow_udf("binary")
    def run(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        return _decode(ids, offsets, vocabulary)

    return run(ids, offsets)
