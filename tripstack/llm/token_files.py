"""Token files: a corpus as ids, packed by :mod:`tripstack.llm.range_coder`.

The files hold the documents in ascending order of id, each followed by an end id.  They
are Parquet files, so Spark commits, lists and prunes them on any file system.  A row packs
some millions of ids of whole documents:

* ``part``, ``number`` and ``start``: its place among all rows, and how many ids of the same
  part stand before it;
* ``doc_ids`` and ``lengths``: its documents and their numbers of ids;
* ``alphabet`` and ``counts``: the distinct ids that occur in it, in ascending order, and how often;
* ``blocks``: coded places in the alphabet.  Each block has a checksum and can be read alone.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstack.llm import range_coder, scan

#: Bytes of text from which on a row is full; its last documents may go beyond.
ROW_BYTES = 20 << 20
#: Distinct words beyond which a task forgets the ids of those that it has met in one row only.
KEPT_WORDS = 1_500_000
#: New words that are encoded as one text.
JOINED_WORDS = 80
#: Texts that are handed to the tokenizer at once.
BATCH_TEXTS = 100

_WHITE = ~scan.word_bytes(scan.WHITE_SPACE)


def _solid(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each place is surely no white space to any tokenizer.

    Other white space than that of ASCII lies in U+0080 to U+00BF and U+1000 to U+3FFF, and
    control characters may count as such.
    """
    last = data[ends - 1]
    solid, longer = last > 0x20, np.flatnonzero(last > 0x7F)
    two, three = (data[np.maximum(ends[longer] - k, 0)] for k in (2, 3))
    solid[longer] = (two != 0xC2) & ((three < 0xE1) | (three > 0xE3))
    return solid


def _split(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, each with the white space before it, and how many each text has.

    No token reaches from a word into the white space behind it.
    """
    data, offsets = scan.text_bytes(column)
    cuts = np.zeros(len(data) + 1, bool)
    white = _WHITE[data]
    at = np.flatnonzero(white[1:] > white[:-1]) + 1
    cuts[at[_solid(data, at)]] = True
    cuts[offsets] = True
    edges = np.flatnonzero(cuts)
    words = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
    return words, np.diff(np.searchsorted(edges, offsets))


class _Words:
    """Encodes texts word by word and keeps the ids of the words."""

    def __init__(self, tokenizer: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        names = (self.tokenizer.id_to_token(x) for x in range(max(self.tokenizer.get_vocab().values(), default=0) + 1))
        self.lengths = np.array([len(x or "") for x in names])
        # The null stands for the end of a text.
        self.known, self.ids = pa.array([None], pa.large_string()), pa.array([[end_id]], pa.list_(pa.uint32()))
        self.rows = np.zeros(1, np.int32)  # how many rows each word was met in

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, and where each text's ids end."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for i in range(0, len(texts), BATCH_TEXTS):  # the library's results take far more memory than the ids
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts[i : i + BATCH_TEXTS], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.cumsum(lengths, dtype=np.int32)

    def _joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that no token joins, and where each word's ids end.

        Many words are encoded as one text, whose ids are dealt out by the tokens' lengths.  If a
        token's name does not tell its length in bytes, the words are encoded one by one.
        """
        data, offsets = scan.text_bytes(words)
        edges = [*offsets[:-1:JOINED_WORDS], offsets[-1]]
        ids, _ = self._tokens([data[i:j].tobytes().decode() for i, j in zip(edges, edges[1:])])
        reached = np.cumsum(self.lengths[ids])
        ends = np.searchsorted(reached, offsets[1:])
        if len(words) == 0 or reached[-1] == offsets[-1] and (reached[ends] == offsets[1:]).all():
            return ids, ends + 1
        return self._tokens(words.to_pylist())

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode new words, keep their ids, and return where they are kept."""
        data, offsets = scan.text_bytes(words)
        apart = ~(_WHITE[data[offsets[:-1]]] & _solid(data, offsets[1:]))
        places = len(self.known) + np.where(apart, np.cumsum(apart) + np.sum(~apart), np.cumsum(~apart)) - 1
        for part, encode in ((words.filter(pa.array(~apart)), self._joined), (words.filter(pa.array(apart)), lambda x: self._tokens(x.to_pylist()))):
            ids, ends = encode(part)
            self.known = pa.concat_arrays([self.known, part])
            self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(np.insert(ends, 0, 0).astype(np.int32), ids)])
        return places

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id last, and how many each text has."""
        words, counts = _split(column)
        words = words.dictionary_encode()
        met, ends = words.dictionary, np.cumsum(counts)
        if len(self.known) > KEPT_WORDS:
            kept = self.rows > 1
            kept &= kept.sum() <= KEPT_WORDS // 2
            kept[0] = True
            self.known, self.ids, self.rows = self.known.filter(pa.array(kept)), self.ids.filter(pa.array(kept)), self.rows[kept] // 2
        places = pc.index_in(met, value_set=self.known)
        new, places = places.is_null(), places.fill_null(0).to_numpy().copy()
        places[new.to_numpy(zero_copy_only=False)] = self._add(met.filter(new))
        self.rows = np.pad(self.rows, (0, len(self.known) - len(self.rows)))
        self.rows[places] += 1
        rows = self.ids.take(pa.array(np.insert(places[words.indices.to_numpy()], ends, 0)))
        closed = rows.offsets.to_numpy()[ends + np.arange(1, len(ends) + 1)]
        return rows.values.to_numpy(), np.diff(closed, prepend=0)


@cache
def _words(tokenizer: str, end_id: int) -> _Words:
    return _Words(tokenizer, end_id)


_COLUMNS = "part int, number int, start long, doc_ids array<long>, lengths array<int>, alphabet array<int>, counts array<int>, blocks array<binary>"


def _pack(place: list[int], names: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    """One row of a token file, at a place (part, number and start)."""
    counts = np.bincount(ids)
    alphabet = np.flatnonzero(counts)
    counts = counts[alphabet]
    letters = np.zeros(alphabet[-1] + 1, np.int32)
    letters[alphabet] = np.arange(len(alphabet))
    lists = [names, pa.array(lengths, pa.int32()), *(pa.array(x, pa.int32()) for x in (alphabet, counts))]
    lists.append(pa.array(range_coder.encode(letters[ids], len(alphabet), counts), pa.binary()))
    columns = [pa.array([x], kind) for x, kind in zip(place, (pa.int32(), pa.int32(), pa.int64()))]
    columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
    return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _COLUMNS.split(", ")])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> None:
    """Encode whole texts and write them to a new folder of token files.

    ``tokenizer`` is the content of a file of the ``tokenizers`` library.  Ids of documents
    are whole numbers.  A null or empty text has the end id only.  Repeated rows are written
    as often as they occur, and rows with a null id come first.  Other columns are left out.
    """

    def run(batches):
        part, number, start, held, rows = TaskContext.get().partitionId(), 0, 0, 0, []

        def pack():
            names, texts = (pa.concat_arrays([x[k] for x in rows]) for k in ("id", "text"))
            ids, lengths = _words(tokenizer, end_id).encode(texts)
            return _pack([part, number, start], names, ids, lengths), len(ids)

        for batch in batches:
            offsets = scan.text_bytes(batch["text"])[1]
            for i, j in scan.pieces(offsets):
                rows.append(batch.slice(i, j - i))
                held += offsets[j] - offsets[i]
                if held >= ROW_BYTES:
                    row, size = pack()
                    yield row
                    number, start, held, rows = number + 1, start + size, 0, []
        if rows:
            yield pack()[0]

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, _COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the ids of all documents before it.  ``token_ids`` has the ids, the end
    id last, as little-endian unsigned 32-bit numbers.  A damaged block ends the job.
    """
    files = spark.read.schema(_COLUMNS).parquet(path)
    # One row for each part, which is a task's output, from two narrow columns.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()
    before, total = {}, 0
    for row in sorted(sizes):
        before[row["part"]], total = total, total + row["n"]

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, names, lengths, alphabet, counts, blocks = (batch[x][row] for x in ("part", "start", "doc_ids", "lengths", "alphabet", "counts", "blocks"))
                letters, lengths = alphabet.values.to_numpy(), lengths.values.to_numpy()
                ids = letters[range_coder.decode(blocks.as_py(), len(letters), counts.values.to_numpy())].astype("<u4")
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = pa.array(before[part.as_py()] + start.as_py() + ends - lengths)
                edges = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64))
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, edges, pa.py_buffer(ids)])
                whole = pa.RecordBatch.from_arrays([names.values, starts, pa.array(lengths, pa.int64()), data], names=["doc_id", "start", "n_tokens", "token_ids"])
                for i, j in scan.pieces(np.concatenate([[0], 4 * ends])):
                    yield pa.RecordBatch.from_arrays([x.cast(pa.binary()) if x.type == pa.large_binary() else x for x in whole.slice(i, j - i).columns], names=whole.schema.names)

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary")
