"""Packs tokenised documents into training sequences by harmonic classes.

A document is cut into pieces whose lengths are the capacity divided by 1, 2,
3 ... (largest first), so that a bin of class k is filled by exactly k pieces.
Every task fills its own bins; none waits for another task or for a shuffle.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.llm.tokenizer import LETTER, UnitMemo, tokenizer_file
from tilewise.sources.tables import read_table

CAPACITY = 2048
CLASSES = 32  # what is left below capacity / CLASSES isn't cut further
ID_BYTES = 4


class Encoder(UnitMemo):
    """Token ids as little-endian unsigned 32-bit values, by unit.

    For a tokenizer that lowers case, drops white space and never merges across it.
    """

    plain = re.compile(f"[!-~{LETTER}]+")
    pre_token = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[0-9]|[^\s0-9{LETTER}]+")
    joined = b"".join

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def merged(self, pre_token: str) -> bytes:
        return self.packed([t.id for t in self.tokens(pre_token)])

    def __missing__(self, unit: str) -> bytes:
        low = unit.lower()
        if low == unit or not self.plain.fullmatch(unit):
            return super().__missing__(unit)
        self[unit] = value = self[low]
        return value

    def encoded(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids(self, text: str) -> bytes:
        if self.special.search(text):
            return self.encoded(text)
        self.trim()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One for each worker process and tokenizer."""
    return Encoder(definition)


def piece_lengths(n: int, capacity: int = CAPACITY) -> Iterator[int]:
    """Cuts ``n`` tokens into lengths of the form capacity // k and a short rest."""
    while n >= capacity:
        yield capacity
        n -= capacity
    while n * CLASSES >= capacity:
        part = capacity // -(-capacity // n)
        yield part
        n -= part
    if n:
        yield n


class Packer:
    """The open bins of one task, by piece length; each closes at a fixed number of pieces."""

    def __init__(self, first_sequence: int, capacity: int):
        self.next = first_sequence
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            yield (*piece, self.next, at)
            at += len(piece[2]) // ID_BYTES
        self.next += 1

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        """Takes a document; returns the pieces of all bins that it fills."""
        start, total = 0, len(ids) // ID_BYTES
        for length in piece_lengths(total, self.capacity):
            pieces = self.open.setdefault(length, [])
            pieces.append((doc_id, start, ids[start * ID_BYTES : (start + length) * ID_BYTES], total))
            start += length
            if len(pieces) == self.capacity // length:
                yield from self.close(self.open.pop(length))

    def finish(self) -> Iterator[tuple]:
        """Joins the bins left open, at most one per class, into full sequences.

        The last tokens form sequences whose lengths are powers of two, which need no padding.
        """
        rest = list(chain.from_iterable(self.open[k] for k in sorted(self.open, reverse=True)))
        left = sum(len(p[2]) for p in rest) // ID_BYTES
        while left:
            room = size = min(self.capacity, 1 << (left.bit_length() - 1))
            pieces = []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                taken = min(room, len(ids) // ID_BYTES)
                pieces.append((doc_id, start, ids[: taken * ID_BYTES], total))
                if taken * ID_BYTES < len(ids):
                    rest.insert(0, (doc_id, start + taken, ids[taken * ID_BYTES :], total))
                room -= taken
            left -= size
            yield from self.close(pieces)


def pack(docs: DataFrame, definition: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Packs every document, closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns a row per piece: the document's id, ``start`` (its tokens before the
    piece), ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. ``definition`` is the
    content of a tokenizer file that drops white space. Null and empty texts
    consist of ``end_id`` alone; repeated rows are packed as often as they occur.
    Other input columns are left out. ``capacity`` should be a power of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    end = Encoder.packed([end_id])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 36, capacity)
        id_type = pa.int64()

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 6
            types = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                pieces = []
                for key, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    pieces += packer.add(key, encoder(shared.value).ids(content or "") + end)
                yield rows(pieces)
        if packer.open:
            yield rows(list(packer.finish()))

    return docs.select(doc_id, text).mapInArrow(fill, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    packed = pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
