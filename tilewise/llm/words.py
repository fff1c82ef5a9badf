"""Vectorised word splitting and hashing over Arrow text columns.

Texts stay in their UTF-8 Arrow buffers: a 256-entry byte table maps each byte
to its normalised form, or to 0 where it separates words, and numpy finds and
hashes all words of a slice of documents at once. Separators must be ASCII, so
multi-byte characters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # texts handled at once; a longer document forms its own slice

ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)  # masks for the first n bytes


def byte_table(separators: bytes) -> np.ndarray:
    """Lower-cases A-Z, keeps other bytes, and maps ``separators`` to 0.

    A NUL character that is no separator becomes 0xFF, which UTF-8 never holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[list(separators)] = 0
    return table


# White space separates words; everything else belongs to them.
SPACED = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")


def mix(h: np.ndarray) -> np.ndarray:
    """A full-avalanche permutation of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


class TextSlice:
    """The words of consecutive documents.

    ``starts``/``ends`` are byte offsets into ``data``; ``first[d]:first[d+1]``
    are the words of document ``d``; ``offsets`` are the documents' own bounds.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.normal = np.zeros(len(data) + 8, dtype=np.uint8)
        np.take(table, data, out=self.normal[: len(data)])
        inside = self.normal[: len(data)] != 0
        if len(data):
            before = np.empty_like(inside)
            before[0] = False
            before[1:] = inside[:-1]
            after = np.empty_like(inside)
            after[-1] = False
            after[:-1] = inside[1:]
            filled = offsets[:-1][offsets[:-1] < offsets[1:]]
            before[filled] = False
            after[filled[1:] - 1] = False
            self.starts = np.flatnonzero(inside & ~before)
            self.ends = np.flatnonzero(inside & ~after) + 1
        else:
            self.starts = self.ends = np.zeros(0, dtype=np.int64)
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, read eight bytes at a time."""
        lengths = self.ends - self.starts
        h = mix(lengths.astype(np.uint64) + ODD)
        eights = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=self.normal, strides=(1,))
        todo = np.arange(len(lengths))
        at = 0
        while len(todo):
            chunk = eights[self.starts[todo] + at] & KEEP[np.minimum(lengths[todo] - at, 8)]
            h[todo] = mix((h[todo] ^ chunk) * ODD)
            at += 8
            todo = todo[lengths[todo] > at]
        return h

    def words(self, begin: int, end: int) -> list[bytes]:
        """The normalised words ``begin`` to ``end`` of the slice."""
        return [self.normal[s:e].tobytes() for s, e in zip(self.starts[begin:end], self.ends[begin:end])]


def rolling(h: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words (empty when there are fewer)."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    acc = h[:n].copy()
    for k in range(1, width):
        acc = acc * ODD + h[k : n + k]
    return mix(acc)


def text_slices(column: pa.Array, table: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, TextSlice]]:
    """Splits a string column into :class:`TextSlice` parts of about ``most`` bytes.

    Yields each part with the index of its first document. Nulls count as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1
        end = min(max(end, begin + 1), len(column))
        low, high = offsets[begin], offsets[end]
        yield begin, TextSlice(data[low:high], offsets[begin : end + 1] - low, table)
        begin = end
