"""Finds benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words; a hash
set of the windows is broadcast and every window of every document is looked up
in it. Hits are verified word by word.

Normalised words are runs of letters a-z (upper case lowered), digits and
non-ASCII characters. An item with fewer words than a window is one shorter
window; an item without words can't occur anywhere.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.llm.storage import stored, without
from tilewise.llm.words import ODD, byte_table, mix, text_slices
from tilewise.sources.tables import read_table

WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
WINDOW = 13
BLOCK_BYTES = 32 << 20  # benchmark text that is broadcast at once

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()), T.StructField("end_word", T.IntegerType())]))),
])
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))),
])


def prefix_hashes(h: np.ndarray, widths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each width, the hashes of all windows of that many words."""
    acc = h.copy()
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            acc = acc[:-1] * ODD + h[width - 1 :]
        if width in widths:
            yield width, mix(acc)


class WindowIndex:
    """The windows of a block of benchmark items: sorted hashes, each with where its words stand and whose they are.

    Words stay in the items' own bytes, so the index takes several times the text's size, not a hundred.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = np.array([i for i, _ in items], dtype=object)
        self.collided: dict[tuple[bytes, ...], set[str]] = {}  # windows that share a hash with other words
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        parts, n_bytes, n_words = [], 0, 0
        for begin, part in text_slices(pa.array([text for _, text in items], pa.string()), WORD_BYTES):
            counts = np.diff(part.first)
            owner = np.repeat(np.arange(len(part)), counts)
            widths = np.minimum(counts, window)
            for width, hashes in prefix_hashes(part.hashes(), set(widths[widths > 0].tolist())):
                own = owner[: len(hashes)]
                at = np.flatnonzero((widths[own] == width) & (np.arange(len(hashes)) + width <= part.first[own + 1]))
                found.setdefault(width, []).append((hashes[at], n_words + at, (begin + own[at]).astype(np.int32)))
            parts.append((part.normal[: len(part.data)], part.starts + n_bytes, part.ends + n_bytes))
            n_bytes, n_words = n_bytes + len(part.data), n_words + len(part.starts)
        self.letters, self.starts, self.ends = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 2)
        self.windows = {width: self._grouped(width, *map(np.concatenate, zip(*rows))) for width, rows in found.items()}
        self.maybe = np.zeros(1 << 20, dtype=bool)  # by a hash's top bits: settles nearly all lookups
        for hashes, *_ in self.windows.values():
            self.maybe[hashes >> np.uint64(44)] = True

    def _words(self, place: int, width: int) -> list[bytes]:
        return [self.letters[s:e].tobytes() for s, e in zip(self.starts[place : place + width], self.ends[place : place + width])]

    def _grouped(self, width: int, hashes: np.ndarray, places: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct hashes, the place of each one's words, and the bounds of its items in a list of owners."""
        order = np.lexsort((owners, hashes))
        hashes, places, owners = hashes[order], places[order], owners[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        keep = new | np.append(True, owners[1:] != owners[:-1])
        for k in np.flatnonzero(~new):
            words = self._words(places[k], width)
            if words != self._words(places[first[k]], width):
                self.collided.setdefault(tuple(words), set()).add(self.ids[owners[k]])
                keep[k] = False
        begin = np.flatnonzero(new[keep])
        return hashes[new], places[new], np.append(begin, keep.sum()), owners[keep]

    def hits(self, h: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Window widths with the positions whose hash is in the set, and the hash's row there."""
        for width, acc in prefix_hashes(h, set(self.windows)):
            near = np.flatnonzero(self.maybe[acc >> np.uint64(44)])
            known = self.windows[width][0]
            rows = np.minimum(np.searchsorted(known, acc[near]), len(known) - 1)
            same = known[rows] == acc[near]
            yield width, near[same], rows[same]

    def holders(self, width: int, row: int, words: list[bytes]) -> Collection[str]:
        """The items that have these very words as a window."""
        _, places, bounds, owners = self.windows[width]
        if self._words(places[row], width) == words:
            return self.ids[owners[bounds[row] : bounds[row + 1]]]
        return self.collided.get(tuple(words), ())


def runs(mask: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return [{"first_word": int(a), "end_word": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def find(texts: pa.Array, index: WindowIndex, earlier: list | None) -> pa.Array:
    """What of the index occurs in each text, joined with what earlier blocks found."""
    found = []
    for begin, part in text_slices(texts, WORD_BYTES):
        owners: dict[int, set[str]] = {}
        hit = np.zeros(len(part.starts), dtype=bool)
        for width, positions, rows in index.hits(part.hashes()):
            docs = np.searchsorted(part.first, positions, side="right") - 1
            whole = positions + width <= part.first[docs + 1]
            for p, d, row in zip(positions[whole], docs[whole], rows[whole]):
                if len(ids := index.holders(width, row, part.words(p, p + width))):
                    owners.setdefault(int(d), set()).update(ids)
                    hit[p : p + width] = True
        for d in range(len(part)):
            low, high = part.first[d], part.first[d + 1]
            ids = owners.get(d, set())
            if earlier and earlier[begin + d]["spans"]:
                ids = ids | set(earlier[begin + d]["item_ids"])
                for s in earlier[begin + d]["spans"]:
                    hit[low + s["first_word"] : low + s["end_word"]] = True
            mask = hit[low:high] if ids else hit[:0]
            found.append({"n_words": int(high - low), "n_hit": int(mask.sum()), "item_ids": sorted(ids), "spans": runs(mask)})
    return pa.array(found, FOUND_ARROW)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       column: str = "contamination", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds to every document which of its words lie in benchmark windows.

    The new struct holds ``n_words``, ``n_hit`` (words inside any occurrence),
    ``item_ids`` (as sorted strings) and ``spans`` (ranges of hit words). Null
    and empty texts have no words. Every row is judged by itself, so repeated
    rows and ids are fine; null items and items without words are ignored.

    The benchmark's size is measured first: it is broadcast in blocks of about
    ``block_bytes`` of text, one pass over the documents for each.
    """
    without(docs, column)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    marked = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([tuple(r) for r in rows], window))
        later = block > 0

        def scan(batches: Iterator[pa.RecordBatch], index=index, later=later) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = batch.column(batch.num_columns - 1).to_pylist() if later else None
                kept = batch.columns[:-1] if later else batch.columns
                names = batch.schema.names[: len(kept)]
                texts = batch.column(names.index(text))
                yield pa.RecordBatch.from_arrays([*kept, find(texts, index.value, earlier)], [*names, column])

        marked = marked.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(column, FOUND)]))
        if block + 1 < blocks:
            marked = stored(marked, "contamination")
    return marked


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of a document's words lie in benchmark windows."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without the contaminated ones, with their columns as they were."""
    column = "_contamination"
    marked = mark_contamination(docs, benchmark, column=column, **options)
    return marked.where(~is_contaminated(F.col(column))).drop(column)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark passages and from which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return mark_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["item_ids"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
