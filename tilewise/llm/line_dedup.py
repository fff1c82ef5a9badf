"""Removes sentences and lines that an earlier document has already.

Texts are cut into units at line breaks and sentence ends. The digests of the
normalised units and lines are grouped over the whole corpus; the occurrence that
ranks first (by doc_id, then position) stays. All others of a line are removed,
and those of sentences inside new lines where enough words repeat in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.storage import stored
from tilewise.sources.tables import read_table

UNIT = re.compile(r"[^\n.!?]*[.!?]*")
LEAST_WORDS = 20  # words in a run of repeated sentences inside new lines
PART, ALONE, LINE = 0, 1, 2  # a sentence in a longer line, one that is a whole line, a line of several sentences


def digest(words: list[str]) -> bytes:
    return blake2b(" ".join(words).encode(), digest_size=16).digest()


def text_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, version, unit, start, end, words, kind, a, b): each unit's number, offsets in code points, length and 128-bit digest.

    ``version`` is a hash of the whole text, which tells rows with the same doc_id apart.

    Lines of several sentences have a row of their own, with the number of their first unit.
    Case and white space don't count. Units without words are skipped.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, version, content in zip(*batch.columns):
                rows, digests, line, unit, first = [], [], [], 0, 0
                for m in UNIT.finditer(content.as_py() or ""):
                    if words := m[0].lower().split():
                        rows.append((unit, m.start(), m.end(), len(words), PART))
                        digests.append(digest(words))
                        line += words
                        unit += 1
                    elif not m[0]:  # only the end of a line matches nothing
                        if unit - first == 1:
                            rows[-1] = (*rows[-1][:4], ALONE)
                        elif unit > first:
                            rows.append((first, rows[first - unit][1], rows[-1][2], len(line), LINE))
                            digests.append(digest(line))
                        first, line = unit, []
                if rows:
                    numbers = np.array(rows, np.int32).T
                    halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                    yield pa.RecordBatch.from_arrays([pa.repeat(key, len(rows)), pa.repeat(version, len(rows)), *map(pa.array, numbers), *map(pa.array, np.ascontiguousarray(halves))],
                                                     ["doc_id", "version", "unit", "start", "end", "words", "kind", "a", "b"])

    return docs.select(F.col(doc_id).cast("long"), F.xxhash64(text), text).mapInArrow(cut, "doc_id long, version long, unit int, start int, end int, words int, kind int, a long, b long")


def joined(doc: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring units begin."""
    return np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (unit[1:] != unit[:-1] + 1))[: len(doc)])


def removed(batch: pa.RecordBatch, least_words: int) -> pa.RecordBatch:
    """The passages to remove from documents, given with the list of their repeated units."""
    names = ("start", "end", "unit", "words", "kind", "whole", "kept_doc_id")
    doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
    rows = dict(zip(names, (c.to_numpy(zero_copy_only=False) for c in batch.column(2).flatten().flatten())), doc=doc)
    rows["place"] = (doc << 32) + rows["start"]
    lines = {k: v[(rows["kind"] == LINE) & rows["whole"]] for k, v in rows.items()}
    _, order = np.unique(np.where(rows["kind"] == LINE, -1, rows["place"]), return_index=True)
    order = order[rows["kind"][order] != LINE]
    rows = {k: v[order] for k, v in rows.items()}
    begin = joined(rows["doc"], rows["unit"])
    long = np.add.reduceat(rows["words"], begin) >= least_words if len(begin) else np.zeros(0, bool)
    inside = np.zeros(len(order) + 1, np.int64)  # of repeated lines
    np.add.at(inside, np.searchsorted(rows["place"], lines["place"]), 1)
    np.add.at(inside, np.searchsorted(rows["place"], (lines["doc"] << 32) + lines["end"]), -1)
    gone = rows["whole"] | (np.cumsum(inside)[:-1] > 0) | np.repeat(long, np.diff(np.append(begin, len(order))))
    rows = {k: v[gone] for k, v in rows.items()}
    begin = joined(rows["doc"], rows["unit"])
    end = np.append(begin[1:], len(rows["doc"]))[: len(begin)] - 1
    words = np.add.reduceat(rows["words"], begin) if len(begin) else rows["words"]
    return pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(rows["doc"][begin])) for k in (0, 1)), pa.array(rows["start"][begin]), pa.array(rows["end"][end]),
                                       pa.array(words.astype(np.int32)), pa.array(rows["kept_doc_id"][begin])], ["doc_id", "version", "start", "end", "words", "kept_doc_id"])


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages to remove: doc_id, start, end (code points), words, and the kept_doc_id that has their first sentence first.

    Lines that occur earlier as whole lines are removed whatever their length. Other
    sentences that occur earlier are removed where ``least_words`` words or more repeat in
    a row. Neighbours form one passage. Null and empty texts have none; rows
    without doc_id are left out. Rows that share one are told apart by their texts; exact copies count as one.
    """
    return versioned_passages(docs, least_words).drop("version")


def versioned_passages(docs: DataFrame, least_words: int) -> DataFrame:
    """:func:`repeated_passages` with the hash of the text that each was found in."""
    units = stored(text_units(docs.where(F.col("doc_id").isNotNull())), "units")
    place = F.struct("doc_id", "version", "start")
    first = units.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.min(F.when(F.col("kind") != PART, place)).alias("first_line"))
    first = stored(first.where("first <> last").drop("last"), "first")  # a join of two stored tables can split a frequent line over tasks
    whole = F.coalesce((F.col("kind") != PART) & (place != F.col("first_line")), F.lit(False))
    again = units.join(first, ["a", "b"]).where(place != F.col("first"))
    again = again.select("doc_id", "version", F.struct("start", "end", "unit", "words", "kind", whole.alias("whole"), F.col("first.doc_id").alias("kept_doc_id")).alias("u"))
    return again.groupBy("doc_id", "version").agg(F.collect_list("u").alias("units")).mapInArrow(
        lambda batches: (removed(batch, least_words) for batch in batches if batch.num_rows), "doc_id long, version long, start int, end int, words int, kept_doc_id long")


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with their repeated passages cut out and all columns as they were."""
    cuts = versioned_passages(docs, least_words).groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("version"))
    text, cut = F.col("doc.text"), F.col("cuts")
    ends = F.concat(F.array(F.lit(0)), cut["end"])
    starts = F.concat(cut["start"], F.array(F.length(text)))
    kept = F.array_join(F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda k: F.substring(text, k["a"] + 1, k["b"] - k["a"])), "")
    content = F.when(cut.isNull(), text).otherwise(kept).alias("text")
    return keyed.join(cuts, ["doc_id", "version"], "left").select(*(content if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has already, with their places."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
