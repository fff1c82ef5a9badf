"""Finds long passages that documents share, with sparse suffix arrays.

Only suffixes at minimiser positions are kept: in every stretch of ``STEP``
word positions the one whose next ``KEY`` words hash lowest. The choice depends on
content alone, so copies of a passage keep the same suffixes. These are sorted
over the whole corpus, each is compared with the nearest one of another document
before and after it that has the same key, and each match is extended to the
right and left. A second order, by the words to the
left, finds the neighbour that reaches farthest that way.

A passage of ``LEAST_WORDS`` words or more always holds a kept suffix whose key
lies inside it; the two orders together then cover it from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.storage import stored
from tilewise.llm.words import SPACED, TextSlice, rolling, text_slices
from tilewise.sources.tables import read_table

KEY, STEP, LEAST_WORDS = 25, 26, 50
REACH = 26  # words compared on either side of a key, a byte each; longer matches hold several kept suffixes
SUFFIX = "key long, right binary, left binary, doc_id long, at int, right_room int, left_room int"


def slid(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest (``pick``) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :])


def kept_positions(part: TextSlice, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words where kept suffixes begin, their documents and keys."""
    top = np.uint64(2**64 - 1)
    keys = np.full(len(h) + 2 * STEP, top)
    windows = rolling(h, KEY)
    docs = np.repeat(np.arange(len(part)), np.diff(part.first))
    inside = np.arange(len(windows)) + KEY <= part.first[docs[: len(windows)] + 1]
    keys[STEP : STEP + len(windows)] = np.where(inside, windows, top)
    lowest = slid(slid(keys, STEP, np.minimum), STEP, np.maximum)  # over the stretches that a position belongs to
    own = keys[STEP - 1 : STEP - 1 + len(lowest)]
    at = np.flatnonzero((own == lowest) & (own != top)) - 1
    return at, docs[at], own[at + 1]


def bytes_column(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes with the words around their keys."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in text_slices(batch.column(1), SPACED):
                h = part.hashes()
                at, owner, keys = kept_positions(part, h)
                letters = np.pad((h >> np.uint64(56)).astype(np.uint8), REACH + KEY)
                spans = np.lib.stride_tricks.sliding_window_view(letters, REACH)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), bytes_column(spans[at + REACH + 2 * KEY]), bytes_column(spans[at + KEY][:, ::-1]),
                    batch.column(0).take(pa.array(begin + owner)), pa.array(at - part.first[owner], pa.int32()),
                    pa.array(np.minimum(part.first[owner + 1] - at - KEY, REACH), pa.int32()), pa.array(np.minimum(at - part.first[owner], REACH), pa.int32()),
                ], [x.split()[0] for x in SUFFIX.split(", ")])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(keep, SUFFIX)


def run_starts(rows: pa.Table) -> np.ndarray:
    """Where runs of rows with the same key and document begin."""
    key, doc = rows.column("key").to_numpy(), rows.column("doc_id").to_numpy()
    return np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])))


def matches(rows: pa.Table, begin: np.ndarray, told: int = 0) -> pa.Table:
    """Extended matches of sorted suffixes with the nearest ones of another document.

    ``begin`` has the starts of runs. The first ``told`` rows are not compared with earlier ones again.
    """
    key, doc, at = (rows.column(c).to_numpy() for c in ("key", "doc_id", "at"))
    run = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(key))))
    late, early = np.arange(max(told, np.append(begin, len(key))[1]), len(key)), np.arange(begin[-1])
    own, other = np.concatenate((late, early)), np.concatenate((begin[run[late]] - 1, begin[run[early] + 1]))
    same = key[own] == key[other]
    own, other = own[same], other[same]

    def reach(side: str) -> np.ndarray:
        room = rows.column(f"{side}_room").to_numpy()
        letters = np.frombuffer(b"".join(rows.column(side).to_pylist()), np.uint8).reshape(-1, REACH)
        shared = np.cumprod(letters[own] == letters[other], axis=1, dtype=np.uint8).sum(1)
        return np.minimum(shared, np.minimum(room[own], room[other]))

    return pa.table({"doc_id": doc[own], "first_word": (at[own] - reach("left")).astype(np.int32), "end_word": (at[own] + KEY + reach("right")).astype(np.int32), "other_id": doc[other]})


def neighbours(ordered: DataFrame) -> DataFrame:
    """Compares every row with the nearest ones of other documents. Each partition's first and last run of
    a document, with the row next to it, come back as they are (in ``edge``), to be compared across partitions."""
    names = [x.split()[0] for x in SUFFIX.split(", ")]
    schema = "doc_id long, first_word int, end_word int, other_id long, edge struct<" + SUFFIX.replace(" ", ":").replace(",:", ",") + ">"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opened = None, False  # the last run, which may go on, and the row before it

        def edge(rows: pa.Table) -> pa.RecordBatch:
            nothing = [pa.nulls(rows.num_rows, t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64())]
            return pa.RecordBatch.from_arrays([*nothing, rows.combine_chunks().to_struct_array().combine_chunks()], ["doc_id", "first_word", "end_word", "other_id", "edge"])

        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch])
            told = 0 if held is None else held.num_rows
            rows = rows if held is None else pa.concat_tables([held, rows])
            begin = run_starts(rows)
            if not opened and len(begin) > 1:
                opened = True
                yield edge(rows.slice(0, begin[1] + 1))
            for part in matches(rows, begin, told).to_batches():
                yield pa.RecordBatch.from_arrays([*part.columns, pa.nulls(part.num_rows, edge_type)], [*part.schema.names, "edge"])
            held = rows.slice(max(begin[-1] - 1, 0))
        if held is not None:
            yield edge(held)

    edge_type = pa.struct([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[x.split()[1]]) for n, x in zip(names, SUFFIX.split(", "))])
    return ordered.mapInArrow(compare, schema)


def all_neighbours(rows: DataFrame, side: str) -> DataFrame:
    """Matches of neighbours in the order of keys and then of the words on one side.

    Ranges of the order are dealt out, so a frequent key is spread over tasks. Only the rows at their edges meet in one task.
    """
    order = ["key", side, "doc_id", "at"]
    found = stored(neighbours(rows.repartitionByRange(*order).sortWithinPartitions(*order)), "matches")
    edges = found.where("edge is not null").select("edge.*").coalesce(1).sortWithinPartitions(*order)
    return found.unionByName(neighbours(edges)).where("edge is null").drop("edge")


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, first_word, end_word and other_id for every passage shared with another document.

    Words are split at white space with A-Z lowered. Passages of ``least_words``
    (50 or more) are found in all documents that hold them; matches of 25 words or
    more that overlap are joined, and ``other_id`` is one document that has a part. Passages that only
    repeat inside a document don't count. Null and short texts have none, rows
    without doc_id are left out, and rows that share one count as one document.
    """
    kept = stored(suffixes(docs), "suffixes")
    repeated = kept.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("key")
    repeated = stored(repeated, "keys")  # a join of two stored tables can split a frequent key over tasks
    kept = stored(kept.join(repeated, "key", "left_semi"), "repeated")
    found = all_neighbours(kept, "right").unionByName(all_neighbours(kept, "left")).distinct()
    begin = F.array().cast("array<struct<first_word:int,end_word:int,other_id:long>>")

    def join_up(runs, m):
        last = F.get(runs, F.size(runs) - 1)
        wider = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], m["end_word"]).alias("end_word"), last["other_id"].alias("other_id"))
        return F.when((F.size(runs) > 0) & (m["first_word"] <= last["end_word"]), F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(wider))).otherwise(F.concat(runs, F.array(m)))

    spans = found.groupBy("doc_id", "first_word", "end_word").agg(F.min("other_id").alias("other_id"))
    runs = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word", "other_id"))).alias("m"))
    runs = runs.select("doc_id", F.explode(F.aggregate("m", begin, join_up)).alias("r")).select("doc_id", "r.*")
    return runs.where(F.col("end_word") - F.col("first_word") >= least_words)


def shared_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return shared_passages(read_table(spark, tables_dir, "documents"))
