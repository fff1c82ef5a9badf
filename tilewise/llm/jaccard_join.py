"""Exact n-gram Jaccard join by universe partition and the pigeonhole principle.

A document is the set of its distinct word shingles. Two sets of Jaccard
similarity t differ in at most ``(1 - t) / t`` times as many shingles as either
has; call that number d. The shingle universe is hashed into segments, so among
any d + 1 segments one at least is the same in both sets.

* Sizes fall into bands of doubling width, each with its own number of segments.
  A set near the upper end of its band is indexed in the next one too.
* There are half as many segments again as a pair may differ in, so a set can
  choose which d + 1 of them it is indexed by. It takes those that cost least:
  the ones whose content is rarest in the corpus. As all sets rank contents
  alike, linked sets still meet, and a passage that many documents quote is
  hardly ever chosen.
* If it has shingles in fewer segments, the missing budget is bought with
  one-deletion neighbourhoods: its segments are indexed again with each shingle
  left out, so a segment may also differ by one. If even that isn't enough, its
  first d + 1 shingles are indexed singly. A pair that the cheaper form can't
  find lacks segments on both sides, so both sides pay for the dearer one.

Sets that share an index key are then compared exactly. Equal sets are joined
beforehand. Each bucket's sets are first compared with the one that shares most
keys with others, usually the text that the rest was copied from; only sets
that this leaves unconnected are compared with all others of their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewise.llm.components import follow, roots
from tilewise.llm.storage import stored
from tilewise.llm.words import ODD, SPACED, mix, rolling, text_slices
from tilewise.sources.tables import read_table

SKETCH = 64  # 64-bit words of a set's parity sketch
FOLDED = 16  # words of a sketch folded on itself, which rules out most pairs for a fraction of the work
COUNTER_BITS = 18  # segment contents are counted in so many (2 ** 18) hashed counters


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words, but not none, is one shingle.
    """
    for _, part in text_slices(texts, SPACED):
        h = part.hashes()
        windows = rolling(h, width)
        for low, high in zip(part.first[:-1], part.first[1:]):
            if high - low >= width:
                yield np.unique(windows[low : high - width + 1])
            else:
                yield rolling(h[low:high], high - low) if high > low else h[:0]


def most_different(n: int, percent: int) -> int:
    """In how many shingles a set of ``n`` can differ from one it is linked with."""
    return (100 - percent) * n // percent


def namespace(k: int) -> np.uint64:
    return np.uint64((k + 1) * int(ODD) % (1 << 64))


def band_segments(s: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A sorted set's segment contents in a size band, and the dearer keys that it needs if these are too few."""
    needed = most_different(len(s), percent) + 1
    segments = 3 * (most_different((2 << band) - 1, percent) + 1) // 2
    at = ((s >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    begins = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    tag = mix(at + namespace(band))
    mixed = mix(s ^ ODD)
    sums = np.add.reduceat(mixed, begins)
    exact = mix(sums ^ tag[begins])
    if len(exact) >= needed:
        return exact, s[:0]
    sizes = np.diff(np.append(begins, len(s)))
    several = np.repeat(sizes > 1, sizes)  # a single shingle's neighbourhood would be the empty segment
    neighbours = mix((np.repeat(sums, sizes) - mixed)[several] ^ tag[several])
    if np.minimum(sizes, 2).sum() >= needed:
        return exact, neighbours
    return exact, np.concatenate((neighbours, mix(s[:needed] + namespace(100 + band))))


def segment_contents(s: np.ndarray, percent: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Segment contents of a set in its own size band and, where a partner may lie there, in the next; and dearer keys."""
    band = len(s).bit_length() - 1
    bands = [band] if 100 * len(s) < percent * (2 << band) else [band, band + 1]
    contents, dearer = zip(*(band_segments(s, b, percent) for b in bands))
    return list(contents), np.concatenate(dearer)


def cheapest(contents: np.ndarray, owner: np.ndarray, needed: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Positions of the ``needed[o]`` rarest contents of each owner ``o``, by owner."""
    order = np.lexsort((contents, counters[contents >> np.uint64(64 - COUNTER_BITS)], owner))
    sizes = np.bincount(owner, minlength=len(needed))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[rank < np.repeat(needed, sizes)]


def parity_sketch(s: np.ndarray) -> np.ndarray:
    """For each of many hash buckets, whether the set has an odd number of shingles in it.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    odd = np.bincount((s >> np.uint64(52)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set: its size, a 128-bit digest, its sketch, its segments' contents by band, and dearer keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                sets = list(shingle_sets(part.column(1), width))
                found = [segment_contents(s, percent) if len(s) else ([], s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()),
                     pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                     pa.array([int(mix(s ^ ODD).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                     pa.array(map(parity_sketch, sets), pa.list_(pa.int64())),
                     pa.array([[c.view(np.int64) for c in contents] for contents, _ in found], pa.list_(pa.list_(pa.int64()))),
                     pa.array([dearer.view(np.int64) for _, dearer in found], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "contents", "dearer"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, contents array<array<long>>, dearer array<long>")


def content_counters(filled: DataFrame) -> np.ndarray:
    """How often segment contents occur in the corpus, in a table of fixed size that contents are hashed into."""
    content = filled.select(F.explode(F.flatten("contents")).alias("c"))
    counted = content.groupBy(F.shiftrightunsigned("c", 64 - COUNTER_BITS).alias("at")).count().toArrow()
    counters = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counters[counted.column("at").to_numpy()] = counted.column("count").to_numpy()
    return counters


def index_keys(filled: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n, set_a, set_b, keys, is_dearer): the keys that each set is indexed by; dearer ones form a row of their own."""
    counters = filled.sparkSession.sparkContext.broadcast(content_counters(filled))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                bands = part.column(4).flatten()
                per_doc = part.column(4).value_lengths().to_numpy()
                needed = np.repeat(most_different(part.column(1).to_numpy(), percent) + 1, per_doc)
                contents = bands.flatten().to_numpy().view(np.uint64)
                owner = np.repeat(np.arange(len(bands)), bands.value_lengths().to_numpy())
                chosen = cheapest(contents, owner, needed, counters.value)
                doc = np.repeat(np.arange(len(per_doc)), per_doc)[owner[chosen]]
                ends = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=len(per_doc)))))
                keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(contents[chosen].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns[:4], keys], ["doc_id", "n", "set_a", "set_b", "keys"])

    chosen = filled.select("doc_id", "n_shingles", "set_a", "set_b", "contents", "dearer")
    dearer = chosen.where(F.size("dearer") > 0).select("doc_id", F.col("n_shingles").alias("n"), "set_a", "set_b", F.array_distinct("dearer").alias("keys"))
    cheap = chosen.drop("dearer").mapInArrow(choose, "doc_id long, n long, set_a long, set_b long, keys array<long>")
    return cheap.withColumn("is_dearer", F.lit(False)).unionByName(dearer.withColumn("is_dearer", F.lit(True)))


def buckets(indexed: DataFrame) -> DataFrame:
    """(key, id, n, size): the members of every key that two sets or more share.

    Near copies share many keys. Keys with the same members count once, under a digest of these.
    """
    same = Window.partitionBy("key")
    code = F.xxhash64("id")
    shared = indexed.select(
        "id", "n", F.count("*").over(same).alias("size"),
        F.sum(F.shiftrightunsigned(code, 32)).over(same).alias("high"), F.sum(code.bitwiseAND(0xFFFFFFFF)).over(same).alias("low"))
    return shared.where("size > 1").select(F.xxhash64("size", "high", "low").alias("key"), "id", "n", "size").distinct()


def size_fits(percent: int):
    """Whether two sets' sizes allow a link."""
    return 100 * F.least("n_u", "n_v") >= percent * F.greatest("n_u", "n_v")


def sketch_fits(percent: int):
    """Whether two sets' sketches allow a link."""
    differing = F.zip_with("a", "b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    bits = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return (100 + percent) * bits <= (100 - percent) * (F.col("n_u") + F.col("n_v"))


def folded_words() -> list[Column]:
    """The sketch's parities, folded into ``FOLDED`` columns. Folding can only hide differences, never add any."""
    return [reduce(Column.bitwiseXOR, (F.col("sketch")[k] for k in range(i, SKETCH, FOLDED))).alias(f"fold{i}") for i in range(FOLDED)]


def folded_fits(percent: int):
    """Whether two sets' folded sketches allow a link. Without array functions, so that it compiles to a few instructions a word."""
    bits = reduce(Column.__add__, (F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(FOLDED)))
    return (100 + percent) * bits <= (100 - percent) * (F.col("n_u") + F.col("n_v"))


def side(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    return rows.select(*(F.col(old).alias(new) for old, new in names.items()))


def pivot_pairs(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of every set with the set in its bucket that shares most keys with others, where a link is possible."""
    weighed = members.withColumn("weight", F.sum("size").over(Window.partitionBy("id")))
    pivots = weighed.groupBy("key").agg(F.max(F.struct("weight", "id", "n")).alias("p")).select("key", F.col("p.id").alias("v"), F.col("p.n").alias("n_v"))
    pairs = side(members, {"key": "key", "id": "u", "n": "n_u"}).join(pivots, "key").where(F.col("u") != F.col("v")).where(size_fits(percent)).select("u", "v").distinct()
    near = pairs.join(side(sketches, {"id": "u", "n": "n_u", "sketch": "a"}), "u").join(side(sketches, {"id": "v", "n": "n_v", "sketch": "b"}), "v")
    return near.where(sketch_fits(percent)).select("u", "v").distinct()


def remaining_pairs(members: DataFrame, sketches: DataFrame, up: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of sets that share a bucket but aren't connected yet, where a link is possible.

    Sketches are compared inside the join, so that only possible links are ever written.
    """
    same = Window.partitionBy("key")
    members = follow(members.select("key", "id", F.col("id").alias("label")), up, "label")
    split = members.withColumn("least", F.min("label").over(same)).withColumn("most", F.max("label").over(same)).where("least <> most")
    split = stored(split.select("key", "id", "label").join(sketches, "id").select("*", *folded_words()), "buckets")
    left = side(split, {"key": "key", "id": "u", "n": "n_u", "sketch": "a", "label": "label"} | {f"fold{i}": f"a{i}" for i in range(FOLDED)})
    right = side(split, {"key": "key", "id": "v", "n": "n_v", "sketch": "b", "label": "other"} | {f"fold{i}": f"b{i}" for i in range(FOLDED)})
    fits = F.when(folded_fits(percent), sketch_fits(percent)).otherwise(False)
    return left.join(right, "key").where("label < other").where(size_fits(percent)).where(fits).select("u", "v").distinct()


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                shingles = [s.view(np.int64) for s in shingle_sets(part.column(1), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shingles, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("doc_id", "text").join(ids, docs["doc_id"] == ids["id"], "left_semi").mapInArrow(sets, "id long, shingles array<long>")


def linked(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose sets are similar enough."""
    pairs = stored(pairs, "pairs")
    a = full_sets(docs, side(pairs, {"u": "id"}).distinct(), width).toDF("u", "a")
    b = full_sets(docs, side(pairs, {"v": "id"}).distinct(), width).toDF("v", "b")
    compared = pairs.join(a, "u").join(b, "v").select("u", "v", (F.size("a") + F.size("b")).alias("n"), F.size(F.array_intersect("a", "b")).alias("common"))
    return stored(compared.where((100 + percent) * F.col("common").cast("long") >= percent * F.col("n")).select("u", "v"), "links")


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents connected by links of ``percent`` Jaccard similarity or more.

    ``docs`` needs doc_id (long) and text; other columns are left out. Words are
    split at white space, with A-Z lowered. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to. A document of fewer
    than ``width`` words is a single shingle; null, empty and blank texts have
    none and are linked with nothing. Rows that share a doc_id count as one
    document, and a row without one joins the component of its exact copies.
    """
    base = stored(profiles(docs, width, percent), "profiles")
    filled = base.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("component_id"))
    unique = index_keys(filled, percent).groupBy("set_a", "set_b", "is_dearer").agg(F.min(F.struct("doc_id", "n", "keys")).alias("d"))
    indexed = unique.select(F.explode("d.keys").alias("key"), F.col("d.doc_id").alias("id"), F.col("d.n").alias("n"))
    members = stored(buckets(indexed), "buckets")
    sketches = filled.join(members.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id", "set_a", "set_b"])
    sketches = stored(side(sketches, {"doc_id": "id", "n_shingles": "n", "sketch": "sketch"}), "sketches")

    links = linked(docs, pivot_pairs(members, sketches, percent), width, percent)
    links = links.unionByName(linked(docs, remaining_pairs(members, sketches, roots(links), percent), width, percent))
    classes = follow(first, roots(links), "component_id")
    return base.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keeps of every component the document with the smallest doc_id, with all its columns."""
    copies = near_duplicate_components(docs, width, percent).where("component_id <> doc_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under links of 90 % similar three-word shingles."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), width=3, percent=90)
