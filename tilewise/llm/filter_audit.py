"""Shows how text filters interact: what each removes in every order they could run in.

Five filters have 32 subsets, so a document becomes a 32-bit word: bit ``s`` says
whether it survives the filters of subset ``s`` together. The words are summed bit
by bit, per part of the corpus and label, with carry-save adders. From the
survivors of every subset follow all figures of all 120 orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.storage import stored
from tilewise.llm.words import TextSlice, text_slices
from tilewise.sources.tables import read_table

FILTERS = "ABCDE"
SHORT, VARIED, CAPITALS, SIGNS, COPY = (1 << k for k in range(5))
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS = 100
GROUPS = ("all", "good", "toxic")  # documents that survivors are counted among

CASED = np.arange(256, dtype=np.uint8)  # white space separates words, whose case counts
CASED[0] = 255
CASED[[9, 10, 11, 12, 13, 32]] = 0

# By the filters that a document fails: the subsets that it survives.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)

FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(part: TextSlice) -> np.ndarray:
    """Which of the filters on a text's own content each text fails, as bits.

    A: fewer than 100 words. B: less than 80 % of the words are distinct. C: more
    than 10 % of the characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[part.offsets])

    words = np.diff(part.first)
    text = np.repeat(np.arange(len(part)), words)
    hashes = part.hashes()
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    distinct = np.bincount(text[new], minlength=len(part))
    data = part.data
    capitals, characters = per_text((data >= 65) & (data <= 90)), per_text((data & 0xC0) != 0x80)
    signs = per_text(np.isin(data, np.frombuffer(b"#$%&*|", np.uint8)))
    return (words < LEAST_WORDS) * SHORT | (100 * distinct < 80 * words) * VARIED | (100 * capitals > 10 * characters) * CAPITALS | (signs > 0) * SIGNS


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into one of that weight and
    one of twice it, for all 32 positions at once, until two of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = np.split(words, (third, 2 * third, 3 * third))
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate((half ^ c, rest))
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def judged(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(doc_id, part, digest, failed) of every row; null texts and parts count as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(3), CASED):
                rows = batch.slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(failures(texts).astype(np.int32))], ["doc_id", "part", "digest", "failed"])

    return rows.mapInArrow(judge, "doc_id long, part string, digest binary, failed int")


def subset_survivors(rows: DataFrame) -> DataFrame:
    """(part, survivors): for each part, by group of documents and subset of filters, how many survive.

    ``rows`` has part, failed, good and toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code, words = parts.indices.to_numpy(), SURVIVES[batch.column(1).to_numpy()]
            chosen = (np.ones(len(words), bool), *(batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3)))
            totals = [np.concatenate([bit_counts(words[(code == k) & group]) for group in chosen]) for k in range(len(parts.dictionary))]
            yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array(totals, pa.list_(pa.int64()))], ["part", "survivors"])

    counted = rows.select("part", "failed", "good", "toxic").mapInArrow(count, "part string, survivors array<long>")
    cells = [F.sum(F.get("survivors", F.lit(k))).alias(f"c{k}") for k in range(len(GROUPS) * SUBSETS)]
    return counted.groupBy("part").agg(*cells).select("part", F.array(*(f"c{k}" for k in range(len(cells)))).alias("survivors"))


def order_figures(survivors: np.ndarray) -> list[tuple]:
    """(filter_order, step, figures...) for every order, from survivors [group, subset]."""
    everyone, good, toxic = survivors
    orders = list(permutations(range(len(FILTERS))))
    rows, shapley = [], [0] * len(FILTERS)
    for order in orders:
        before = 0
        for step, k in enumerate(order, 1):
            after, own = before | 1 << k, 1 << k
            removed = everyone[before] - everyone[after]
            shapley[k] += removed
            rows.append(("".join(FILTERS[j] for j in order), step, everyone[after], removed, everyone[0] - everyone[own] - removed,
                         everyone[SUBSETS - 1 - own] - everyone[SUBSETS - 1], good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    return [(*row, shapley[k]) for row, k in zip(rows, (k for order in orders for k in order))]


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What every filter does at every step of every order, for each part of the corpus.

    Filters A to D judge a text by itself (see :func:`failures`); E fails where a
    smaller doc_id has the identical text. Returns part, filter_order, step, and as numbers of documents:
    kept (after this step), removed (by it), redundant (failing it, but removed
    earlier), unique_fails (failing no other filter), good_lost and toxic_lost
    (removed here, labelled so), shapley (removed by this filter, summed over all orders).

    ``labels`` has doc_id, quality and toxic; any label of 1 counts. Null texts
    and parts count as empty. A row without doc_id has no label, fails E never and makes
    no other row fail it. Repeated rows count as often as they occur. No rows, no result.
    """
    rows = stored(judged(docs, doc_id, text, part), "judged")
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    copy = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), COPY).otherwise(0)
    marked = rows.select("part", (F.col("failed") + copy).alias("failed"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, survivors in zip(batch.column(0), batch.column(1)):
                columns = list(zip(*order_figures(np.array(survivors.as_py()).reshape(len(GROUPS), SUBSETS))))
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(columns[0])), pa.array(columns[0]), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                                                 ["part", "filter_order", "step", *FIGURES])

    return subset_survivors(marked).mapInArrow(spell_out, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in FIGURES))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five text filters interact on the documents of each language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
