"""Scores texts with a hidden Markov language model trained on a corpus.

A token is a word, or the end of its text. Words are hashed into classes; latent
states say which classes are likely next, and within a class words are as likely
as the corpus has them. The states are trained by Baum-Welch steps over all
training texts: every partition sums up its expected counts, and these sums, of
a size that doesn't depend on the corpus, are added up.

The corpus's word counts may grow without bound. The most frequent words, up to
``MOST_COMMON``, are broadcast; how often the others occur comes from a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.hidden_markov import Counts, Model, expected_counts, log_ratios
from tilewise.llm.storage import stored
from tilewise.llm.words import ODD, SPACED, TextSlice, mix, text_slices
from tilewise.sources.tables import read_table

CLASS_BITS = 14
STATES, ROUNDS = 6, 4
MOST_COMMON = 1 << 20
SLICE = 1 << 20  # bytes of text handled at once
END = mix(np.array([ODD]))[0]  # the hash of an empty word, which no text holds


@dataclass
class LanguageModel:
    """Word counts of the training texts, and the states fitted to them.

    ``common`` are the hashes of words that occur ``least`` times or more, sorted,
    and ``times`` their counts; ``rare`` has the others as (word, n).
    """

    common: np.ndarray
    times: np.ndarray
    rare: DataFrame
    tokens: int
    distinct: int
    states: Model


def tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by its end, and where the texts begin."""
    first = part.first + np.arange(len(part) + 1)
    hashes = np.full(first[-1], END)
    inside = np.ones(len(hashes), bool)
    inside[first[1:] - 1] = False
    hashes[inside] = part.hashes()
    return hashes, first


def classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int32)


def word_class(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - CLASS_BITS)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its 64-bit hash, occurs in a column of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0), SPACED):
                words, n = np.unique(tokens(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_sequences(texts: DataFrame) -> DataFrame:
    """(classes, first): the token classes of some texts at a time, two bytes each, and where these begin."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0), SPACED, SLICE):
                hashes, first = tokens(part)
                yield pa.RecordBatch.from_arrays([pa.array([classes(hashes).astype(np.uint16).tobytes()]), pa.array([first])], ["classes", "first"])

    return texts.mapInArrow(encode, "classes binary, first array<long>")


def trained_states(sequences: DataFrame, share: np.ndarray, states: int, rounds: int) -> Model:
    """Fits the latent states by ``rounds`` Baum-Welch steps over all sequences."""
    model = Model.drawn(share, states)
    names = [f"s{k}" for k in range(states)]
    for _ in range(rounds):
        shared = sequences.sparkSession.sparkContext.broadcast(Model(*(x.astype(np.float32) for x in (model.start, model.move, model.ratio))))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((states, len(share) + states + 1))
            for batch in batches:
                for row in batch.to_pylist():
                    found = expected_counts(shared.value, np.frombuffer(row["classes"], np.uint16).astype(np.int32), np.array(row["first"]))
                    total += np.concatenate((found.emit, found.move.T, found.start[:, None]), 1)
            filled = np.flatnonzero(total.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array(row[filled]) for row in total)], ["cell", *names])

        summed = sequences.mapInArrow(expect, "cell long, " + ", ".join(f"{n} double" for n in names)).groupBy("cell").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
        total = np.zeros((states, len(share) + states + 1))
        total[:, summed.column("cell").to_numpy()] = [summed.column(n).to_numpy() for n in names]
        model = Counts(total[:, -1], total[:, len(share) : -1].T, total[:, : len(share)]).model(share)
        shared.destroy()
    return model


def train_language_model(docs: DataFrame, text: str = "text", states: int = STATES, rounds: int = ROUNDS, most_common: int = MOST_COMMON) -> LanguageModel | None:
    """Learns word counts and latent states from all texts; None without any row. Null texts count as empty."""
    texts = docs.select(text)
    counts = stored(word_counts(texts), "word-counts")
    per_class = counts.groupBy(word_class(F.col("word")).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    if not per_class.num_rows:
        return None
    share, distinct = np.ones(1 << CLASS_BITS), per_class.column("words").to_numpy().sum()
    share[per_class.column("class").to_numpy()] += per_class.column("n").to_numpy() + per_class.column("words").to_numpy()
    total = per_class.column("n").to_numpy().sum()
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect()  # 64 rows at most
    least, held = 1 << 63, 0
    for digits, words in sizes:
        held += words
        if held > most_common:
            break
        least = 1 << (digits - 1)
    common = counts.where(F.col("n") >= least).toArrow().sort_by("word") if least < 1 << 63 else counts.limit(0).toArrow()
    common = common.take(np.argsort(common.column("word").to_numpy().view(np.uint64)))
    sequences = stored(class_sequences(texts), "sequences")
    return LanguageModel(common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy(), counts.where(F.col("n") < min(least, (1 << 63) - 1)),
                         int(total), int(distinct), trained_states(sequences, share / share.sum(), states, rounds))


def first_scores(docs: DataFrame, doc_id: str, text: str, model: LanguageModel) -> DataFrame:
    """Scores as if words that aren't common were new. These are listed, so that what they lack can be added."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.common, model.times, model.states))
    base_size, size = np.log10(model.tokens + model.distinct + 1), np.log10(model.tokens + model.distinct + (1 << CLASS_BITS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, times, states = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin, part in text_slices(batch.column(1), SPACED, SLICE):
                hashes, first = tokens(part)
                words, word = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
                known = common[at] == words if len(common) else np.zeros(len(words), bool)
                n = np.where(known, times[at], 0) if len(common) else np.zeros(len(words))
                lengths, known = np.diff(first), known[word]
                seen = np.add.reduceat(np.log10(n + 1)[word], first[:-1])
                other = np.flatnonzero(~known)
                text_of = np.searchsorted(first, other, side="right") - 1
                pairs, repeats = np.unique(text_of * len(words) + word[other], return_counts=True)
                ends = np.concatenate(([0], np.cumsum(np.bincount(pairs // len(words), minlength=len(part)))))
                others = pa.StructArray.from_arrays([pa.array(words[pairs % len(words)].view(np.int64)), pa.array(repeats)], ["word", "times"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, len(part)), pa.array(row + np.arange(len(part))), pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                    pa.array(seen - lengths * base_size), pa.array(seen - lengths * size + log_ratios(states, classes(hashes), first) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)], ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "others"])
                row += len(part)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(
        score, "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, others array<struct<word:long,times:long>>")


def likelihoods(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row: log10 probabilities of the whole text.

    ``score`` comes from the model's exact forward recursion, ``base_score`` from
    independent words with one added to every count; ``n_known`` tokens occur in
    the training texts. Null and empty texts consist of their end alone. Rows are
    scored one by one, also where rows or ids repeat or are null. Without a model
    the scores are null.
    """
    if model is None:
        n = F.size(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")) + 1
        return docs.select(F.col(doc_id).cast("long").alias("doc_id"), n.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                           F.lit(None).cast("double").alias("base_score"), F.lit(None).cast("double").alias("score"))
    scored = stored(first_scores(docs, doc_id, text, model), "first-scores")
    others = scored.select("row", F.explode("others").alias("o")).select("row", "o.*").join(model.rare, "word")
    added = others.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.drop("others").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed seventh of all documents, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of the documents outside the held-out seventh."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    scored = likelihoods(docs, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens if model else 0).cast("long").alias("train_tokens"), "base_score", "score")
