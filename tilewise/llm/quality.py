"""Text-quality filter by weak supervision.

Simple rules each vote good, bad or abstain on a document. Expectation
maximisation estimates how reliable every rule is from how the rules agree over
the whole corpus, without labels; a document is kept if it is probably good.
All work on rows is done by Spark's own functions.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.storage import stored
from tilewise.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD_SIGN = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

GOOD, BAD, ABSTAIN = 1, 0, 2

# (rule, measure, good up to, bad from): what lies between abstains.
RULES = (
    ("symbols", "n_symbols / n_words", 0.02, 0.1),
    ("repeated lines", "n_dup_lines / n_lines", 0.1, 0.3),
    ("repeated words", "n_repeat_words / n_words", 0.1, 0.3),
    ("capitals", "n_capitals / word_chars", 0.1, 0.3),
    ("exclamations", "n_exclamations / n_words", 0.05, 0.2),
    ("long words", "word_chars / n_words", 10.0, 14.0),
)
ROUNDS = 60
FALSE_ALARMS = 0.01  # how often at most a rule calls a good document bad


def let(value: Column, then) -> Column:
    """Uses a costly value more than once without working it out again."""
    return F.element_at(F.transform(F.array(value), then), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    n = F.size(words)
    windows = F.transform(
        F.arrays_zip(F.slice(words, 1, F.greatest(n - 2, F.lit(0))).alias("a"), F.slice(words, 2, F.greatest(n - 2, F.lit(0))).alias("b"), F.slice(words, 3, F.greatest(n - 2, F.lit(0))).alias("c")),
        lambda w: F.xxhash64(w["a"], w["b"], w["c"]))

    def starts(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(ordered, lambda s: F.sort_array(F.transform(F.filter(
            F.arrays_zip(s.alias("own"), F.concat(F.array(F.lit(None)), s).alias("before"), F.slice(s, 2, F.size(s)).alias("after")),
            lambda x: F.coalesce(x["own"]["h"] == x["before"]["h"], F.lit(False)) | F.coalesce(x["own"]["h"] == x["after"]["h"], F.lit(False))), lambda x: x["own"]["at"])))

    def covered(at: Column) -> Column:
        begin = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(at, begin, lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(starts(h))).otherwise(0))


def text_measures(text: Column) -> Column:
    """A struct of counts that the rules are made of; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    by_word = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_SIGN)), lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    times = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return F.struct(by_word.alias("words"), by_line.alias("lines"), times(SYMBOLS).alias("n_symbols"), times("[A-ZÀ-ÖØ-Þ]").alias("n_capitals"), times("!").alias("n_exclamations"))


MEASURES = ("m.words.*", "m.lines.*", "m.n_symbols", "m.n_capitals", "m.n_exclamations")


def measured(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id with the counts of :func:`text_measures`, one row per document."""
    return docs.select(F.col(doc_id).alias("doc_id"), text_measures(F.col(text)).alias("m")).select("doc_id", *MEASURES)


def votes() -> list[Column]:
    """Each rule's vote; rules about nothing, as on a text without words, abstain."""
    return [F.when(F.expr(f"try_divide({m.replace(' / ', ', ')})") <= good, GOOD).when(F.expr(f"try_divide({m.replace(' / ', ', ')})") >= bad, BAD).otherwise(ABSTAIN) for _, m, good, bad in RULES]


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[list[float]]]:
    """Fits the share of good documents and each rule's votes on bad and good ones.

    ``patterns`` are the distinct combinations of votes with their numbers of
    documents. Returns the log-odds that a document is good before any vote, and
    what each vote (bad, good) of each rule adds to them; abstaining adds nothing.

    The rules are written to spare good documents, so their false alarms are
    bounded; without that the two classes could settle on any other split.
    """
    total = sum(n for _, n in patterns) or 1
    share = 0.8
    said_good = [[0.6, 1 - FALSE_ALARMS] for _ in RULES]  # by rule: P(votes good | bad), P(votes good | good), if it votes
    for _ in range(ROUNDS):
        sums = [[[1.0, 1.0], [1.0, 1.0]] for _ in RULES]  # by rule, truth and vote; ones keep rates off 0 and 1
        good_total = 0.0
        for pattern, n in patterns:
            odds = [1 - share, share]
            for (p_bad, p_good), vote in zip(said_good, pattern):
                if vote != ABSTAIN:
                    odds[0] *= p_bad if vote == GOOD else 1 - p_bad
                    odds[1] *= p_good if vote == GOOD else 1 - p_good
            good = n * odds[1] / sum(odds)
            good_total += good
            for rule, vote in zip(sums, pattern):
                if vote != ABSTAIN:
                    rule[0][vote] += n - good
                    rule[1][vote] += good
        share = min(max(good_total / total, 0.01), 0.99)
        said_good = [[bad[GOOD] / sum(bad), max(good[GOOD] / sum(good), 1 - FALSE_ALARMS)] for bad, good in sums]
    return math.log(share / (1 - share)), [[math.log((1 - g) / (1 - b)), math.log(g / b)] for b, g in said_good]


def p_good(measures: DataFrame) -> Column:
    """The probability that a document is good, as an expression on :func:`measured` rows.

    The corpus enters through its counts per combination of votes, of which there
    are at most 3 ** len(RULES). Documents that fail the basics are decided already and don't count.
    """
    names = [f"vote_{k}" for k in range(len(RULES))]
    # Filters before the count would work the measures out once more.
    counts = measures.select(*[v.alias(n) for v, n in zip(votes(), names)], fails_basics().alias("failed")).groupBy(*names, "failed").count().collect()
    prior, weights = estimate(sorted((tuple(r[:-2]), r[-1]) for r in counts if not r.failed))
    odds = F.lit(prior)
    for vote, (bad, good) in zip(votes(), weights):
        odds = odds + F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def fails_basics() -> Column:
    """Too short, or mostly repetition, whatever the rules say."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Counts, ``base_failed``, ``p_good`` and ``kept`` for every document.

    Null, empty and blank texts have no words and fail. Each row gets a result of
    its own, also where rows or ids repeat; other input columns are left out.
    """
    measures = stored(measured(docs, text, doc_id), "measures")
    judgement = measures.withColumn("p_good", p_good(measures))
    return judgement.withColumn("base_failed", fails_basics()).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def drop_low_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are kept, with all their columns; each row is judged by its own text.

    Texts are measured twice, once for the estimate and once to filter, so that they are never shuffled.
    """
    measures = docs.select(F.struct("*").alias("doc"), text_measures(F.col(text)).alias("m")).select("doc", *MEASURES)
    marked = measures.select("doc", (~fails_basics() & (p_good(measures) >= 0.5)).alias("kept"))
    # Counting the documents on their way keeps the filter behind the measures, which are then worked out once.
    return marked.observe(f"quality {uuid.uuid4().hex}", F.count("*").alias("judged"), F.count_if("kept").alias("kept")).where("kept").select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
