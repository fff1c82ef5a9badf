"""Counts against plain Python, and verdicts against held labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tilewise.llm.quality import document_quality, drop_low_quality, measured, quality


def brute(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t\x0b", "one", "a b", "a b a b a b a b", "é é é é", "x" * 100_000, "a\n" * 500]
    texts += ["".join(rng.choices(["a ", "b ", "É", "c\n", "\n", "# ", "$|", "\r\n", "line one\n", " "], k=rng.randrange(1, 80))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in measured(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(texts[r.doc_id]), texts[r.doc_id]


def test_verdicts_agree_with_labels(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    judged = document_quality(spark, tables_dir).where(~F.col("base_failed")).join(labels, "doc_id").collect()
    good = [r.kept for r in judged if r.quality == 1]
    bad = [r.kept for r in judged if r.quality == 0]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_filter_keeps_columns(spark):
    good = " ".join(f"word{i}" for i in range(90))
    docs = spark.createDataFrame([(1, good, 7), (2, None, 8), (3, "short", 9), (None, good, 1)], "doc_id long, text string, n_words int")
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns and sorted(r.n_words for r in kept.collect()) == [1, 7]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tiny_tables(spark, rows):
    assert quality(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").count() == 0
