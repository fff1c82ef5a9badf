"""Shared passages against all 50-word windows compared directly."""

import random
from collections import defaultdict

from tilewise.llm.suffix_dedup import shared_passages


def shared(rows, width):
    """The words of each document that lie in windows found in other documents too."""
    owners, covered = defaultdict(set), defaultdict(set)
    windows = [(i, k, tuple(words[k:k + width])) for i, text in rows for words in [(text or "").split()] for k in range(len(words) - width + 1)]
    for i, _, window in windows:
        owners[window].add(i)
    for i, k, window in windows:
        if len(owners[window]) > 1:
            covered[i].update(range(k, k + width))
    return covered


def test_every_long_passage_is_covered(spark):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(10**6)}"
    passages = [[word() for _ in range(n)] for n in (50, 51, 60, 75, 120, 400)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "same " * 300), (4, " ".join(word() for _ in range(900)))]
    for i in range(5, 90):
        words = [word() for _ in range(rng.randrange(120))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((i, " ".join(words)))
    rows += [(90, " ".join(["x", *passages[0][:30]])), (91, " ".join([*passages[0][:30], "y"]))]
    expected, parts = shared(rows, 50), shared(rows, 25)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = defaultdict(set)
    for r in shared_passages(docs).collect():
        assert r.other_id != r.doc_id
        found[r.doc_id].update(range(r.first_word, r.end_word))
    assert found.keys() == expected.keys()
    assert all(expected[i] <= found[i] for i in expected)
    assert sum(len(found[i] - parts[i]) for i in expected) <= 0.005 * sum(map(len, found.values()))  # a word more where a byte agrees by chance
    assert shared_passages(docs.limit(0)).count() == 0


def test_passages_that_stand_twice_in_a_document(spark):
    rng = random.Random(10)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = words(120), []
    for i in range(40):
        snippet = rng.randrange(90)
        parts = [words(30), passage[snippet : snippet + 30], words(9), passage, words(rng.randrange(40)), *[passage, words(5)] * rng.randrange(3)]
        rows.append((i, " ".join(sum(parts, []))))
    rows += [(40, " ".join([*passage, *words(3)] * 60)), (41, "same " * 300), (42, "same " * 200 + "end")]
    expected, found = shared(rows, 50), defaultdict(set)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for size in (batch, "7"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        found.clear()
        for r in shared_passages(docs).collect():
            assert r.other_id != r.doc_id
            found[r.doc_id].update(range(r.first_word, r.end_word))
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        assert all(expected[i] <= found[i] for i in expected)
