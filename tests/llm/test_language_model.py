"""Likelihoods against plain Python: word counts, the forward recursion and Baum-Welch counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tilewise.llm.hidden_markov import Counts, Model, expected_counts, log_ratios
from tilewise.llm.language_model import classes, document_likelihoods, likelihoods, tokens, train_language_model
from tilewise.llm.words import SPACED, text_slices

SCHEMA = "doc_id long, text string, score string, row long"


def forward(model, seen):
    """State weights after every token, beginning with the start."""
    found = [model.start]
    for c in seen:
        found.append((found[-1] @ model.move) * model.ratio[:, c])
    return found


def test_recursions_equal_the_plain_ones():
    rng = np.random.default_rng(1)
    share = rng.dirichlet(np.ones(5))
    model = Model.drawn(share, 3)
    lengths = [1, 3, 64, 65, 130, 200, 7]
    first = np.concatenate(([0], np.cumsum(lengths)))
    seen = rng.integers(0, 5, first[-1])
    start, move, emit, likelihood = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5)), []
    for low, high in zip(first, first[1:]):
        text = seen[low:high]
        alpha, beta = forward(model, text), [np.ones(3)]
        for c in text[::-1]:
            beta.insert(0, model.move @ (model.ratio[:, c] * beta[0]))
        total = alpha[-1].sum()
        likelihood.append(math.log(total))
        start += alpha[0] * beta[0] / total
        for t, c in enumerate(text):
            move += np.outer(alpha[t], model.ratio[:, c] * beta[t + 1]) * model.move / total
            emit[:, c] += alpha[t + 1] * beta[t + 1] / total
    np.testing.assert_allclose(log_ratios(model, seen, first), likelihood, atol=1e-9)
    found = expected_counts(model, seen, first)
    for ours, plain in zip((found.start, found.move, found.emit), (start, move, emit)):
        np.testing.assert_allclose(ours, plain, atol=1e-9)
    better = Counts(start, move, emit).model(share)
    assert log_ratios(better, seen, first).sum() > sum(likelihood)
    np.testing.assert_allclose(better.ratio @ share, 1)
    np.testing.assert_allclose(better.move.sum(1), 1)


@pytest.mark.parametrize("most_common", [0, 20, 1 << 20])
def test_scores_equal_plain_python(spark, most_common):
    rng = random.Random(4)
    words = ["a", "the", "É", "x" * 40, *(f"w{int(rng.expovariate(0.02))}" for _ in range(300))]
    texts = [None, "", " \n\x0b", "THE the", *(" ".join(rng.choices(words, k=rng.randrange(1, 300))) for _ in range(60))]
    train = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    others = texts[:20] + ["never seen before", "new new new the " * 300, "y" * 100_000]
    model = train_language_model(train, rounds=2, most_common=most_common)
    assert len(model.common) <= most_common
    scored = {r.doc_id: r for r in likelihoods(spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(others)], SCHEMA), model).collect()}
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for t in texts for w in split(t))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    for i, text in enumerate(others):
        seen, r = [counts[w] for w in split(text)], scored[i]
        _, part = next(text_slices(pa.array([text], pa.string()), SPACED))
        ratio = math.log10(forward(model.states, classes(tokens(part)[0])[:200])[-1].sum()) if len(seen) <= 200 else None
        assert (r.n_tokens, r.n_known) == (len(seen), sum(c > 0 for c in seen))
        assert r.base_score == pytest.approx(sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in seen))
        if ratio is not None:
            assert r.score == pytest.approx(sum(math.log10((c + 1) / (total + len(counts) + 2**14)) for c in seen) + ratio)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", None, None), (1, "a", None, None), (1, "a", None, None)], SCHEMA)
    assert train_language_model(docs.limit(0)) is None
    assert sorted((r.n_tokens, r.score) for r in likelihoods(docs, None).collect()) == [(2, None), (2, None), (3, None)]
    model = train_language_model(docs)
    assert sorted(r.n_tokens for r in likelihoods(docs, model).collect()) == [2, 2, 3]
    assert likelihoods(docs.limit(0), model).count() == 0


def test_held_out_documents_are_likelier_than_by_word_counts(spark, tables_dir):
    held = [r for r in document_likelihoods(spark, tables_dir).collect() if r.held_out]
    assert sum(r.score > r.base_score for r in held) > 0.9 * len(held)
