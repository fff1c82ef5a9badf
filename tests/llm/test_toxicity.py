"""Gradients against finite differences, and held-out accuracy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tilewise.llm.decontaminate import WORD_BYTES
from tilewise.llm.recurrent import Network, trained, windows, word_features
from tilewise.llm.toxicity import document_toxicity, train_toxicity, with_toxicity
from tilewise.llm.words import text_slices


def test_a_step_lowers_the_loss_as_its_gradient_says():
    _, part = next(text_slices(pa.array(["one two three four", "five " * 40, "six seven"]), WORD_BYTES))
    docs, at, filled = windows(part.first)
    labels = np.array([1, 0, 1])[docs]
    features = word_features(part)

    def loss(network):
        score = network.forward(network.inputs(features), at, filled)[0].astype(float)
        return -np.mean(np.where(labels == 1, np.log(score), np.log(1 - score)))

    for name in Network().p:
        network = Network()
        before = {k: v.copy() for k, v in network.p.items()}
        network.learn(features, at, filled, labels, 0.0)
        grad = network.moments[name][0] * 10
        where = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        values = []
        for step in (0.01, -0.01):
            network.p = {k: v.copy() for k, v in before.items()}
            network.p[name][where] += step
            values.append(loss(network))
        assert np.isclose((values[0] - values[1]) / 0.02, grad[where], rtol=0.03, atol=1e-4), name


def test_windows_cover_all_words():
    first = np.array([0, 0, 1, 33, 90, 90, 300])
    docs, at, filled = windows(first)
    assert np.unique(at[filled]).tolist() == list(range(300))
    assert sorted(set(docs)) == [1, 2, 3, 5]


def test_unseen_compounds_of_known_words_count():
    # Insults and sentences are made up for the test.
    rng = np.random.default_rng(3)
    plain = [a + b for a in ("gar", "win", "mar", "tel", "bro", "lan") for b in ("den", "ter", "ket", "ling", "ther", "tern")]
    text = lambda *extra: " ".join(rng.permutation([*rng.choice(plain, 8), *extra]))
    labels = np.arange(400) % 2
    _, part = next(text_slices(pa.array([text(*["idiot"] * k) for k in labels]), WORD_BYTES))
    network = trained(part, labels)
    _, part = next(text_slices(pa.array([text(w) for w in ("superidiot", "Vollidiot", "megaultraidiots", "supermarket", "Vollmond", "megaultrasound")]), WORD_BYTES))
    score = network.document_scores(part)
    assert score[:3].min() > 0.7 > 0.5 > score[3:].max(), score


def test_held_out_documents(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scored = document_toxicity(spark, tables_dir)
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) >= 0.9
    assert np.mean([r.predicted == r.toxic for r in rows]) >= 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 0), (2, "a " * 9000, None)], "doc_id long, text string, toxic int")
    assert train_toxicity(docs, docs.drop("text")) is None
    assert with_toxicity(docs, Network()).agg(F.count("toxicity"), F.min("toxicity")).first()[:] == (3, 0.0)
    assert with_toxicity(docs.limit(0), None).count() == 0
