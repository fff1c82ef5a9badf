"""Benchmark passages against a brute-force search with a regular expression's words."""

import hashlib
import pickle
import random
import re

import numpy as np
import pyarrow as pa

from tilewise.llm import decontaminate
from tilewise.llm.decontaminate import document_contamination, drop_contaminated, mark_contamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    words, hit, ids = words_of(text), set(), []
    for item, item_text in items:
        own = words_of(item_text)
        width = min(13, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        at = [i for i in range(len(words) - width + 1) if tuple(words[i:i + width]) in windows]
        hit.update(i + k for i in at for k in range(width))
        if at and str(item) not in ids:
            ids.append(str(item))
    return len(words), len(hit), sorted(ids)


def odd_rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Été", "x1", "an", "ñ", "ВСЕ", "to", "zug"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([30, 13, 12, 3, 14, 40, 13])]
    items += [(7, None), (8, ""), (9, " ...! "), (1, items[1][1]), (10, items[5][1]), (None, "to be")]
    docs = [None, "", " \n\t ", "The", "a" * 50_000, "!?" * 500]
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(1, 90))
        if rng.random() < 0.7:
            words[5:5] = (rng.choice(items[:7])[1]).upper().split(" ")
        docs.append(rng.choice([" ", ", ", "\n-- "]).join(words))
    docs += docs[-3:]
    return list(enumerate(docs)), items


def test_marks_equal_a_brute_force_search(spark):
    docs, items = odd_rows()
    known = [(i, t) for i, t in items if i is not None and t is not None]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):  # one block, and several that are joined
        found = mark_contamination(documents, benchmark, block_bytes=block_bytes).collect()
        assert len(found) == len(docs)
        for doc_id, text, c in found:
            assert (c.n_words, c.n_hit, c.item_ids) == brute(text, known), (doc_id, text)
            assert sum(s.end_word - s.first_word for s in c.spans) == c.n_hit


def test_colliding_hashes_and_index_size(monkeypatch):
    docs, items = odd_rows()
    known = [(str(i), t) for i, t in items if i is not None and t is not None]
    hashes = decontaminate.prefix_hashes
    monkeypatch.setattr(decontaminate, "prefix_hashes", lambda h, widths: ((w, x % np.uint64(3)) for w, x in hashes(h, widths)))
    found = decontaminate.find(pa.array([t for _, t in docs], pa.string()), decontaminate.WindowIndex(known, 13), None).to_pylist()
    assert [(c["n_words"], c["n_hit"], c["item_ids"]) for c in found] == [brute(t, known) for _, t in docs]
    monkeypatch.undo()
    rng = random.Random(6)
    texts = [(str(i), " ".join(f"w{rng.randrange(9999)}" for _ in range(2000))) for i in range(100)]
    assert len(pickle.dumps(decontaminate.WindowIndex(texts, 13))) < 12 * sum(len(t) for _, t in texts) + (2 << 20)


def test_clean_documents_stay_with_all_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, 5), (1, "clean text", 6), (None, None, None), (3, passage + " x" * 500, 7)],
                                 "n_words long, text string, item_id int")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("item_id").collect())) == ["Row(item_id=6)", "Row(item_id=7)", "Row(item_id=None)"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert mark_contamination(docs, items).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert mark_contamination(some, items).first().contamination.n_hit == 0


def test_digest_of_the_documents_table(spark, small_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    texts = dict(tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = document_contamination(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, n_hit, ids = brute(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(ids))
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
