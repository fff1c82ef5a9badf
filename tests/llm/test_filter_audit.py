"""Filter figures against a plain run of every order."""

import random
import re
from itertools import permutations

import numpy as np

from tilewise.llm.filter_audit import audit_filters, bit_counts

DOCS = "doc_id long, text string, lang string, part string, failed int"


def plain(docs, labels):
    fails = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, *_ in docs)
        fails.append({"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                      "D": bool(re.search("[#$%&*|]", text)), "E": earlier})
    marked = lambda column: {r[0] for r in labels if r[column] == 1 and r[0] is not None}
    good, toxic = marked(1), marked(2)
    rows, shapley = [], {}
    for part in {d[2] or "" for d in docs}:
        ours = [(d[0], f) for d, f in zip(docs, fails) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = ours
            for step, letter in enumerate(order, 1):
                gone, left = [x for x in left if x[1][letter]], [x for x in left if not x[1][letter]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), sum(f[letter] for _, f in ours) - len(gone),
                             sum(f[letter] and sum(f.values()) == 1 for _, f in ours), sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows)


def check(spark, docs, labels):
    got = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == plain(docs, labels)


def test_equals_a_run_of_every_order(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "É" * 9 + "A", "É" * 8 + "A", "a #", "x" * 50_000]
    texts += [" ".join(rng.choice(["w", "W", "é"]) + str(rng.randrange(rng.choice([60, 900]))) for _ in range(rng.choice([99, 100, 150]))) + rng.choice(["", "", "|"]) for _ in range(150)]
    docs = [(i, rng.choice(texts), rng.choice([None, "", "en", "de"]), "p", 1) for i in range(400)]
    docs += [(3, "a row that shares its id", "en", None, None), docs[7], docs[7], (None, "", "en", None, None), (None, texts[9], None, None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)] + [(8, 1, 0), (8, 0, 1), (None, 1, 1), (9999, 1, 1)]
    check(spark, docs, labels)


def test_empty_tables(spark):
    check(spark, [], [])
    check(spark, [(1, "a b", "en", None, None)], [])


def test_bit_counts():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 4, 50, 1001):
        words = rng.integers(0, 1 << 32, n, np.uint32)
        assert bit_counts(words).tolist() == [int((words >> k & 1).sum()) for k in range(32)]
