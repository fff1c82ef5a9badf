"""Components against all pairs compared with Python sets."""

import random
import re

import numpy as np
import pytest

from tilewise.llm.jaccard_join import COUNTER_BITS, cheapest, drop_near_duplicates, most_different, near_duplicate_components, segment_contents


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def near_copies(seed):
    rng = random.Random(seed)
    rows = [None, "", " \n", "One", "one", "two words", "Two  WORDS", "a\0b c d", "a b c d"]
    for _ in range(40):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 6, 11, 12, 20, 33, 64, 130, 300]))]
        rows.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            words = list(words)  # each copy starts from the one before, so chains arise
            for _ in range(rng.randrange(1 + len(words) // 25)):
                words[rng.randrange(len(words))] = "x" + str(rng.random())
            rows.append(rng.choice([" ", "\n", "\t "]).join(words))
    rng.shuffle(rows)
    return list(enumerate(rows, start=10))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, width, percent):
    rows = near_copies(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs, width, percent).collect()}
    assert found == brute(rows, width, percent)


def index_keys(s, percent, counters):
    contents, dearer = segment_contents(s, percent)
    owner = np.repeat(np.arange(len(contents)), [len(c) for c in contents])
    needed = np.full(len(contents), most_different(len(s), percent) + 1)
    contents = np.concatenate(contents)
    return np.concatenate((contents[cheapest(contents, owner, needed, counters)], dearer))


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_always_share_a_key(percent):
    rng = np.random.default_rng(3)
    counters = rng.integers(0, 9, 1 << COUNTER_BITS)
    for _ in range(4000):
        n = int(rng.integers(1, 80))
        s = rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2)
        t = np.concatenate((s[rng.integers(0, n // 9 + 1):], rng.integers(0, 2**63, rng.integers(0, n // 9 + 1)).astype(np.uint64)))
        a, b = np.unique(s), np.unique(t)
        if len(b) and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
            assert np.intersect1d(index_keys(a, percent, counters), index_keys(b, percent, counters)).size


def test_one_document_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(4, text, 1), (2, text + " end", 2), (3, "other", 3), (5, None, 4)], "doc_id long, text string, label int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]
    assert near_duplicate_components(docs.limit(0)).count() == 0
