"""Clusters against a plain k-means in Python integers."""

import hashlib
import math
import random

import numpy as np

from tilewise.llm.centroids import Simplex, clustered, nearest, squared_distances

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in start]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        found = [min((apart(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
        for k in range(len(centroids)) if turn < rounds else ():
            own = [v for (_, v), (_, j) in zip(kept, found) if j == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    total = [sum(d for d, j in found if j == k) for k in range(len(centroids))]
    return sorted((i, k, d, total[k], sum(total), centroids[k]) for (i, _), (d, k) in zip(kept, found))


def check(spark, rows, clusters=5, rounds=3):
    got = clustered(spark.createDataFrame(rows, SCHEMA), clusters, rounds).collect()
    assert sorted(map(tuple, got)) == plain(rows, clusters, rounds)
    return got


def test_equals_plain_k_means(spark):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)], "x") for i in range(300)]
    check(spark, rows)
    check(spark, rows, clusters=20, rounds=2)


def test_odd_vectors(spark):
    same = [0.5] * 64
    rows = [(1, same, None), (2, same, None), (2, same, None), (3, None, None), (4, [], None), (5, [1.0] * 63, None), (6, [1.0] * 63 + [None], None),
            (7, [1.0] * 63 + [math.nan], None), (8, [1.0] * 63 + [math.inf], None), (9, [-0.001] * 64, None), (10, [1e4] * 64, None)]
    assert len(check(spark, rows)) == 5
    assert len(check(spark, rows, clusters=1)) == 5
    assert clustered(spark.createDataFrame([], SCHEMA)).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert clustered(spark.createDataFrame(rows[3:9], SCHEMA)).count() == 0
    assert clustered(spark.createDataFrame([(None, same, "y"), (1, same, "y")], SCHEMA)).count() == 2


def test_bounds_rule_out_most_centroids():
    rng = np.random.default_rng(5)
    begun = rng.integers(-60, 60, (16, 64))
    centroids = begun + rng.integers(-5, 6, begun.shape)  # as they move in the course of the rounds
    vectors = begun[rng.integers(0, 16, 500)] + rng.integers(-9, 10, (500, 64))
    simplex = Simplex(begun)
    found, distance, compared = nearest(vectors, simplex.apexes(squared_distances(vectors, simplex.pivots)), centroids, simplex)
    everything = squared_distances(vectors, centroids)
    assert (found == everything.argmin(1)).all() and (distance == everything.min(1)).all()
    assert compared < everything.size / 4
