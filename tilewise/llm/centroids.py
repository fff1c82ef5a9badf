"""k-means on integer vectors, with most comparisons ruled out by an n-simplex projection.

A few of the vectors serve as pivots, and every vector keeps its distances to them.
From these follow its coordinates as the apex of a simplex over the pivots: its
place within their span, and its height above it. Two such apexes say between
which bounds the real distance lies. Only centroids whose lower bound doesn't
exceed the smallest upper bound are compared, exactly and in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.storage import stored
from tilewise.sources.tables import read_table

SIZE, SCALE = 64, 64
LARGEST = 1 << 27  # of a component, so that every squared distance fits into 63 bits
CLUSTERS, ROUNDS, PIVOTS = 16, 3, 16
SLACK = 1e-6  # of the squared lengths involved: more than rounding can move a bound
ASSIGNED = "vec_id long, cluster int, distance long"


class Simplex:
    """Pivots, and their span as an orthonormal basis found from their distances to each other."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        """Takes pivots one by one, always the candidate highest above the span of those before."""
        rest = (candidates - candidates[0]).astype(float)
        chosen, least = [0], 1e-4 * max(1.0, (rest**2).sum(1).max())
        while len(chosen) < min(most, len(candidates)):
            height = (rest**2).sum(1)
            k = int(height.argmax())
            if height[k] <= least:
                break
            chosen.append(k)
            rest = rest - np.outer(rest @ rest[k] / height[k], rest[k])
        self.pivots = candidates[chosen]
        between = squared_distances(self.pivots, self.pivots).astype(float)
        gram = (between[0, 1:, None] + between[0, 1:] - between[1:, 1:]) / 2
        self.solve = np.linalg.inv(np.linalg.cholesky(gram)) if len(gram) else gram

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates of vectors, whose squared distances to the pivots are given; the height comes last."""
        base = self.pivots.astype(float) - self.pivots[0]
        within = (distances[:, :1] + (base[1:] ** 2).sum(1) - distances[:, 1:]) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(distances[:, 0] - (within**2).sum(1), 0))
        return np.concatenate((within, height[:, None]), 1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All squared distances between the integer vectors of two small sets."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], 1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the smaller number in a tie), the squared distance, and how many pairs were compared."""
    marks = simplex.apexes(squared_distances(centroids, simplex.pivots))
    own, theirs = (apexes**2).sum(1)[:, None], (marks**2).sum(1)
    lower = own + theirs - 2 * apexes @ marks.T
    upper = lower + 4 * apexes[:, -1:] * marks[:, -1]
    slack = SLACK * (own + theirs)
    vector, centroid = np.nonzero(lower - slack <= (upper + slack).min(1, keepdims=True))
    distance = ((vectors[vector] - centroids[centroid]) ** 2).sum(1)
    order = np.lexsort((centroid, distance, vector))
    best = order[np.flatnonzero(np.append(True, vector[order][1:] != vector[order][:-1])[: len(order)])]
    return centroid[best], distance[best], len(vector)


def integer_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, v) with floor(64 * x) of every component, for rows whose vectors are complete."""
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(SCALE * x))
    whole = (F.size(vector) == SIZE) & F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(SCALE * x) < LARGEST))
    return rows.where(whole).select(F.col(vec_id).cast("long").alias("vec_id"), scaled.alias("v"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, SIZE)


def clustered(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid (an array) of every complete vector.

    Vectors need 64 components, none null, NaN, infinite or of 2**21 and more; others are left
    out. They are clustered as integers floor(64 * x), starting from the
    ``clusters`` vectors whose ids hash lowest (ids that are null come last). Each
    of ``rounds`` rounds assigns all vectors and moves every centroid that has any
    to their mean, rounded down. Repeated rows count each by itself; fewer
    vectors give fewer clusters, and none an empty result.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, vec_id, vector)
    first = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], ASSIGNED + ", cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r.v for r in first], np.int64)
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(squared_distances(matrix(batch.column(1)), simplex.pivots))
            yield batch.append_column("apex", pa.array(list(apexes), pa.list_(pa.float64())))

    projected = stored(vectors.mapInArrow(project, "vec_id long, v array<long>, apex array<double>"), "vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v = matrix(batch.column(1))
        return v, *nearest(v, batch.column(2).flatten().to_numpy().reshape(len(v), -1), centroids, simplex)[:2]

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v, cluster, _ = assigned(batch, centroids)
                found = np.unique(cluster)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(np.bincount(cluster)[found]), pa.array([v[cluster == k].sum(0) for k in found], pa.list_(pa.int64()))],
                                                 ["cluster", "n", "sums"])

        sums = projected.mapInArrow(add_up, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(SIZE))).alias("sums"))
        centroids = centroids.copy()
        for r in sums.collect():  # one row a cluster
            centroids[r.cluster] = np.array(r.sums) // r.n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    result = stored(projected.mapInArrow(assign, ASSIGNED), "assigned")
    inertia = {r.cluster: r.total for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = spark.createDataFrame([(k, t, sum(inertia.values()), centroids[k].tolist()) for k, t in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return result.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with inertia and a digest of the cluster's centroid."""
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return clustered(read_table(spark, tables_dir, "embeddings")).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
