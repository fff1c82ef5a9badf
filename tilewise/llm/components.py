"""Connected components of a distributed graph, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.llm.storage import stored


def roots(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (u, v) is connected with.

    Returns (node, root) for nodes other than the roots themselves. Every node
    points to its smallest smaller neighbour; pointers are doubled until they
    reach the top of their tree, and links are redrawn between the tops until
    none is left. Links of a hot node are summed up before they are shuffled.
    """
    moved = None
    while True:
        links = links.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root")).where("node <> root").distinct()
        links = stored(links, "links")
        if links.isEmpty():
            return moved if moved is not None else links
        up = compressed(links.groupBy("node").agg(F.min("root").alias("root")))
        moved = up if moved is None else stored(follow(moved, up, "root").unionByName(up), "moved")
        links = follow(follow(links, up, "node"), up, "root").toDF("u", "v")


def follow(rows: DataFrame, up: DataFrame, column: str) -> DataFrame:
    """Replaces the nodes in ``column`` by what they point to."""
    step = up.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
    return rows.join(step, rows[column] == step["_from"], "left").withColumn(column, F.coalesce("_to", column)).select(*rows.columns)


def compressed(up: DataFrame) -> DataFrame:
    """Lets every node point to the top of its tree."""
    while True:
        up = stored(up, "pointers")
        above = up.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
        farther = up.join(above, up["root"] == above["_from"], "left")
        if farther.where("_to is not null").isEmpty():
            return up
        up = farther.select("node", F.coalesce("_to", "root").alias("root"))
