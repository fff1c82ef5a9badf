"""Session settings the operators are designed for, and shared storage paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for hour/minute buckets, and
# adaptive execution so shuffle partitions coalesce and skewed joins split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Added for long-running streaming jobs: window state lives in RocksDB,
# off-heap and on local disk, instead of in executor memory.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tilewise", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, sinks and lineage cuts live under it, so they survive
    the loss of any executor. When the setting is absent the session's
    warehouse folder is used instead; never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is the cluster's shared table store; use a
        # subfolder of it rather than any machine-local path.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tilewise_state"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return "/".join([checkpoint_root(spark), "tilewise", *parts, uuid.uuid4().hex])
