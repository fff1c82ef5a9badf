"""Finds and corrects stored tile counts that an outage left wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.session import scratch_path
from tilewise.sources import sinks

KEYS = ["tile", "timestamp"]


def reconcile_counts(stored: DataFrame, recounted: DataFrame, out: sinks.BatchWriter) -> DataFrame:
    """``tile, timestamp, stored_value, true_value`` wherever two tables of counts differ.

    Both have one ``value`` per (tile, timestamp). True values go to ``out``, to replace what is
    stored. A stored count that the recount lacks is only reported, since its events may have
    left the topic. The differences are kept in a table first: they no longer
    change when the corrections arrive.
    """
    values = stored.select(*KEYS, F.col("value").alias("stored_value")).join(
        recounted.select(*KEYS, F.col("value").alias("true_value")), KEYS, "full_outer")
    path = scratch_path(stored.sparkSession, "count_differences")
    values.where(~F.equal_null("stored_value", "true_value")).write.parquet(path)
    found = stored.sparkSession.read.schema(values.schema).parquet(path)
    out(found.where("true_value is not null").select("tile", F.col("true_value").alias("value"), "timestamp"), 0)
    return found


def table_corrector(spark: SparkSession, table: str) -> sinks.BatchWriter:
    """Writes corrections to a keyed folder table that the save job fills."""
    return lambda rows, batch_id: sinks.correct_keyed_table(spark, table, rows, KEYS, ["arrival_time", "partition", "msg_offset"])
