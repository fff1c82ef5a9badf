"""How crowded each vehicle's place is, from published tile counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.operators import sequences as seq

COUNT = "struct<vehicles:bigint,counted_at:bigint>"
BLOCK_BITS = 20  # a slice of a tile's history, 2^20 ms or about 17 minutes


def events_with_tile_counts(events: DataFrame, counts: DataFrame) -> DataFrame:
    """``id, timestamp, quad_key`` of every event with the latest count of its tile at or before it.

    ``vehicles`` and ``counted_at`` are null where the tile had no count yet. Events and counts of
    a tile are put in one order and scanned in slices of time, so neither a busy tile nor
    its long history fills a task, and no event is paired with more than one count.
    """
    asked = events.select("id", "timestamp", F.col("quad_key").alias("tile"), F.lit(None).cast(COUNT).alias("count"))
    told = counts.select(F.lit(None).cast("string").alias("id"), "timestamp", "tile",
                         F.struct(F.col("value").cast("long").alias("vehicles"), F.col("timestamp").alias("counted_at")).cast(COUNT).alias("count"))
    rows = asked.withColumn("told", F.lit(False)).unionByName(told.withColumn("told", F.lit(True)))
    newest_first = F.bitwise_not("timestamp")  # falls as time rises, and unlike a minus sign can't overflow
    found = seq.with_next(rows, ["tile"], [newest_first, F.col("told")], "count", F.shiftright(newest_first, BLOCK_BITS), "latest")
    return found.where(~F.col("told")).select("id", "timestamp", F.col("tile").alias("quad_key"), "latest.vehicles", "latest.counted_at")
