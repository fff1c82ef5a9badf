"""Window results that stay exact for late rows without state that grows for ever.

A job remembers in a Parquet table which keys were seen in which slot of time, in
folders of ten minutes. Each batch adds its rows, reads back only the folders that its windows
reach into, and works out the windows that it touched anew. So a batch costs as
much as the time it spans, however long the job has been running. A batch that is
repeated after a restart adds copies, which change nothing. Folders of times that
no message will name any more can be removed by a storage rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tilewise.functions.timefn import check_window, slot, window_end_slots

PERIOD_MS = 600_000


def remembered(rows: DataFrame, seen: str, time: str, length_ms: int, slide_ms: int, batch_id: int,
               period_ms: int = PERIOD_MS) -> tuple[DataFrame, DataFrame] | None:
    """Adds a batch's rows to the table ``seen`` and returns what their windows hold.

    ``rows`` has a ``time`` in epoch ms and the columns to remember. Returns the
    remembered rows near the batch, with the start of their slot as ``time`` and whether they
    came with this batch as ``fresh``, and the slots of the batch, which tell the touched windows.
    Rows that several batches brought are repeated. None for an empty batch.
    """
    k = check_window(length_ms, slide_ms)
    period = lambda s: slot(s * F.lit(slide_ms), period_ms)
    own = rows.withColumn("slot", slot(time, slide_ms)).drop(time).distinct()
    marked = own.withColumn("batch", F.lit(batch_id).cast("long"))
    # Writing also tells which periods the windows reach into, so the batch is worked out once.
    reach, near = Observation(), F.sequence(period(F.col("slot") - k + 1), period(F.col("slot") + k - 1))
    stored = marked.withColumn("period", period(F.col("slot"))).observe(reach, F.collect_set(near).alias("near"))
    stored.write.mode("append").partitionBy("period").parquet(seen)
    periods = sorted({p for some in reach.get["near"] for p in some})
    if not periods:
        return None
    folders = f"{seen.rstrip('/')}/period={{{','.join(map(str, periods))}}}"
    past = rows.sparkSession.read.schema(marked.schema).parquet(folders)
    fresh = F.coalesce(F.col("batch") == batch_id, F.lit(False))  # rows stored without their batch are old
    return past.withColumns({time: F.col("slot") * F.lit(slide_ms), "fresh": fresh}).drop("slot", "batch"), own


def touched_windows(own: DataFrame, keys: list[str], length_ms: int, slide_ms: int) -> DataFrame:
    """(keys..., timestamp): the windows, by their end in epoch ms, that a batch's rows lie in."""
    ends = own.select(*keys, F.explode(window_end_slots("slot", check_window(length_ms, slide_ms))).alias("end")).distinct()
    return ends.select(*keys, (F.col("end") * F.lit(slide_ms)).alias("timestamp"))
