"""Forecasts how many vehicles each tile will hold in the next slot of time.

A regression learns from the slots before: how many vehicles a tile held, how many
were still there when the slot ended, and the same for the tiles around it. The
first two follow what stands and passes there, the last what is about to arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewise.functions import tiles as tf
from tilewise.functions.timefn import slot
from tilewise.operators.reports import is_used, with_tile_code
from tilewise.operators.vehicles import ORDER
from tilewise.session import scratch_path

SLOT_MS = 5 * 60 * 1000
LAGS = 3
TRAINING_SLOTS = 24  # slots before the first forecast that the model learns from
FEATURES = [*(f"load_{k}" for k in range(1, LAGS + 1)), "stayed_1", "around_1", "usual"]


def slot_loads(reports: DataFrame, zoom: int, slot_ms: int) -> DataFrame:
    """``tile_code, slot, load, stayed``: distinct vehicles, and those whose last report of the slot lies there."""
    r = with_tile_code(reports.select("report_id", "id", "arrival_time", "latitude", "longitude").where(is_used()), zoom)
    r = r.withColumn("slot", slot(F.unix_millis("arrival_time"), slot_ms))
    visits = r.groupBy("slot", "id", "tile_code").agg(F.max(F.struct(*ORDER)).alias("seen"))
    last = visits.groupBy("slot", "id").agg(F.max_by("tile_code", "seen").alias("tile_code"))
    loads = visits.select("slot", "tile_code", F.lit(1).alias("load"), F.lit(0).alias("stayed"))
    return loads.unionByName(last.select("slot", "tile_code", F.lit(0).alias("load"), F.lit(1).alias("stayed"))).groupBy(
        "tile_code", "slot").agg(F.sum("load").alias("load"), F.sum("stayed").alias("stayed"))


def slot_features(loads: DataFrame, zoom: int, first: int, start: int, end: int) -> DataFrame:
    """Every tile seen before ``start`` with every slot in ``[first, end)``: its load and what was known before it.

    Each tile has one row a slot, so the rows per tile are bounded by the time that is looked at.
    """
    near = [F.struct(tf.move_code("tile_code", zoom, dx, dy).alias("tile_code")) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
    around = loads.where("stayed > 0").select("slot", "stayed", F.explode(F.array(*near)).alias("n")).groupBy(
        F.col("n.tile_code").alias("tile_code"), "slot").agg(F.sum("stayed").alias("around"))
    tiles = loads.where(F.col("slot") < start).select("tile_code").distinct()
    grid = tiles.select("tile_code", F.explode(F.sequence(F.lit(first - LAGS).cast("long"), F.lit(end - 1).cast("long"))).alias("slot"))
    known = grid.join(loads, ["tile_code", "slot"], "left").join(around, ["tile_code", "slot"], "left").na.fill(0)
    w = Window.partitionBy("tile_code").orderBy("slot")
    lags = {f"load_{k}": F.lag("load", k).over(w) for k in range(1, LAGS + 1)}
    usual = F.avg("load").over(w.rowsBetween(-TRAINING_SLOTS, -1))
    return known.withColumns({**lags, "stayed_1": F.lag("stayed").over(w), "around_1": F.lag("around").over(w), "usual": usual}).where(F.col("slot") >= first)


def forecast_loads(reports: DataFrame, start: dt.datetime, end: dt.datetime, zoom: int = 14, slot_ms: int = SLOT_MS,
                   model_path: str | None = None) -> DataFrame:
    """``tile, slot_start, predicted_load`` for the slots in ``[start, end)``, of every tile seen before ``start``.

    ``start`` and ``end`` are UTC and begin a slot. The model is trained on the slots before
    ``start`` and saved to ``model_path``; each forecast uses only what was reported
    before its slot. Without reports before ``start`` there is nothing to forecast.
    """
    spark = reports.sparkSession
    begin, stop = (int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // slot_ms for t in (start, end))
    path = scratch_path(spark, "slot_features")
    recent = reports.where(F.col("arrival_time") < F.timestamp_millis(F.lit(stop * slot_ms)))
    loads = slot_loads(recent, zoom, slot_ms)
    slot_features(loads, zoom, begin - TRAINING_SLOTS, begin, stop).write.parquet(path)
    rows = spark.read.parquet(path)  # each step of the fit reads these, not the reports
    # Slots before the first report would teach that tiles are empty.
    opened = rows.where("load > 0").agg(F.min("slot")).first()[0]
    train = rows.where((F.col("slot") < begin) & (F.col("slot") > F.lit(opened)))
    ahead = rows.where(F.col("slot") >= begin)
    if train.isEmpty():
        scored = ahead.withColumn("prediction", F.col("load_1").cast("double"))
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                 LinearRegression(labelCol="load", regParam=1e-3)]).fit(train)
        if model_path:
            model.write().save(model_path)
        scored = model.transform(ahead)
    return scored.select(tf.quadkey_from_code("tile_code", zoom).alias("tile"), F.timestamp_millis(F.col("slot") * F.lit(slot_ms)).alias("slot_start"),
                         F.greatest("prediction", F.lit(0.0)).alias("predicted_load"))


def load(path: str) -> PipelineModel:
    """A model that :func:`forecast_loads` has saved."""
    return PipelineModel.load(path)
