"""The load forecast: which rows it gives, what it may know, and how well it does."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tilewise.operators import forecast
from tilewise.operators.reports import with_quadkey
from tilewise.plans import vehicles
from tilewise.session import scratch_path
from tilewise.sources.tables import read_table

START, END = dt.datetime(2026, 5, 4, 8), dt.datetime(2026, 5, 4, 9)


def true_loads(reports):
    """Distinct vehicles by tile and slot, counted plainly."""
    seen = {}
    rows = with_quadkey(reports.where("id is not null"), 14).select("id", "quad_key", F.unix_seconds("arrival_time").alias("t")).where("quad_key is not null")
    for r in rows.collect():
        seen.setdefault((r.quad_key, r.t // 300), set()).add(r.id)
    return {k: len(v) for k, v in seen.items()}


def test_forecast_beats_the_last_slot(spark, tables_dir):
    loads = true_loads(read_table(spark, tables_dir, "position_reports"))
    rows = vehicles.tile_load_forecast(spark, tables_dir).select("tile", F.unix_seconds("slot_start").alias("t"), "predicted_load").collect()
    first = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) // 300
    tiles = {tile for tile, slot in loads if slot < first}
    assert len(rows) == 12 * len(tiles) >= 500
    assert {(r.tile, r.t) for r in rows} == {(tile, 300 * (first + k)) for tile in tiles for k in range(12)}
    assert all(math.isfinite(r.predicted_load) and r.predicted_load >= 0 for r in rows)
    error = lambda guess: math.sqrt(sum((loads.get((r.tile, r.t // 300), 0) - guess(r)) ** 2 for r in rows) / len(rows))
    assert error(lambda r: r.predicted_load) <= 0.95 * error(lambda r: loads.get((r.tile, r.t // 300 - 1), 0))


def test_forecasts_know_nothing_of_their_own_slot(spark, small_dir):
    reports = read_table(spark, small_dir, "position_reports")
    cut = "timestamp'2026-05-04 08:20:00'"
    guess = lambda df: {(r.tile, r.slot_start): r.predicted_load for r in forecast.forecast_loads(df, START, END).where(f"slot_start <= {cut}").collect()}
    known = guess(reports)
    assert known and guess(reports.where(f"arrival_time < {cut}")) == known


def test_saved_model_and_odd_inputs(spark, small_dir):
    reports, path = read_table(spark, small_dir, "position_reports"), scratch_path(spark, "model")
    forecast.forecast_loads(reports, START, END, model_path=path)
    assert len(forecast.load(path).stages[-1].coefficients) == len(forecast.FEATURES)
    assert forecast.forecast_loads(reports.limit(0), START, END).count() == 0
    late = reports.where("arrival_time >= timestamp'2026-05-04 08:00:00'")
    assert forecast.forecast_loads(late, START, END).count() == 0
