"""Windowed tile reports over the landed position reports.

Each function takes ``(spark, tables_dir)``, reads the tables it needs and
returns a batch DataFrame. Parameters default to the production settings
(zoom 23, 20 s windows sliding 2 s for counts, 4 s windows for occupancy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.functions.timefn import epoch_ms
from tilewise.operators import reports as rep
from tilewise.operators import windows as win
from tilewise.sources.tables import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_reports")


def count_per_tile(spark: SparkSession, tables_dir: str, zoom: int = 23, length_ms: int = 20000,
                   slide_ms: int = 2000) -> DataFrame:
    """Exact distinct vehicles per tile in each 20 s window sliding every 2 s."""
    return win.count_per_tile(_reports(spark, tables_dir), zoom, length_ms, slide_ms)


def count_per_tile_fix_time(spark: SparkSession, tables_dir: str, zoom: int = 23) -> DataFrame:
    """Distinct vehicles per tile and window by the time of the position fix.

    Fix time is arrival minus the report's age, so delayed reports land in the
    window they describe.
    """
    r = _reports(spark, tables_dir).filter(F.col("seconds_since_report").isNotNull())
    r = r.withColumn("fix_time", F.timestamp_millis(
        epoch_ms("arrival_time") - F.col("seconds_since_report").cast("long") * F.lit(1000)))
    return win.count_per_tile(r, zoom, t_col="fix_time")


def filled_tiles(spark: SparkSession, tables_dir: str, zoom: int = 23) -> DataFrame:
    """Sorted set of occupied tiles in each 4 s window sliding every 2 s."""
    return win.filled_tiles(_reports(spark, tables_dir), zoom)


def filled_tiles_exploded(spark: SparkSession, tables_dir: str, zoom: int = 23) -> DataFrame:
    """Occupied tiles per 4 s window, one row per (window, tile), with vehicles."""
    return win.filled_tiles_exploded(_reports(spark, tables_dir), zoom)


def filled_tiles_changes(spark: SparkSession, tables_dir: str, zoom: int = 23) -> DataFrame:
    """Tiles entering or leaving occupancy between consecutive 4 s windows."""
    return win.filled_tiles_changes(_reports(spark, tables_dir), zoom)


def count_change_feed(spark: SparkSession, tables_dir: str, zoom: int = 23) -> DataFrame:
    """Windows where a tile's distinct-vehicle count changes from the previous slide."""
    return win.count_change_feed(_reports(spark, tables_dir), zoom)


def multi_zoom_counts(spark: SparkSession, tables_dir: str, zooms=(14, 17, 20, 23)) -> DataFrame:
    """Distinct vehicles per tile and 20 s window at several zooms at once."""
    return win.multi_zoom_counts(_reports(spark, tables_dir), zooms)


def tile_pyramid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and distinct vehicles per tile at every zoom 0 to 23."""
    return win.tile_pyramid_counts(_reports(spark, tables_dir))


def tile_hourly_heatmap(spark: SparkSession, tables_dir: str, zoom: int = 16) -> DataFrame:
    """Hourly reports and distinct vehicles per zoom-16 tile."""
    return win.tile_hourly_heatmap(_reports(spark, tables_dir), zoom)


def hot_tiles_top_k(spark: SparkSession, tables_dir: str, zoom: int = 18, k: int = 10) -> DataFrame:
    """The k busiest zoom-18 tiles per 20 s window."""
    return win.hot_tiles_top_k(_reports(spark, tables_dir), zoom, k)


def sliding_windows(spark: SparkSession, tables_dir: str, length_ms: int = 20000, slide_ms: int = 2000) -> DataFrame:
    """Every report placed in each sliding window that holds it."""
    r = rep.distinct_reports(_reports(spark, tables_dir).select("report_id", "arrival_time"))
    r = r.withColumn("t_ms", epoch_ms("arrival_time"))
    return win.sliding_windows(r, "t_ms", length_ms, slide_ms).select("report_id", "window_start", "window_end")


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reports as enriched events, arrival time as the clock."""
    r = rep.distinct_reports(_reports(spark, tables_dir))
    return rep.enrich_events(r)


def to_storage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events with the stored table's snake_case column names."""
    return rep.to_storage_columns(enrich_events(spark, tables_dir))


def assign_tile_xy(spark: SparkSession, tables_dir: str, zoom: int = 23) -> DataFrame:
    """Tile column and row of every report."""
    return rep.assign_tile_xy(_reports(spark, tables_dir), zoom)


def assign_quadkeys(spark: SparkSession, tables_dir: str, zoom: int = 23) -> DataFrame:
    """Quadkey of every report."""
    return rep.assign_quadkeys(_reports(spark, tables_dir), zoom)


def stamp_arrival(spark: SparkSession, tables_dir: str, replay: bool = False) -> DataFrame:
    """Every report stamped with processing time (or its arrival time in replay)."""
    r = rep.distinct_reports(_reports(spark, tables_dir).select("report_id", "arrival_time"))
    return rep.stamp_arrival(r, "arrival_time" if replay else None).select("report_id", "stamped_ms")
