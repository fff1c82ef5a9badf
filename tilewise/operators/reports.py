"""Operators on position reports: de-duplication, usability, enrichment.

Landed reports arrive at least once: copies share ``report_id``. Operators
that emit one row per report or count reports remove copies first with
:func:`distinct_reports`, which shuffles on ``report_id`` (evenly spread, with
map-side combining) before any grouping on skewed keys such as a vehicle or a
tile. Operators that only count distinct vehicles skip that step, because
copies cannot change a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewise.functions import tiles as tf
from tilewise.functions.timefn import epoch_ms


def distinct_reports(reports: DataFrame, key: str = "report_id") -> DataFrame:
    """One row per report id.

    Landed copies of a report are identical in every column, so a plain
    ``distinct`` over the selected columns (which must include ``key``) keeps
    one row per id. It plans as a hash aggregate with map-side combining; a
    keyed ``dropDuplicates`` would need a sort-based aggregate for string
    columns. Row filters commute with it, so callers filter first and let the
    filter reach the scan.
    """
    if key not in reports.columns:
        raise ValueError(f"{key} must be among the columns to de-duplicate")
    return reports.distinct()


BROADCAST_ROWS = 4_000_000  # of a few numbers each: some hundred MB in memory


def broadcast_up_to(small: DataFrame, rows: int, most: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcasting if it has no more than ``most`` rows; ``rows`` is their number.

    Reports are looked up at many zooms at once, so shuffling them for such a join costs far
    more than a copy of the other side, even where that is larger than Spark would broadcast unasked.
    """
    return F.broadcast(small) if rows <= most else small


def is_used(id_col: str = "id", lat: str = "latitude", lon: str = "longitude") -> Column:
    """A report is usable for tiling when it names a vehicle and has a position."""
    return F.col(id_col).isNotNull() & tf.usable_point(lat, lon)


def with_tile_xy(df: DataFrame, zoom: int = 23, lat: str = "latitude", lon: str = "longitude",
                 edges: str = "wrap", x_col: str = "tile_x", y_col: str = "tile_y") -> DataFrame:
    """Add the tile column and row of each point at ``zoom`` (both null unless both coordinates are usable)."""
    tf.check_zoom(zoom)
    ok = tf.usable_point(lat, lon)
    return df.withColumns({x_col: F.when(ok, tf.tile_x(lon, zoom, edges)),
                           y_col: F.when(ok, tf.tile_y(lat, zoom, edges))})


def with_tile_code(df: DataFrame, zoom: int = 23, lat: str = "latitude", lon: str = "longitude",
                   out: str = "tile_code") -> DataFrame:
    """Add the Morton code of each point's tile at ``zoom`` (null without a position)."""
    tmp_x, tmp_y = f"_{out}_x", f"_{out}_y"
    return with_morton(with_tile_xy(df, zoom, lat, lon, "wrap", tmp_x, tmp_y), tmp_x, tmp_y, out).drop(tmp_x, tmp_y)


def with_morton(df: DataFrame, x: str, y: str, out: str) -> DataFrame:
    """Add the Morton code of columns ``x`` and ``y``."""
    return df.withColumn(out, tf.morton(x, y))


def with_quadkey(df: DataFrame, zoom: int = 23, lat: str = "latitude", lon: str = "longitude",
                 out: str = "quad_key") -> DataFrame:
    """Add each point's quadkey at ``zoom`` (null for a null or NaN coordinate)."""
    code = f"_{out}_code"
    return (with_tile_code(df, zoom, lat, lon, code)
            .withColumn(out, tf.quadkey_from_code(code, zoom))
            .drop(code))


def assign_tile_xy(reports: DataFrame, zoom: int = 23) -> DataFrame:
    """One row per report: ``report_id, tile_x, tile_y`` at ``zoom`` (edges wrap)."""
    base = distinct_reports(reports.select("report_id", "latitude", "longitude"))
    return with_tile_xy(base, zoom).select("report_id", "tile_x", "tile_y")


def assign_quadkeys(reports: DataFrame, zoom: int = 23) -> DataFrame:
    """One row per report: ``report_id, quad_key`` at ``zoom``."""
    base = distinct_reports(reports.select("report_id", "latitude", "longitude"))
    return with_quadkey(base, zoom).select("report_id", "quad_key")


def stamp_arrival(df: DataFrame, clock: str | None = None, out: str = "stamped_ms") -> DataFrame:
    """Stamp rows with processing time in epoch ms.

    With ``clock=None`` the value is the batch's wall clock (one value per
    batch, fixed when the query runs); with a timestamp column it replays that
    clock instead, which makes reruns reproducible.
    """
    value = F.unix_millis(F.current_timestamp()) if clock is None else epoch_ms(clock)
    return df.withColumn(out, value)


def enrich_events(reports: DataFrame, zoom: int = 23, clock: str | None = "arrival_time",
                  keep: tuple[str, ...] = ("report_id",)) -> DataFrame:
    """Raw reports -> enriched events.

    Renames ``run_id``/``route_id`` to ``runId``/``routeId``, drops
    ``seconds_since_report``, adds ``timestamp`` (epoch ms from ``clock``, or the
    wall clock when ``clock`` is None) and the zoom-``zoom`` ``quadKey``. Values
    are kept exactly; rows are not filtered. ``keep`` names extra columns to
    carry along in front.
    """
    stamped = stamp_arrival(reports, clock, "timestamp")
    keyed = with_quadkey(stamped, zoom, out="quadKey")
    return keyed.select(
        *keep, "id", F.col("run_id").alias("runId"), "latitude", "longitude", "heading",
        "predictable", F.col("route_id").alias("routeId"), "timestamp", "quadKey",
    )


def to_storage_columns(events: DataFrame) -> DataFrame:
    """Rename enriched-event columns to the stored table's snake_case names."""
    from tilewise.schemas import STORAGE_RENAMES
    present = {k: v for k, v in STORAGE_RENAMES.items() if k in events.columns}
    return events.withColumnsRenamed(present)
