"""Per-vehicle analytics over de-duplicated position reports.

A vehicle is an exact ``id`` string; its reports are ordered by
``(arrival_time, report_id)``. Sequence operators use the balanced scans of
:mod:`tilewise.operators.sequences`, split into ``bucket_ms`` slices of
arrival time, so a vehicle that sends a large share of all reports is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewise.functions import tiles as tf
from tilewise.functions.timefn import epoch_ms
from tilewise.operators import sequences as seq
from tilewise.operators.reports import distinct_reports, is_used, with_quadkey, with_tile_code

ORDER = ["arrival_time", "report_id"]
DEFAULT_BUCKET_MS = 10 * 60 * 1000
EARTH_RADIUS_M = 6371008.8


def used(reports: DataFrame, *cols: str) -> DataFrame:
    """Distinct usable reports (id and a position), keeping the named columns."""
    keep = list(dict.fromkeys(["report_id", "id", "arrival_time", "latitude", "longitude", *cols]))
    return distinct_reports(reports.select(*keep).filter(is_used()))


def _bucket(bucket_ms: int):
    return seq.time_bucket("arrival_time", bucket_ms)


def legs(located: DataFrame, cols: list[str], bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each report of ``located`` that comes later than the vehicle's previous one, with the way between them.

    Adds ``distance_m`` (haversine), ``seconds``, ``speed_kmh`` and the previous report's ``prev_`` values
    of ``cols``. Pairs with equal arrival time are no legs.
    """
    prev = seq.with_previous(located, ["id"], ORDER, ["latitude", "longitude", "arrival_time", *cols], _bucket(bucket_ms))
    seconds = (F.unix_micros("arrival_time") - F.unix_micros("prev_arrival_time")) / F.lit(1e6)
    dist = tf.haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude", EARTH_RADIUS_M)
    out = prev.filter(F.col("has_previous")).withColumns({"distance_m": dist, "seconds": seconds})
    return out.filter(F.col("seconds") > 0).withColumn("speed_kmh", F.col("distance_m") / F.col("seconds") * F.lit(3.6))


def vehicle_speeds(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Speed between each used report and the vehicle's previous one."""
    return legs(used(reports), [], bucket_ms).select("id", "report_id", "distance_m", "seconds", "speed_kmh")


def run_distances(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Distance, report count and duration per run ``(id, run_id)``."""
    r = used(reports, "run_id").filter(F.col("run_id").isNotNull())
    prev = seq.with_previous(r, ["id", "run_id"], ORDER, ["latitude", "longitude"], _bucket(bucket_ms))
    leg = F.when(F.col("has_previous"),
                 tf.haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude", EARTH_RADIUS_M)
                 ).otherwise(F.lit(0.0))
    agg = prev.withColumn("_leg", leg).groupBy("id", "run_id").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("_leg").alias("distance_m"),
        F.min("arrival_time").alias("_first"), F.max("arrival_time").alias("_last"))
    return agg.select("id", "run_id", "reports", "distance_m",
                      ((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)).alias("duration_s"))


def vehicle_tile_transitions(reports: DataFrame, zoom: int = 18, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Counts of moves between tiles over consecutive used reports of a vehicle."""
    r = with_tile_code(used(reports), zoom)
    prev = seq.with_previous(r, ["id"], ORDER, ["tile_code"], _bucket(bucket_ms))
    moves = prev.filter(F.col("has_previous") & (F.col("prev_tile_code") != F.col("tile_code")))
    agg = moves.groupBy("prev_tile_code", "tile_code").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("vehicles"))
    return agg.select(tf.quadkey_from_code("prev_tile_code", zoom).alias("from_tile"),
                      tf.quadkey_from_code("tile_code", zoom).alias("to_tile"), "transitions", "vehicles")


def vehicle_dwell_per_tile(reports: DataFrame, zoom: int = 18, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Visits: maximal runs of consecutive used reports of a vehicle in one tile."""
    r = with_tile_code(used(reports), zoom)
    visits = seq.with_segments(r, ["id"], ORDER, ["tile_code"], _bucket(bucket_ms),
                               lambda cur, prev: prev["tile_code"].isNull() | (cur["tile_code"] != prev["tile_code"]),
                               "visit")
    agg = visits.groupBy("id", "visit").agg(
        F.min_by("report_id", F.struct(*ORDER)).alias("first_report_id"), F.first("tile_code").alias("tile_code"),
        F.min("arrival_time").alias("entered"), F.max("arrival_time").alias("left"),
        F.count(F.lit(1)).alias("reports"))
    return agg.select("id", "first_report_id", tf.quadkey_from_code("tile_code", zoom).alias("tile"), "entered", "left",
                      "reports", (epoch_ms("left") - epoch_ms("entered")).alias("dwell_ms"))


def vehicle_sessions(reports: DataFrame, gap_ms: int = 5 * 60 * 1000, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Sessions of a vehicle's reports separated by silences longer than ``gap_ms``."""
    r = distinct_reports(reports.select("report_id", "id", "arrival_time").filter(F.col("id").isNotNull()))

    def starts(cur, prev):
        gap = F.unix_micros(cur["arrival_time"]) - F.unix_micros(prev["arrival_time"])
        return prev["arrival_time"].isNull() | (gap > F.lit(gap_ms * 1000))

    sessions = seq.with_segments(r, ["id"], ORDER, ["arrival_time"], _bucket(bucket_ms), starts, "session")
    agg = sessions.groupBy("id", "session").agg(
        F.min("arrival_time").alias("session_start"), F.max("arrival_time").alias("session_end"),
        F.count(F.lit(1)).alias("reports"))
    return agg.select("id", "session_start", "session_end", "reports")


def vehicle_last_position(reports: DataFrame, zoom: int = 23) -> DataFrame:
    """The latest used report of every vehicle, with its tile.

    ``max_by`` combines map-side, so a vehicle with many reports costs one row
    per task before the shuffle.
    """
    r = used(reports, "heading", "route_id")
    cols = ["report_id", "arrival_time", "latitude", "longitude", "heading", "route_id"]
    last = r.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct(*ORDER)).alias("_last"))
    flat = last.select("id", *[F.col(f"_last.{c}").alias(c) for c in cols])
    return with_quadkey(flat, zoom)


def vehicle_tracks(reports: DataFrame) -> DataFrame:
    """Each ``(id, run_id)`` group's points in order as an array of structs.

    The output holds one row per run, so each run's points are gathered in one
    task by definition; runs are bounded by a trip's length.
    """
    r = used(reports, "run_id", "heading")
    pts = F.struct("arrival_time", "report_id", "latitude", "longitude", "heading")
    agg = r.groupBy("id", "run_id").agg(F.array_sort(F.collect_list(pts)).alias("_pts"))
    points = F.transform("_pts", lambda p: F.struct(
        p["report_id"].alias("report_id"), p["arrival_time"].alias("arrival_time"), p["latitude"].alias("latitude"),
        p["longitude"].alias("longitude"), p["heading"].alias("heading")))
    return agg.select("id", "run_id", points.alias("points"), F.size("_pts").cast("long").alias("reports"))


def run_summaries(reports: DataFrame, zoom: int = 18) -> DataFrame:
    """Per run: first and last arrival, reports, distinct tiles, and the most frequent route."""
    r = with_tile_code(used(reports, "run_id", "route_id").filter(F.col("run_id").isNotNull()), zoom)
    base = r.groupBy("id", "run_id").agg(
        F.min("arrival_time").alias("first_seen"), F.max("arrival_time").alias("last_seen"),
        F.count(F.lit(1)).alias("reports"), F.count_distinct("tile_code").alias("tiles"))
    per_route = (r.filter(F.col("route_id").isNotNull()).groupBy("id", "run_id", "route_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    main = per_route.groupBy("id", "run_id").agg(
        F.min_by("route_id", F.struct((-F.col("n")).alias("neg_n"), F.col("route_id"))).alias("route_id"))
    return base.join(main, ["id", "run_id"], "left").select(
        "id", "run_id", "first_seen", "last_seen", "reports", "tiles", "route_id")


def late_report_audit(reports: DataFrame, delay_ms: int = 2000, block: int = 100_000) -> DataFrame:
    """Reports more than ``delay_ms`` behind the event-time frontier of their partition.

    The frontier before a report is the greatest arrival time among reports of
    the same partition with a smaller offset; the scan runs over blocks of
    ``block`` offsets so a partition filled by one sender stays balanced.
    """
    r = distinct_reports(reports.select("report_id", "partition", "msg_offset", "arrival_time"))
    scanned = seq.with_prior_max(r.withColumn("_t", F.unix_micros("arrival_time")), ["partition"],
                                 ["msg_offset", "report_id"], "_t", seq.offset_bucket("msg_offset", block), "_frontier")
    late = scanned.filter(F.col("_frontier") - F.col("_t") > F.lit(delay_ms * 1000))
    return late.select("report_id", "partition", "msg_offset", "arrival_time",
                       F.floor((F.col("_frontier") - F.col("_t")) / F.lit(1000)).cast("long").alias("lateness_ms"))


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """Drop landing copies and producer retries, keeping each report's first delivery.

    Two rows are the same report when their eight payload fields are equal
    (nulls match nulls, NaN matches NaN, as Spark's grouping does). The kept row
    has the smallest ``(arrival_time, partition, msg_offset)``.
    """
    payload = ["id", "run_id", "latitude", "longitude", "heading", "seconds_since_report", "predictable", "route_id"]
    meta = ["report_id", "partition", "msg_offset", "arrival_time"]
    first = reports.groupBy(*payload).agg(
        F.min_by(F.struct(*meta), F.struct("arrival_time", "partition", "msg_offset", "report_id")).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in meta], *payload)


def position_problem() -> Column:
    """The first problem of a report, or null when it is valid."""
    required = ["id", "latitude", "longitude", "heading", "seconds_since_report", "predictable", "route_id"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    lat, lon, hd = F.col("latitude"), F.col("longitude"), F.col("heading")
    bad_coord = F.isnan(lat) | (lat < -90) | (lat > 90) | F.isnan(lon) | (lon < -180) | (lon > 180)
    bad_heading = F.isnan(hd) | (hd < 0) | (hd > 360)
    return (F.when(missing, F.lit("missing_field")).when(bad_coord, F.lit("bad_coordinate"))
            .when(bad_heading, F.lit("bad_heading")).when(F.col("seconds_since_report") < 0, F.lit("negative_age")))


def reject_out_of_range_positions(reports: DataFrame) -> DataFrame:
    """Each report's first problem (or null when valid)."""
    problem = position_problem()
    return distinct_reports(reports).select("report_id", problem.isNull().alias("valid"), problem.alias("problem"))


def write_validated(reports: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid reports on and rejected ones, with their problem, to a quarantine table."""
    checked = distinct_reports(reports).withColumn("problem", position_problem())
    checked.filter("problem is null").drop("problem").write.mode("append").parquet(valid_path)
    checked.filter("problem is not null").write.mode("append").parquet(quarantine_path)


def start_last_position(stream: DataFrame, table: str, checkpoint: str, zoom: int = 23,
                        trigger: dict | None = None):
    """Keep a current-position table up to date as reports stream in.

    Each batch appends its latest report per vehicle to a merge-on-read table;
    :func:`read_last_position` keeps the latest over all batches, so late
    reports never move a vehicle backwards.
    """
    from tilewise.sources import sinks

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_keyed_batch(vehicle_last_position(batch, zoom), table, batch_id)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def read_last_position(spark, table: str) -> DataFrame:
    """The current-position table written by :func:`start_last_position`."""
    from tilewise.sources import sinks
    cols = ["report_id", "arrival_time", "latitude", "longitude", "heading", "route_id", "quad_key"]
    return sinks.read_keyed_table(spark, table, ["id"], ["arrival_time", "report_id"], cols).select("id", *cols)
