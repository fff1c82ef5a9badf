"""Sliding-window operators: distinct vehicles per tile, occupied tiles, feeds.

Windows are ``[end - length, end)`` in epoch ms with ``end`` a multiple of the
slide, so a row at ``t`` lies in ``length / slide`` windows. On batch input a
row is expanded into its window ends with ``explode(sequence(...))`` and then
aggregated; Spark plans an exact distinct count with map-side de-duplication
of ``(key, end, id)`` and a single shuffle on ``(key, end)``. On streaming
input the same operators use ``F.window`` with a watermark, so state expires.
Exact distinct counts on batches avoid a distinct aggregation altogether (see
:func:`distinct_per_window`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewise.functions import tiles as tf
from tilewise.functions.timefn import check_window, epoch_ms, slot, window_end_slots, window_spec
from tilewise.operators.reports import distinct_reports, is_used, with_tile_code


def sliding_windows(df: DataFrame, t_ms: str = "t_ms", length_ms: int = 20000, slide_ms: int = 2000,
                    start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window holding it), with window bounds as UTC timestamps."""
    k = check_window(length_ms, slide_ms)
    ends = (df.withColumn("_end_ms", F.explode(window_end_slots(slot(t_ms, slide_ms), k)))
            .withColumn("_end_ms", F.col("_end_ms") * F.lit(slide_ms)))
    return (ends.withColumn(start, F.timestamp_millis(F.col("_end_ms") - F.lit(length_ms)))
            .withColumn(end, F.timestamp_millis("_end_ms"))
            .drop("_end_ms"))


def window_ends(df: DataFrame, t_ms: str = "t_ms", length_ms: int = 20000, slide_ms: int = 2000,
                out: str = "timestamp") -> DataFrame:
    """Expand each row into the ends (epoch ms) of the windows that hold it."""
    k = check_window(length_ms, slide_ms)
    return (df.withColumn(out, F.explode(window_end_slots(slot(t_ms, slide_ms), k)))
            .withColumn(out, F.col(out) * F.lit(slide_ms)))


# Consecutive window ends that a batch counts in one row: by default, and at most (the bits of a long).
GROUP_SLOTS, MOST_SLOTS = 20, 60


def _end_bits(df: DataFrame, cols: list, t_ms: str, length_ms: int, slide_ms: int, n: int, lead: int = 0) -> DataFrame:
    """``cols``, and the window ends that hold each row as ``_bits`` of the groups ``_block`` of ``n`` ends.

    Bit ``i`` of block ``b`` is the end of slot ``b * n - lead + i``, so ``lead`` ends of the block before are repeated.
    """
    k = check_window(length_ms, slide_ms)
    block = lambda end: F.floor(end / F.lit(n)).cast("long")
    first, last = F.col("_slot") + F.lit(1), F.col("_slot") + F.lit(k)
    placed = df.select(*cols, slot(t_ms, slide_ms).alias("_slot")).select(
        "*", F.explode(F.sequence(block(first), block(last + F.lit(lead)))).alias("_block"))
    start = F.col("_block") * F.lit(n) - F.lit(lead)
    up_to = lambda end: F.call_function("shiftleft", F.lit(1).cast("long"), F.least(F.greatest(end - start, F.lit(0)), F.lit(n + lead)).cast("int"))
    return placed.withColumn("_bits", up_to(last + F.lit(1)) - up_to(first)).drop("_slot")


def window_counts(df: DataFrame, keys: list[str], id_col: str, t_ms: str, length_ms: int, slide_ms: int, n: int,
                   lead: int = 0, fresh: str | None = None, together: list[str] | None = None,
                   expand: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``keys, _block, _counts``: distinct ids per key at each end of a block (see :func:`_end_bits`).

    With ``fresh``, ``_fresh`` has the bits of the ends that hold a row marked by that column.

    Where a row counts for several keys, ``expand`` makes the rows with ``keys`` out of the others. It runs after
    the shuffle, which deals out each row once, by its block and the columns ``together`` (default: the id).
    If those are among the keys, counting needs no other shuffle.
    """
    marked = [] if fresh is None else [F.col(fresh).alias("_marked")]
    cols = keys if expand is None else [c for c in df.columns if c not in (id_col, t_ms, fresh)]
    placed = _end_bits(df, [*cols, F.col(id_col).alias("_id"), *marked], t_ms, length_ms, slide_ms, n, lead)
    if expand is not None:
        # A fixed number: partitions joined for their small size now would be large after ``expand``.
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        placed = expand(placed.repartition(partitions, *(together or ["_id"]), "_block"))
    new = [F.bit_or(F.when(F.col("_marked"), F.col("_bits")).otherwise(F.lit(0).cast("long"))).alias("_fresh")] if marked else []
    held = placed.groupBy(*keys, "_id", "_block").agg(F.bit_or("_bits").alias("_ends"), *new)
    # Two ends share one sum, each with 32 bits of it.
    half = (n + lead + 1) // 2
    bit = lambda i: F.shiftright("_ends", i).bitwiseAND(F.lit(1))
    sums = held.groupBy(*keys, "_block").agg(*[F.sum(bit(i) + F.shiftleft(bit(i + half), 32)).alias(f"_n{i}") for i in range(half)],
                                             *([F.bit_or("_fresh").alias("_fresh")] if marked else []))
    low, high = lambda i: F.col(f"_n{i}").bitwiseAND(F.lit((1 << 32) - 1)), lambda i: F.shiftright(f"_n{i}", 32)
    counts = F.array(*[low(i) if i < half else high(i - half) for i in range(n + lead)])
    return sums.select(*keys, "_block", counts.alias("_counts"), *(["_fresh"] if marked else []))


def distinct_per_window(df: DataFrame, keys: list[str], id_col: str = "id", t_ms: str = "t_ms",
                        length_ms: int = 20000, slide_ms: int = 2000, out: str = "value",
                        watermark_ms: int | None = None, group_slots: int = GROUP_SLOTS,
                        fresh: str | None = None, together: list[str] | None = None,
                        expand: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Exact number of distinct ``id_col`` per key and window.

    Returns ``keys..., timestamp (window end ms), out``. Groups without rows
    give no row.

    On a batch the count needs no distinct aggregation. Window ends are taken
    ``group_slots`` (60 at most) at a time: the ends that hold an id are the bits of one
    number, which combine map-side however often the id reports, and each bit is
    then summed over the ids. Ends become rows of their own only after the last shuffle.
    ``fresh`` names a boolean column of a batch: only windows that hold a row marked by it are returned.
    ``together`` and ``expand`` are for batches whose rows count for several keys: see :func:`window_counts`.

    On a stream, one id set is kept per open window and windows expire after
    ``watermark_ms`` (``None``, the default: never, so late rows still count).
    """
    k = check_window(length_ms, slide_ms)
    if df.isStreaming:
        length, slide = window_spec(length_ms, slide_ms)
        ts = F.timestamp_millis(F.col(t_ms))
        timed = df.withColumn("_event_time", ts)
        if watermark_ms is not None:
            timed = timed.withWatermark("_event_time", f"{watermark_ms} milliseconds")
        agg = (timed.groupBy(F.window("_event_time", length, slide).alias("_w"), *keys)
               .agg(F.size(F.collect_set(id_col)).cast("long").alias(out)))
        return agg.select(*keys, F.unix_millis(F.col("_w.end")).alias("timestamp"), out)
    n = min(group_slots, MOST_SLOTS)
    blocks = window_counts(df, keys, id_col, t_ms, length_ms, slide_ms, n, fresh=fresh, together=together, expand=expand)
    counts = blocks.select("*", F.posexplode("_counts").alias("_i", out)).filter(F.col(out) > 0)
    if fresh is not None:
        counts = counts.filter(F.call_function("shiftright", F.col("_fresh"), F.col("_i")).bitwiseAND(F.lit(1)) == 1)
    return counts.select(*keys, ((F.col("_block") * F.lit(n) + F.col("_i")) * F.lit(slide_ms)).alias("timestamp"), out)


def _used_tiles(reports: DataFrame, zoom: int, t_col: str = "arrival_time") -> DataFrame:
    """Usable reports as ``(tile_code, id, t_ms)``."""
    tf.check_zoom(zoom)
    used = reports.filter(is_used()).select("id", "latitude", "longitude", epoch_ms(t_col).alias("t_ms"))
    return with_tile_code(used, zoom).select("tile_code", "id", "t_ms")


def count_per_tile(reports: DataFrame, zoom: int = 23, length_ms: int = 20000, slide_ms: int = 2000,
                   t_col: str = "arrival_time", watermark_ms: int | None = None) -> DataFrame:
    """Exact distinct vehicles per tile per sliding window: ``tile, value, timestamp``.

    A vehicle counts once per tile but in every tile it visited in the window.
    Empty tiles give no row. Report copies change nothing. On a batch, reports are shuffled once, by tile and time.
    """
    counts = distinct_per_window(_used_tiles(reports, zoom, t_col), ["tile_code"], "id", "t_ms",
                                 length_ms, slide_ms, "value", watermark_ms, together=["tile_code"], expand=lambda rows: rows)
    return counts.select(tf.quadkey_from_code("tile_code", zoom).alias("tile"), "value", "timestamp")


def filled_tiles_exploded(reports: DataFrame, zoom: int = 23, length_ms: int = 4000, slide_ms: int = 2000,
                          t_col: str = "arrival_time") -> DataFrame:
    """Occupied tiles per window as rows: ``timestamp, tile, vehicles``."""
    counts = distinct_per_window(_used_tiles(reports, zoom, t_col), ["tile_code"], "id", "t_ms",
                                 length_ms, slide_ms, "vehicles")
    return counts.select("timestamp", tf.quadkey_from_code("tile_code", zoom).alias("tile"), "vehicles")


def filled_tiles(reports: DataFrame, zoom: int = 23, length_ms: int = 4000, slide_ms: int = 2000,
                 t_col: str = "arrival_time", watermark_ms: int | None = None) -> DataFrame:
    """The sorted set of occupied tiles per window: ``set, timestamp``.

    One row per window with at least one usable report. The set is held in a
    single row per window (the published record format); use
    :func:`filled_tiles_exploded` where a window may hold very many tiles.
    """
    used = _used_tiles(reports, zoom, t_col)
    if used.isStreaming:
        length, slide = window_spec(length_ms, slide_ms)
        timed = used.withColumn("_event_time", F.timestamp_millis("t_ms"))
        if watermark_ms is not None:
            timed = timed.withWatermark("_event_time", f"{watermark_ms} milliseconds")
        agg = (timed.groupBy(F.window("_event_time", length, slide).alias("_w"))
               .agg(F.collect_set("tile_code").alias("_codes")))
        return agg.select(
            F.array_sort(F.transform("_codes", lambda c: tf.quadkey_from_code(c, zoom))).alias("set"),
            F.unix_millis(F.col("_w.end")).alias("timestamp"))
    ends = window_ends(used.select("tile_code", "t_ms"), "t_ms", length_ms, slide_ms)
    tiles = ends.select("timestamp", tf.quadkey_from_code("tile_code", zoom).alias("tile"))
    return tiles.groupBy("timestamp").agg(F.array_sort(F.collect_set("tile")).alias("set")).select("set", "timestamp")


def filled_tiles_changes(reports: DataFrame, zoom: int = 23, length_ms: int = 4000, slide_ms: int = 2000,
                         t_col: str = "arrival_time") -> DataFrame:
    """Change feed of occupied tiles between consecutive windows.

    ``entered`` when a tile is occupied at ``e`` but not at ``e - slide``,
    ``left`` for the reverse, including the window after the last report.
    Ends are taken some at a time as the bits of one number per tile, along with the end
    before them, so one aggregation finds all changes.
    """
    n = GROUP_SLOTS
    used = _used_tiles(reports, zoom, t_col)
    occ = _end_bits(used, ["tile_code"], "t_ms", length_ms, slide_ms, n, lead=1).groupBy("tile_code", "_block").agg(
        F.bit_or("_bits").alias("_ends"))
    bit = lambda i: F.call_function("shiftright", F.col("_ends"), i).bitwiseAND(F.lit(1))
    steps = occ.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).filter(bit(F.col("_i")) != bit(F.col("_i") + F.lit(1)))
    return steps.select(
        ((F.col("_block") * F.lit(n) + F.col("_i")) * F.lit(slide_ms)).alias("timestamp"), tf.quadkey_from_code("tile_code", zoom).alias("tile"),
        F.when(bit(F.col("_i") + F.lit(1)) == 1, F.lit("entered")).otherwise(F.lit("left")).alias("change"))


def count_change_feed(reports: DataFrame, zoom: int = 23, length_ms: int = 20000, slide_ms: int = 2000,
                      t_col: str = "arrival_time") -> DataFrame:
    """Per tile, windows whose distinct-vehicle count differs from the previous slide.

    A missing (tile, window) counts as 0, so a tile that empties gets a row
    with value 0. Returns ``tile, timestamp, value, previous, delta``.
    """
    n = GROUP_SLOTS
    blocks = window_counts(_used_tiles(reports, zoom, t_col), ["tile_code"], "id", "t_ms", length_ms, slide_ms, n, lead=1)
    # The first count of a block is the last one of the block before.
    pairs = F.arrays_zip(F.slice("_counts", 2, n).alias("value"), F.slice("_counts", 1, n).alias("previous"))
    steps = blocks.select("tile_code", "_block", F.posexplode(pairs).alias("_i", "_c")).select("tile_code", "_block", "_i", "_c.*")
    return steps.filter(F.col("value") != F.col("previous")).select(
        tf.quadkey_from_code("tile_code", zoom).alias("tile"), ((F.col("_block") * F.lit(n) + F.col("_i")) * F.lit(slide_ms)).alias("timestamp"),
        "value", "previous", (F.col("value") - F.col("previous")).alias("delta"))


def multi_zoom_counts(reports: DataFrame, zooms=(14, 17, 20, 23), length_ms: int = 20000,
                      slide_ms: int = 2000, t_col: str = "arrival_time") -> DataFrame:
    """Distinct vehicles per (zoom, tile, window) for several zooms in one pass.

    Tiles are computed once at the finest zoom; coarser tiles are bit-shifted
    ancestors, so a coarse tile is always the prefix of the fine one. Reports are dealt
    out once, by their coarsest tile, and take on the other zooms only there.
    """
    zooms = sorted({tf.check_zoom(z) for z in zooms})
    top = zooms[-1]
    base = _used_tiles(reports, top, t_col).withColumn("_coarsest", tf.parent_code("tile_code", top, zooms[0]))

    def per_zoom(rows: DataFrame) -> DataFrame:
        levels = rows.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
        return levels.withColumn("tile_code", tf.parent_code("tile_code", top, F.col("zoom")))

    counts = distinct_per_window(base, ["_coarsest", "zoom", "tile_code"], "id", "t_ms", length_ms, slide_ms, "value",
                                 together=["_coarsest"], expand=per_zoom)
    return counts.select("zoom", tf.quadkey_from_code("tile_code", "zoom").alias("tile"), "value", "timestamp")


def tile_pyramid_counts(reports: DataFrame, max_zoom: int = 23) -> DataFrame:
    """Reports and distinct vehicles per tile at every zoom ``0 .. max_zoom``.

    Reports are de-duplicated on ``report_id`` first (an even shuffle), then
    folded to ``(tile, vehicle)`` at the finest zoom before the 24-way
    expansion, so a parked vehicle that sends a large share of all rows
    collapses map-side instead of landing in one task. All tiles of a vehicle are
    then together, so the expanded rows are folded before they are shuffled.
    """
    tf.check_zoom(max_zoom)
    used = distinct_reports(reports.select("report_id", "id", "latitude", "longitude").filter(is_used()))
    fine = with_tile_code(used, max_zoom).groupBy("tile_code", "id").agg(F.count(F.lit(1)).alias("n"))
    # A fixed number: partitions joined for their small size now would be large after the expansion.
    partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = fine.repartition(partitions, "id").select("id", "n", "tile_code", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    levels = levels.withColumn("tile_code", tf.parent_code("tile_code", max_zoom, F.col("zoom")))
    visits = levels.groupBy("zoom", "tile_code", "id").agg(F.sum("n").alias("n"))
    agg = visits.groupBy("zoom", "tile_code").agg(F.sum("n").alias("reports"), F.count("*").alias("vehicles"))
    return agg.select("zoom", tf.quadkey_from_code("tile_code", "zoom").alias("tile"), "reports", "vehicles")


def tile_hourly_heatmap(reports: DataFrame, zoom: int = 16) -> DataFrame:
    """Reports and distinct vehicles per (hour, tile)."""
    used = distinct_reports(reports.select("report_id", "id", "latitude", "longitude", "arrival_time").filter(is_used()))
    coded = with_tile_code(used, zoom).withColumn("hour", F.date_trunc("hour", "arrival_time"))
    agg = coded.groupBy("hour", "tile_code").agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("id").alias("vehicles"))
    return agg.select("hour", tf.quadkey_from_code("tile_code", zoom).alias("tile"), "reports", "vehicles")


def hot_tiles_top_k(reports: DataFrame, zoom: int = 18, k: int = 10, length_ms: int = 20000,
                    slide_ms: int = 2000) -> DataFrame:
    """The ``k`` busiest tiles per window by distinct vehicles (ties by tile).

    Tiles are ranked on their Morton codes, which order like their quadkeys at
    one zoom, and only the kept rows are rendered. The rank filter lets Spark
    keep a top-``k`` per window on each task before the shuffle by window.
    """
    counts = distinct_per_window(_used_tiles(reports, zoom), ["tile_code"], "id", "t_ms", length_ms, slide_ms, "value")
    w = Window.partitionBy("timestamp").orderBy(F.col("value").desc(), F.col("tile_code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("timestamp", "rank", tf.quadkey_from_code("tile_code", zoom).alias("tile"), "value")


def approx_count_per_tile(reports: DataFrame, zoom: int = 23, length_ms: int = 20000, slide_ms: int = 2000,
                          lg_config_k: int = 15) -> DataFrame:
    """HyperLogLog sketch estimate of distinct vehicles per tile and window.

    Same (tile, window) rows as :func:`count_per_tile`. Each group keeps a
    DataSketches HLL sketch (a short coupon list while small, at most
    ``2^lg_config_k`` registers when large) instead of its id set, so state
    stays bounded however many vehicles pass. Reports are shuffled before they are
    entered in their windows, so sketches stay where they are made.
    """
    n = GROUP_SLOTS
    partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = _end_bits(_used_tiles(reports, zoom), ["tile_code", "id"], "t_ms", length_ms, slide_ms, n).repartition(partitions, "tile_code", "_block")
    ends = placed.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).filter(
        F.call_function("shiftright", F.col("_bits"), F.col("_i")).bitwiseAND(F.lit(1)) == 1)
    est = F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).cast("double")
    agg = ends.groupBy("tile_code", "_block", "_i").agg(est.alias("value")).withColumn(
        "timestamp", (F.col("_block") * F.lit(n) + F.col("_i")) * F.lit(slide_ms))
    return agg.select(tf.quadkey_from_code("tile_code", zoom).alias("tile"), "timestamp", "value")
