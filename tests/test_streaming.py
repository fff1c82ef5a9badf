"""Streams against batch: every job's final output equals the batch result."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_frame
from tilewise.operators import messages as msg
from tilewise.operators import windows as win
from tilewise.operators.reports import with_quadkey
from tilewise.session import scratch_path
from tilewise.sources import sinks, topics
from tilewise.sources.tables import read_table, table_path
from tilewise.streaming import jobs, recount, replay


def _topic(spark, tables_dir, topic):
    return topics.read_topic(spark, table_path(tables_dir, "report_messages"), topic)


def test_count_job_equals_batch(spark, small_dir):
    streamed = replay.job_count_per_tile(spark, small_dir)
    events = msg.decode(_topic(spark, small_dir, "vehicle_events"), "vehicle_events").filter("valid")
    batch = win.distinct_per_window(events.select(F.col("quadKey").alias("tile"), "id", F.col("timestamp").alias("t_ms")),
                                    ["tile"], "id", "t_ms").select("tile", "value", "timestamp")
    assert_same_rows(spark_frame(streamed), spark_frame(batch))


def test_raw_to_stored_counts_equals_batch(spark, small_dir):
    stored = replay.raw_to_stored_counts(spark, small_dir)
    raw = msg.decode(_topic(spark, small_dir, "raw_vehicle_events"), "raw_vehicle_events",
                     keep=("partition", "msg_offset", "arrival_ms", "arrival_time")).filter("valid")
    tiles = with_quadkey(raw, 23, out="tile").select("tile", "id", F.col("arrival_ms").alias("t_ms"))
    batch = win.distinct_per_window(tiles, ["tile"], "id", "t_ms").select("tile", "value", "timestamp")
    assert_same_rows(spark_frame(stored), spark_frame(batch))


def test_upsert_tile_counts_equals_batch(spark, small_dir):
    streamed = replay.upsert_tile_counts(spark, small_dir)
    batch = win.count_per_tile(read_table(spark, small_dir, "position_reports"))
    assert_same_rows(spark_frame(streamed), spark_frame(batch))


def test_save_events_latest_delivery_wins(spark, small_dir):
    stored = replay.job_save_events(spark, small_dir)
    decoded = msg.decode(_topic(spark, small_dir, "vehicle_events"), "vehicle_events",
                         keep=("partition", "msg_offset", "arrival_ms", "arrival_time")).filter("valid")
    batch = jobs.latest_per_key(decoded, ["id", "timestamp"],
                                ["runId", "latitude", "longitude", "heading", "predictable", "routeId", "quadKey"])
    batch = batch.withColumnsRenamed({"runId": "run_id", "routeId": "route_id", "quadKey": "quad_key"})
    assert_same_rows(spark_frame(stored), spark_frame(batch.select(*stored.columns)))


def test_write_topic_survives_restart(spark, small_dir):
    base = scratch_path(spark, "restart")
    log = table_path(small_dir, "report_messages")
    for _ in range(2):
        src = topics.read_topic(spark, log, "vehicle_events", stream=True)
        q = sinks.write_topic_stream(src, f"{base}/topic", f"{base}/cp", "vehicle_events",
                                     trigger={"availableNow": True})
        q.awaitTermination()
    out = spark.read.parquet(f"{base}/topic")
    expected = _topic(spark, small_dir, "vehicle_events")
    assert out.count() == expected.count()
    assert out.select("value").exceptAll(expected.select("value")).count() == 0
    assert out.filter(F.col("msg_key").isNotNull()).count() == 0


def test_keyed_table_replay_changes_nothing(spark):
    base = scratch_path(spark, "upsert")
    b0 = spark.createDataFrame([("T", 1, 102000), ("U", 1, 104000)], "tile string, value long, timestamp long")
    b1 = spark.createDataFrame([("T", 2, 102000)], "tile string, value long, timestamp long")
    sinks.append_keyed_batch(b0, base, 0)
    sinks.append_keyed_batch(b1, base, 1)
    first = sorted(tuple(r) for r in sinks.read_keyed_table(spark, base, ["tile", "timestamp"], [], ["value"]).collect())
    sinks.append_keyed_batch(b1, base, 1)
    again = sorted(tuple(r) for r in sinks.read_keyed_table(spark, base, ["tile", "timestamp"], [], ["value"]).collect())
    assert first == again == [("T", 102000, 2), ("U", 104000, 1)]


def test_save_counts_latest_delivery_wins(spark, small_dir):
    stored = replay.job_save_counts(spark, small_dir)
    decoded = msg.decode(_topic(spark, small_dir, "counts_per_tile"), "counts_per_tile",
                         keep=("partition", "msg_offset", "arrival_ms", "arrival_time")).filter("valid")
    batch = jobs.latest_per_key(decoded, ["tile", "timestamp"], ["value"]).select("tile", "value", "timestamp")
    assert_same_rows(spark_frame(stored), spark_frame(batch))


def test_filled_tiles_job_equals_batch(spark, small_dir):
    streamed = replay.job_filled_tiles(spark, small_dir)
    events = msg.decode(_topic(spark, small_dir, "vehicle_events"), "vehicle_events").filter("valid")
    ends = win.window_ends(events.select("quadKey", F.col("timestamp").alias("t_ms")), "t_ms", 4000, 2000)
    batch = ends.groupBy("timestamp").agg(F.array_sort(F.collect_set("quadKey")).alias("set")).select("set", "timestamp")
    assert_same_rows(spark_frame(streamed), spark_frame(batch))


def test_quarantine_job_splits_every_message(spark, small_dir):
    out = replay.job_enrich_quarantine(spark, small_dir)
    raw = msg.decode(_topic(spark, small_dir, "raw_vehicle_events"), "raw_vehicle_events")
    assert out.count() == raw.count()
    assert out.filter("accepted").count() == raw.filter("valid").count()
    assert out.filter(~F.col("accepted") & (F.col("reason").isNull() | F.col("enriched").isNotNull())).count() == 0
    back = msg.decode(out.filter("accepted").select("partition", "msg_offset", F.col("enriched").alias("value")),
                      "vehicle_events")
    assert back.filter(~F.col("valid")).count() == 0


def test_append_stream_emits_only_final_windows(spark, small_dir):
    streamed = replay.count_per_tile_streaming(spark, small_dir)
    batch = win.count_per_tile(read_table(spark, small_dir, "position_reports"))
    assert streamed.count() > 0
    assert streamed.select("tile", "value", "timestamp").exceptAll(batch).count() == 0


def test_final_windows_are_appended_once_and_without_stream_state(spark, tmp_path):
    """Made-up reports in two files, one per batch; the second brings a late one."""
    schema = "id string, latitude double, longitude double, arrival_time timestamp"
    at = lambda s: dt.datetime.fromtimestamp(1_777_874_400 + s, dt.timezone.utc)
    source, out = str(tmp_path / "reports"), str(tmp_path / "out")
    for batch in ([("a", 1.0, 1.0, at(1)), ("b", 1.0, 1.0, at(15))], [("late", 1.0, 1.0, at(1)), ("c", 1.0, 1.0, at(40)), (None, 1.0, 1.0, at(90))]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        query = jobs.start_final_counts(spark.readStream.schema(schema).parquet(source), out, str(tmp_path / "checkpoint"), trigger=replay.ONCE)
        query.awaitTermination()
        assert query.exception() is None and not query.lastProgress["stateOperators"]
    got = {(r.timestamp // 1000 - 1_777_874_400): r.value for r in spark.read.parquet(out).collect()}
    # Ends up to 12 were final before the late report came; those after 38 are still open.
    assert got == {**{e: 1 for e in range(2, 13, 2)}, 14: 2, **{e: 3 for e in (16, 18, 20)}, **{e: 1 for e in range(22, 35, 2)}}
    assert spark.read.parquet(out).count() == len(got)


def test_last_position_table_equals_batch(spark, small_dir):
    from tilewise.operators import vehicles
    from tilewise.sources.tables import read_table_stream
    base = scratch_path(spark, "last_position")
    q = vehicles.start_last_position(read_table_stream(spark, small_dir, "position_reports"), f"{base}/table",
                                     f"{base}/cp", trigger={"availableNow": True})
    q.awaitTermination()
    streamed = vehicles.read_last_position(spark, f"{base}/table")
    batch = vehicles.vehicle_last_position(read_table(spark, small_dir, "position_reports"))
    assert_same_rows(spark_frame(streamed), spark_frame(batch.select(*streamed.columns)))


def test_validated_reports_split(spark, small_dir):
    from tilewise.operators import vehicles
    base = scratch_path(spark, "validated")
    reports = read_table(spark, small_dir, "position_reports")
    vehicles.write_validated(reports, f"{base}/valid", f"{base}/quarantine")
    good, bad = spark.read.parquet(f"{base}/valid"), spark.read.parquet(f"{base}/quarantine")
    assert good.count() + bad.count() == reports.select("report_id").distinct().count()
    assert bad.filter(F.col("problem").isNull()).count() == 0


def test_replayed_batch_keeps_every_message(spark):
    path = scratch_path(spark, "replayed")
    batch = spark.createDataFrame([(f"message {i % 35}",) for i in range(40)], "value string")
    sinks.append_topic_batch(batch.repartition(3), path, "vehicle_events", 4)
    sinks.append_topic_batch(batch.orderBy(F.desc("value")).coalesce(1), path, "vehicle_events", 4)
    values = sorted(r.value for r in topics.read_topic(spark, path, "vehicle_events").collect())
    assert values == sorted(r.value for r in batch.collect())


def test_extreme_timestamps_are_counted_or_set_aside(spark):
    base = scratch_path(spark, "extreme")
    times = [2**63 - 1, -(2**63), 0, -1, 10**15]
    event = '{{"id":"BUS-1","latitude":1.0,"longitude":1.0,"heading":1.0,"predictable":true,"routeId":"r","timestamp":{},"quadKey":"{}"}}'
    rows = spark.createDataFrame([(event.format(t, "0" * 23),) for t in times], "value string")
    sinks.append_topic_batch(rows, f"{base}/log", "vehicle_events", 0)
    for name, start in (("counts", jobs.start_count_per_tile), ("sets", jobs.start_filled_tiles)):
        source = lambda: topics.read_topic(spark, f"{base}/log", "vehicle_events", stream=True, once=False)
        start(source(), f"{base}/{name}", f"{base}/{name}_checkpoint", trigger=jobs.Trigger(available_now=True)).awaitTermination()
        jobs.start_quarantine(source(), "vehicle_events", f"{base}/{name}_bad", f"{base}/{name}_bad_checkpoint", trigger=jobs.Trigger(available_now=True)).awaitTermination()
        assert spark.read.parquet(f"{base}/{name}").count() > 0
        assert spark.read.parquet(f"{base}/{name}_bad").count() == 2


def test_batches_go_to_a_given_writer(spark):
    seen = []
    sinks.append_topic_batch(spark.createDataFrame([("x", 1)], "value string, other int"), lambda df, i: seen.append((i, df.collect()[0].asDict())), "t", 7)
    assert seen == [(7, {"key": None, "value": "x"})]


EVENT = '{{"id":"{}","latitude":1.0,"longitude":1.0,"heading":1.0,"predictable":true,"routeId":"r","timestamp":{},"quadKey":"{}"}}'


def test_window_jobs_keep_no_state_and_survive_restarts(spark):
    base = scratch_path(spark, "recount")
    # The third batch repeats an old window, and the last lies on both sides of a ten-minute border.
    batches = [[("A", 1000, "0"), ("B", 1000, "0")], [("A", 3000, "0"), ("C", 30_000, "1")], [("D", 1500, "0"), ("A", 1500, "0")], [("E", 599_999, "2"), ("F", 600_001, "2")]]
    for n, rows in enumerate(batches):
        messages = spark.createDataFrame([(EVENT.format(*r),) for r in rows], "value string")
        sinks.append_topic_batch(messages, f"{base}/log", "vehicle_events", n)
        for name, start in (("counts", jobs.start_count_per_tile), ("sets", jobs.start_filled_tiles)):
            source = topics.read_topic(spark, f"{base}/log", "vehicle_events", stream=True, once=False)
            query = start(source, f"{base}/{name}", f"{base}/{name}_checkpoint", trigger=jobs.Trigger(available_now=True))
            query.awaitTermination()
            assert query.lastProgress["stateOperators"] == []
    events = spark.createDataFrame([r for b in batches for r in b], "id string, t_ms long, tile string")
    decoded = msg.decode(topics.read_topic(spark, f"{base}/counts", "counts_per_tile"), "counts_per_tile", keep=("partition", "msg_offset", "arrival_time"))
    counts = jobs.latest_per_key(decoded, ["tile", "timestamp"], ["value"])
    assert sorted(map(tuple, counts.select("tile", "timestamp", "value").collect())) == sorted(map(tuple, win.distinct_per_window(events, ["tile"]).select("tile", "timestamp", "value").collect()))
    decoded = msg.decode(topics.read_topic(spark, f"{base}/sets", "filled_tiles"), "filled_tiles", keep=("partition", "msg_offset", "arrival_time"))
    sets = {r.timestamp: r.set for r in jobs.latest_per_key(decoded, ["timestamp"], ["set"]).collect()}
    expected = {}
    for r in win.window_ends(events, "t_ms", 4000, 2000).collect():
        expected.setdefault(r.timestamp, set()).add(r.tile)
    assert sets == {t: sorted(tiles) for t, tiles in expected.items()}


def test_compaction_keeps_the_table(spark):
    base = f"{scratch_path(spark, 'compact')}/table"
    hour = 3_600_000
    batch = lambda *rows: spark.createDataFrame(rows, "tile string, timestamp long, value long, version long")
    read = lambda: sorted(map(tuple, sinks.read_keyed_table(spark, base, ["tile", "timestamp"], ["version"], ["value"]).collect()))
    compact = lambda: sorted(map(tuple, sinks.compact_keyed_table(spark, base, ["tile", "timestamp"], ["version"], "timestamp").collect()))
    sinks.append_keyed_batch(batch(("a", 5, 1, 1), ("b", hour, 1, 1), ("c", 2 * hour, 1, 1)), base, 0)
    sinks.append_keyed_batch(batch(("a", 5, 2, 3), ("a", 5, 9, 2), ("b", -1, 4, 1), ("c", 2 * hour, 2, 2)), base, 1)
    before = read()
    assert compact() == [(-hour, 1, 1), (0, 3, 1), (hour, 1, 1)]
    assert read() == before
    opened = sinks.stored_versions(spark, base).select(F.input_file_name().alias("file")).distinct().collect()
    assert all("-compacted/" in r.file for r in opened)
    assert compact() == [(-hour, 1, 1), (0, 1, 1), (hour, 1, 1)]
    sinks.append_keyed_batch(batch(("a", 5, 7, 1), ("b", hour, 8, 5)), base, 2)
    assert read() == sorted({**{r[:2]: r for r in before}, ("b", hour): ("b", hour, 8)}.values())
    assert compact() == [(-hour, 1, 1), (0, 2, 1), (hour, 2, 1)]


def test_launcher_outputs():
    from tilewise.streaming.launcher import JobConfig, _output, named_writer
    assert callable(_output(JobConfig("enrich", bootstrap_servers="broker:9092"), "/state"))
    assert _output(JobConfig("enrich", source="/log"), "/state") == "/state/out"
    assert _output(JobConfig("enrich", bootstrap_servers="broker:9092", out="/folder"), "/state") == "/folder"
    assert _output(JobConfig("save_vehicle_events", bootstrap_servers="broker:9092"), "/state") == "/state/out"
    assert _output(JobConfig("save_vehicle_events", writer=named_writer("builtins:print")), "/state") is print


def test_touched_windows_are_counted_with_what_came_before(spark):
    seen = scratch_path(spark, "touched")
    batch = lambda *rows: spark.createDataFrame([(v, 10.0, 20.0, t) for v, t in rows], "id string, latitude double, longitude double, t long").selectExpr(
        "id", "latitude", "longitude", "timestamp_millis(t) arrival_time")
    counts = lambda reports, batch_id: {r.timestamp: r.value for r in jobs.touched_tile_counts(reports, seen, batch_id).collect()}
    assert counts(batch(("a", 1000), ("a", 1500)), 0) == {end: 1 for end in range(2000, 22000, 2000)}
    late = {end: 1 + (end < 22000) for end in range(12000, 32000, 2000)}
    assert counts(batch(("b", 11000)), 1) == late
    assert counts(batch(("b", 11000)), 1) == late  # repeated after a restart
    assert jobs.touched_tile_counts(batch(("a", 0)).limit(0), seen, 2) is None


def test_remembering_works_a_batch_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def time(t):
        worked_out.add(1)
        return t

    batch = lambda *rows: spark.createDataFrame(rows, "id string, t long").select("id", time("t").alias("t_ms"))
    seen = scratch_path(spark, "remembered")
    # The last time is so near to the next ten minutes that its windows reach into them.
    past, _ = recount.remembered(batch(("a", 1000), ("a", 1500), (None, 1000), ("b", None), ("c", 599_999)), seen, "t_ms", 20000, 2000, 0)
    assert worked_out.value == 5
    rows = lambda found: sorted((r.id or "", r.t_ms, r.fresh) for r in found.collect())
    assert rows(past) == [("", 0, True), ("a", 0, True), ("c", 598_000, True)]
    past, _ = recount.remembered(batch(("d", 600_000)), seen, "t_ms", 20000, 2000, 1)
    assert rows(past) == [("", 0, False), ("a", 0, False), ("c", 598_000, False), ("d", 600_000, True)]
    assert recount.remembered(batch(("b", None)), seen, "t_ms", 20000, 2000, 2) is None
