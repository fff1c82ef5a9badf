"""Replay the streaming jobs over landed tables and read their output back.

Each function runs a job as a real checkpointed stream with an
``availableNow`` trigger (everything landed so far, then stop), writes to
folders under the session's checkpoint root, and returns the sink's contents
as a batch DataFrame: what a downstream reader of the job's topic or table
would see. Every call uses fresh folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.operators import crowding
from tilewise.operators import messages as msg
from tilewise.operators import windows as win
from tilewise.operators.metrics import batch_row_counts as _batch_row_counts
from tilewise.operators.metrics import observe_rows
from tilewise.operators.reports import distinct_reports, enrich_events, to_storage_columns
from tilewise.session import scratch_path
from tilewise.sources import sinks, topics
from tilewise.sources.tables import read_table, read_table_stream, table_path
from tilewise.streaming import jobs, reconcile

ONCE = jobs.Trigger(available_now=True)


def _run(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _log_path(tables_dir: str) -> str:
    return table_path(tables_dir, "report_messages")


def _source(spark: SparkSession, log_path: str, topic: str, once: bool = False) -> DataFrame:
    return topics.read_topic(spark, log_path, topic, stream=True, once=once)


def _enrich(spark: SparkSession, tables_dir: str, strict: bool, base: str) -> dict:
    paths = {k: f"{base}/{k}" for k in ("topic", "quarantine", "row_counts", "checkpoint")}
    q = jobs.start_enrich(_source(spark, _log_path(tables_dir), jobs.RAW_TOPIC), paths["topic"], paths["checkpoint"],
                          quarantine=paths["quarantine"], row_counts=paths["row_counts"], strict=strict, trigger=ONCE)
    _run(q)
    return paths


def job_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict enrichment of the raw topic into enriched messages.

    Like a strict consumer, the first invalid message stops the job with an
    error, so on a feed that holds invalid messages this raises.
    """
    paths = _enrich(spark, tables_dir, True, scratch_path(spark, "job_enrich"))
    out = topics.read_topic(spark, paths["topic"], jobs.EVENTS_TOPIC)
    return out.select("partition", "msg_offset", "value")


def job_enrich_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment that sets invalid raw messages aside with a reason instead of stopping."""
    paths = _enrich(spark, tables_dir, False, scratch_path(spark, "job_enrich_quarantine"))
    good = topics.read_topic(spark, paths["topic"], jobs.EVENTS_TOPIC).select(
        "partition", "msg_offset", F.lit(True).alias("accepted"), F.col("value").alias("enriched"),
        F.lit(None).cast("string").alias("reason"))
    bad = (spark.read.parquet(paths["quarantine"]).dropDuplicates(["partition", "msg_offset"])
           .select("partition", "msg_offset", F.lit(False).alias("accepted"), F.lit(None).cast("string").alias("enriched"),
                   "reason"))
    return good.unionByName(bad)


def job_save_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched topic into the keyed stored-events table; returns the table."""
    base = scratch_path(spark, "job_save_events")
    q = jobs.start_save_events(_source(spark, _log_path(tables_dir), jobs.EVENTS_TOPIC), f"{base}/table",
                               f"{base}/checkpoint", f"{base}/quarantine", trigger=ONCE)
    _run(q)
    return jobs.read_stored_events(spark, f"{base}/table")


def _latest_counts(spark: SparkSession, topic_path: str) -> DataFrame:
    decoded = msg.decode(topics.read_topic(spark, topic_path, jobs.COUNTS_TOPIC), jobs.COUNTS_TOPIC,
                         keep=("partition", "msg_offset", "arrival_time"))
    return jobs.latest_per_key(decoded.filter("valid"), ["tile", "timestamp"], ["value"]).select("tile", "value", "timestamp")


def job_count_per_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched topic into published exact tile counts; returns the latest count per key."""
    base = scratch_path(spark, "job_count_per_tile")
    src = _log_path(tables_dir)
    _run(jobs.start_count_per_tile(_source(spark, src, jobs.EVENTS_TOPIC), f"{base}/topic", f"{base}/checkpoint",
                                   trigger=ONCE, quarantine=f"{base}/quarantine"))
    return _latest_counts(spark, f"{base}/topic")


def job_save_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count topic into the keyed counts table; returns the table."""
    base = scratch_path(spark, "job_save_counts")
    q = jobs.start_save_counts(_source(spark, _log_path(tables_dir), jobs.COUNTS_TOPIC), f"{base}/table",
                               f"{base}/checkpoint", f"{base}/quarantine", trigger=ONCE)
    _run(q)
    return jobs.read_stored_counts(spark, f"{base}/table")


def events_with_tile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event with the latest count published for its tile by then.

    The save jobs keep both tables current; each read joins what has arrived on either topic
    so far, so a late message counts as if it had been in time.
    """
    return crowding.events_with_tile_counts(job_save_events(spark, tables_dir), job_save_counts(spark, tables_dir))


def replay_stored_events(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None, topic: str = "vehicles",
                         start: int | None = None, end: int | None = None) -> DataFrame:
    """Stored events published again, to Kafka or by default to a folder topic; returns the records."""
    out = sinks.kafka_batch_writer(bootstrap_servers, topic) if bootstrap_servers else scratch_path(spark, "replay_stored_events")
    return jobs.republish_events(job_save_events(spark, tables_dir), out, topic, start, end)


def reconcile_stored_counts(spark: SparkSession, tables_dir: str, out: sinks.BatchWriter | None = None) -> DataFrame:
    """Stored tile counts that differ from a recount of the events; those with a true value are corrected.

    ``out`` takes the corrections (tile, value, timestamp), as a database's writer does; by
    default they go to the stored table itself. Invalid messages of both topics are set aside.
    """
    base = scratch_path(spark, "reconcile_stored_counts")
    table = f"{base}/table"
    _run(jobs.start_save_counts(_source(spark, _log_path(tables_dir), jobs.COUNTS_TOPIC), table, f"{base}/checkpoint",
                                f"{base}/quarantine", trigger=ONCE))
    return reconcile.reconcile_counts(jobs.read_stored_counts(spark, table), job_count_per_tile(spark, tables_dir),
                                      out or reconcile.table_corrector(spark, table))


def job_filled_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched topic into published occupied-tile sets; returns the latest set per window."""
    base = scratch_path(spark, "job_filled_tiles")
    src = _log_path(tables_dir)
    _run(jobs.start_filled_tiles(_source(spark, src, jobs.EVENTS_TOPIC), f"{base}/topic", f"{base}/checkpoint",
                                 trigger=ONCE, quarantine=f"{base}/quarantine"))
    decoded = msg.decode(topics.read_topic(spark, f"{base}/topic", jobs.FILLED_TOPIC), jobs.FILLED_TOPIC,
                         keep=("partition", "msg_offset", "arrival_time"))
    return jobs.latest_per_key(decoded.filter("valid"), ["timestamp"], ["set"]).select("set", "timestamp")


def raw_to_stored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic -> enriched topic -> count topic -> stored counts table, each stage checkpointed."""
    base = scratch_path(spark, "raw_to_stored_counts")
    paths = _enrich(spark, tables_dir, False, f"{base}/enrich")
    counts = jobs.start_count_per_tile(_source(spark, paths["topic"], jobs.EVENTS_TOPIC), f"{base}/counts_topic",
                                       f"{base}/counts_checkpoint", trigger=ONCE)
    _run(counts)
    saved = jobs.start_save_counts(_source(spark, f"{base}/counts_topic", jobs.COUNTS_TOPIC), f"{base}/table",
                                   f"{base}/save_checkpoint", f"{base}/save_quarantine", trigger=ONCE)
    _run(saved)
    return jobs.read_stored_counts(spark, f"{base}/table")


def compact_stored_tables(spark: SparkSession, tables_dir: str, period_ms: int = sinks.PERIOD_MS) -> DataFrame:
    """Fills the stored event and count tables, rewrites their finished hours, and reports what this saved."""
    base, log = scratch_path(spark, "compact_stored_tables"), _log_path(tables_dir)
    tables = {"vehicle_events": (jobs.EVENTS_TOPIC, jobs.start_save_events, ["id", "timestamp"]),
              "counts_per_tile": (jobs.COUNTS_TOPIC, jobs.start_save_counts, ["tile", "timestamp"])}
    saved = None
    for name, (topic, start, keys) in tables.items():
        _run(start(_source(spark, log, topic, once=True), f"{base}/{name}", f"{base}/{name}-checkpoint", trigger=ONCE))
        report = sinks.compact_keyed_table(spark, f"{base}/{name}", keys, ["arrival_time", "partition", "msg_offset"], "timestamp", period_ms)
        report = report.select(F.lit(name).alias("table_name"), "*")
        saved = report if saved is None else saved.unionByName(report)
    return saved


def write_topic(spark: SparkSession, tables_dir: str, topic: str = jobs.EVENTS_TOPIC) -> DataFrame:
    """Republish one topic to a folder topic through the exactly-once file sink; returns the sink."""
    base = scratch_path(spark, "write_topic")
    q = sinks.write_topic_stream(_source(spark, _log_path(tables_dir), topic, once=True), f"{base}/topic",
                                 f"{base}/checkpoint", topic, trigger=ONCE.options())
    _run(q)
    return spark.read.parquet(f"{base}/topic").select("value", "msg_key")


def upsert_vehicle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream enriched reports into the keyed events table; the greatest report id wins per key."""
    base = scratch_path(spark, "upsert_vehicle_events")
    stream = read_table_stream(spark, tables_dir, "position_reports")
    stored = to_storage_columns(enrich_events(stream.filter(F.col("id").isNotNull())))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_keyed_batch(batch, f"{base}/table", batch_id)

    q = (stored.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(**ONCE.options()).start())
    _run(q)
    return sinks.read_keyed_table(spark, f"{base}/table", ["id", "timestamp"], ["report_id"]).select(
        *jobs.STORED_EVENT_COLUMNS)


def upsert_tile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a keyed table of exact tile counts current while reports stream in.

    The stream itself keeps no state: the windows that a batch touches are counted anew
    from the reports remembered beside the checkpoint.
    """
    base = scratch_path(spark, "upsert_tile_counts")
    stream = read_table_stream(spark, tables_dir, "position_reports")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = jobs.touched_tile_counts(batch, f"{base}/seen", batch_id)
        if counts is not None:
            sinks.append_keyed_batch(counts, f"{base}/table", batch_id)

    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(**ONCE.options()).start())
    _run(q)
    return sinks.read_keyed_table(spark, f"{base}/table", ["tile", "timestamp"], [], ["value"], few_versions=True).select(
        "tile", "value", "timestamp")


def _append_stream(spark: SparkSession, name: str, frame: DataFrame) -> DataFrame:
    base = scratch_path(spark, name)
    q = (frame.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{base}/checkpoint")
         .trigger(**ONCE.options()).start(f"{base}/out"))
    _run(q)
    return spark.read.parquet(f"{base}/out")


def count_per_tile_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile counts appended once their window is 2 s behind the latest report; windows still open are not emitted."""
    base = scratch_path(spark, "count_per_tile_streaming")
    _run(jobs.start_final_counts(read_table_stream(spark, tables_dir, "position_reports"), f"{base}/out", f"{base}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{base}/out").select("tile", "value", "timestamp")


def filled_tiles_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied-tile sets emitted in append mode with a 2 s watermark."""
    stream = read_table_stream(spark, tables_dir, "position_reports")
    return _append_stream(spark, "filled_tiles_streaming", win.filled_tiles(stream, watermark_ms=2000))


def batch_row_counts(spark: SparkSession, tables_dir: str, name: str = "enrich") -> DataFrame:
    """Reports per source partition per 2 s arrival bucket (copies counted once).

    The report stream passes through :func:`observe_rows`, so the total is also
    published as the ``name`` metric when the query runs.
    """
    reports = distinct_reports(read_table(spark, tables_dir, "position_reports").select("report_id", "partition",
                                                                                         "arrival_time"))
    return _batch_row_counts(observe_rows(reports, name), name)


def job_launcher(spark: SparkSession, tables_dir: str, job: str = "count_per_tile") -> DataFrame:
    """Start a named job through the launcher over the landed log; returns what it published.

    For ``count_per_tile`` this is the latest count per ``(tile, timestamp)``.
    """
    from tilewise.streaming.launcher import JobConfig, start_job
    base = scratch_path(spark, "job_launcher")
    cfg = JobConfig(job, source=_log_path(tables_dir), out=f"{base}/out", state=base, strict=False, trigger=ONCE)
    _run(*start_job(spark, cfg))
    if job == "count_per_tile":
        return _latest_counts(spark, f"{base}/out")
    if job in ("enrich", "filled_tiles"):
        return spark.read.parquet(f"{base}/out").select("partition", "msg_offset", "value")
    if job == "save_vehicle_events":
        return jobs.read_stored_events(spark, f"{base}/out")
    return jobs.read_stored_counts(spark, f"{base}/out")
