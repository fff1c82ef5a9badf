"""The five streaming jobs: enrich, save events, count per tile, save counts, filled tiles.

Every job reads one topic as a stream of ``partition, msg_offset, value,
arrival_ms, arrival_time`` (from a landed log, a folder topic or Kafka, see
:mod:`tilewise.sources.topics`), decodes it strictly, and writes through a
checkpointed query, so a restart resumes where the last committed batch ended.
Invalid messages either stop the job (``strict``) or go to a quarantine
folder with their problem; they never reach a table or topic.

Windowed jobs go by the message's own ``timestamp``. Every batch publishes the
windows that it touches anew, so late messages always count and the final output
equals the batch result; no state grows with the age of a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewise.functions import tiles as tf
from tilewise.functions.timefn import check_window, epoch_ms, slot
from tilewise.operators import messages as msg
from tilewise.operators.metrics import batch_row_counts, observe_rows
from tilewise.operators.reports import is_used, with_quadkey
from tilewise.operators.windows import _used_tiles, count_per_tile, distinct_per_window, window_ends
from tilewise.schemas import STORAGE_RENAMES
from tilewise.sources import sinks
from tilewise.sources.tables import child_names
from tilewise.streaming import recount

RAW_TOPIC = "raw_vehicle_events"
EVENTS_TOPIC = "vehicle_events"
COUNTS_TOPIC = "counts_per_tile"
FILLED_TOPIC = "filled_tiles"

ENRICHED_FIELDS = ["id", "runId", "latitude", "longitude", "heading", "predictable", "routeId", "timestamp", "quadKey"]
STORED_EVENT_COLUMNS = ["id", "run_id", "latitude", "longitude", "heading", "predictable", "route_id", "timestamp",
                        "quad_key"]


@dataclass
class Trigger:
    """How often a job runs: every ``interval`` or once over what is available."""

    interval: str = "2 seconds"
    available_now: bool = False

    def options(self) -> dict:
        return {"availableNow": True} if self.available_now else {"processingTime": self.interval}


MOST_MS = 9 * 10**15  # about 285,000 years on either side of 1970


def _quarantine(decoded: DataFrame, path: str, batch_id: int) -> None:
    bad = decoded.filter(~F.col("valid")).select("partition", "msg_offset", "arrival_time",
                                                 F.col("message").alias("value"), F.col("problem").alias("reason"))
    bad.write.mode("append").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def enrich_messages(topic: DataFrame, zoom: int = 23, strict: bool = True) -> DataFrame:
    """Raw-report messages -> ``partition, msg_offset, arrival_time, value, accepted, enriched, reason``.

    ``timestamp`` is the message's arrival in epoch ms and ``quadKey`` the
    zoom-``zoom`` tile of its position. In ``strict`` mode the first invalid
    message fails the query.
    """
    decoded = msg.decode(topic, RAW_TOPIC, keep=("partition", "msg_offset", "arrival_time", "arrival_ms", "value"),
                         with_problem=True)
    if strict:
        decoded = msg.strict(decoded, "raw report")
    events = with_quadkey(decoded, zoom, out="quadKey").withColumns({
        "runId": F.col("run_id"), "routeId": F.col("route_id"), "timestamp": F.col("arrival_ms")})
    enriched = F.when(F.col("valid"), F.to_json(F.struct(*ENRICHED_FIELDS)))
    return events.select("partition", "msg_offset", "arrival_time", "value", F.col("valid").alias("accepted"),
                         enriched.alias("enriched"), F.col("problem").alias("reason"))


def start_enrich(source: DataFrame, out_topic: str, checkpoint: str, quarantine: str | None = None,
                 row_counts: str | None = None, strict: bool = True, zoom: int = 23, name: str = "enrich",
                 trigger: Trigger = Trigger()) -> StreamingQuery:
    """Raw topic -> enriched topic, one message out per valid message in.

    Logs rows per source partition per batch to ``row_counts`` and the batch
    total as the ``name`` metric of the query progress.
    """
    observed = observe_rows(source, name)
    enriched = enrich_messages(observed, zoom, strict)

    def write(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("accepted").withColumn("value", F.col("enriched"))
        sinks.append_topic_batch(good, out_topic, EVENTS_TOPIC, batch_id, keep_position=True)
        if quarantine:
            bad = batch.filter(~F.col("accepted")).select("partition", "msg_offset", "arrival_time", "value", "reason")
            bad.write.mode("append").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")
        if row_counts:
            batch_row_counts(batch, name).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(row_counts)

    return (enriched.writeStream.foreachBatch(sinks.foreach_batch_writer(write))
            .option("checkpointLocation", checkpoint).trigger(**trigger.options()).start())


def _decoded_stream(source: DataFrame, topic: str) -> DataFrame:
    """Decoded messages, keeping the source position and the raw text as ``message``."""
    return msg.decode(source.withColumnRenamed("value", "message"), topic,
                      keep=("partition", "msg_offset", "arrival_time", "arrival_ms", "message"),
                      value="message", with_problem=True)


def countable(decoded: DataFrame) -> DataFrame:
    """Marks messages invalid whose time no window can hold: beyond what a timestamp's microseconds can say."""
    if "timestamp" not in decoded.columns:
        return decoded
    outside = F.coalesce(~F.col("timestamp").between(-MOST_MS, MOST_MS), F.lit(False))
    return decoded.withColumns({"valid": F.col("valid") & ~outside,
                                "problem": F.when(outside, "timestamp outside window range").otherwise(F.col("problem"))})


def start_quarantine(source: DataFrame, topic: str, quarantine: str, checkpoint: str,
                     trigger: Trigger = Trigger()) -> StreamingQuery:
    """Set a topic's invalid messages aside, with their problem, as they arrive."""
    decoded = countable(_decoded_stream(source, topic))
    return (decoded.writeStream.foreachBatch(lambda b, i: _quarantine(b, quarantine, i))
            .option("checkpointLocation", checkpoint).trigger(**trigger.options()).start())


def start_save_events(source: DataFrame, table: str, checkpoint: str, quarantine: str | None = None,
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    """Enriched-event topic -> keyed events table ``(id, timestamp)``, snake_case columns.

    Each row carries its message's ``arrival_time, partition, msg_offset`` as the
    version, so the latest delivery of a key wins whatever batch it lands in.
    """
    decoded = _decoded_stream(source, EVENTS_TOPIC)

    def write(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("valid").withColumnsRenamed(STORAGE_RENAMES)
        sinks.append_keyed_batch(good.select(*STORED_EVENT_COLUMNS, "arrival_time", "partition", "msg_offset"),
                                 table, batch_id)
        if quarantine:
            _quarantine(batch, quarantine, batch_id)

    return (decoded.writeStream.foreachBatch(sinks.foreach_batch_writer(write))
            .option("checkpointLocation", checkpoint).trigger(**trigger.options()).start())


def read_stored_events(spark, table: str) -> DataFrame:
    """The stored events table: latest delivery per ``(id, timestamp)``."""
    return sinks.read_keyed_table(spark, table, ["id", "timestamp"], ["arrival_time", "partition", "msg_offset"],
                                  [c for c in STORED_EVENT_COLUMNS if c not in ("id", "timestamp")]).select(
        *STORED_EVENT_COLUMNS)


def republish_events(events: DataFrame, out: str | sinks.BatchWriter, topic: str = "vehicles",
                     start: int | None = None, end: int | None = None) -> DataFrame:
    """Publishes stored events again as enriched messages, for jobs that have to count them anew.

    Takes events with ``start <= timestamp < end`` (epoch ms; open where None). ``out`` is a folder
    topic or a writer such as :func:`sinks.kafka_batch_writer`. A repeated run sends all of them again, which changes no
    count, since consumers go by vehicle and timestamp. Returns ``id, timestamp, topic, msg_key, value``.
    """
    chosen = events if start is None else events.where(F.col("timestamp") >= start)
    chosen = chosen if end is None else chosen.where(F.col("timestamp") < end)
    sent_names = {stored: sent for sent, stored in STORAGE_RENAMES.items()}
    fields = [F.col(c).alias(sent_names.get(c, c)) for c in STORED_EVENT_COLUMNS]
    records = chosen.select("id", "timestamp", F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("msg_key"),
                            F.to_json(F.struct(*fields)).alias("value"))
    sinks.append_topic_batch(records, out, topic, 0)
    return records


def _start_recount(source: DataFrame, checkpoint: str, quarantine: str | None, trigger: Trigger, publish,
                   reads_once: bool = False) -> StreamingQuery:
    """Hands each batch's valid enriched events to ``publish``; the stream itself keeps no state.

    A batch is held until it is done, unless ``publish`` reads it only once and nothing else does.
    """
    decoded = countable(_decoded_stream(source, EVENTS_TOPIC))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.filter("valid"), batch_id)
        if quarantine:
            _quarantine(batch, quarantine, batch_id)

    writer = write if reads_once and not quarantine else sinks.foreach_batch_writer(write)
    return decoded.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(**trigger.options()).start()


def start_count_per_tile(source: DataFrame, out_topic: str, checkpoint: str, length_ms: int = 20000,
                         slide_ms: int = 2000, trigger: Trigger = Trigger(), quarantine: str | None = None) -> StreamingQuery:
    """Enriched topic -> count messages ``{tile, value, timestamp}`` for every window that a batch touches.

    A consumer that keeps the latest value per ``(tile, timestamp)`` holds the
    exact counts, late messages included. Which vehicles were seen where is kept
    beside the checkpoint (see :mod:`tilewise.streaming.recount`).
    """
    def publish(events: DataFrame, batch_id: int) -> None:
        rows = events.select(F.col("quadKey").alias("tile"), "id", F.col("timestamp").alias("t_ms"))
        found = recount.remembered(rows, f"{checkpoint.rstrip('/')}-seen", "t_ms", length_ms, slide_ms, batch_id)
        if found is None:
            return
        counts = distinct_per_window(found[0], ["tile"], "id", "t_ms", length_ms, slide_ms, fresh="fresh")
        sinks.append_topic_batch(counts.select(F.to_json(F.struct("tile", "value", "timestamp")).alias("value")), out_topic, COUNTS_TOPIC, batch_id)

    return _start_recount(source, checkpoint, quarantine, trigger, publish, reads_once=True)


def touched_tile_counts(reports: DataFrame, seen: str, batch_id: int, length_ms: int = 20000, slide_ms: int = 2000,
                        zoom: int = 23) -> DataFrame | None:
    """Exact ``tile, value, timestamp`` of every window that a batch of position reports touches.

    Earlier reports are remembered in the table ``seen``. None if the batch holds no usable report.
    """
    found = recount.remembered(_used_tiles(reports, zoom), seen, "t_ms", length_ms, slide_ms, batch_id)
    if found is None:
        return None
    counts = distinct_per_window(found[0], ["tile_code"], "id", "t_ms", length_ms, slide_ms, fresh="fresh",
                                 together=["tile_code"], expand=lambda rows: rows)
    return counts.select(tf.quadkey_from_code("tile_code", zoom).alias("tile"), "value", "timestamp")


def start_final_counts(reports: DataFrame, out: str, checkpoint: str, watermark_ms: int = 2000, length_ms: int = 20000,
                       slide_ms: int = 2000, zoom: int = 23, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Position reports -> ``tile, value, timestamp``, each window appended once, when it is final.

    A window is final as soon as it ends ``watermark_ms`` or more before the latest report. Later reports
    no longer count for it. Between batches only the reports of open windows are kept, beside the
    checkpoint, so nothing is held for each tile and window.
    """
    kept = f"{checkpoint.rstrip('/')}-open"

    def final_until(rows: DataFrame) -> int:
        last = rows.agg(F.max(epoch_ms("arrival_time"))).first()[0]
        return -MOST_MS if last is None else last - watermark_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, before = batch.filter(is_used()).select("id", "latitude", "longitude", "arrival_time"), -MOST_MS
        if batch_id > 0:
            earlier = batch.sparkSession.read.schema(rows.schema).parquet(f"{kept}/batch_id={batch_id - 1}")
            rows, before = rows.unionByName(earlier), final_until(earlier)
        until = final_until(rows)
        folder = f"{out.rstrip('/')}/batch_id={batch_id}"
        if "_SUCCESS" not in child_names(batch.sparkSession, folder):  # else a restart repeats a finished batch
            counts = count_per_tile(rows, zoom, length_ms, slide_ms)
            counts.filter((F.col("timestamp") > before) & (F.col("timestamp") <= until)).write.mode("append").parquet(folder)
        last_end = (slot(epoch_ms("arrival_time"), slide_ms) + check_window(length_ms, slide_ms)) * slide_ms
        rows.filter(last_end > until).write.mode("append").parquet(f"{kept}/batch_id={batch_id}")

    return reports.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger.options()).start()


def start_save_counts(source: DataFrame, table: str, checkpoint: str, quarantine: str | None = None,
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    """Count topic -> keyed counts table ``(tile, timestamp)``; the latest delivery wins."""
    decoded = _decoded_stream(source, COUNTS_TOPIC)

    def write(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("valid").select("tile", "value", "timestamp", "arrival_time", "partition", "msg_offset")
        sinks.append_keyed_batch(good, table, batch_id)
        if quarantine:
            _quarantine(batch, quarantine, batch_id)

    return (decoded.writeStream.foreachBatch(sinks.foreach_batch_writer(write))
            .option("checkpointLocation", checkpoint).trigger(**trigger.options()).start())


def read_stored_counts(spark, table: str) -> DataFrame:
    """The stored counts table: latest delivery per ``(tile, timestamp)``."""
    return sinks.read_keyed_table(spark, table, ["tile", "timestamp"], ["arrival_time", "partition", "msg_offset"],
                                  ["value"]).select("tile", "value", "timestamp")


def start_filled_tiles(source: DataFrame, out_topic: str, checkpoint: str, length_ms: int = 4000,
                       slide_ms: int = 2000, trigger: Trigger = Trigger(), quarantine: str | None = None) -> StreamingQuery:
    """Enriched topic -> occupied-tile set messages ``{set, timestamp}`` for every window that a batch touches."""
    def publish(events: DataFrame, batch_id: int) -> None:
        rows = events.select(F.col("quadKey").alias("tile"), F.col("timestamp").alias("t_ms"))
        found = recount.remembered(rows, f"{checkpoint.rstrip('/')}-seen", "t_ms", length_ms, slide_ms, batch_id)
        if found is None:
            return
        past, own = found
        held = window_ends(past, "t_ms", length_ms, slide_ms).join(recount.touched_windows(own, [], length_ms, slide_ms), "timestamp", "left_semi")
        sets = held.groupBy("timestamp").agg(F.array_sort(F.collect_set("tile")).alias("set"))
        sinks.append_topic_batch(sets.select(F.to_json(F.struct("set", "timestamp")).alias("value")), out_topic, FILLED_TOPIC, batch_id)

    return _start_recount(source, checkpoint, quarantine, trigger, publish)


def latest_per_key(decoded: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Latest decoded message per key, by ``arrival_time, partition, msg_offset``."""
    winner = F.max_by(F.struct(*values), F.struct("arrival_time", "partition", "msg_offset"))
    return decoded.groupBy(*keys).agg(winner.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
