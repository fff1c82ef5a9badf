"""Sinks: folder topics, Kafka topics and keyed tables, all restart-safe.

*Folder topics* hold messages in the landed-log layout (``topic, partition,
msg_offset, msg_key, value, arrival_time``) so that any reader of the log can
read them. Appends go through Spark's commit protocol, so a failed attempt
leaves nothing visible; a batch replayed after a restart can only add exact
copies of its messages, and readers drop copies by ``(partition,
msg_offset)``. Nothing is ever deleted.

*Keyed tables* are merge-on-read: every batch appends its rows under
``batch_id=N`` together with a version (the batch id and any ordering columns),
and :func:`read_keyed_table` keeps the greatest version per key with a single
map-side-combined aggregation. A replayed batch writes identical rows, which
changes nothing. This is the file-system form of an upsert store; a database
connector can take the place of :func:`append_keyed_batch` unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.functions.timefn import slot
from tilewise.schemas import REPORT_MESSAGES
from tilewise.sources.tables import child_names

BatchWriter = Callable[[DataFrame, int], None]


TOPIC_PARTITIONS = 16
PERIOD_MS = 3_600_000  # of compacted tables


def topic_rows(df: DataFrame, topic: str, batch_id: int, keep_position: bool = False,
               value: str = "value") -> DataFrame:
    """Shape a batch of JSON values as messages of ``topic`` with a null key.

    With ``keep_position`` the source ``partition``, ``msg_offset`` and
    ``arrival_time`` are kept (one message out per message in), so replays map
    to the same positions. Otherwise positions are assigned per batch: messages
    are dealt by their value to ``TOPIC_PARTITIONS`` partitions and numbered in
    sorted order, with the batch id in the offset's high bits. A replayed batch
    so gives every message its old position, whatever tasks it ran in.
    """
    if keep_position:
        return df.select(F.lit(topic).alias("topic"), "partition", "msg_offset",
                         F.lit(None).cast("string").alias("msg_key"), F.col(value).alias("value"), "arrival_time")
    mono = F.monotonically_increasing_id()
    return df.repartition(TOPIC_PARTITIONS, value).sortWithinPartitions(value).select(
        F.lit(topic).alias("topic"),
        F.shiftright(mono, 33).cast("int").alias("partition"),
        (F.lit(batch_id).cast("long") * F.lit(1 << 31) + mono.bitwiseAND(F.lit((1 << 31) - 1))).alias("msg_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col(value).alias("value"),
        F.current_timestamp().alias("arrival_time"),
    )


def append_topic_batch(df: DataFrame, path: str | BatchWriter, topic: str, batch_id: int, keep_position: bool = False,
                       value: str = "value") -> None:
    """Append one batch of messages to a folder topic, or hand its (key, value) rows to a writer."""
    if callable(path):
        path(df.select(F.lit(None).cast("string").alias("key"), F.col(value).alias("value")), batch_id)
        return
    rows = topic_rows(df, topic, batch_id, keep_position, value)
    rows.select(*REPORT_MESSAGES.fieldNames()).write.mode("append").option("compression", "zstd").parquet(path)


def write_topic_stream(stream: DataFrame, path: str, checkpoint: str, topic: str, value: str = "value",
                       trigger: dict | None = None):
    """Start a query appending a stream of values to a folder topic, exactly once.

    Uses Spark's file sink, whose metadata log makes each batch visible exactly
    once even across restarts. Messages keep their source positions.
    """
    rows = topic_rows(stream, topic, 0, keep_position=True, value=value)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(**(trigger or {"processingTime": "2 seconds"}))
    return writer.start(path)


def kafka_write_options(bootstrap_servers: str, topic: str) -> dict:
    """Writer options for Kafka; the record key stays null."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def kafka_batch_writer(bootstrap_servers: str, topic: str) -> BatchWriter:
    """Publishes the batches of a job to a Kafka topic, at least once (needs the Kafka connector)."""
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.format("kafka").options(**kafka_write_options(bootstrap_servers, topic)).save()
    return write


def write_kafka_stream(stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                       value: str = "value", trigger: dict | None = None):
    """Append a stream of values to a Kafka topic, at least once (needs the Kafka connector)."""
    rows = stream.select(F.lit(None).cast("string").alias("key"), F.col(value).alias("value"))
    writer = (rows.writeStream.format("kafka").options(**kafka_write_options(bootstrap_servers, topic))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def append_keyed_batch(df: DataFrame, path: str | BatchWriter, batch_id: int) -> None:
    """Append one batch to a merge-on-read keyed table under ``batch_id=N``, or hand it to a database's writer."""
    if callable(path):
        path(df, batch_id)
        return
    df.write.mode("append").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _compacted(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The last batch that a finished compaction holds, and its folder."""
    top = f"{path.rstrip('/')}-compacted"
    done = [int(name.removeprefix("upto=")) for name in child_names(spark, top) if "_SUCCESS" in child_names(spark, f"{top}/{name}")]
    return (max(done), f"{top}/upto={max(done)}") if done else None


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a keyed table that readers need, with their batch_id: the latest compaction, and the batches after it."""
    table = spark.read.option("basePath", path).parquet(path)
    table = table.withColumn("batch_id", F.col("batch_id").cast("long"))
    if done := _compacted(spark, path):
        return table.where(F.col("batch_id") > done[0]).unionByName(spark.read.parquet(done[1]).drop("period_start"))
    return table


def _latest(versions: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key the row with the greatest ``order``, then batch_id. Rows combine map-side before the shuffle."""
    winner = F.max_by(F.struct(*values), F.struct(*order, "batch_id"))
    return versions.groupBy(*keys).agg(winner.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_keyed_table(spark: SparkSession, path: str, keys: list[str], order: list[str],
                     columns: list[str] | None = None, few_versions: bool = False) -> DataFrame:
    """The current table: per key, the row with the greatest ``order`` (then ``batch_id``).

    ``order`` columns rank rows first, the batch id breaks remaining ties, so a
    later batch overwrites an equal version.

    ``few_versions`` is for tables of many keys that are seldom overwritten. Their rows are shuffled as
    they are: combining them first would sort all rows of a file and leave nearly as many.
    """
    versions = stored_versions(spark, path)
    if few_versions:
        # A fixed number: rows are stored so tightly that partitions joined by their size would hold too many.
        versions = versions.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    return _latest(versions, keys, order, columns or [c for c in versions.columns if c not in keys and c != "batch_id"])


def correct_keyed_table(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], order: list[str]) -> None:
    """Replaces the values of the keys in ``rows``, which have no version of their own.

    Each row ranks just after the version it replaces, so whatever was or is delivered
    later still wins. The last of the ``order`` columns must be a whole number. Repeated runs are harmless.
    """
    versions = stored_versions(spark, path)
    last = versions.agg(F.max("batch_id")).first()[0]
    replaced = versions.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_version"))
    ranks = {c: F.col(f"_version.{c}") for c in order}
    ranks[order[-1]] += 1
    ranked = rows.join(replaced, keys, "left").withColumns(ranks).drop("_version")
    append_keyed_batch(ranked, path, 0 if last is None else last + 1)


def compact_keyed_table(spark: SparkSession, path: str, keys: list[str], order: list[str], time: str,
                        period_ms: int = PERIOD_MS, upto: int | None = None) -> DataFrame:
    """Rewrites a keyed table as one row per key for each finished period of its ``time`` (epoch ms).

    The period with the latest time is still open and keeps all its versions. The
    result lies beside the table, in a folder for each period, and takes the place of batches up to
    ``upto`` (by default all; name the last finished one while a job is writing). Readers
    use it once it is complete, so a stopped run changes nothing and can be
    repeated. Later batches still overwrite by the same order. Nothing is
    deleted; the batch folders it replaces may be removed by a storage rule.

    Returns period_start, versions (before) and rows_left for the finished periods.
    """
    versions = stored_versions(spark, path)
    versions = versions if upto is None else versions.where(F.col("batch_id") <= upto)
    last, latest = versions.agg(F.max("batch_id"), F.max(time)).first()
    period = (slot(time, period_ms) * F.lit(period_ms)).alias("period_start")
    if latest is None:
        return versions.select(period, F.lit(0).cast("long").alias("versions"), F.lit(0).cast("long").alias("rows_left")).limit(0)
    opened = latest // period_ms * period_ms
    is_done = F.coalesce(F.col(time) < opened, F.lit(False))
    before = versions.where(is_done).groupBy(period).agg(F.count("*").alias("versions"))
    done = _compacted(spark, path)
    folder = f"{path.rstrip('/')}-compacted/upto={last}"
    if done is None or done[0] < last:
        left = _latest(versions.where(is_done), keys, order, [c for c in versions.columns if c not in keys])
        rows = left.unionByName(versions.where(~is_done)).select("*", period)
        rows.hint("rebalance", "period_start").write.mode("append").partitionBy("period_start").parquet(folder)
    after = spark.read.parquet(folder).where(F.col(time) < opened).groupBy(F.col("period_start").cast("long").alias("period_start")).agg(F.count("*").alias("rows_left"))
    return before.join(after, "period_start")


def foreach_batch_writer(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so the batch is computed once even if written twice."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run
