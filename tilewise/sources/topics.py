"""Message topics: the landed message log, folder topics, and Kafka.

A *landed message log* is a Parquet table of messages as read from the bus:
``topic, partition, msg_offset, msg_key, value, arrival_time``. Copies of a
message share ``(topic, partition, msg_offset)``. The engine's own folder
topics are written in the same layout (see :mod:`tilewise.sources.sinks`), so
any job can read any other job's output as a topic.

Every reader returns ``partition, msg_offset, value, arrival_ms`` (plus
``arrival_time``), on batch or stream, with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.functions.timefn import epoch_ms
from tilewise.schemas import REPORT_MESSAGES
from tilewise.sources.tables import stream_source

TOPIC_COLUMNS = ("partition", "msg_offset", "value", "arrival_ms", "arrival_time")


def _shape(df: DataFrame) -> DataFrame:
    return df.select("partition", "msg_offset", "value", epoch_ms("arrival_time").alias("arrival_ms"), "arrival_time")


def read_log(spark: SparkSession, log_path: str, stream: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed message log (a Parquet file or folder), as a batch or a stream."""
    if stream:
        return stream_source(spark, log_path, REPORT_MESSAGES, max_files_per_trigger)
    return spark.read.schema(REPORT_MESSAGES).parquet(log_path)


def select_topic(log: DataFrame, topic: str, once: bool = True) -> DataFrame:
    """Messages of one topic, each once, as ``partition, msg_offset, value, arrival_ms, arrival_time``.

    Copies in the log share ``(partition, msg_offset)`` and are dropped by
    that key: on a batch with one shuffle, on a stream with state keyed by the
    two columns only. Keying on the position (not the whole row) also keeps
    the decoders' validity predicates above the de-duplication, where the
    optimizer does not try to push them down.

    Without ``once`` copies stay, and a stream keeps no state for them. That is
    enough for jobs whose result copies don't change.
    """
    one_topic = log.filter(F.col("topic") == F.lit(topic))
    return _shape(one_topic.dropDuplicates(["partition", "msg_offset"]) if once else one_topic)


def read_topic(spark: SparkSession, log_path: str, topic: str, stream: bool = False, once: bool = True) -> DataFrame:
    """Subscribe to ``topic`` of a landed log, each message exactly once (or with its copies)."""
    return select_topic(read_log(spark, log_path, stream), topic, once)


def kafka_options(bootstrap_servers: str, topic: str, group: str, starting_offsets: str = "latest") -> dict:
    """Reader options for one Kafka topic under a consumer group named after the job."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "groupIdPrefix": group,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, group: str,
                     starting_offsets: str | None = None, stream: bool = True) -> DataFrame:
    """Read a Kafka topic with the same columns as :func:`read_topic`.

    Offsets within a Kafka partition are unique, so no de-duplication is
    needed; progress is kept in the query's checkpoint. Streams start at the
    latest offsets and batches at the earliest, unless told otherwise. Needs the Spark Kafka
    connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    starting_offsets = starting_offsets or ("latest" if stream else "earliest")
    raw = reader.format("kafka").options(**kafka_options(bootstrap_servers, topic, group, starting_offsets)).load()
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        epoch_ms("timestamp").alias("arrival_ms"),
        F.col("timestamp").alias("arrival_time"),
    )
