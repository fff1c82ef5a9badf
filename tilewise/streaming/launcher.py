"""Start one named streaming job with its topics, folders and hosts as parameters.

Job names: ``enrich``, ``save_vehicle_events``, ``count_per_tile``,
``save_counts_per_tile``, ``filled_tiles``. Each reads one topic, either from
Kafka (``--bootstrap-servers``) or from a landed message log / folder topic
(``--source``), and checkpoints under ``--state`` (default: a folder named
after the job under ``spark.checkpoint.dir``).

    python -m tilewise.streaming.launcher count_per_tile \\
        --source /data/topics/vehicle_events --out /data/topics/counts_per_tile

The consumer group is the job name.
"""

from __future__ import annotations

import argparse
import importlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilewise.session import STREAMING_CONF, build_session, checkpoint_root
from tilewise.sources import sinks, topics
from tilewise.streaming import jobs

# Job name -> (topic it reads, topic or table it writes).
JOBS = {
    "enrich": (jobs.RAW_TOPIC, jobs.EVENTS_TOPIC),
    "save_vehicle_events": (jobs.EVENTS_TOPIC, "vehicle_events"),
    "count_per_tile": (jobs.EVENTS_TOPIC, jobs.COUNTS_TOPIC),
    "save_counts_per_tile": (jobs.COUNTS_TOPIC, "counts_per_tile"),
    "filled_tiles": (jobs.EVENTS_TOPIC, jobs.FILLED_TOPIC),
}


@dataclass
class JobConfig:
    """Where a job reads and writes."""

    name: str
    source: str | None = None
    out: str | None = None
    state: str | None = None
    bootstrap_servers: str | None = None
    input_topic: str | None = None
    output_topic: str | None = None
    starting_offsets: str | None = None
    strict: bool = True
    writer: sinks.BatchWriter | None = None
    trigger: jobs.Trigger = field(default_factory=jobs.Trigger)


def _input(spark: SparkSession, cfg: JobConfig) -> DataFrame:
    topic = cfg.input_topic or JOBS[cfg.name][0]
    if cfg.bootstrap_servers:
        return topics.read_kafka_topic(spark, cfg.bootstrap_servers, topic, cfg.name, cfg.starting_offsets)
    if not cfg.source:
        raise ValueError("either a source folder or bootstrap servers is needed")
    return topics.read_topic(spark, cfg.source, topic, stream=True, once=False)


def _output(cfg: JobConfig, state: str) -> str | sinks.BatchWriter:
    """A given writer or folder, else the job's own Kafka topic where brokers are given. Tables never go to Kafka."""
    saves = cfg.name.startswith("save_")
    if saves and cfg.output_topic:
        raise ValueError(f"{cfg.name} fills a table; give it a folder or a writer instead of a topic")
    if cfg.writer:
        return cfg.writer
    if cfg.bootstrap_servers and not saves and (cfg.output_topic or not cfg.out):
        return sinks.kafka_batch_writer(cfg.bootstrap_servers, cfg.output_topic or JOBS[cfg.name][1])
    return cfg.out or f"{state}/out"


def named_writer(name: str) -> sinks.BatchWriter:
    """The function of (batch, batch id) that ``package.module:function`` names, such as one that fills a database table."""
    module, colon, function = name.partition(":")
    if not colon:
        raise ValueError(f"{name!r} should look like package.module:function")
    return getattr(importlib.import_module(module), function)


def start_job(spark: SparkSession, cfg: JobConfig) -> list[StreamingQuery]:
    """Start the named job and return its running queries."""
    if cfg.name not in JOBS:
        raise ValueError(f"unknown job {cfg.name!r}; known: {', '.join(JOBS)}")
    state = cfg.state or f"{checkpoint_root(spark)}/tilewise/jobs/{cfg.name}"
    out, src = _output(cfg, state), _input(spark, cfg)
    if cfg.name == "enrich":
        return [jobs.start_enrich(src, out, f"{state}/checkpoint", quarantine=f"{state}/quarantine",
                                  row_counts=f"{state}/row_counts", strict=cfg.strict, trigger=cfg.trigger)]
    if cfg.name == "save_vehicle_events":
        return [jobs.start_save_events(src, out, f"{state}/checkpoint", f"{state}/quarantine", trigger=cfg.trigger)]
    if cfg.name == "save_counts_per_tile":
        return [jobs.start_save_counts(src, out, f"{state}/checkpoint", f"{state}/quarantine", trigger=cfg.trigger)]
    start = jobs.start_count_per_tile if cfg.name == "count_per_tile" else jobs.start_filled_tiles
    return [start(src, out, f"{state}/checkpoint", trigger=cfg.trigger, quarantine=f"{state}/quarantine")]


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Start one tilewise streaming job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--source", help="landed message log or folder topic to read")
    p.add_argument("--bootstrap-servers", help="Kafka brokers to read from instead")
    p.add_argument("--input-topic", help="topic to read (defaults per job)")
    p.add_argument("--output-topic", help="Kafka topic to publish to (defaults per job)")
    p.add_argument("--starting-offsets", help="where a first run starts in Kafka: earliest, latest or JSON offsets")
    p.add_argument("--out", help="folder topic or table to write")
    p.add_argument("--state", help="folder for checkpoints and quarantine")
    p.add_argument("--lenient", action="store_true", help="quarantine invalid raw reports instead of failing")
    p.add_argument("--writer", type=named_writer, help="package.module:function of (batch, batch id) to write with, such as a database's")
    p.add_argument("--interval", default="2 seconds", help="batch interval")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    a = p.parse_args(argv)
    spark = build_session(app_name=f"tilewise-{a.job}", conf=STREAMING_CONF)
    cfg = JobConfig(a.job, a.source, a.out, a.state, a.bootstrap_servers, a.input_topic, a.output_topic, a.starting_offsets,
                    not a.lenient, a.writer, jobs.Trigger(a.interval, a.once))
    queries = start_job(spark, cfg)
    while any(q.isActive for q in queries):  # a failure of any query ends the job
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()


if __name__ == "__main__":
    main()
