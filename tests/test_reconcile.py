"""Corrections of stored counts: the table after them, repeated runs, and later deliveries."""

import datetime as dt

from tilewise.session import scratch_path
from tilewise.sources import sinks
from tilewise.streaming import jobs, replay
from tilewise.streaming.reconcile import reconcile_counts, table_corrector

STORED = "tile string, value long, timestamp long, arrival_time timestamp, partition int, msg_offset long"
NOON = dt.datetime(2026, 5, 4, 12)


def test_corrections_replace_wrong_counts_only(spark):
    table = scratch_path(spark, "reconciled")
    deliver = lambda n, *rows: sinks.append_keyed_batch(spark.createDataFrame([(*r, NOON + dt.timedelta(minutes=n), 0, n) for r in rows], STORED), table, n)
    deliver(0, ("a", 1, 10), ("b", 2, 10), ("gone", 3, 10), ("a", 4, 12))
    deliver(1, ("a", 9, 10))
    true = spark.createDataFrame([("a", 1, 10), ("b", 2, 10), ("a", 4, 12), (" a", 6, 12)], "tile string, value long, timestamp long")
    run = lambda: sorted(map(tuple, reconcile_counts(jobs.read_stored_counts(spark, table), true, table_corrector(spark, table)).collect()))
    read = lambda: sorted(map(tuple, jobs.read_stored_counts(spark, table).collect()))
    assert run() == [(" a", 12, None, 6), ("a", 10, 9, 1), ("gone", 10, 3, None)]
    right = [(" a", 6, 12), ("a", 1, 10), ("a", 4, 12), ("b", 2, 10), ("gone", 3, 10)]
    assert read() == right
    assert run() == [("gone", 10, 3, None)] and read() == right
    deliver(2, ("a", 7, 10), (" a", 8, 12))  # messages that arrive after the correction
    assert read() == sorted([(" a", 8, 12), ("a", 7, 10), *right[2:]])


def test_differences_of_the_landed_topics(spark, small_dir):
    sent = []
    found = replay.reconcile_stored_counts(spark, small_dir, out=lambda rows, _: sent.extend(map(tuple, rows.collect()))).collect()
    stored = {(r.tile, r.timestamp): r.value for r in replay.job_save_counts(spark, small_dir).collect()}
    true = {(r.tile, r.timestamp): r.value for r in replay.job_count_per_tile(spark, small_dir).collect()}
    expected = {(*k, stored.get(k), true.get(k)) for k in stored.keys() | true.keys() if stored.get(k) != true.get(k)}
    assert len(found) == len(expected) > 0 and set(map(tuple, found)) == expected
    assert sorted(sent) == sorted((tile, value, at) for tile, at, _, value in expected if value is not None)
