"""Queries without a DuckDB statement, checked against brute force or their laws."""

import math
from collections import defaultdict

from pyspark.sql import functions as F
from tilewise.plans import vehicles, windows
from tilewise.sources.tables import read_table


def test_lag_quantile_ranks(spark, tables_dir):
    q = {r["hour"]: r for r in vehicles.arrival_lag_quantiles(spark, tables_dir).collect()}
    r = (read_table(spark, tables_dir, "position_reports").dropDuplicates(["report_id"])
         .filter("seconds_since_report IS NOT NULL").withColumn("hour", F.date_trunc("hour", "arrival_time")))
    ages = defaultdict(list)
    for row in r.select("hour", "seconds_since_report").collect():
        ages[row["hour"]].append(row["seconds_since_report"])
    for hour, values in ages.items():
        values.sort()
        n = len(values)
        assert q[hour]["reports"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            v = q[hour][name]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pyramid_laws(spark, tables_dir):
    pyr = windows.tile_pyramid_counts(spark, tables_dir)
    totals = {r["zoom"]: r["s"] for r in pyr.groupBy("zoom").agg(F.sum("reports").alias("s")).collect()}
    assert len(set(totals.values())) == 1 and len(totals) == 24
    assert pyr.filter("zoom = 0").first()["tile"] == ""
