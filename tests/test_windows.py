from tests.compare import assert_same_rows, duckdb_frame, spark_frame
from tilewise.operators import windows as win
from tilewise.plans import sql, windows


def test_count_per_tile_matches_sql(spark, tables_dir):
    df = windows.count_per_tile(spark, tables_dir)
    assert df.columns == ["tile", "value", "timestamp"]
    expected = duckdb_frame(sql.statement("count_per_tile"), tables_dir)
    assert_same_rows(spark_frame(df), expected)


def test_counts_are_planned_with_one_scan(spark, small_dir):
    plan = windows.count_per_tile(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
    plan = windows.count_per_tile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3


def test_batch_counts_shuffle_no_window_ends(spark):
    """Ends become rows after the last shuffle, and nothing is sorted on the way."""
    rows = spark.createDataFrame([("t", "a", 0), ("t", "b", 2500)], "tile string, id string, t_ms long")
    counts = win.distinct_per_window(rows, ["tile"])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Exchange") and "Sort" not in plan
    assert {(r.timestamp, r.value) for r in counts.collect()} == {(2000, 1), *((e, 2) for e in range(4000, 20001, 2000)), (22000, 1)}
