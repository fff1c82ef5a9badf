"""Large tables are shuffled before their rows multiply, not after."""

import datetime as dt
import re

import pytest

from tilewise.operators import model
from tilewise.operators import windows as win
from tilewise.operators.encounters import vehicle_encounters
from tilewise.sources import sinks
from tilewise.streaming import jobs

AT = dt.datetime(2026, 5, 4, 6)


@pytest.fixture
def reports(spark):
    rows = [(i, f"v{i % 3}", AT + dt.timedelta(seconds=i), 48.1 + i / 1e4, 11.5) for i in range(40)]
    return spark.createDataFrame(rows, "report_id long, id string, arrival_time timestamp, latitude double, longitude double")


@pytest.fixture
def areas(spark):
    return spark.createDataFrame([(n, 48.1 + n / 1e3, 11.4, 48.099 + n / 1e3, 11.6, True) for n in range(4)],
                                 "area_id long, north double, west double, south double, east double, active boolean")


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_zooms_share_one_shuffle(reports):
    assert plan(win.multi_zoom_counts(reports)).count("Exchange") == 1


def test_tile_counts_take_one_shuffle(reports):
    assert plan(win.count_per_tile(reports)).count("Exchange") == 1


def test_touched_tile_counts_take_one_shuffle(reports, tmp_path):
    assert plan(jobs.touched_tile_counts(reports, str(tmp_path / "seen"), 0)).count("Exchange") == 1


def test_seldom_overwritten_rows_are_not_sorted_before_they_are_shuffled(spark, tmp_path):
    batches = [[("a", 1, 5), ("b", 1, None), (None, 1, 2), ("c", None, 3)], [("a", 1, 6), ("a", 1, 6), (None, 1, 4)]]
    for n, rows in enumerate(batches):
        sinks.append_keyed_batch(spark.createDataFrame(rows, "tile string, timestamp long, value long"), str(tmp_path), n)
    table = sinks.read_keyed_table(spark, str(tmp_path), ["tile", "timestamp"], [], ["value"], few_versions=True)
    below = plan(table).partition("Exchange")[2]
    assert below and "Sort" not in below and "Aggregate" not in below
    rows = [tuple(r) for r in table.collect()]
    assert len(rows) == 4 and set(rows) == {("a", 1, 6), ("b", 1, None), (None, 1, 4), ("c", None, 3)}


def test_sketches_are_not_shuffled(reports):
    assert plan(win.approx_count_per_tile(reports)).count("Exchange") == 1


def test_a_vehicles_tiles_are_folded_before_they_are_shuffled(reports):
    text = plan(win.tile_pyramid_counts(reports))
    assert text[:text.index("Generate explode")].count("Exchange") == 1


def test_encounters_shuffle_only_place_and_time_of_a_report(reports):
    fields = re.search(r"collect_list\(struct\(([^)]*)\)", plan(vehicle_encounters(reports))).group(1)
    assert re.findall(r"(\w+)#", fields) == ["latitude", "longitude", "arrival_time"]


def test_training_rows_are_dealt_to_more_tasks_the_more_there_are(spark, reports, monkeypatch):
    class Dealt(Exception):
        pass

    class Learner:
        def fit(self, rows):
            raise Dealt(rows.rdd.getNumPartitions())

    monkeypatch.setattr(model, "TASK_ROWS", 2)
    monkeypatch.setattr(model, "_pipeline", Learner)
    labelled = reports.selectExpr("*", "report_id % 2 = 0 AS predictable", "'1' AS route_id", "'r' AS run_id", "0.0D AS heading", "5 AS seconds_since_report")
    with pytest.raises(Dealt, match="21"):
        model.train_and_score(labelled, spark.createDataFrame([("1", "bus")], "route_id string, mode string"), "2027-01-01", "2027-01-01", "2027-01-02")
