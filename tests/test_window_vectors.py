import random
from collections import defaultdict

from pyspark.sql import functions as F

from tilewise.operators import windows as win

# (vehicle, tile, ms) rows made up for the window examples.
ROWS = [("a", "T", 100500), ("a", "T", 101000), ("b", "T", 101500), ("a", "U", 102500), ("c", "T", 130000)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id string, tile string, t_ms long")


def test_count_window_vectors(spark):
    out = {(r["tile"], r["timestamp"]): r["value"]
           for r in win.distinct_per_window(_frame(spark, ROWS), ["tile"]).collect()}
    for end in range(102000, 122000, 2000):
        assert out[("T", end)] == 2
    for end in range(104000, 124000, 2000):
        assert out[("U", end)] == 1
    for end in range(132000, 152000, 2000):
        assert out[("T", end)] == 1
    assert ("T", 122000) not in out and all(v > 0 for v in out.values())


def test_filled_sets(spark):
    df = _frame(spark, ROWS)
    rows = win.window_ends(df, "t_ms", 4000, 2000).groupBy("timestamp").agg(
        F.array_sort(F.collect_set("tile")).alias("set")).collect()
    sets = {r["timestamp"]: r["set"] for r in rows}
    assert sets[102000] == ["T"] and sets[104000] == ["T", "U"] and sets[106000] == ["U"]
    assert sets[132000] == ["T"] and sets[134000] == ["T"]


def brute_force(rows, length, slide):
    k = length // slide
    ids = defaultdict(set)
    for vid, tile, t in rows:
        s = t // slide
        for i in range(k):
            ids[(tile, (s + 1 + i) * slide)].add(vid)
    return {key: len(v) for key, v in ids.items()}


def test_matches_brute_force_across_ordering_groups(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abcdef"), rng.choice("XY"), rng.randrange(0, 120000)) for _ in range(400)]
    rows += rows[:40]  # repeated rows must not change a distinct count
    for group_slots in (3, 10, 13, 43200):
        got = {(r["tile"], r["timestamp"]): r["value"] for r in
               win.distinct_per_window(_frame(spark, rows), ["tile"], group_slots=group_slots).collect()}
        assert got == brute_force(rows, 20000, 2000)


def _reports(spark, rows):
    return spark.createDataFrame([(v, 10.0, lon, t) for v, lon, t in rows], "id string, latitude double, longitude double, t long").selectExpr(
        "id", "latitude", "longitude", "timestamp_millis(t) arrival_time")


def test_changes_match_brute_force_and_need_no_union(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.choice((1.0, 2.0)), rng.randrange(-50000, 200000)) for _ in range(60)]
    reports = _reports(spark, rows)
    for length, feed in ((20000, win.count_change_feed(reports)), (4000, win.filled_tiles_changes(reports))):
        counts = brute_force([(v, lon, t) for v, lon, t in rows], length, 2000)
        ends = {(lon, e + d) for lon, e in counts for d in (0, 2000)}
        steps = [(e, counts.get((lon, e), 0), counts.get((lon, e - 2000), 0)) for lon, e in ends]
        if length == 20000:
            assert sorted((r.timestamp, r.value, r.previous) for r in feed.collect()) == sorted(s for s in steps if s[1] != s[2])
        else:
            expected = sorted((e, "entered" if now else "left") for e, now, before in steps if bool(now) != bool(before))
            assert sorted((r.timestamp, r.change) for r in feed.collect()) == expected
        assert "Union" not in feed._jdf.queryExecution().optimizedPlan().toString()


def test_two_window_ends_share_a_sum(spark):
    plan = win.count_per_tile(_reports(spark, [("a", 1.0, 0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" AS _n") * 2 == win.GROUP_SLOTS == 20
