"""Encounters against a comparison of every pair of reports."""

import datetime as dt
import math
import random

from tilewise.operators.encounters import vehicle_encounters

SCHEMA = "report_id long, id string, latitude double, longitude double, arrival_time timestamp"
BEGIN = dt.datetime(2026, 5, 4, 6)


def metres(a, b):
    (p, l), (q, m) = (map(math.radians, x[2:4]) for x in (a, b))
    return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2))


def plain(rows):
    used = [r for r in dict.fromkeys(rows) if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[2:4])]
    name = lambda r: r[1].replace(" ", "").replace("-", "").upper()
    found = {}
    for a in used:
        for b in used:
            if name(a) < name(b) and abs((a[4] - b[4]).total_seconds()) <= 10 and metres(a, b) <= 50:
                n, first, last, closest = found.get((name(a), name(b)), (0, a[4], a[4], 99.0))
                found[name(a), name(b)] = n + 1, min(first, a[4], b[4]), max(last, a[4], b[4]), min(closest, metres(a, b))
    return found


def test_equals_every_pair_of_reports(spark):
    rng = random.Random(5)
    centres = [(47.37, 8.54), (0.0, 180.0), (-89.9999, 12.0), (60.0, -0.0001)]
    rows = []
    for i in range(700):
        lat, lon = rng.choice(centres)
        lat, lon = lat + rng.uniform(-1, 1) * 8e-4, lon + rng.uniform(-1, 1) * 8e-4
        lon = lon - 360 if lon > 180 and rng.random() < 0.7 else lon
        rows.append((i, rng.choice(["BUS-1", "bus 1", "BUS-2", "TRM-3", "TRM3", "FRY-4"]), lat, lon, BEGIN + dt.timedelta(milliseconds=rng.randrange(90_000))))
    rows += [(9000, None, 0.0, 180.0, BEGIN), (9001, "X", None, 1.0, BEGIN), (9002, "X", math.nan, 1.0, BEGIN), (9003, "X", 1.0, math.inf, BEGIN), rows[0], rows[5]]
    got = {(r.vehicle_a, r.vehicle_b): tuple(r)[2:] for r in vehicle_encounters(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain(rows)
    assert len(expected) > 5 and got.keys() == expected.keys()
    for pair, (*facts, closest) in expected.items():
        assert list(got[pair][:3]) == facts and abs(got[pair][3] - closest) < 1e-3
