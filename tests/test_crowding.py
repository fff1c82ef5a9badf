"""Events with their tile's latest count against a plain search."""

import random

from tilewise.operators.crowding import events_with_tile_counts


def test_latest_count_by_then(spark):
    rng = random.Random(6)
    times = [*range(0, 9000000, 150000), -2**63, 2**63 - 1, -5]
    events = {(f"v{rng.randrange(9)}", rng.choice(times)): rng.choice(["0", "0", "1", " 1", "2", None]) for _ in range(400)}
    counts = {(rng.choice(["0", "1", "3"]), rng.choice(times) // 7 * rng.choice([1, 7])): rng.randrange(-1, 5) for _ in range(60)}
    expected = set()
    for (vehicle, at), tile in events.items():
        known = [(then, n) for (where, then), n in counts.items() if where == tile and then <= at]
        then, n = max(known, default=(None, None))
        expected.add((vehicle, at, tile, n, then))
    frame = spark.createDataFrame([(*key, tile) for key, tile in events.items()], "id string, timestamp long, quad_key string")
    told = spark.createDataFrame([(tile, n, at) for (tile, at), n in counts.items()], "tile string, value int, timestamp long")
    got = [tuple(r) for r in events_with_tile_counts(frame, told).collect()]
    assert len(got) == len(events) and set(got) == expected
    assert events_with_tile_counts(frame, told.limit(0)).where("vehicles is null").count() == len(events)
