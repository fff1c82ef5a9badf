import json

import pytest
from pyspark.sql import functions as F

from tilewise.operators import messages as msg

# A made-up raw report used to build valid and broken variants.
BASE = {"id": "v1", "run_id": "r1", "latitude": 34.05, "longitude": -118.25, "heading": 90.0,
        "seconds_since_report": 5, "predictable": True, "route_id": "10"}


def variant(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    (json.dumps(BASE), None),
    (variant(extra="x" * 3000), None),
    (variant(run_id=KeyError), None),
    (variant(run_id=None), None),
    (json.dumps(BASE).replace('"heading": 90.0', '"heading": 90'), None),
    (json.dumps(BASE).replace('"seconds_since_report": 5', '"seconds_since_report": 5.0'), None),
    (json.dumps(BASE).replace('"heading": 90.0', '"heading": 9.0000000000e+01'), None),
    (variant(route_id=KeyError), "missing_field"),
    (json.dumps({("ID" if k == "id" else k): v for k, v in BASE.items()}), "missing_field"),
    (variant(latitude=None), "missing_field"),
    (variant(id=7), "wrong_type"),
    (variant(latitude="34.05"), "wrong_type"),
    (variant(latitude="NaN"), "wrong_type"),
    (variant(seconds_since_report=5.5), "wrong_type"),
    (variant(seconds_since_report=3000000000), "wrong_type"),
    (variant(predictable="true"), "wrong_type"),
    (json.dumps(BASE)[:40], "not_json"),
    (json.dumps(BASE).replace('"', "'"), "not_json"),
    ("[]", "not_json"),
    ("null", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
    ('{"id":"a","id":"b","latitude":1,"longitude":1,"heading":1,"seconds_since_report":1,'
     '"predictable":true,"route_id":"x"}', "not_json"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "partition int, msg_offset long, value string")
    return {r["msg_offset"]: r for r in msg.decode(df, "raw_vehicle_events", with_problem=True).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_raw_report_validity(decoded, i):
    row = decoded[i]
    expected = CASES[i][1]
    assert row["problem"] == expected
    assert row["valid"] == (expected is None)
    if expected is None:
        assert row["id"] == "v1" and row["latitude"] == 34.05 and row["seconds_since_report"] == 5
    else:
        assert row["id"] is None


def test_round_trip_omits_absent_run_id(spark):
    rows = [(0, i, CASES[i][0]) for i in (0, 2)]
    df = msg.decode(spark.createDataFrame(rows, "partition int, msg_offset long, value string"), "raw_vehicle_events")
    encoded = msg.encode(df, ["id", "run_id", "latitude", "longitude", "heading", "seconds_since_report",
                              "predictable", "route_id"]).orderBy("msg_offset").collect()
    first, second = (json.loads(r["value"]) for r in encoded)
    assert first == BASE
    assert "run_id" not in second


def test_filled_tile_sets(spark):
    vals = ['{"set":["b","a","a"],"timestamp":4000}', '{"set":[],"timestamp":2000.0}',
            '{"set":["a",null],"timestamp":1}', '{"set":["a",1],"timestamp":1}', '{"set":null,"timestamp":1}',
            '{"set":["a"],"timestamp":1.5}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "partition int, msg_offset long, value string")
    out = {r["msg_offset"]: r for r in msg.decode(df, "filled_tiles").collect()}
    assert out[0]["set"] == ["a", "b"] and out[0]["timestamp"] == 4000
    assert out[1]["valid"] and out[1]["set"] == []
    assert [out[i]["valid"] for i in (2, 3, 4, 5)] == [False] * 4


def test_strict_decoding_fails(spark):
    df = spark.createDataFrame([(0, 1, "[]")], "partition int, msg_offset long, value string")
    with pytest.raises(Exception, match="invalid"):
        msg.strict(msg.decode(df, "raw_vehicle_events")).collect()


def test_schema_drift_and_summary(spark):
    rows = [("counts_per_tile", 0, 1, None, '{"tile":"0","value":1,"timestamp":2,"x":1}', None),
            ("counts_per_tile", 0, 1, None, '{"tile":"0","value":1,"timestamp":2,"x":1}', None),
            ("counts_per_tile", 0, 2, None, '{"tile":"0","value":"1","timestamp":2}', None),
            ("counts_per_tile", 0, 3, None, None, None)]
    df = spark.createDataFrame(rows, "topic string, partition int, msg_offset long, msg_key string, value string, "
                                     "arrival_time timestamp")
    drift = [tuple(r) for r in msg.schema_drift_fields(df).collect()]
    assert drift == [("counts_per_tile", "x", 1)]
    summary = {r["problem"]: r["messages"] for r in msg.invalid_message_summary(df).collect()}
    assert summary == {"wrong_type": 1, "not_json": 1}


def test_summary_checks_each_message_once(spark):
    # Made-up messages, most of them broken on purpose; rows with the same offset are one message.
    count = '{"tile": "1", "value": 1, "timestamp": 2}'
    rows = [("counts_per_tile", 0, 0, count), ("counts_per_tile", 0, 1, None), ("counts_per_tile", 0, 1, None), ("counts_per_tile", 0, 2, "{}"),
            ("counts_per_tile", None, None, ""), ("filled_tiles", 0, 0, '{"set": 1, "timestamp": 2}'), ("another", 0, 0, "x")]
    log = spark.createDataFrame([(*r, None) for r in rows], "topic string, partition int, msg_offset long, value string, arrival_time timestamp")
    summary = msg.invalid_message_summary(log)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "Filter CASE" not in plan  # a filter would check each message a second time
    assert sorted(map(tuple, summary.collect())) == [
        ("counts_per_tile", "missing_field", 1), ("counts_per_tile", "not_json", 2), ("filled_tiles", "wrong_type", 1)]
    assert msg.invalid_message_summary(log.limit(1)).count() == 0
