"""Events and alerts reach the writer they are given, as messages."""

import json

import pytest

from tilewise.operators import messages
from tilewise.schemas import STORAGE_RENAMES
from tilewise.streaming import jobs


def test_stored_events_come_back_from_their_messages(spark):
    rows = [("1", "r", 0.1 + 0.2, -1e-7, 359.5, True, "10 \u00e4\"", 2**60, "0123"), ("1", None, 90.0, 1e10, 0.0, False, "", -1, ""), ("2", "r", 1.0, 2.0, 3.0, True, "x", 5, "3")]
    schema = "id string, run_id string, latitude double, longitude double, heading double, predictable boolean, route_id string, timestamp long, quad_key string"
    events, sent = spark.createDataFrame(rows, schema), []
    records = jobs.republish_events(events, lambda df, batch_id: sent.extend(r.value for r in df.collect()), "again", start=-1, end=2**60 + 1)
    assert sorted(sent) == sorted(r.value for r in records.collect()) and "runId" not in json.loads(sent[1])
    back = messages.decode(records, jobs.EVENTS_TOPIC, keep=()).withColumnsRenamed(STORAGE_RENAMES)
    assert {tuple(r) for r in back.where("valid").select(*events.columns).collect()} == set(rows)
    assert [r.id for r in jobs.republish_events(events, lambda df, batch_id: None, start=0, end=2**60).collect()] == ["2"]
