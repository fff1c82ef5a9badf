"""Fixed schemas of the stored tables and message records (never inferred)."""

from pyspark.sql import types as T

POSITION_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("seconds_since_report", T.IntegerType()),
    T.StructField("predictable", T.BooleanType()),
    T.StructField("route_id", T.StringType()),
])

REPORT_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
])

FLEET_VEHICLES = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("fleet", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("home_route_id", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("in_service_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
    T.StructField("depot", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ROUTES = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("route_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("color", T.StringType()),
])

WATCH_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("zoom", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

WATCHED_TILES = T.StructType([
    T.StructField("watch_id", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("quad_key", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

TABLES = {
    "position_reports": POSITION_REPORTS,
    "report_messages": REPORT_MESSAGES,
    "fleet_vehicles": FLEET_VEHICLES,
    "routes": ROUTES,
    "watch_areas": WATCH_AREAS,
    "watched_tiles": WATCHED_TILES,
}

# Message payloads. Each field is (name, kind, required) where kind is one of
# string, number (finite), int32 / int64 (integral number in range), boolean,
# or string_array.
RAW_REPORT_FIELDS = (
    ("id", "string", True),
    ("run_id", "string", False),
    ("latitude", "number", True),
    ("longitude", "number", True),
    ("heading", "number", True),
    ("seconds_since_report", "int32", True),
    ("predictable", "boolean", True),
    ("route_id", "string", True),
)

VEHICLE_EVENT_FIELDS = (
    ("id", "string", True),
    ("runId", "string", False),
    ("latitude", "number", True),
    ("longitude", "number", True),
    ("heading", "number", True),
    ("predictable", "boolean", True),
    ("routeId", "string", True),
    ("timestamp", "int64", True),
    ("quadKey", "string", True),
)

TILE_COUNT_FIELDS = (
    ("tile", "string", True),
    ("value", "int64", True),
    ("timestamp", "int64", True),
)

FILLED_TILES_FIELDS = (
    ("set", "string_array", True),
    ("timestamp", "int64", True),
)

# Topic name -> payload fields, as published by the jobs.
TOPIC_FIELDS = {
    "raw_vehicle_events": RAW_REPORT_FIELDS,
    "vehicle_events": VEHICLE_EVENT_FIELDS,
    "counts_per_tile": TILE_COUNT_FIELDS,
    "filled_tiles": FILLED_TILES_FIELDS,
}

# Renames from message field names to stored column names.
STORAGE_RENAMES = {"runId": "run_id", "routeId": "route_id", "quadKey": "quad_key"}
