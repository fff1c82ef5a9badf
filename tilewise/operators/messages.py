"""JSON message codecs for the four topics, with strict validation.

A message is valid when its value parses as one JSON object without repeated
keys and every declared field has the declared JSON type: strings must be
JSON strings, numbers finite JSON numbers (never quoted), integers integral
numbers within range (``5.0`` passes, ``5.5`` does not), booleans JSON
booleans. Optional fields may be absent or null. Extra fields are ignored.

Parsing uses Spark's variant type (``try_parse_json``), which keeps each
value's JSON type so the checks above are exact, and rejects duplicate keys.
All checks are column expressions, so decoding runs inside codegen on the
executors, on batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewise.schemas import TOPIC_FIELDS

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SPARK_TYPE = {"string": "string", "number": "double", "int32": "int", "int64": "bigint",
               "boolean": "boolean", "string_array": "array<string>"}


def parsed(value: str = "value") -> Column:
    """The message value as a variant; null when absent, unparsable or with repeated keys."""
    return F.try_parse_json(F.col(value))


def _field(name: str) -> Column:
    return F.col(f"_fields.`{name}`")


def _type(name: str) -> Column:
    return F.col(f"_type_{name}")


def _as(name: str, spark_type: str) -> Column:
    return F.call_function("try_variant_get", _field(name), F.lit("$"), F.lit(spark_type))


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INT_TYPES) | t.startswith("DECIMAL(") | (t == "DOUBLE") | (t == "FLOAT")


def _type_ok(name: str, kind: str) -> Column:
    t = _type(name)
    if kind == "string":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "number":
        d = _as(name, "double")
        return _is_number_type(t) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    if kind in ("int32", "int64"):
        d = _as(name, "double")
        integral = (t.isin(*_INT_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)"))
                    | (((t == "DOUBLE") | (t == "FLOAT")) & d.isNotNull() & (d == F.floor(d))))
        return integral & _as(name, _SPARK_TYPE[kind]).isNotNull()
    if kind == "string_array":
        arr = _as(name, "array<string>")
        return ((t == "ARRAY<STRING>") | (t == "ARRAY<VOID>")) & arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    raise ValueError(kind)


def with_fields(messages: DataFrame, fields, value: str = "value") -> DataFrame:
    """Add ``_fields`` (the declared fields as variants) and ``_type_<name>`` per field.

    The value is parsed once and the declared fields are pulled out in one
    cast to a struct of variants (null when the value is not one JSON object);
    each field's JSON type is then read once. Later checks only compare these
    columns, which keeps every expression small.
    """
    struct_type = "struct<" + ", ".join(f"`{n}` variant" for n, _, _ in fields) + ">"
    with_struct = messages.withColumn(
        "_fields", F.call_function("try_variant_get", parsed(value), F.lit("$"), F.lit(struct_type)))
    return with_struct.withColumns({f"_type_{n}": F.schema_of_variant(_field(n)) for n, _, _ in fields})


def problem(fields) -> Column:
    """The first problem of a message prepared by :func:`with_fields`.

    ``not_json``, ``missing_field``, ``wrong_type`` or null when valid.
    """
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, kind, required in fields:
        absent = _type(name).isNull() | (_type(name) == "VOID")
        if required:
            missing = missing | absent
        wrong = wrong | (~absent & ~F.coalesce(_type_ok(name, kind), F.lit(False)))
    return (F.when(F.col("_fields").isNull(), F.lit("not_json"))
            .when(missing, F.lit("missing_field"))
            .when(wrong, F.lit("wrong_type")))


def decoded_fields(fields, valid: Column) -> list[Column]:
    """Typed field columns, null unless ``valid``."""
    out = []
    for name, kind, _ in fields:
        if kind == "string_array":
            value = F.array_sort(F.array_distinct(_as(name, "array<string>")))
        else:
            value = _as(name, _SPARK_TYPE[kind])
        out.append(F.when(valid, value).alias(name))
    return out


def decode(messages: DataFrame, topic: str, keep=("partition", "msg_offset"), value: str = "value",
           with_problem: bool = False) -> DataFrame:
    """Decode one topic's messages: ``keep..., valid, <fields>`` (``problem`` too if asked).

    Invalid messages are kept, marked ``valid = false`` with null fields.
    """
    fields = TOPIC_FIELDS[topic]
    checked = with_fields(messages, fields, value).withColumn("_problem", problem(fields))
    valid = F.col("_problem").isNull()
    cols = [*keep, valid.alias("valid"), *decoded_fields(fields, valid)]
    if with_problem:
        cols.append(F.col("_problem").alias("problem"))
    return checked.select(*cols)


def encode(rows: DataFrame, fields: list[str], keep=("partition", "msg_offset"), out: str = "value") -> DataFrame:
    """One JSON object per row from ``fields`` (null fields are omitted)."""
    return rows.select(*keep, F.to_json(F.struct(*fields)).alias(out))


def strict(decoded: DataFrame, context: str = "message") -> DataFrame:
    """Fail the query on the first invalid row, as a strict consumer does.

    The check is a projection that calls ``raise_error`` on invalid rows, so
    column pruning cannot remove it and nothing downstream sees bad data.
    """
    guard = F.when(~F.col("valid"), F.raise_error(F.concat(
        F.lit(f"invalid {context} at partition "), F.col("partition").cast("string"),
        F.lit(" offset "), F.col("msg_offset").cast("string")))).otherwise(F.lit(True))
    return decoded.withColumn("valid", guard)


def invalid_message_summary(messages: DataFrame) -> DataFrame:
    """Invalid messages per ``(topic, problem)`` among distinct messages.

    Each topic is checked under its own schema; the four checks are one union,
    read from the same log with the topic filter pushed to the scan.
    """
    from tilewise.sources.topics import select_topic
    parts = []
    for topic in TOPIC_FIELDS:
        checked = decode(select_topic(messages, topic), topic, keep=(), with_problem=True)
        parts.append(checked.select(F.lit(topic).alias("topic"), "problem"))
    flagged = parts[0]
    for p in parts[1:]:
        flagged = flagged.unionByName(p)
    # Valid messages make a group of their own that counts none. As a filter below the count, the whole
    # check would run once more for each message, and parse it again for every field.
    named = flagged.select("topic", F.coalesce("problem", F.lit("valid")).alias("problem"))
    counts = named.groupBy("topic", "problem").agg(F.count_if(F.col("problem") != "valid").alias("messages"))
    return counts.filter("messages > 0")


def schema_drift_fields(messages: DataFrame) -> DataFrame:
    """Messages per ``(topic, field)`` carrying a top-level field outside the topic's schema."""
    distinct = messages.dropDuplicates(["topic", "partition", "msg_offset"])
    keys = F.map_keys(F.call_function("try_variant_get", parsed(), F.lit("$"), F.lit("map<string,variant>")))
    declared = None
    for topic, fields in TOPIC_FIELDS.items():
        names = F.array(*[F.lit(n) for n, _, _ in fields])
        declared = (F.when(F.col("topic") == topic, names) if declared is None
                    else declared.when(F.col("topic") == topic, names))
    extra = distinct.select("topic", F.array_except(keys, declared).alias("_extra")).filter(F.col("_extra").isNotNull())
    return (extra.select("topic", F.explode("_extra").alias("field"))
            .groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages")))
