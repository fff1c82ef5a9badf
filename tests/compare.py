"""Helpers that compare Spark results with DuckDB statements or brute force."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm_value(v.tolist())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None):
    columns = columns or list(actual.columns)
    a = normalise(actual[columns])
    e = normalise(expected[columns])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _same(x, y), f"first difference: {x} != {y}"
