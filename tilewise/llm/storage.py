"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below ``spark.checkpoint.dir`` and reads it back.

    Later steps then start from files that every executor can read, so neither
    a lost executor nor a second use repeats the work behind them.
    """
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, column: str) -> None:
    """Raises when ``df`` already has the column that an operator is to add."""
    if column.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"the input already has a column {column!r}; name another output column")
