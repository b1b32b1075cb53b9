"""Small helpers for building test frames and reading results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def utc(*args) -> dt.datetime:
    """A UTC instant as a naive datetime, as collected with the session zone at UTC."""
    return dt.datetime(*args)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def bag(df: DataFrame) -> list[tuple]:
    return sorted(rows(df), key=repr)
