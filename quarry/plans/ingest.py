"""Ingestion jobs: station readings in their three text layouts and product reviews
exported as CSV, normalised into typed Parquet tables, and files whose types nobody declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.sinks import write_table
from quarry.sources.text import read_reviews_csv, read_station_layouts, read_untyped


def ingest_station_layouts(spark: SparkSession, table: str, path_a: str | None = None,
                           path_b: str | None = None, path_c: str | None = None) -> DataFrame:
    """Read the given layouts with declared schemas, write one normalised table
    (layout, station_id, ts, used_slots, free_slots) and return it."""
    write_table(read_station_layouts(spark, path_a, path_b, path_c), table)
    return spark.read.parquet(table)


def ingest_reviews_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Read headed review CSV with a declared schema, write a typed table and return it."""
    write_table(read_reviews_csv(spark, csv_path), table)
    return spark.read.parquet(table)


def _time(column: Column) -> Column:
    """A time like 2025-03-03 08:00:00, taken as UTC; null if it is none."""
    return F.try_to_timestamp(F.concat(column, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def _suits(column: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, in the order in which types are tried."""
    whole = column.rlike("^[+-]?[0-9]+$")
    return {"INT": whole & column.try_cast("int").isNotNull(),
            "BIGINT": whole & column.try_cast("bigint").isNotNull(),
            "DOUBLE": column.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
            "TIMESTAMP": column.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
            & _time(column).isNotNull()}


def column_types(raw: DataFrame) -> list[tuple[str, str, int]]:
    """(name, type, empty fields) of every text column, from all of its fields in one pass: the
    first type that suits every field with a value, else STRING. One row reaches the driver."""
    counts = [F.count("*").alias("rows")]
    for i, name in enumerate(raw.columns):
        column = raw[i]
        counts.append(F.count(column).alias(f"filled_{i}"))
        counts += [F.count_if(suits).alias(f"{kind}_{i}") for kind, suits in _suits(column).items()]
    found = raw.agg(*counts).first()
    types = []
    for i, name in enumerate(raw.columns):
        filled = found[f"filled_{i}"]
        kinds = (kind for kind in _suits(F.lit("")) if filled and found[f"{kind}_{i}"] == filled)
        types.append((name, next(kinds, "STRING"), found["rows"] - filled))
    return types


def load_undeclared(spark: SparkSession, files: dict[str, str], tables: str, sep: str = "\t") -> DataFrame:
    """Write headed delimited files, given by name and path, as tables below ``tables`` with the
    column types that their values show, and report these: file, position, column_name, type
    and empty_fields. Times are taken as UTC."""
    rows = []
    for file, path in files.items():
        raw = read_untyped(spark, path, sep)
        types = column_types(raw)
        typed = [_time(raw[i]).alias(name) if kind == "TIMESTAMP"
                 else raw[i].cast(kind).alias(name) for i, (name, kind, _) in enumerate(types)]
        raw.select(*typed).write.parquet(f"{tables}/{file}.parquet")
        rows += [(file, i, *column) for i, column in enumerate(types, 1)]
    return spark.createDataFrame(rows, "file string, position int, column_name string, type string, empty_fields long")
