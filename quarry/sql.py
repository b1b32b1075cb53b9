"""Naming DataFrames as views, defining SQL functions and running parameterised SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, views: dict[str, DataFrame],
                   args: dict | None = None) -> DataFrame:
    """Register each DataFrame under its view name and run ``sql`` with named
    parameters bound (``:name`` markers), never spliced into the text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str,
                          body: str) -> None:
    """Define a temporary SQL function, e.g. ``full_status(free_slots INT) RETURNS INT``.

    SQL functions are expanded into the calling expression by the optimizer, so they run
    inside generated code with no Python round trip.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS {returns} RETURN {body}")
