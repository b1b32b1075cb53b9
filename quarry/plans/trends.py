"""Temperature-series jobs over (sensor_id, epoch_seconds, value) readings on a fixed
step: strictly increasing runs and gaps in the series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequences import consecutive_pairs, step_frames, strictly_increasing
from quarry.sources.sinks import delivers
from quarry.sources.tables import read_table


def increasing_runs(series: DataFrame, step: int = 60, size: int = 3) -> DataFrame:
    """Every complete frame of ``size`` readings ``step`` seconds apart whose values
    strictly increase; frames overlap."""
    known = series.where(F.col("value").isNotNull()).select("sensor_id", "epoch_seconds", "value")
    # Repeated times keep their greatest value inside step_frames, within its one shuffle.
    frames = step_frames(known, "sensor_id", "epoch_seconds", "value", step, size)
    return (frames.where(strictly_increasing("vals"))
            .select("sensor_id", F.col("start").alias("start_seconds"), "vals"))


def series_gaps(series: DataFrame, step: int = 60, bucket_width: int = 86400) -> DataFrame:
    """Consecutive known readings of a sensor more than ``step`` seconds apart."""
    known = series.where(F.col("value").isNotNull())
    pairs = consecutive_pairs(known, "sensor_id", "epoch_seconds", bucket_width)
    return (pairs.where(F.col("next_time") - F.col("prev_time") > step)
            .select("sensor_id", F.col("prev_time").alias("after_seconds"),
                    F.col("next_time").alias("before_seconds")))


@delivers()
def increasing_runs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return increasing_runs(read_table(spark, folder, "temperature_series"))


def series_gaps_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series_gaps(read_table(spark, folder, "temperature_series"))


# DuckDB SQL of the results over a view named temperature_series, default parameters.

INCREASING_RUNS_SQL = """
WITH r AS (SELECT sensor_id, epoch_seconds AS t, max(value) AS v FROM temperature_series
           WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT a.sensor_id, a.t AS start_seconds, [a.v, b.v, c.v] AS vals
FROM r a JOIN r b ON b.sensor_id = a.sensor_id AND b.t = a.t + 60
         JOIN r c ON c.sensor_id = a.sensor_id AND c.t = a.t + 120
WHERE a.v < b.v AND b.v < c.v
"""

SERIES_GAPS_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, epoch_seconds FROM temperature_series
           WHERE value IS NOT NULL),
p AS (SELECT sensor_id, lag(epoch_seconds) OVER (PARTITION BY sensor_id ORDER BY epoch_seconds)
             AS after_seconds, epoch_seconds AS before_seconds FROM t)
SELECT sensor_id, after_seconds, before_seconds FROM p WHERE before_seconds - after_seconds > 60
"""
