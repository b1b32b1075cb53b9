"""How long stations stay full, and how full they will be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import utc_hour, utc_weekday
from quarry.operators.runs import consecutive_runs
from quarry.plans.stations import is_full, usable_readings
from quarry.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000
FORECAST_FROM = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)


def full_station_episodes(status: DataFrame) -> DataFrame:
    """Periods in which every reading of a station was full: first and last full reading,
    the next reading after them (null if none came) and the distinct times between."""
    readings = usable_readings(status).select(
        "station_id", F.unix_micros("ts").alias("at"), is_full().alias("full"))
    runs = consecutive_runs(readings, "station_id", "at", "full",
                            lambda _, was_full, __, full: was_full != full, MICROS_PER_DAY)
    return runs.where("state").select(
        "station_id", F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("last_full_at"),
        F.timestamp_micros("next").alias("ended_at"), F.col("times").alias("readings"))


def station_occupancy_forecast(status: DataFrame, cutoff: dt.datetime = FORECAST_FROM,
                               weight: float = 60.0) -> DataFrame:
    """Mean free slots per station and hour from ``cutoff`` on, beside a forecast learned
    from the readings before it.

    The forecast is the station's mean at the same weekday and hour, drawn towards its mean
    at that hour of any day as if ``weight`` readings had shown that one; hours never seen
    before take the station's overall mean.
    """
    readings = usable_readings(status).select("station_id", "ts", "free_slots")
    start = F.lit(cutoff)
    slot = ["station_id", "weekday", "hour"]
    past = (readings.where(F.col("ts") < start)
            .groupBy("station_id", utc_weekday("ts").alias("weekday"), utc_hour("ts").alias("hour"))
            .agg(F.sum("free_slots").alias("total"), F.count(F.lit(1)).alias("n")))
    by_hour = past.groupBy("station_id", "hour").agg(
        (F.sum("total") / F.sum("n")).alias("hour_mean"))
    overall = past.groupBy("station_id").agg((F.sum("total") / F.sum("n")).alias("station_mean"))
    hour_number = F.floor(F.unix_seconds("ts") / 3600)
    actual = (readings.where(F.col("ts") >= start)
              .groupBy("station_id", F.timestamp_seconds(hour_number * 3600).alias("hour_start"))
              .agg(F.avg("free_slots").alias("actual"))
              .withColumn("weekday", utc_weekday("hour_start"))
              .withColumn("hour", utc_hour("hour_start")))
    usual = F.coalesce("hour_mean", "station_mean")
    forecast = ((F.coalesce("total", F.lit(0)) + usual * weight)
                / (F.coalesce("n", F.lit(0)) + F.lit(weight)))
    return (actual.join(overall, "station_id").join(by_hour, ["station_id", "hour"], "left")
            .join(past, slot, "left")
            .select("station_id", "hour_start", "actual", forecast.alias("forecast")))


# ---------------------------------------------------------------- runs over the tables

def full_station_episodes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return full_station_episodes(read_table(spark, folder, "station_status"))


def station_occupancy_forecast_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return station_occupancy_forecast(read_table(spark, folder, "station_status"))


# ---------------------------------------------------------------- SQL statement of the episodes

FULL_STATION_EPISODES_SQL = """
WITH r AS (
  SELECT station_id, ts, bool_or(free_slots = 0) AS is_full FROM station_status
  WHERE used_slots IS NOT NULL AND free_slots IS NOT NULL
    AND NOT (used_slots = 0 AND free_slots = 0)
  GROUP BY station_id, ts),
n AS (
  SELECT *, lead(ts) OVER w AS next_ts,
         row_number() OVER w - row_number() OVER (PARTITION BY station_id, is_full ORDER BY ts) AS run
  FROM r WINDOW w AS (PARTITION BY station_id ORDER BY ts))
SELECT station_id, min(ts) AS started_at, max(ts) AS last_full_at,
       CASE WHEN count(next_ts) = count(*) THEN max(next_ts) END AS ended_at, count(*) AS readings
FROM n WHERE is_full GROUP BY station_id, run
"""
