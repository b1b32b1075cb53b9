"""Air-quality jobs over daily PM10 readings (sensor_id, reading_date, value).

A reading *exceeds* a threshold when its value is known and strictly above it. Repeated
rows count each time unless a job says otherwise; null values never qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import rows_matching_aggregate
from quarry.sources.sinks import delivers, write_text
from quarry.sources.tables import read_table


def _exceeds(threshold: float) -> F.Column:
    return F.col("value").isNotNull() & (F.col("value") > threshold)


def reading_max(readings: DataFrame) -> DataFrame:
    """The highest value over all readings (null when there is none)."""
    return readings.agg(F.max("value").alias("max_value"))


def reading_top_values(readings: DataFrame, k: int = 3) -> DataFrame:
    """The k highest values with their rank, equal values kept as separate rows.

    The limit is planned as a top-k per partition followed by one merge of k rows per
    partition, so no full sort happens; the k values are then ranked by their position
    in one sorted array of at most k elements.
    """
    top = readings.where(F.col("value").isNotNull()).select("value") \
        .orderBy(F.col("value").desc()).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list("value"), asc=False).alias("__top"))
    return ranked.select(F.posexplode("__top").alias("__pos", "value")).select(
        (F.col("__pos") + 1).cast("int").alias("rank"), "value")


def readings_at_max(readings: DataFrame) -> DataFrame:
    """Every reading whose value equals the overall maximum, repeats included."""
    return rows_matching_aggregate(readings.select("sensor_id", "reading_date", "value"),
                                   "value", F.max("value"), "==")


def dates_at_max(readings: DataFrame) -> DataFrame:
    """Distinct dates on which some sensor reached the overall maximum."""
    return readings_at_max(readings).select("reading_date").distinct()


def reading_mean(readings: DataFrame) -> DataFrame:
    """Mean and number of known values, in one pass."""
    return readings.agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))


def sensor_max(readings: DataFrame) -> DataFrame:
    """Highest value of each sensor; null for a sensor with only null values."""
    return readings.groupBy("sensor_id").agg(F.max("value").alias("max_value"))


def exceedance_counts(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """(sensor_id, n): exceeding readings per sensor, for sensors with at least one."""
    return (readings.where(_exceeds(threshold)).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n")))


def repeat_exceeders(readings: DataFrame, threshold: float = 50, min_count: int = 2) -> DataFrame:
    """Sensors with at least ``min_count`` exceeding readings, and that count."""
    return exceedance_counts(readings, threshold).where(F.col("n") >= min_count)


def exceedance_dates(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Per exceeding sensor, the sorted dates of its exceeding readings, repeats kept."""
    return (readings.where(_exceeds(threshold)).groupBy("sensor_id")
            .agg(F.sort_array(F.collect_list("reading_date")).alias("dates")))


def exceedance_dates_all(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Exceedance dates for every sensor, an empty list for one that never exceeds.

    One grouping: the list collects the date only for exceeding rows and skips the
    nulls produced for the others, so non-exceeding sensors get [] rather than null.
    """
    return (readings.groupBy("sensor_id")
            .agg(F.sort_array(F.collect_list(F.when(_exceeds(threshold), F.col("reading_date"))))
                 .alias("dates")))


def repeat_exceedance_dates(readings: DataFrame, threshold: float = 50,
                            min_count: int = 2) -> DataFrame:
    """Exceedance dates of sensors with at least ``min_count`` exceeding readings."""
    return exceedance_dates(readings, threshold).where(F.size("dates") >= min_count)


def exceedance_ranking(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Sensors by number of exceeding readings, highest first, ties by sensor id."""
    return exceedance_counts(readings, threshold).orderBy(F.col("n").desc(), F.col("sensor_id"))


def top_exceeders(readings: DataFrame, threshold: float = 50, k: int = 1) -> DataFrame:
    """The first k rows of the exceedance ranking."""
    return exceedance_ranking(readings, threshold).limit(k)


def sensors_never_exceeding(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Sensors without any exceeding reading."""
    return (readings.groupBy("sensor_id")
            .agg(F.count_if(_exceeds(threshold)).alias("__n"))
            .where(F.col("__n") == 0).select("sensor_id"))


def sensor_value_range(readings: DataFrame) -> DataFrame:
    """Per sensor: number of known values, lowest, highest and mean."""
    return readings.groupBy("sensor_id").agg(
        F.count("value").alias("n_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))


def exceedances_per_date(readings: DataFrame, threshold: float = 50) -> DataFrame:
    """Per date, the number of distinct sensors with an exceeding reading."""
    return (readings.where(_exceeds(threshold)).select("reading_date", "sensor_id").distinct()
            .groupBy("reading_date").agg(F.count(F.lit(1)).alias("sensors")))


def exceedance_streaks(readings: DataFrame, threshold: float = 50, min_days: int = 2) -> DataFrame:
    """Runs of consecutive calendar days on which a sensor exceeded ``threshold``, at
    least ``min_days`` long: sensor_id, first_date, last_date, days.

    Days are deduplicated first, so each sensor's window holds at most one row per
    calendar day whatever the number of readings. Consecutive days share the value
    date - position, which identifies the run.
    """
    days = readings.where(_exceeds(threshold)).select("sensor_id", "reading_date").distinct()
    position = F.row_number().over(Window.partitionBy("sensor_id").orderBy("reading_date"))
    runs = days.withColumn("__run", F.date_sub("reading_date", position))
    return (runs.groupBy("sensor_id", "__run")
            .agg(F.min("reading_date").alias("first_date"), F.max("reading_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"))
            .where(F.col("days") >= min_days)
            .select("sensor_id", "first_date", "last_date", "days"))


def write_exceedance_ranking(ranking: DataFrame, path: str) -> None:
    write_text(ranking, path)


def _pm10(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pm10_readings")


def reading_max_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reading_max(_pm10(spark, folder))


def reading_top_values_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reading_top_values(_pm10(spark, folder))


def readings_at_max_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return readings_at_max(_pm10(spark, folder))


def dates_at_max_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dates_at_max(_pm10(spark, folder))


def reading_mean_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reading_mean(_pm10(spark, folder))


def sensor_max_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_max(_pm10(spark, folder))


def repeat_exceeders_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_exceeders(_pm10(spark, folder))


def exceedance_dates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return exceedance_dates(_pm10(spark, folder))


def exceedance_dates_all_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return exceedance_dates_all(_pm10(spark, folder))


def repeat_exceedance_dates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_exceedance_dates(_pm10(spark, folder))


@delivers(write_exceedance_ranking)
def exceedance_ranking_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return exceedance_ranking(_pm10(spark, folder))


def top_exceeders_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_exceeders(_pm10(spark, folder))


def sensors_never_exceeding_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sensors_never_exceeding(_pm10(spark, folder))


def sensor_value_range_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_value_range(_pm10(spark, folder))


def exceedance_streaks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return exceedance_streaks(_pm10(spark, folder))


def exceedances_per_date_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return exceedances_per_date(_pm10(spark, folder))


# DuckDB SQL of the results over a view named pm10_readings, default parameters.

READING_MAX_SQL = "SELECT max(value) AS max_value FROM pm10_readings"

READING_TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM (SELECT value FROM pm10_readings WHERE value IS NOT NULL ORDER BY value DESC LIMIT 3)
"""

READINGS_AT_MAX_SQL = """
SELECT sensor_id, reading_date, value FROM pm10_readings
WHERE value = (SELECT max(value) FROM pm10_readings)
"""

DATES_AT_MAX_SQL = """
SELECT DISTINCT reading_date FROM pm10_readings
WHERE value = (SELECT max(value) FROM pm10_readings)
"""

READING_MEAN_SQL = """
SELECT avg(value)::DOUBLE AS mean_value, count(value) AS n_values FROM pm10_readings
"""

SENSOR_MAX_SQL = "SELECT sensor_id, max(value) AS max_value FROM pm10_readings GROUP BY sensor_id"

REPEAT_EXCEEDERS_SQL = """
SELECT sensor_id, count(*) AS n FROM pm10_readings WHERE value > 50
GROUP BY sensor_id HAVING count(*) >= 2
"""

EXCEEDANCE_DATES_SQL = """
SELECT sensor_id, list_sort(list(reading_date)) AS dates FROM pm10_readings
WHERE value > 50 GROUP BY sensor_id
"""

EXCEEDANCE_DATES_ALL_SQL = """
SELECT sensor_id,
       coalesce(list_sort(list(reading_date) FILTER (WHERE value > 50)), []::DATE[]) AS dates
FROM pm10_readings GROUP BY sensor_id
"""

REPEAT_EXCEEDANCE_DATES_SQL = """
SELECT sensor_id, list_sort(list(reading_date)) AS dates FROM pm10_readings
WHERE value > 50 GROUP BY sensor_id HAVING count(*) >= 2
"""

EXCEEDANCE_RANKING_SQL = """
SELECT sensor_id, count(*) AS n FROM pm10_readings WHERE value > 50
GROUP BY sensor_id ORDER BY n DESC, sensor_id
"""

TOP_EXCEEDERS_SQL = EXCEEDANCE_RANKING_SQL.strip() + " LIMIT 1"

SENSORS_NEVER_EXCEEDING_SQL = """
SELECT sensor_id FROM pm10_readings GROUP BY sensor_id
HAVING count(*) FILTER (WHERE value > 50) = 0
"""

SENSOR_VALUE_RANGE_SQL = """
SELECT sensor_id, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       avg(value)::DOUBLE AS mean_value
FROM pm10_readings GROUP BY sensor_id
"""

EXCEEDANCES_PER_DATE_SQL = """
SELECT reading_date, count(DISTINCT sensor_id) AS sensors FROM pm10_readings
WHERE value > 50 GROUP BY reading_date
"""

EXCEEDANCE_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, reading_date FROM pm10_readings WHERE value > 50),
r AS (SELECT sensor_id, reading_date,
             reading_date - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY reading_date)
                                 AS INTEGER) AS run
      FROM d)
SELECT sensor_id, min(reading_date) AS first_date, max(reading_date) AS last_date,
       count(*) AS days
FROM r GROUP BY sensor_id, run HAVING count(*) >= 2
"""
