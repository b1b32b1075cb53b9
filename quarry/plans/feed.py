"""Quality of the received station feed: duplicates, differences from the register of
readings, and readings that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import utc_date
from quarry.session import new_run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

READING = ["station_id", "ts", "used_slots", "free_slots"]
MICROS_PER_DAY = 86_400_000_000


def station_status_deduplicated(status: DataFrame) -> DataFrame:
    """One whole reading per station and time.

    Of differing readings the one with a valid free count wins, then one with a negative
    and last one with an unknown count; then the fewest free and the most used slots. The
    choice is one aggregate, combined before the shuffle however often a reading repeats.
    """
    quality = F.when(F.col("free_slots") >= 0, 0).when(F.col("free_slots") < 0, 1).otherwise(2)
    best = status.groupBy("station_id", "ts").agg(F.min(F.struct(
        quality.alias("quality"), F.col("free_slots"), F.col("used_slots").isNull().alias("no_used"),
        (-F.col("used_slots").cast("long")).alias("less_used"))).alias("best"))
    return best.select("station_id", "ts", (-F.col("best.less_used")).cast("int").alias("used_slots"),
                       F.col("best.free_slots").alias("free_slots"))


def feed_reconciliation(status: DataFrame, feed: DataFrame) -> DataFrame:
    """Readings that the register and the feed hold a different number of times."""
    sides = (status.select(*READING, F.lit(1).alias("__r"), F.lit(0).alias("__f"))
             .unionByName(feed.select(*READING, F.lit(0).alias("__r"), F.lit(1).alias("__f"))))
    return (sides.groupBy(*READING)
            .agg(F.sum("__r").alias("register_rows"), F.sum("__f").alias("feed_messages"))
            .where(F.col("register_rows") != F.col("feed_messages")))


def late_reading_profile(feed: DataFrame) -> DataFrame:
    """Per station and UTC day: messages, those received after a newer reading of the same
    station, and how far they lay behind it.

    The newest reading received so far is found within a day of arrival and, for all days
    before, from one maximum per station and day, so no station is ordered in one task.
    """
    messages = (feed.select("station_id", "ts", F.unix_micros("received_at").alias("__at"))
                .withColumn("__b", F.floor(F.col("__at") / MICROS_PER_DAY))
                .repartition("station_id", "__b"))
    days = Window.partitionBy("station_id").orderBy("__b")
    before = (messages.groupBy("station_id", "__b").agg(F.max("ts").alias("__newest"))
              .withColumn("__before", F.max("__newest").over(
                  days.rowsBetween(Window.unboundedPreceding, -1)))
              .drop("__newest"))
    same_day = (Window.partitionBy("station_id", "__b").orderBy("__at")
                .rangeBetween(Window.unboundedPreceding, -1))
    newest = F.greatest(F.col("__before"), F.col("__today"))
    behind = (F.unix_micros(newest) - F.unix_micros("ts")) / 1_000_000
    return (messages.withColumn("__today", F.max("ts").over(same_day))
            .join(before, ["station_id", "__b"])
            .select("station_id", utc_date("ts").alias("day"),
                    F.when(newest > F.col("ts"), behind).alias("__late"))
            .groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"), F.count("__late").alias("late_readings"),
                 (F.count("__late") / F.count(F.lit(1))).alias("late_share"),
                 F.avg("__late").alias("mean_lateness_seconds"),
                 F.max("__late").alias("max_lateness_seconds")))


# ---------------------------------------------------------------- runs over the tables

def station_status_deduplicated_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean readings as a table that other station jobs can read; returns it."""
    table = f"{new_run_dir(spark, 'station_status_deduplicated')}/station_status.parquet"
    write_table(station_status_deduplicated(read_table(spark, folder, "station_status")), table)
    return spark.read.parquet(table)


def feed_reconciliation_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reconciliation(read_table(spark, folder, "station_status"),
                               read_table(spark, folder, "station_feed"))


def late_reading_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_reading_profile(read_table(spark, folder, "station_feed"))


# ---------------------------------------------------------------- SQL statements of the results

STATION_STATUS_DEDUPLICATED_SQL = """
SELECT station_id, ts, used_slots, free_slots FROM station_status
QUALIFY row_number() OVER (
  PARTITION BY station_id, ts
  ORDER BY CASE WHEN free_slots >= 0 THEN 0 WHEN free_slots < 0 THEN 1 ELSE 2 END,
           free_slots, used_slots DESC NULLS LAST) = 1
"""

FEED_RECONCILIATION_SQL = """
WITH r AS (SELECT station_id, ts, used_slots, free_slots, count(*) AS n
           FROM station_status GROUP BY ALL),
f AS (SELECT station_id, ts, used_slots, free_slots, count(*) AS n FROM station_feed GROUP BY ALL)
SELECT coalesce(r.station_id, f.station_id) AS station_id, coalesce(r.ts, f.ts) AS ts,
       coalesce(r.used_slots, f.used_slots) AS used_slots,
       coalesce(r.free_slots, f.free_slots) AS free_slots,
       coalesce(r.n, 0) AS register_rows, coalesce(f.n, 0) AS feed_messages
FROM r FULL JOIN f ON r.station_id = f.station_id AND r.ts = f.ts
  AND r.used_slots IS NOT DISTINCT FROM f.used_slots
  AND r.free_slots IS NOT DISTINCT FROM f.free_slots
WHERE coalesce(r.n, 0) <> coalesce(f.n, 0)
"""

LATE_READING_PROFILE_SQL = """
WITH m AS (
  SELECT station_id, ts, max(ts) OVER (
    PARTITION BY station_id ORDER BY epoch_us(received_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM station_feed),
l AS (
  SELECT station_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN newest > ts THEN (epoch_us(newest) - epoch_us(ts)) / 1000000.0::DOUBLE END AS late
  FROM m)
SELECT station_id, day, count(*) AS readings, count(late) AS late_readings,
       count(late)::DOUBLE / count(*) AS late_share, avg(late) AS mean_lateness_seconds,
       max(late) AS max_lateness_seconds
FROM l GROUP BY station_id, day
"""
