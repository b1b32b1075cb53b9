"""How many users watch in each hour, for sizing a video service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.viewing import viewing_instant
from quarry.sources.tables import read_table
from quarry.sql import register_sql_function

_MINUTE = "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})"


def register_view_hours(spark: SparkSession) -> None:
    """Define ``view_hours(started, ended)`` for SQL: a row per clock hour of a view, with the first and
    last minute watched in it, as a list that ``inline`` turns into rows. A view with a null time, or
    one that doesn't end after its start, has none."""
    first, end = _MINUTE.format("started"), _MINUTE.format("ended")
    register_sql_function(
        spark, "view_hours", "started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ",
        "ARRAY<STRUCT<hour_start: TIMESTAMP, first_minute: INT, last_minute: INT>>",
        f"""CASE WHEN ended > started THEN transform(
              sequence(CAST(floor({first} / 60) AS BIGINT), CAST(floor(({end} - 1) / 60) AS BIGINT)),
              h -> named_struct('hour_start', timestamp_seconds(h * 3600),
                                'first_minute', CAST(greatest({first} - h * 60, 0) AS INT),
                                'last_minute', CAST(least({end} - 1 - h * 60, 59) AS INT))) END""")


def viewing_load_per_hour(watched: DataFrame) -> DataFrame:
    """Per clock hour in which somebody watches: distinct viewers, minutes watched, and the most who
    watch in the same minute with the first such minute. Times are read as UTC.

    The minutes that a user watches in an hour are the bits of one number, so overlapping views merge
    by OR, and the hour's 60 counts are sums that Spark combines before each shuffle.
    """
    register_view_hours(watched.sparkSession)
    bits = F.expr("shiftleft(1L, last_minute + 1) - shiftleft(1L, first_minute)")
    users = (watched.select("user_id", viewing_instant("start_time").alias("started"),
                            viewing_instant("end_time").alias("ended"))
             .select("user_id", F.expr("view_hours(started, ended)").alias("hours"))
             .select("user_id", F.inline("hours"))
             .groupBy("hour_start", "user_id").agg(F.bit_or(bits).alias("minutes")))
    at_minute = [F.sum(F.getbit("minutes", F.lit(m)).cast("long")).alias(f"m{m}") for m in range(60)]
    hours = users.groupBy("hour_start").agg(
        F.count("user_id").alias("viewers"), F.sum(F.bit_count("minutes").cast("long")).alias("viewer_minutes"), *at_minute)
    loads = F.array(*[f"m{m}" for m in range(60)])
    peak = F.array_max("loads")
    return (hours.select("hour_start", "viewers", "viewer_minutes", loads.alias("loads"))
            .select("hour_start", "viewers", "viewer_minutes", peak.alias("peak_viewers"),
                    F.timestamp_seconds(F.unix_seconds("hour_start") + 60 * (F.array_position("loads", peak) - 1))
                    .alias("peak_at")))


def viewing_load_per_hour_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return viewing_load_per_hour(read_table(spark, folder, "watched_movies"))


# Counts every single minute of every view.
VIEWING_LOAD_PER_HOUR_SQL = """
WITH v AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(start_time, '[0-9]{12}') THEN try_strptime(start_time, '%Y%m%d%H%M') END AS s,
         CASE WHEN regexp_full_match(end_time, '[0-9]{12}') THEN try_strptime(end_time, '%Y%m%d%H%M') END AS e
  FROM watched_movies),
m AS (SELECT DISTINCT user_id, unnest(range(s, e, INTERVAL 1 MINUTE)) AS t FROM v WHERE e > s),
n AS (SELECT t, count(*) AS users FROM m GROUP BY t),
h AS (SELECT date_trunc('hour', t) AS hour, count(DISTINCT user_id) AS viewers, count(*) AS viewer_minutes
      FROM m GROUP BY hour),
p AS (SELECT date_trunc('hour', t) AS hour, max(users) AS peak_viewers, arg_max(t, (users, -epoch(t))) AS peak_at
      FROM n GROUP BY hour)
SELECT hour AT TIME ZONE 'UTC' AS hour_start, viewers, viewer_minutes, peak_viewers, peak_at AT TIME ZONE 'UTC' AS peak_at
FROM h JOIN p USING (hour)
"""
