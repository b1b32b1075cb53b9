"""Visits of clients to the site, from the access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import client_address
from quarry.operators.runs import consecutive_runs
from quarry.session import new_run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

# Month abbreviations of access-log times, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Day, month, year, hour, minute, second, sign, and hours and minutes of the offset.
_TIME = (r"\A([0-9]{2})/([A-Z][a-z]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) "
         r"([+-])([0-9]{2})([0-9]{2})\z")


def request_time(line: str) -> Column:
    """Time of an access-log line, e.g. [28/Feb/2025:22:47:45 +0000]; null if it has no
    possible one between its first pair of brackets."""
    text = F.regexp_extract(line, r"\[([^\]]*)\]", 1)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIME, i)

    def number(i: int) -> Column:
        return part(i).try_cast("int")

    month = F.array_position(F.array(*map(F.lit, MONTHS)), part(2)).cast("int")
    local = F.try_make_timestamp(number(3), month, number(1), number(4), number(5),
                                 part(6).try_cast("decimal(16,6)"), F.lit("UTC"))
    offset = (number(8) * 60 + number(9)) * F.when(part(7) == "-", -60).otherwise(60)
    possible = (number(6) < 60) & (number(9) < 60) & (F.abs(offset) <= 18 * 3600)
    return F.when(possible, F.timestamp_seconds(F.unix_seconds(local) - offset))


def client_sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits: a client's requests, none more than ``gap_seconds`` after the one before.
    Lines without a readable time belong to no visit."""
    requests = (log.select(client_address("line").alias("ip"),
                           F.unix_seconds(request_time("line")).alias("at"), F.lit(1).alias("one"))
                .where(F.col("at").isNotNull()))
    visits = consecutive_runs(requests, "ip", "at", "one",
                              lambda before, _, at, __: at - before > gap_seconds, 3600)
    return visits.select("ip", F.timestamp_seconds("start").alias("session_start"),
                         F.timestamp_seconds("end").alias("session_end"),
                         F.col("rows").alias("requests"))


def client_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of all clients; lines without a readable time are written apart as they are."""
    log = read_table(spark, folder, "access_log")
    write_table(log.where(request_time("line").isNull()),
                f"{new_run_dir(spark, 'client_sessions')}/unreadable")
    return client_sessions(log)


# DuckDB SQL of the result over a view named access_log.
CLIENT_SESSIONS_SQL = r"""
WITH t AS (
  SELECT regexp_replace(split_part(line, '-', 1), '^\s+|\s+$', '', 'g') AS ip,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS seen
  FROM access_log),
b AS (
  SELECT *, CASE WHEN seen - lag(seen) OVER (PARTITION BY ip ORDER BY seen) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS new_visit
  FROM t WHERE seen IS NOT NULL),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY ip ORDER BY seen ROWS UNBOUNDED PRECEDING) AS visit
      FROM b)
SELECT ip, min(seen) AS session_start, max(seen) AS session_end, count(*) AS requests
FROM v GROUP BY ip, visit
"""
