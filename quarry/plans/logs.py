"""Web access-log jobs: search, clients of a host, hits per client and a distinct-client
estimate. Matching is a literal, case-insensitive substring test anywhere in the line;
a line's client is the text before its first '-', trimmed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import client_address, contains_ignore_case
from quarry.operators.relational import subtract_rows
from quarry.sources.sinks import delivers
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines

# Search text and host on the project's tables.
DEFAULT_SEARCH_TEXT = "lumasearch"
DEFAULT_HOST = "www.lumasearch.example"
DEFAULT_CRAWLER = "LumaSearchBot"


def log_search(lines: DataFrame, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Every line containing ``text``, ignoring case; lines are returned unchanged."""
    return lines.where(contains_ignore_case("line", text)).select("line")


def _matching_clients(lines: DataFrame, text: str) -> DataFrame:
    return lines.where(contains_ignore_case("line", text)).select(client_address("line").alias("ip"))


def log_distinct_clients(lines: DataFrame, text: str = DEFAULT_HOST) -> DataFrame:
    """Distinct clients of the lines that mention ``text``."""
    return _matching_clients(lines, text).distinct()


def log_hits_per_client(lines: DataFrame, text: str = DEFAULT_HOST) -> DataFrame:
    """Matching lines per client, most hits first, then by client."""
    return (_matching_clients(lines, text).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
            .orderBy(F.col("hits").desc(), F.col("ip")))


def distinct_clients_estimate(lines: DataFrame, text: str = DEFAULT_HOST,
                              relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct matching clients.

    Each task keeps a fixed-size sketch and only sketches are merged, so the cost does not
    depend on the number of distinct clients. The standard error is ``relative_error``.
    """
    return _matching_clients(lines, text).agg(
        F.approx_count_distinct("ip", rsd=relative_error).cast("double").alias("clients_estimate"))


def without_crawlers(lines: DataFrame, text: str = DEFAULT_CRAWLER) -> DataFrame:
    """The lines of all clients that never appear as a crawler, unchanged. A client is one if
    any of its lines contains ``text``, ignoring case; then all of its lines go."""
    known = lines.select("line", client_address("line").alias("client"))
    crawlers = known.where(contains_ignore_case("line", text)).select("client").distinct()
    return subtract_rows(known, crawlers, on=["client"]).select("line")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


@delivers()
def log_search_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return log_search(_log(spark, folder))


@delivers()
def log_distinct_clients_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return log_distinct_clients(_log(spark, folder))


@delivers()
def log_search_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The search over log files as a server writes them."""
    return log_search(read_lines(spark, path))


@delivers()
def log_distinct_clients_from_text(spark: SparkSession, path: str) -> DataFrame:
    return log_distinct_clients(read_lines(spark, path))


@delivers()
def access_log_without_crawlers_from_text(spark: SparkSession, path: str) -> DataFrame:
    return without_crawlers(read_lines(spark, path))


def log_hits_per_client_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return log_hits_per_client(_log(spark, folder))


def distinct_clients_estimate_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_clients_estimate(_log(spark, folder))


# DuckDB SQL of the results over a view named access_log, default parameters.

LOG_SEARCH_SQL = """
SELECT line FROM access_log WHERE strpos(lower(line), 'lumasearch') > 0
"""

_CLIENTS = """
SELECT regexp_replace(split_part(line, '-', 1), '^\\s+|\\s+$', '', 'g') AS ip FROM access_log
WHERE strpos(lower(line), 'www.lumasearch.example') > 0"""

LOG_DISTINCT_CLIENTS_SQL = f"SELECT DISTINCT ip FROM ({_CLIENTS})"

LOG_HITS_PER_CLIENT_SQL = f"""
SELECT ip, count(*) AS hits FROM ({_CLIENTS}) GROUP BY ip ORDER BY hits DESC, ip
"""

ACCESS_LOG_WITHOUT_CRAWLERS_SQL = """
WITH l AS (SELECT line, regexp_replace(split_part(line, '-', 1), '^\\s+|\\s+$', '', 'g') AS client FROM access_log)
SELECT line FROM l WHERE client NOT IN (SELECT client FROM l WHERE strpos(lower(line), 'lumasearchbot') > 0)
"""
