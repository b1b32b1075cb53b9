"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["station_status", "station_feed", "stations", "pm10_readings", "temperature_series", "access_log",
          "forum_posts", "watched_movies", "movies", "preferences", "word_frequencies",
          "product_reviews", "stock_ticks"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as a bag, or in order)."""
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if ordered:
        assert got == want
    else:
        diff_missing = Counter(want) - Counter(got)
        diff_extra = Counter(got) - Counter(want)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}")
    return len(got)
