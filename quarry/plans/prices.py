"""Stock-price jobs over ticks (ts, stock_id, price): price swings and extremes per
event-time window, historical bounds and anomalies against them.

Windows are event-time windows aligned to the Unix epoch; a tick belongs to every window
[window_start, window_end) holding its ts. Only known prices count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import percent_range
from quarry.sources.sinks import delivers, write_table
from quarry.sources.tables import read_table

# Cutoff between history and live ticks on the project's tables (UTC).
DEFAULT_CUTOFF = dt.datetime(2025, 5, 7, 0, 0, 0, tzinfo=dt.timezone.utc)


def _cutoff_literal(cutoff: dt.datetime | str) -> F.Column:
    """The cutoff instant as a timestamp literal; values without an offset are UTC."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))


def window_extremes(ticks: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Per (window, stock): highest and lowest known price and the number of such ticks."""
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (ticks.where(F.col("price").isNotNull())
            .groupBy(w.alias("w"), "stock_id")
            .agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"),
                 F.count(F.lit(1)).alias("ticks"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "stock_id", "max_price", "min_price", "ticks"))


def merge_window_extremes(parts: DataFrame) -> DataFrame:
    """Combine partial window extremes (e.g. one per micro-batch) into final ones."""
    return (parts.groupBy("window_start", "window_end", "stock_id")
            .agg(F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"),
                 F.sum("ticks").cast("long").alias("ticks")))


def swings_from_extremes(extremes: DataFrame, min_pct: float = 0.5) -> DataFrame:
    """Windows whose swing 100 * (hi - lo) / hi is above ``min_pct``; hi = 0 gives none."""
    pct = percent_range("max_price", "min_price")
    return (extremes.select("window_start", "window_end", "stock_id", pct.alias("pct"))
            .where(F.col("pct") > min_pct))


def stock_window_extremes(ticks: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Highest and lowest price and tick count per stock and tumbling window."""
    return window_extremes(ticks, size)


def price_swings(ticks: DataFrame, size: str = "30 seconds", min_pct: float = 0.5) -> DataFrame:
    """Per stock and tumbling window, swings above ``min_pct`` percent of the maximum."""
    return swings_from_extremes(window_extremes(ticks, size), min_pct)


def price_swings_sliding(ticks: DataFrame, size: str = "60 seconds", slide: str = "30 seconds",
                         min_pct: float = 0.5) -> DataFrame:
    """Price swings over sliding windows."""
    return swings_from_extremes(window_extremes(ticks, size, slide), min_pct)


def history(ticks: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    return ticks.where(F.col("ts") < _cutoff_literal(cutoff))


def live_ticks(ticks: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    return ticks.where(F.col("ts") >= _cutoff_literal(cutoff))


def price_history_bounds(ticks: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per stock, lowest and highest known price before ``cutoff``."""
    return (history(ticks, cutoff).where(F.col("price").isNotNull())
            .groupBy("stock_id")
            .agg(F.min("price").alias("hist_min"), F.max("price").alias("hist_max")))


def write_history_bounds(bounds: DataFrame, path: str) -> None:
    """Store the bounds as a table that the anomaly jobs read back."""
    write_table(bounds, path)


def anomalies_from_extremes(extremes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Windows in which a stock's price left its historical range.

    Extremes are reduced per window before the join, so the join sees one row per
    (window, stock) instead of one per tick. Stocks without history drop out.
    """
    return (extremes.join(bounds, "stock_id", "inner")
            .where((F.col("max_price") > F.col("hist_max")) | (F.col("min_price") < F.col("hist_min")))
            .select("window_start", "window_end", "stock_id"))


def price_anomalies(ticks: DataFrame, bounds: DataFrame, size: str = "10 seconds",
                    slide: str | None = None,
                    cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per window, stocks with a live price outside their historical range."""
    return anomalies_from_extremes(window_extremes(live_ticks(ticks, cutoff), size, slide), bounds)


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_ticks")


@delivers(write_history_bounds)
def price_history_bounds_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return price_history_bounds(_ticks(spark, folder))


# DuckDB SQL of the results over a view named stock_ticks, default parameters.

def _window_sql(size: int, slide: int | None = None) -> str:
    """Windows of ``size`` seconds starting at multiples of ``slide`` holding each tick."""
    slide = slide or size
    per = size // slide
    return f"""
SELECT stock_id, price,
       to_timestamp(({slide} * (floor(epoch_us(ts) / {slide * 1_000_000}) - k))) AS window_start,
       to_timestamp(({slide} * (floor(epoch_us(ts) / {slide * 1_000_000}) - k)) + {size}) AS window_end
FROM stock_ticks, range({per}) AS r(k) WHERE price IS NOT NULL"""


def _extremes_sql(size: int, slide: int | None = None, where: str = "TRUE") -> str:
    return f"""
SELECT window_start, window_end, stock_id, max(price) AS max_price, min(price) AS min_price,
       count(*) AS ticks
FROM ({_window_sql(size, slide).replace("WHERE price IS NOT NULL",
                                        "WHERE price IS NOT NULL AND " + where)})
GROUP BY 1, 2, 3"""


STOCK_WINDOW_EXTREMES_SQL = _extremes_sql(30)

PRICE_SWINGS_SQL = f"""
SELECT window_start, window_end, stock_id, 100 * (max_price - min_price) / max_price AS pct
FROM ({_extremes_sql(30)}) WHERE max_price <> 0 AND 100 * (max_price - min_price) / max_price > 0.5
"""

PRICE_SWINGS_SLIDING_SQL = f"""
SELECT window_start, window_end, stock_id, 100 * (max_price - min_price) / max_price AS pct
FROM ({_extremes_sql(60, 30)}) WHERE max_price <> 0 AND 100 * (max_price - min_price) / max_price > 0.5
"""

PRICE_HISTORY_BOUNDS_SQL = """
SELECT stock_id, min(price) AS hist_min, max(price) AS hist_max FROM stock_ticks
WHERE ts < TIMESTAMPTZ '2025-05-07 00:00:00+00' AND price IS NOT NULL GROUP BY stock_id
"""

_LIVE = "ts >= TIMESTAMPTZ '2025-05-07 00:00:00+00'"

PRICE_ANOMALIES_SQL = f"""
SELECT e.window_start, e.window_end, e.stock_id
FROM ({_extremes_sql(10, None, _LIVE)}) e JOIN ({PRICE_HISTORY_BOUNDS_SQL}) h USING (stock_id)
WHERE e.max_price > h.hist_max OR e.min_price < h.hist_min
"""

PRICE_ANOMALIES_SLIDING_SQL = f"""
SELECT e.window_start, e.window_end, e.stock_id
FROM ({_extremes_sql(10, 5, _LIVE)}) e JOIN ({PRICE_HISTORY_BOUNDS_SQL}) h USING (stock_id)
WHERE e.max_price > h.hist_max OR e.min_price < h.hist_min
"""
