"""Quantiles of each stock's prices per day, from summaries that new ticks are added to.

A summary is a KLL sketch: a few thousand prices that stand for all, with a bound on how far a
rank may be off. Sketches of several deliveries merge to one with the same bound, so adding
ticks never reads earlier ones again, and a busy stock is summarised in many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import utc_date
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
ERROR = 0.01


def sketch_size(error: float) -> int:
    """Size at which ranks are off by ``error`` in far less than one case of a million: one
    standard deviation is about 1 / size, and a tenth of the error holds ten of them."""
    return min(65535, max(200, round(10 / error)))


def summarise_prices(ticks: DataFrame, error: float = ERROR) -> DataFrame:
    """(stock_id, day, prices, sketch) of some ticks; unknown prices are left out."""
    return (ticks.where(F.col("price").isNotNull()).groupBy("stock_id", utc_date("ts").alias("day"))
            .agg(F.count("*").alias("prices"), F.kll_sketch_agg_double("price", sketch_size(error)).alias("sketch")))


def add_prices(ticks: DataFrame, summaries: str, error: float = ERROR) -> None:
    """Add a delivery of ticks to the summaries kept at ``summaries``. Its parts of a stock and
    day lie beside the earlier ones until ``merged_summaries`` puts them together."""
    summarise_prices(ticks, error).write.mode("append").parquet(summaries)


def merged_summaries(parts: DataFrame, error: float = ERROR) -> DataFrame:
    """One summary per stock and day, with the same bound as its parts. Write it as a new table
    from time to time, so that the parts stay few."""
    return parts.groupBy("stock_id", "day").agg(
        F.sum("prices").alias("prices"), F.kll_merge_agg_double("sketch", sketch_size(error)).alias("sketch"))


def price_quantiles(summaries: DataFrame, quantiles: tuple[float, ...] = QUANTILES, error: float = ERROR) -> DataFrame:
    """A row per stock, day and quantile: the exact number of prices and one of these prices
    whose rank is within ``error`` of the quantile."""
    wanted = F.array(*[F.lit(float(q)) for q in quantiles])
    found = merged_summaries(summaries, error).withColumn("found", F.kll_sketch_get_quantile_double("sketch", wanted))
    return (found.select("stock_id", "day", "prices", F.explode(F.arrays_zip(wanted.alias("quantile"), F.col("found").alias("price"))).alias("q"))
            .select("stock_id", "day", F.col("q").getField("quantile").alias("quantile"), "prices", F.col("q").getField("price").alias("price")))


def price_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of all ticks, by way of stored summaries."""
    summaries = f"{new_run_dir(spark, 'price_quantiles')}/summaries"
    add_prices(read_table(spark, folder, "stock_ticks"), summaries)
    return price_quantiles(spark.read.parquet(summaries))
