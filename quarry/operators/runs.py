"""Runs of consecutive points per key, for long series with very uneven keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(points: DataFrame, key: str, time_col: str, state_col: str,
                     breaks: Callable[[Column, Column, Column, Column], Column],
                     bucket_width: int) -> DataFrame:
    """Longest runs of points that follow each other in time without a break.

    ``breaks(previous time, previous state, time, state)`` says whether a point starts a
    new run. Times are whole numbers; points of a key at the same time count as one, with
    the greatest state. A series is cut into buckets of ``bucket_width``, so a key holding
    a large share of the rows is spread over many tasks; only the first and last run of
    each bucket, at most two rows, are then joined up along the whole key.

    Returns (key, start, end, next, state, times, rows): the first and last time of the
    run, the key's next time after it or null, the state of its points (the greatest), its
    distinct times and its rows.
    """
    spread = (points.select(key, F.col(time_col).alias("__t"), F.col(state_col).alias("__s"),
                            F.floor(F.col(time_col) / bucket_width).alias("__b"))
              .repartition(key, "__b"))
    # One sort serves every step up to the runs; a hash table of all times would need far more
    # memory than it saves, as few points share a time.
    in_bucket = Window.partitionBy(key, "__b").orderBy("__t")
    same_time = in_bucket.rangeBetween(Window.currentRow, Window.currentRow)
    moments = (spread.select(key, "__b", "__t", F.max("__s").over(same_time).alias("__s"),
                             F.count(F.lit(1)).over(same_time).alias("__n"),
                             (F.row_number().over(in_bucket) == F.count(F.lit(1)).over(in_bucket)).alias("__last"))
               .where("__last"))
    breaking = breaks(F.lag("__t").over(in_bucket), F.lag("__s").over(in_bucket),
                      F.col("__t"), F.col("__s"))
    pieces = (moments.withColumn("__new", F.coalesce(breaking, F.lit(False)).cast("int"))
              .withColumn("__run", F.sum("__new").over(in_bucket))
              .groupBy(key, "__b", "__run")
              .agg(F.min("__t").alias("start"), F.max("__t").alias("end"), F.max("__s").alias("state"),
                   F.count(F.lit(1)).alias("times"), F.sum("__n").alias("rows"))
              .withColumn("next", F.lead("start").over(
                  Window.partitionBy(key, "__b").orderBy("start"))))
    columns = [key, "start", "end", "next", "state", "times", "rows"]
    inside = (F.col("__run") > 0) & F.col("next").isNotNull()

    along = Window.partitionBy(key).orderBy("start")
    parted = breaks(F.lag("end").over(along), F.lag("state").over(along),
                    F.col("start"), F.col("state"))
    joined = (pieces.where(~inside)
              .withColumn("__new", ((F.col("__run") > 0) | F.coalesce(parted, F.lit(True))).cast("int"))
              .withColumn("next", F.coalesce("next", F.lead("start").over(along)))
              .withColumn("__whole", F.sum("__new").over(along))
              .groupBy(key, "__whole")
              .agg(F.max_by("next", "start").alias("next"), F.min("start").alias("start"),
                   F.max("end").alias("end"), F.max("state").alias("state"),
                   F.sum("times").alias("times"), F.sum("rows").alias("rows")))
    return pieces.where(inside).select(columns).unionByName(joined.select(columns))
