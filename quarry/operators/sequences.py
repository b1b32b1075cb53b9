"""Operators over ordered readings: fixed-step frames and consecutive pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def step_frames(readings: DataFrame, key: str, time_col: str, value_col: str,
                step: int, size: int, bucket_width: int = 86400) -> DataFrame:
    """Every frame of ``size`` readings at exactly t, t + step, ..., t + (size-1)*step.

    Readings are partitioned once by (key, time bucket); the few readings at the start
    of a bucket are also copied to the previous bucket so frames crossing the boundary
    are complete there. Inside a bucket, repeated times keep their greatest value and
    the value at exactly t + i*step is read with a range window of fixed offset, so a
    reading off the step grid only meets frames whose times match it exactly. One long
    series is spread over all its buckets instead of landing in one task.
    Returns (key, start, vals) for complete frames, vals in time order.
    """
    span = (size - 1) * step
    width = max(bucket_width, span, 1)
    home = F.floor(F.col(time_col) / width)
    near_start = (F.col(time_col) - home * width) < span
    buckets = F.when(near_start, F.array(home, home - 1)).otherwise(F.array(home))
    spread = (readings.select(key, time_col, value_col, home.alias("__home"),
                              F.explode(buckets).alias("__b"))
              .repartition(key, "__b"))
    # The partitioning above already groups every (key, bucket), so this needs no shuffle.
    deduped = (spread.groupBy(key, "__b", time_col)
               .agg(F.max(value_col).alias("__v"), F.max(F.col("__home") == F.col("__b")).alias("__own")))
    ordered = Window.partitionBy(key, "__b").orderBy(time_col)
    ahead = [F.max("__v").over(ordered.rangeBetween(i * step, i * step)).alias(f"__v{i}")
             for i in range(1, size)]
    framed = deduped.select(key, time_col, "__own", "__v", *ahead)
    values = [F.col("__v")] + [F.col(f"__v{i}") for i in range(1, size)]
    complete = F.col("__own")
    for v in values[1:]:
        complete = complete & v.isNotNull()
    return framed.where(complete).select(key, F.col(time_col).alias("start"),
                                         F.array(*values).alias("vals"))


def strictly_increasing(vals: str) -> F.Column:
    """True when every element of the array is greater than the one before it."""
    rising = F.forall(F.sequence(F.lit(1), F.size(vals) - 1),
                      lambda i: F.element_at(vals, i + 1) > F.element_at(vals, i))
    return F.when(F.size(vals) < 2, True).otherwise(rising)


def consecutive_pairs(times: DataFrame, key: str, time_col: str,
                      bucket_width: int = 86400) -> DataFrame:
    """Consecutive (previous, next) pairs of distinct times per key.

    Ordering a whole key in one window would put a key with a third of the rows into one
    task. Instead times are cut into buckets of ``bucket_width``; pairs inside a bucket
    come from a window over (key, bucket), and the pair that crosses from one non-empty
    bucket to the next comes from the small per-bucket minimum and maximum.
    Returns (key, prev_time, next_time).
    """
    # One shuffle on (key, bucket) serves the de-duplication, the window and the bucket
    # bounds; a bucket holds one key's readings of one period, however hot the key is.
    bucketed = (times.select(key, time_col)
                .withColumn("__b", F.floor(F.col(time_col) / bucket_width))
                .repartition(key, "__b")
                .distinct())
    inner_w = Window.partitionBy(key, "__b").orderBy(time_col)
    inside = (bucketed.withColumn("__prev", F.lag(time_col).over(inner_w))
              .where(F.col("__prev").isNotNull())
              .select(key, F.col("__prev").alias("prev_time"), F.col(time_col).alias("next_time")))
    bounds = bucketed.groupBy(key, "__b").agg(F.min(time_col).alias("__lo"),
                                              F.max(time_col).alias("__hi"))
    across_w = Window.partitionBy(key).orderBy("__b")
    across = (bounds.withColumn("__prev_hi", F.lag("__hi").over(across_w))
              .where(F.col("__prev_hi").isNotNull())
              .select(key, F.col("__prev_hi").alias("prev_time"), F.col("__lo").alias("next_time")))
    return inside.unionByName(across)
