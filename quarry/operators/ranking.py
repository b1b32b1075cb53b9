"""Exact ranks and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.tables import stored


def with_ranks(df: DataFrame, order: list[Column], amount: str) -> DataFrame:
    """Add ``rank`` (1, 2, 3 and so on), ``running`` (the sum of ``amount`` up to and including
    the row) and ``total`` (that of all rows).

    Rows are dealt to tasks by ranges of ``order``, which must tell all rows apart. Each range
    is numbered on its own, then moved on by the rows and amounts of the ranges before it; only
    these few sums meet in one task. The dealt rows are stored first, so that a task that runs
    again can't draw the ranges elsewhere.
    """
    dealt = stored(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()),
                   new_run_dir(df.sparkSession, "ranks"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (dealt.groupBy("__range").agg(F.count("*").alias("__rows"), F.sum(amount).alias("__sum"))
              .select("__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows"),
                      F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__sum"),
                      F.sum("__sum").over(everywhere).alias("total")))
    inside = Window.partitionBy("__range").orderBy(*order)
    return (dealt.withColumns({"rank": F.row_number().over(inside).cast("long"),
                               "running": F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0))})
            .join(F.broadcast(ranges), "__range")  # one row a range
            .withColumns({"rank": F.col("rank") + F.col("__rows"), "running": F.col("running") + F.col("__sum")})
            .drop("__range", "__rows", "__sum"))
