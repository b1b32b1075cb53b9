"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_matching_aggregate(df: DataFrame, col: str, agg: Column, op: str = "==") -> DataFrame:
    """Rows whose ``col`` compares with a global aggregate of the same frame.

    The aggregate is a scalar subquery: Spark computes it once (partial aggregates per
    task, then one merge) and uses the value as a constant in the filter, so the main
    side is neither joined nor shuffled and no value passes through Python.
    """
    target = df.agg(agg).scalar()
    cond = {
        "==": F.col(col) == target,
        ">": F.col(col) > target,
        ">=": F.col(col) >= target,
        "<": F.col(col) < target,
    }[op]
    return df.where(cond)


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str,
                  right_value: str, left_name: str, right_name: str) -> DataFrame:
    """A row per key of either side with the sorted value lists of both sides.

    Both sides are tagged and unioned, then grouped once: one shuffle instead of two
    aggregates and a full join. Lists keep repeats, skip nulls and are empty, never
    null, when a side has no value for the key.
    """
    tagged = (left.select(F.col(key).alias("__k"), F.lit(True).alias("__left"),
                          F.col(left_value).alias("__v"))
              .unionByName(right.select(F.col(key).alias("__k"), F.lit(False).alias("__left"),
                                        F.col(right_value).alias("__v"))))
    return (tagged.groupBy("__k")
            .agg(F.sort_array(F.collect_list(F.when(F.col("__left"), F.col("__v")))).alias(left_name),
                 F.sort_array(F.collect_list(F.when(~F.col("__left"), F.col("__v")))).alias(right_name))
            .withColumnRenamed("__k", key))


def best_per_key(df: DataFrame, keys: list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """First row per key under ``order`` (ascending struct order), as one aggregate.

    Taking the minimum of a struct whose leading fields are the sort keys lets Spark
    combine partial results before the shuffle, so a key holding a large share of the
    rows never lands whole in one task, unlike a window over the key.
    To sort a numeric key descending, pass its negation.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in cols]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in cols])


def subtract_rows(a: DataFrame, b: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Rows of ``a`` that equal no row of ``b`` (null-safe) in all columns or those of ``on``,
    keeping the duplicates of the remaining rows. Neither EXCEPT (which removes duplicates) nor
    EXCEPT ALL (which removes one copy per match)."""
    cond = None
    for c in on or a.columns:
        part = a[c].eqNullSafe(b[c])
        cond = part if cond is None else cond & part
    return a.join(b, cond, "left_anti")


def all_match(rows: DataFrame, edges: DataFrame, present: DataFrame, row_key: str,
              edge_target: str, shared: list[str]) -> DataFrame:
    """Relational division: keep each row of ``rows`` that has at least one edge and
    whose every edge target is present with the same ``shared`` values.

    ``rows`` has ``row_key`` and ``shared`` columns; ``edges`` has ``row_key`` and
    ``edge_target``; ``present`` has ``edge_target`` and ``shared``. Each present target
    supports the keys that list it; a (key, shared) passes when its support equals the
    number of distinct targets the key lists. No list of targets is ever collected into
    one row, and a null target can never be present, so it always fails.
    """
    listed = edges.select(row_key, edge_target).distinct()
    needed = listed.groupBy(row_key).agg(F.count(F.lit(1)).alias("__needed"))
    support = (present.select(edge_target, *shared).distinct()
               .join(listed, edge_target)
               .groupBy(row_key, *shared).agg(F.count(F.lit(1)).alias("__support")))
    passing = (support.join(needed, row_key)
               .where(F.col("__support") == F.col("__needed"))
               .select(row_key, *shared))
    return rows.join(passing, [row_key, *shared], "left_semi")
