"""Plan shape: built-in expressions only, no Cartesian products, filters in the scan."""

from __future__ import annotations

from inspect import unwrap

import pytest

from quarry.plans import (
    baskets,
    feed,
    forum,
    logs,
    occupancy,
    prices,
    sensors,
    stations,
    trends,
    viewing,
    visits,
    words,
)

MODULES = [baskets, feed, forum, logs, occupancy, prices, sensors, stations, trends, viewing, visits,
           words]
SKIP = {"full_station_clusters"}  # iterative; its rounds are checked in test_stations
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas"]

# Jobs that also write their result are looked at before the writing.
JOBS = [(attr[: -len("_from_tables")], unwrap(getattr(m, attr)))
        for m in MODULES for attr in sorted(dir(m))
        if attr.endswith("_from_tables") and attr[: -len("_from_tables")] not in SKIP]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_or_cartesian_operators(spark, tiny_tables, name, job):
    plan = _plan(job(spark, tiny_tables))
    for operator in FORBIDDEN:
        assert operator not in plan, (name, operator)


def test_prefix_filter_reaches_the_scan(spark, tiny_tables):
    plan = _plan(unwrap(words.prefix_stats_from_tables)(spark, tiny_tables))
    assert "StringStartsWith(word,ho)" in plan


def test_only_needed_columns_are_read(spark, tiny_tables):
    plan = _plan(sensors.reading_max_from_tables(spark, tiny_tables))
    assert "ReadSchema: struct<value:double>" in plan


def test_top_k_does_not_sort_everything(spark, tiny_tables):
    plan = _plan(baskets.top_pairs_from_tables(spark, tiny_tables))
    assert "TakeOrderedAndProject" in plan


def test_top_values_need_no_window(spark, tiny_tables):
    plan = _plan(sensors.reading_top_values_from_tables(spark, tiny_tables))
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_increasing_runs_shuffle_once(spark, tiny_tables):
    plan = _plan(unwrap(trends.increasing_runs_from_tables)(spark, tiny_tables))
    assert plan.count("Exchange hashpartitioning") == 1
