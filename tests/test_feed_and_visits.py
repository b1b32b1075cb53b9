"""Feed quality, full periods, visits and forecasts on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from quarry.operators.runs import consecutive_runs
from quarry.plans.feed import (
    feed_reconciliation,
    late_reading_profile,
    station_status_deduplicated,
)
from quarry.plans.occupancy import full_station_episodes, station_occupancy_forecast
from quarry.plans.visits import client_sessions, request_time
from tests.helpers import bag, frame, rows, utc


def test_deduplication_takes_whole_rows(spark):
    at = utc(2025, 3, 3)
    status = frame(spark, "station_status", [
        (1, at, 9, None), (1, at, 5, 2), (1, at, None, 2), (1, at, 7, 2), (1, at, 1, -1),
        (2, at, None, None), (2, at, 3, -4), (3, at, None, None)])
    clean = station_status_deduplicated(status)
    assert bag(clean) == [(1, at, 7, 2), (2, at, 3, -4), (3, at, None, None)]
    assert bag(station_status_deduplicated(clean)) == bag(clean)


def test_reconciliation_counts_each_version(spark):
    at = utc(2025, 3, 3)
    status = frame(spark, "station_status", [(1, at, 5, None), (1, at, 5, None), (2, at, 1, 1)])
    feed = frame(spark, "station_feed", [(1, at, 1, at, 5, None), (2, at, 2, at, 1, 2)])
    assert bag(feed_reconciliation(status, feed)) == [
        (1, at, 5, None, 2, 1), (2, at, 1, 1, 1, 0), (2, at, 1, 2, 0, 1)]


def test_lateness_reaches_across_midnight_but_not_ties(spark):
    newer, older = utc(2025, 3, 4, 0, 0, 10), utc(2025, 3, 3, 23, 59, 40)
    feed = frame(spark, "station_feed", [
        (1, utc(2025, 3, 4, 0, 1), 1, newer, 0, 1),
        (2, utc(2025, 3, 5, 0, 1), 1, older, 0, 1),   # a day of arrival later
        (3, utc(2025, 3, 4, 0, 1), 1, older, 0, 1),   # received together with the newer one
        (4, utc(2025, 3, 4, 0, 2), 2, older, 0, 1)])  # another station
    assert bag(late_reading_profile(feed)) == [
        (1, dt.date(2025, 3, 3), 2, 1, 0.5, 30.0, 30.0),
        (1, dt.date(2025, 3, 4), 1, 0, 0.0, None, None),
        (2, dt.date(2025, 3, 3), 1, 0, 0.0, None, None)]


def test_full_period_spans_days_without_readings(spark):
    times = [utc(2025, 3, 1, 12), utc(2025, 3, 3, 1), utc(2025, 3, 3, 2), utc(2025, 3, 6),
             utc(2025, 3, 6, 1), utc(2025, 3, 6, 2)]
    free = [0, 0, 0, 0, 4, 0]
    status = frame(spark, "station_status", [(1, t, 9, f) for t, f in zip(times, free)]
                   + [(1, times[1], 9, 3), (1, times[4], 0, 0)])  # also full; off-line
    assert bag(full_station_episodes(status)) == [
        (1, times[0], times[3], times[4], 4), (1, times[5], times[5], None, 1)]


def test_runs_do_not_depend_on_the_bucket_width(spark):
    points = spark.range(400).select(
        (F.col("id") % 3).alias("k"), (F.col("id") * F.col("id") % 997).alias("t"),
        (F.hash("id") % 2 == 0).alias("s"))
    results = [bag(consecutive_runs(points, "k", "t", "s", lambda _, a, __, b: a != b, width))
               for width in (1, 7, 100, 10_000)]
    assert len(results[0]) > 50
    assert all(r == results[0] for r in results)


def test_runs_keep_no_table_of_all_times(spark):
    points = spark.createDataFrame([("a", 1, True), ("a", 1, False), ("a", 2, True), ("b", 9, False)],
                                   "k string, t long, s boolean")
    runs = consecutive_runs(points, "k", "t", "s", lambda _, a, __, b: a != b, 10)
    assert bag(runs.select("k", "start", "end", "state", "times", "rows")) == [
        ("a", 1, 2, True, 2, 3), ("b", 9, 9, False, 1, 1)]
    # Sorting can spill row by row; grouping by time would hold nearly every point in memory.
    plan = runs._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and not re.search(r"Aggregate \[[^\]]*__t#", plan)


def test_visits_end_after_more_than_the_gap(spark):
    # Made-up log lines, some of them damaged.
    lines = ["9.9.9.9 - - [28/Feb/2025:23:50:00 +0000] a", "9.9.9.9 - - [01/Mar/2025:00:20:00 +0000] b",
             "9.9.9.9 - - [01/Mar/2025:01:50:01 +0100] c", "9.9.9.9 - - [01/Mar/2025:01:50:01 +0100] c",
             "9.9.9.9 - - [01/Mar/2025:31:00:00 +0000] d", "9.9.9.9 - - [30/Feb/2025:10:00:00 +0000] e",
             "9.9.9.9", "", " - [01/Mar/2025:00:00:00 -0030", "- [01/Mar/2025:00:00:00 -0030]"]
    log = frame(spark, "access_log", [(x,) for x in lines])
    assert bag(client_sessions(log)) == [
        ("", utc(2025, 3, 1, 0, 30), utc(2025, 3, 1, 0, 30), 1),
        ("9.9.9.9", utc(2025, 2, 28, 23, 50), utc(2025, 3, 1, 0, 20), 2),
        ("9.9.9.9", utc(2025, 3, 1, 0, 50, 1), utc(2025, 3, 1, 0, 50, 1), 2)]
    assert log.where(request_time("line").isNull()).count() == 5


def test_forecast_ignores_what_comes_later(spark):
    def at(day, hour, minute=0):
        return utc(2025, 3, day, hour, minute)

    past = [(1, at(10, 8), 1, 4), (1, at(11, 8), 1, 8), (1, at(11, 9), 1, 12)]

    def forecast(later):
        status = frame(spark, "station_status", past + later)
        return {r.hour_start: (r.actual, r.forecast)
                for r in station_occupancy_forecast(status, weight=1.0).collect()}

    first = forecast([(1, at(24, 8), 1, 2), (1, at(24, 8, 30), 1, 4), (1, at(24, 10), 1, 1),
                      (2, at(24, 8), 1, 1)])
    # 24 March is a Monday like the 10th: one reading of 4, drawn towards the mean 6.
    assert first == {at(24, 8): (3.0, 5.0), at(24, 10): (1.0, 8.0)}
    second = forecast([(1, at(24, 8), 1, 40), (1, at(24, 10), 1, 40)])
    assert {h: f for h, (_, f) in second.items()} == {h: f for h, (_, f) in first.items()}


def test_empty_tables(spark):
    status, feed = frame(spark, "station_status", []), frame(spark, "station_feed", [])
    for result in (station_status_deduplicated(status), feed_reconciliation(status, feed),
                   late_reading_profile(feed), full_station_episodes(status),
                   station_occupancy_forecast(status), client_sessions(frame(spark, "access_log", []))):
        assert rows(result) == []
