"""Readings and ticks arriving as text, and the files that jobs leave."""

from __future__ import annotations

import os

from quarry.plans.logs import log_search_from_tables
from quarry.plans.stations import critical_timeslots_from_tables, kml_markers_from_tables
from quarry.session import shared_work_dir
from quarry.streaming.lines import (
    STATION_LINE_SCHEMA,
    all_lines,
    parse_tick_lines,
    station_lines,
)
from quarry.streaming.sources import stream_lines
from tests.helpers import bag, utc


def test_station_lines_resume_and_keep_malformed_ones(spark, scratch):
    lines, out, checkpoint = f"{scratch}/lines", f"{scratch}/out", f"{scratch}/checkpoint"
    os.mkdir(lines)

    def arrive(name, text):
        with open(f"{lines}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
        station_lines(stream_lines(spark, lines), out, checkpoint)

    # Made-up readings, some of them damaged.
    arrive("1", "7,0,12,2025-03-03 00:10:00.250000\n7,n/a,12,2025-03-03 00:10:00.250000\n")
    arrive("2", "7,,,2025-03-03 00:10:00.000001\n7,3,1,2025-02-30 00:10:00.000000\n7,3,1\n"
                "7,99999999999,1,2025-03-03 00:10:00.000000\n,1,1,2025-03-03 00:10:00.000000\n")
    found = all_lines(spark, out, STATION_LINE_SCHEMA)
    assert bag(found.where("NOT malformed").drop("line", "malformed")) == [
        (7, utc(2025, 3, 3, 0, 10, 0, 1), None, None), (7, utc(2025, 3, 3, 0, 10, 0, 250000), 12, 0)]
    bad = found.where("malformed").collect()
    assert len(bad) == 5 and all(r.line and r[2:] == (None,) * 4 for r in bad)
    alerts = [r.value for r in spark.read.text(f"{out}/alerts").collect()]
    assert alerts == ["7,2025-03-03 00:10:00.250000"]


def test_tick_lines_keep_commas_of_the_stock(spark):
    lines = spark.createDataFrame([("2025-05-07 10:00:00.000000, A,B ,1.5E-3",), ("x,A,1",), ("A,1",),
                                   ("2025-05-07 10:00:00.000000,A,n/a",), (None,)], "line string")
    parsed = parse_tick_lines(lines)
    assert bag(parsed.where("NOT malformed").drop("line")) == [
        (False, utc(2025, 5, 7, 10), " A,B ", 0.0015)]
    assert parsed.where("malformed AND stock_id IS NULL AND ts IS NULL").count() == 4


def _newest_output(spark, job):
    runs = f"{shared_work_dir(spark).removeprefix('file:')}/quarry-runs/{job}"
    return max((f"{runs}/{name}/output" for name in os.listdir(runs)), key=os.path.getmtime)


def test_jobs_leave_their_result_as_files(spark, tiny_tables):
    found = log_search_from_tables(spark, tiny_tables)
    text = spark.read.text(_newest_output(spark, "log_search"))
    assert bag(text) == bag(found)

    found = kml_markers_from_tables(spark, tiny_tables)
    path = _newest_output(spark, "kml_markers")
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) == 1
    assert bag(spark.read.text(path)) == bag(found)

    found = critical_timeslots_from_tables(spark, tiny_tables)
    table = spark.read.option("header", True).csv(_newest_output(spark, "critical_timeslots"))
    assert table.columns == found.columns and table.count() == found.count()
