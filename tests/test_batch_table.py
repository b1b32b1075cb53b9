"""Folding of a stream's partial results: same rows at every moment, few files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.streaming import jobs
from quarry.streaming.batch_table import (
    FoldedTable, Part, batch_folder, committed_parts, current, due, read_batches, write_batch_folder)
from quarry.streaming.sources import stream_table
from tests.helpers import bag, frame, utc

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])


def add_up(parts):
    return parts.groupBy("k").agg(F.sum("n").alias("n"))


def test_parts_stay_few_and_cover_every_batch_once():
    parts: list[Part] = []
    for batch in range(1000):
        parts.append(Part(batch, batch, "a"))
        while found := due(current(parts), 10):
            parts.append(Part(found[0].first, found[-1].last, "b"))
            parts = [p for p in parts if p not in found]
        covered = [b for p in current(parts) for b in range(p.first, p.last + 1)]
        assert covered == list(range(batch + 1)) and len(parts) <= 27 + 1


def test_results_are_equal_before_during_and_after_folding(spark, scratch):
    table = os.path.join(scratch, "table")
    seen = []

    def merge(parts):
        seen.append(bag(add_up(read_batches(spark, table, SCHEMA))))   # a reader in the midst of a fold
        return add_up(parts)

    folded = FoldedTable(table, merge, fold_after=3)
    for batch in range(14):
        open_reader = add_up(read_batches(spark, table, SCHEMA))
        before = sum(range(batch))
        folded.add(spark.createDataFrame([(batch % 2, batch), (5, 1)], SCHEMA).coalesce(1), batch)
        got = dict(bag(add_up(read_batches(spark, table, SCHEMA))))
        assert got[5] == batch + 1 and sum(got.values()) == before + batch + batch + 1
        assert all(dict(rows) == got for rows in seen)
        assert sum(r["n"] for r in open_reader.collect()) == before + batch      # began before the fold
        seen.clear()
    assert [(p.first, p.last) for p in current(committed_parts(spark, table))] == [(0, 8), (9, 11), (12, 12), (13, 13)]
    files = [f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet")]
    assert len(files) < 10


def test_replays_and_crashes_around_a_fold(spark, scratch):
    table = os.path.join(scratch, "table")
    row = lambda n: spark.createDataFrame([(1, n)], SCHEMA)
    write_batch_folder(row(1), table, 0)                       # by an earlier run
    folded = FoldedTable(table, add_up, fold_after=3)
    folded.add(row(2), 1)
    row(99).write.parquet(batch_folder(table, 2, "a0crashed"))
    folded.add(row(4), 2)
    write_batch_folder(row(4), table, 2)                       # replayed although the fold covers it
    assert bag(read_batches(spark, table, SCHEMA)) == [(1, 7, 2)]
    again = FoldedTable(table, add_up, fold_after=3)           # after a restart
    for batch in range(3, 9):
        again.add(row(10), batch)
    assert bag(read_batches(spark, table, SCHEMA)) == [(1, 67, 8)]
    assert os.path.exists(batch_folder(table, 0, [p for p in committed_parts(spark, table) if p[:2] == (0, 0)][0].attempt))


def test_stream_of_many_batches_equals_one_batch(spark, scratch):
    tables, rows = os.path.join(scratch, "tables"), []
    for k in range(12):
        rows.append([(k % 3, utc(2025, 3, 3, 8, 0, k % 5), 3, k % 2), (7, utc(2025, 3, 3, 8, 0, 1), 2, 0)])
        frame(spark, "station_status", rows[-1]).coalesce(1).write.mode("append").parquet(f"{tables}/station_status.parquet")
    stream = stream_table(spark, tables, "station_status", max_files_per_trigger=1)
    jobs.running_station_criticality(stream, f"{scratch}/out", f"{scratch}/chk")
    jobs.full_reading_counts(stream, f"{scratch}/out2", f"{scratch}/chk2")
    everything = frame(spark, "station_status", [r for part in rows for r in part])
    assert len(current(committed_parts(spark, f"{scratch}/out"))) == 3
    got = {r["station_id"]: r["readings"] for r in jobs.running_station_criticality_result(spark, f"{scratch}/out").collect()}
    assert got == {r["station_id"]: r["count"] for r in everything.groupBy("station_id").count().collect()}
    assert bag(jobs.full_reading_counts_result(spark, f"{scratch}/out2")) == bag(jobs.stations.full_reading_counts(everything))
