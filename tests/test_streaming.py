import datetime as dt
import os

from quarry.plans import prices as P
from quarry.plans import stations as S
from quarry.streaming import jobs as J
from quarry.streaming.sources import stream_lines, stream_table, stream_table_lines
from tests.helpers import bag, frame


def ts(sec):
    return dt.datetime(2025, 3, 3, 8, 0, 0) + dt.timedelta(seconds=sec)


FIRST = [(1, ts(0), 3, 0), (2, ts(0.5), 3, 0), (2, ts(1), 0, 0), (3, ts(3), 1, 4),
         (3, ts(3), 1, 4), (4, ts(5), None, None)]
SECOND = [(1, ts(1.5), 2, 0),      # late: belongs to the first window
          (5, ts(9), 1, 0), (3, ts(11), 1, 7)]


def _append(spark, folder, table, rows_):
    frame(spark, table, rows_).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{table}.parquet"))


def _both_runs(spark, scratch, start, finish):
    """Run a job, add a second file, run again on the same checkpoint; return the folder."""
    tables = os.path.join(scratch, "tables")
    _append(spark, tables, "station_status", FIRST)
    start(stream_table(spark, tables, "station_status"))
    _append(spark, tables, "station_status", SECOND)
    finish(stream_table(spark, tables, "station_status"))
    return tables


def test_window_counts_resume_and_count_late_rows(spark, scratch):
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    run = lambda stream: J.full_reading_counts(stream, out, chk)
    _both_runs(spark, scratch, run, run)
    got = bag(J.full_reading_counts_result(spark, out))
    want = bag(S.full_reading_counts(frame(spark, "station_status", FIRST + SECOND)))
    assert got == want
    assert (ts(0), ts(2), 4) in got
    batches = sorted(r[0] for r in spark.read.parquet(out).select("batch_id").distinct().collect())
    assert batches == [0, 1]


def test_distinct_stations_and_max_free(spark, scratch):
    out1, chk1 = os.path.join(scratch, "o1"), os.path.join(scratch, "c1")
    out2, chk2 = os.path.join(scratch, "o2"), os.path.join(scratch, "c2")

    def run(stream):
        J.full_stations_per_window(stream, out1, chk1)
        J.max_free_slots(stream, out2, chk2)
    _both_runs(spark, scratch, run, run)
    every = frame(spark, "station_status", FIRST + SECOND)
    assert bag(J.full_stations_per_window_result(spark, out1)) == bag(S.full_stations_per_window(every))
    assert bag(J.max_free_slots_result(spark, out2)) == bag(S.max_free_slots(every))


def test_alerts_are_exactly_once_across_restarts(spark, scratch):
    out, chk = os.path.join(scratch, "alerts"), os.path.join(scratch, "chk")
    run = lambda stream: J.full_station_alerts(stream, out, chk)
    _both_runs(spark, scratch, run, run)
    # A third run with no new file adds nothing.
    tables = os.path.join(scratch, "tables")
    J.full_station_alerts(stream_table(spark, tables, "station_status"), out, chk)
    got = bag(J.full_station_alerts_result(spark, out))
    assert got == bag(S.full_alerts(frame(spark, "station_status", FIRST + SECOND)))
    assert len(got) == 5


def test_running_criticality_publishes_latest_counts(spark, scratch):
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    run = lambda stream: J.running_station_criticality(stream, out, chk)
    _both_runs(spark, scratch, run, run)
    got = bag(J.running_station_criticality_result(spark, out))
    want = bag(S.station_low_counts(frame(spark, "station_status", FIRST + SECOND)))
    assert got == want
    assert (3, 3, 0, 0.0) in got


def test_batch_time_counts_one_row_per_micro_batch(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _append(spark, tables, "station_status", FIRST)
    _append(spark, tables, "station_status", SECOND)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    J.batch_time_full_counts(stream_table(spark, tables, "station_status", max_files_per_trigger=1),
                             out, chk, echo=False)
    got = sorted(tuple(r) for r in J.batch_time_full_counts_result(spark, out).collect())
    assert [r[0] for r in got] == [0, 1] and sum(r[1] for r in got) == 5


def test_named_alerts_join_the_register(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _append(spark, tables, "station_status", FIRST + SECOND)
    register = frame(spark, "stations", [(1, 7.0, 45.0, "Uno ", [2]), (2, None, None, "DUE", None)])
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    J.named_station_alerts(stream_table(spark, tables, "station_status"), register, out, chk)
    assert bag(spark.read.parquet(out)) == sorted(
        [(ts(0), "Uno "), (ts(0.5), "DUE"), (ts(1), "DUE"), (ts(1.5), "Uno ")], key=repr)


def test_price_stream_equals_batch(spark, scratch):
    tables = os.path.join(scratch, "tables")
    cut = dt.datetime(2025, 3, 3, 8, 0, 0)
    hist = [(ts(-50), "S1", 10.0), (ts(-40), "S1", 12.0), (ts(-30), "S2", 5.0)]
    live1 = [(ts(1), "S1", 12.0), (ts(2), "S1", 12.5), (ts(3), "S2", 4.0)]
    live2 = [(ts(4), "S1", 9.0), (ts(31), "S2", 5.0), (ts(32), "S9", 1.0)]
    _append(spark, tables, "stock_ticks", hist + live1)
    bounds = P.price_history_bounds(frame(spark, "stock_ticks", hist + live1), cut)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    J.price_anomalies(stream_table(spark, tables, "stock_ticks"), bounds, out, chk, cutoff=cut)
    _append(spark, tables, "stock_ticks", live2)
    J.price_anomalies(stream_table(spark, tables, "stock_ticks"), bounds, out, chk, cutoff=cut)
    every = frame(spark, "stock_ticks", hist + live1 + live2)
    assert bag(J.price_anomalies_result(spark, out)) == bag(
        P.price_anomalies(every, bounds, cutoff=cut))
    out2, chk2 = os.path.join(scratch, "out2"), os.path.join(scratch, "chk2")
    J.window_extremes(stream_table(spark, tables, "stock_ticks"), out2, chk2, "30 seconds")
    assert bag(J.window_extremes_result(spark, out2)) == bag(P.stock_window_extremes(every))


# Made-up text lines for the test.
LINES = ["GET  /a b ", "", "tab\tinside here", "GET /a"]


def test_tokens_and_word_counts(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _append(spark, tables, "access_log", [(x,) for x in LINES[:2]])
    out, chk = os.path.join(scratch, "tok"), os.path.join(scratch, "tchk")
    out2, chk2 = os.path.join(scratch, "wc"), os.path.join(scratch, "wchk")
    J.stream_tokens(stream_table_lines(spark, tables), out, chk, show_rows=0)
    J.stream_word_counts(stream_table_lines(spark, tables), out2, chk2)
    _append(spark, tables, "access_log", [(x,) for x in LINES[2:]])
    J.stream_tokens(stream_table_lines(spark, tables), out, chk, show_rows=0)
    J.stream_word_counts(stream_table_lines(spark, tables), out2, chk2)
    tokens = sorted(r[0] for r in J.stream_tokens_result(spark, out).collect())
    assert tokens == sorted(["GET", "", "/a", "b", "", "", "tab\tinside", "here", "GET", "/a"])
    counts = dict(tuple(r) for r in J.stream_word_counts_result(spark, out2).collect())
    assert counts == {"GET": 2, "/a": 2, "b": 1, "tab": 1, "inside": 1, "here": 1}


def test_fields_from_arriving_files(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.txt"), "w") as handle:
        handle.write("1\t2025-03-03 08:00:00.000000\t3\t\n")
    text_out, out, chk = (os.path.join(scratch, n) for n in ("text", "fields", "chk"))
    J.stream_fields(stream_lines(spark, folder), text_out, out, chk, show_rows=0)
    with open(os.path.join(folder, "two.txt"), "w") as handle:
        handle.write("2\t2025-03-03 08:00:01.500000\t\t0\n2\t2025-03-03 08:00:01.500000\t\t0\n")
    J.stream_fields(stream_lines(spark, folder), text_out, out, chk, show_rows=0)
    got = sorted(tuple(r[0]) for r in J.stream_fields_result(spark, out).collect())
    assert got == [("1", "2025-03-03 08:00:00.000000", "3", ""),
                   ("2", "2025-03-03 08:00:01.500000", "", "0"),
                   ("2", "2025-03-03 08:00:01.500000", "", "0")]
    assert spark.read.text(text_out).count() == 3


def test_replayed_and_crashed_attempts_are_read_once(spark, scratch):
    from pyspark.sql import types as T

    from quarry.streaming.runner import batch_folder, read_batches, write_batch_folder
    table = os.path.join(scratch, "partials")
    schema = T.StructType([T.StructField("n", T.LongType())])
    assert read_batches(spark, table, schema).count() == 0
    first = spark.createDataFrame([(1,), (2,)], schema)
    write_batch_folder(first, table, 0)
    write_batch_folder(first, table, 0)              # the same batch replayed
    # an attempt that crashed before committing
    spark.createDataFrame([(9,)], schema).write.parquet(batch_folder(table, 1, "a0crashed"))
    write_batch_folder(spark.createDataFrame([(3,)], schema), table, 1)
    got = sorted(tuple(r) for r in read_batches(spark, table, schema).collect())
    assert got == [(1, 0), (2, 0), (3, 1)]


def test_live_windows_count_very_late_rows(spark, scratch):
    tables = os.path.join(scratch, "tables")
    out, chk = os.path.join(scratch, "live"), os.path.join(scratch, "chk")

    def run():
        J.live_full_reading_counts(stream_table(spark, tables, "station_status"), out, chk)
        return bag(J.live_windows_result(spark, out, J.FULL_COUNT_PARTIAL))
    _append(spark, tables, "station_status", [(1, ts(0), 3, 0), (2, ts(1), 3, 0), (3, ts(2.5), 1, 0)])
    assert run() == [(ts(0), ts(2), 2), (ts(2), ts(4), 1)]
    # half an hour later a reading of the first window arrives
    _append(spark, tables, "station_status", [(4, ts(1800), 1, 0), (5, ts(0.5), 1, 0)])
    assert run() == [(ts(0), ts(2), 3), (ts(2), ts(4), 1), (ts(1800), ts(1802), 1)]


def test_text_lines_are_published_once_when_a_batch_is_repeated(spark, scratch):
    from quarry.streaming.runner import publish_text
    lines, out = spark.createDataFrame([("a",), ("b",)], "line string"), os.path.join(scratch, "text")
    # an attempt that stopped before its folder was renamed
    lines.write.text(os.path.join(out, "_staged", "a0stopped"))
    publish_text(lines, out, 0)
    publish_text(lines, out, 0)
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["a", "b"]


def test_restart_after_a_failed_batch_gives_exact_results(spark, scratch):
    import pytest

    from quarry.streaming.runner import batch_folder, run_partial_aggregates
    tables = os.path.join(scratch, "tables")
    _append(spark, tables, "station_status", FIRST + SECOND)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    failing = {"left": 1}

    def partial(batch):
        result = S.full_reading_counts(batch, "2 seconds")
        if failing["left"]:
            failing["left"] -= 1
            # leave the output of a crashed attempt behind, then fail the batch
            result.write.parquet(batch_folder(out, 0, "a-crashed"))
            raise RuntimeError("simulated task failure")
        return result

    with pytest.raises(Exception):
        run_partial_aggregates(stream_table(spark, tables, "station_status"), partial, out, chk)
    run_partial_aggregates(stream_table(spark, tables, "station_status"), partial, out, chk)
    got = bag(J.full_reading_counts_result(spark, out))
    assert got == bag(S.full_reading_counts(frame(spark, "station_status", FIRST + SECOND)))


def test_socket_source_is_a_line_stream(spark):
    from quarry.streaming.sources import socket_lines
    # Building the stream opens nothing; a connection is made only when a query starts.
    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["line"]
    assert J.space_tokens(lines).columns == ["token"]


def test_live_sliding_windows_per_key_equal_batch(spark, scratch):
    from pyspark.sql import functions as F
    tables = os.path.join(scratch, "tables")
    out, chk = os.path.join(scratch, "live"), os.path.join(scratch, "chk")
    ticks = [(ts(1), "A", 10.0), (ts(4), "A", 12.0), (ts(6), "B", 5.0), (ts(9), "A", 11.0),
             (ts(12), "B", 6.0), (ts(13), "A", None)]
    _append(spark, tables, "stock_ticks", ticks)
    aggs = {"max_price": F.max("price"), "min_price": F.min("price"),
            "ticks": F.count("price")}
    run = lambda: J.live_window_aggregate(
        stream_table(spark, tables, "stock_ticks").where(F.col("price").isNotNull()),
        aggs, out, chk, "10 seconds", "5 seconds", keys=("stock_id",))
    run()
    _append(spark, tables, "stock_ticks", [(ts(60), "C", 1.0)])
    run()
    _append(spark, tables, "stock_ticks", [(ts(61), "C", 1.0)])
    run()
    from quarry.plans import prices as P
    batch = [r for r in bag(P.window_extremes(frame(spark, "stock_ticks", ticks), "10 seconds",
                                              "5 seconds"))]
    got = [r for r in bag(J.live_windows_result(spark, out, J.EXTREMES_PARTIAL, ("stock_id",))) if r[2] != "C"]
    assert got == batch
