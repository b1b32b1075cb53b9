import os
import subprocess
import sys

from quarry.cli import run_words
from quarry.sources.text import read_lines


def test_words_command_writes_both_outputs(spark, scratch):
    path = os.path.join(scratch, "words.tsv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("house\t100\nhot\t80\nhole\t81\nthé\t499\nzeta\t\n")
    near, hist = os.path.join(scratch, "near"), os.path.join(scratch, "hist")
    run_words(spark, path, near, hist, "ho")
    assert sorted(r[0] for r in read_lines(spark, near).collect()) == ["hole,81", "house,100"]
    assert sorted(r[0] for r in read_lines(spark, hist).collect()) == [
        "Group 0,2", "Group 1,1", "Group 4,1"]


def test_command_line_help():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "quarry", "--help"], cwd=root,
                          capture_output=True, text=True, timeout=120)
    assert done.returncode == 0 and "words INPUT OUT1 OUT2 PREFIX" in done.stdout


def test_baskets_command_reads_review_csv(spark, scratch, capsys):
    from quarry.cli import run_baskets
    # Made-up review export for the test.
    header = ("Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,"
              "Score,Time,Summary,Text\n")
    body = "".join(f'{i},{p},{u},"x, y",0,0,5,1,s,"a ""b"", c"\n'
                   for i, (p, u) in enumerate([("B1", "U1"), ("B2", "U1"), ("B1", "U2"),
                                               ("B2", "U2"), ("B3", "U2")]))
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(header + body)
    out = os.path.join(scratch, "pairs")
    run_baskets(spark, path, out, min_count=2, top=5)
    assert [r[0] for r in read_lines(spark, out).collect()] == ["B1,B2,2"]
    assert "B1,B2\t2" in capsys.readouterr().out


def test_stream_command_resumes(spark, scratch):
    from quarry.cli import run_stream
    from quarry.streaming.jobs import full_reading_counts_result
    from tests.helpers import frame
    import datetime as dt
    tables = os.path.join(scratch, "tables")
    rows_ = [(1, dt.datetime(2025, 3, 3, 8, 0, 0), 1, 0), (2, dt.datetime(2025, 3, 3, 8, 0, 1), 1, 0)]
    frame(spark, "station_status", rows_).write.parquet(os.path.join(tables, "station_status.parquet"))
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    run_stream(spark, "full_reading_counts", tables, out, chk, None, None, max_files=1)
    run_stream(spark, "full_reading_counts", tables, out, chk, None, None, max_files=1)
    assert [tuple(r)[2] for r in full_reading_counts_result(spark, out).collect()] == [2]


def test_quarantine_split_keeps_every_row(spark, scratch, tiny_tables):
    from quarry.plans import stations as S
    from quarry.sources.tables import read_table
    usable, quarantined = os.path.join(scratch, "usable"), os.path.join(scratch, "quarantined")
    status = read_table(spark, tiny_tables, "station_status")
    S.write_quarantine_split(status, read_table(spark, tiny_tables, "stations"), usable, quarantined)
    n_usable = spark.read.parquet(usable).count()
    n_quarantined = spark.read.parquet(quarantined).count()
    assert n_usable + n_quarantined == status.count() and n_quarantined > 0
    assert spark.read.parquet(quarantined).columns[-1] == "reason"


def test_anomaly_stream_reuses_stored_bounds(spark, scratch, tiny_tables):
    from quarry.cli import run_stream
    from quarry.plans import prices as P
    from quarry.sources.tables import read_table
    from quarry.streaming.jobs import price_anomalies_result
    bounds = os.path.join(scratch, "bounds")
    ticks = read_table(spark, tiny_tables, "stock_ticks")
    P.write_history_bounds(P.price_history_bounds(ticks), bounds)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    run_stream(spark, "price_anomalies", tiny_tables, out, chk, None, None, bounds_table=bounds)
    run_stream(spark, "price_anomalies", tiny_tables, out, chk, None, None, bounds_table=bounds)
    got = sorted(tuple(r) for r in price_anomalies_result(spark, out).collect())
    want = sorted(tuple(r) for r in P.price_anomalies(ticks, spark.read.parquet(bounds)).collect())
    assert got == want and len(got) > 0
