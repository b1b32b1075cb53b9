import os

import pytest

from quarry.plans import history, viewing_load
from quarry.plans.history import station_history_pages
from quarry.plans.viewing_load import register_view_hours, viewing_load_per_hour
from quarry.streaming import receipts
from quarry.streaming.sources import stream_table
from tests.helpers import bag, frame, rows, utc
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (history.station_history_pages_from_tables, history.STATION_HISTORY_PAGES_SQL),
    (receipts.reading_receipts_from_tables, receipts.READING_RECEIPTS_SQL),
    (viewing_load.viewing_load_per_hour_from_tables, viewing_load.VIEWING_LOAD_PER_HOUR_SQL)],
    ids=["history_pages", "receipts", "viewing_load"])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_pages_hold_every_reading_once_in_order(spark):
    at = lambda minute: utc(2025, 3, 3, 8, minute)
    one = [(1, at(5), 3, 0)] * 7 + [(1, at(1), None, 2), (1, at(1), 4, None), (1, at(9), 0, 0)]
    status = frame(spark, "station_status", one + [(2, at(3), 1, 1)])
    pages = {(r["station_id"], r["page"]): r for r in station_history_pages(status, 4).collect()}
    assert {k: len(r["readings"]) for k, r in pages.items()} == {(1, 1): 4, (1, 2): 4, (1, 3): 2, (2, 1): 1}
    kept = [tuple(reading) for page in (1, 2, 3) for reading in pages[1, page]["readings"]]
    assert kept == [r[1:] for r in [one[7], one[8], *one[:7], one[9]]]
    assert (pages[1, 1]["first_ts"], pages[1, 3]["last_ts"]) == (at(1), at(9))
    assert station_history_pages(status.limit(0)).count() == 0


def test_receipts_add_messages_that_come_after_a_restart(spark, scratch):
    at = lambda hour, minute=0: utc(2025, 3, 3, hour, minute)
    folder, out, checkpoint = (os.path.join(scratch, name) for name in ("tables", "out", "checkpoint"))

    def arrive(table, new):
        frame(spark, table, new).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")

    def run():
        receipts.reading_receipts(stream_table(spark, folder, "station_status"),
                                  stream_table(spark, folder, "station_feed"), out, checkpoint)
        return bag(receipts.reading_receipts_result(spark, out))

    arrive("station_status", [(1, at(8), 1, 1), (1, at(8), 1, 1), (2, at(8), 0, 3)])
    arrive("station_feed", [(1, at(8, 5), 3, at(8), 2, 2), (2, at(15), 2, at(8), 0, 3), (3, at(7), 2, at(8), 0, 3)])
    assert run() == [(1, at(8), True, None), (2, at(8), True, None), (3, at(8), False, at(8, 5))]
    arrive("station_feed", [(4, at(9), 1, at(8), 1, 1), (5, at(8, 30), 1, at(8), 1, 1)])
    arrive("station_status", [(3, at(8), 2, 2)])
    want = [(1, at(8), True, at(8, 30)), (2, at(8), True, None), (3, at(8), True, at(8, 5))]
    assert run() == want
    assert run() == want


def test_viewing_load_counts_overlapping_views_once(spark):
    watched = frame(spark, "watched_movies", [
        ("a", "m", "202501010850", "202501011010"), ("a", "n", "202501010855", "202501010905"),
        ("b", "m", "202501010900", "202501010901"), ("c", "m", "202501010900", "202501010900"),
        ("d", "m", "202513010900", "202501010900"), ("e", "m", "202501010900", None)])
    day = lambda hour, minute=0: utc(2025, 1, 1, hour, minute)
    assert bag(viewing_load_per_hour(watched)) == sorted([
        (day(8), 1, 10, 1, day(8, 50)), (day(9), 2, 61, 2, day(9)), (day(10), 1, 10, 1, day(10))], key=repr)


def test_view_hours_from_sql(spark):
    register_view_hours(spark)
    got = rows(spark.sql("""
        SELECT inline(hours) FROM (
          SELECT view_hours(s, e) AS hours
          FROM VALUES (TIMESTAMP_NTZ '1969-12-31 23:30:00', TIMESTAMP_NTZ '1970-01-01 01:00:00'), (NULL, NULL) AS v(s, e))"""))
    assert got == [(utc(1969, 12, 31, 23), 30, 59), (utc(1970, 1, 1), 0, 59)]
