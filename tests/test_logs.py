from pyspark.sql import functions as F

from quarry.plans import logs as L
from quarry.sources.tables import read_table
from tests.helpers import bag, frame, rows

# Made-up access-log lines for the test, with odd shapes.
LINES = [
    '10.0.0.1 - - [01/Feb/2025:00:08:19 +0000] "GET http://www.lumasearch.example/q HTTP/1.1" 200 1 "-" "x"',
    '10.0.0.1 - - [01/Feb/2025:31:08:19 +0000] "GET http://a.test/ HTTP/1.1" 200 1 "http://WWW.LUMASEARCH.EXAMPLE/" "x"',
    '  10.0.0.2 - - [01/Feb/2025:00:08:19 +0000] "GET http://wwwXlumasearchXexample/ HTTP/1.1" 200 1 "-" "x"',
    '10.0.0.3 - - [01/Feb/2025:00:08:19 +0000] "GET http://mail.lumasearch.example/ HTTP/1.1" 200 1 "-" "LumaSearchBot"',
    '',
    '10.0.0.1 - - [01/Feb/2025:00:08:19 +0000] "GET http://www.lumasearch.example/q HTTP/1.1" 200 1 "-" "x"',
    'truncated line without a dash www.lumasearch.example',
]


def test_search_is_literal_and_case_insensitive(spark):
    df = frame(spark, "access_log", [(x,) for x in LINES])
    got = rows(L.log_search(df, "LumaSearch"))
    assert len(got) == 6 and ("",) not in got
    assert rows(L.log_search(df, "lumasearch")) == got
    assert bag(L.log_distinct_clients(df, "www.lumasearch.example")) == [
        ("10.0.0.1",), ("truncated line without a dash www.lumasearch.example",)]
    assert rows(L.log_hits_per_client(df, "WWW.lumasearch.example")) == [
        ("10.0.0.1", 3), ("truncated line without a dash www.lumasearch.example", 1)]


def test_estimate_is_close_and_hits_sum_to_search(spark, small_tables):
    df = read_table(spark, small_tables, "access_log")
    exact = L.log_distinct_clients(df).count()
    estimate = L.distinct_clients_estimate(df).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
    hits = L.log_hits_per_client(df, "lumasearch").agg(F.sum("hits")).first()[0]
    assert hits == L.log_search(df, "lumasearch").count()


def test_estimate_is_zero_without_matches(spark):
    df = frame(spark, "access_log", [("nothing here",)])
    assert rows(L.distinct_clients_estimate(df)) == [(0.0,)]


def test_estimate_within_five_percent_for_small_and_medium_counts(spark):
    for clients in (1, 2, 7, 37, 150, 999, 4000):
        # Made-up log lines: one matching line per client, plus repeats.
        df = spark.range(clients * 2).selectExpr(
            "concat('10.', cast(id % " + str(clients) + " as string), ' - - \"GET "
            "http://www.lumasearch.example/ HTTP/1.1\"') AS line")
        estimate = L.distinct_clients_estimate(df).first()[0]
        assert abs(estimate - clients) <= 0.05 * clients, (clients, estimate)
