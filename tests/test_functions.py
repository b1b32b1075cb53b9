import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import (
    band_label,
    capped_band,
    client_address,
    contains_ignore_case,
    hour_slot_label,
    percent_range,
    utc_date,
    utc_hour,
    utc_weekday,
    utc_weekday_short,
)


def test_time_parts_are_utc_whatever_the_session_zone(spark):
    instants = [dt.datetime(2025, 3, 3, 23, 30, tzinfo=dt.timezone.utc),   # Monday
                dt.datetime(2025, 3, 7, 0, 5, tzinfo=dt.timezone.utc),     # Friday
                dt.datetime(1969, 12, 31, 22, 0, tzinfo=dt.timezone.utc)]  # Wednesday
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(int(t.timestamp()),) for t in instants], "s long") \
            .select(F.timestamp_seconds("s").alias("ts"))
        got = df.select(utc_hour("ts"), utc_weekday("ts"), utc_weekday_short("ts"),
                        utc_date("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in got] == [
        (23, "Monday", "Mon", dt.date(2025, 3, 3)),
        (0, "Friday", "Fri", dt.date(2025, 3, 7)),
        (22, "Wednesday", "Wed", dt.date(1969, 12, 31)),
    ]


def test_hour_slot_labels(spark):
    df = spark.createDataFrame([(0,), (3,), (4,), (15,), (23,)], "h int")
    got = [r[0] for r in df.select(hour_slot_label("h")).collect()]
    assert got == ["ts[0-3]", "ts[0-3]", "ts[4-7]", "ts[12-15]", "ts[20-23]"]
    assert df.select(hour_slot_label("h", 6)).first()[0] == "ts[0-5]"


def test_capped_bands(spark):
    df = spark.createDataFrame([(99,), (100,), (499,), (500,), (12345,), (-1,)], "f long")
    got = [r[0] for r in df.select(band_label(capped_band("f"))).collect()]
    assert got == ["Group 0", "Group 1", "Group 4", "Group 5", "Group 5", "Group -1"]


def test_percent_range_with_zero_maximum(spark):
    df = spark.createDataFrame([(10.0, 9.0), (0.0, 0.0)], "hi double, lo double")
    got = [r[0] for r in df.select(percent_range("hi", "lo")).collect()]
    assert got[0] == 10.0 and got[1] is None


def test_contains_is_literal_and_ignores_case(spark):
    lines = ["GET http://WWW.LumaSearch.Example/x", "ref www-lumasearch-example", "", None]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(contains_ignore_case("line", "www.lumasearch.example")).collect()]
    assert got == [True, False, False, None]


def test_client_address(spark):
    lines = ["  10.0.0.1 - - [x]", "\t2001:db8::1 - - [x]", "no dash here ", "- - [x]"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(client_address("line")).collect()]
    assert got == ["10.0.0.1", "2001:db8::1", "no dash here", ""]


def test_subtract_rows_keeps_duplicates_of_the_rest(spark):
    from quarry.operators.relational import subtract_rows
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(1,), (None,)], "x int")
    assert sorted(r[0] for r in subtract_rows(a, b).collect()) == [2, 2]


def test_sql_over_views_binds_parameters(spark):
    from quarry.sql import register_sql_function, sql_over_views
    register_sql_function(spark, "twice", "x INT", "INT", "x * 2")
    df = spark.createDataFrame([(1,), (5,)], "x int")
    out = sql_over_views(spark, "SELECT twice(x) AS y FROM nums WHERE x > :lo", {"nums": df},
                         {"lo": 2})
    assert [r[0] for r in out.collect()] == [10]
