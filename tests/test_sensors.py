import datetime as dt

from quarry.plans import sensors as S
from tests.helpers import bag, frame, rows

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)

READINGS = [
    ("s1", D1, 60.2), ("s1", D2, 60.2), ("s1", D2, 50.0), ("s1", D3, 70.0),
    ("s2", D1, 52.5), ("s2", D2, 49.9), ("s2", D2, 52.5),
    ("s3", D1, 50.0), ("s3", D2, None),
    ("s4", D1, None),
    ("s1", D3, 70.0),  # exact repeat
]


def test_max_mean_and_ties(spark):
    df = frame(spark, "pm10_readings", READINGS)
    assert rows(S.reading_max(df)) == [(70.0,)]
    assert rows(S.readings_at_max(df)) == [("s1", D3, 70.0), ("s1", D3, 70.0)]
    assert rows(S.dates_at_max(df)) == [(D3,)]
    mean, n = rows(S.reading_mean(df))[0]
    values = [r[2] for r in READINGS if r[2] is not None]
    assert n == len(values) and abs(mean - sum(values) / len(values)) < 1e-9
    assert rows(S.reading_top_values(df, 3)) == [(1, 70.0), (2, 70.0), (3, 60.2)]


def test_empty_input_gives_nulls_not_errors(spark):
    df = frame(spark, "pm10_readings", [])
    assert rows(S.reading_max(df)) == [(None,)]
    assert rows(S.reading_mean(df)) == [(None, 0)]
    assert rows(S.readings_at_max(df)) == []
    assert rows(S.reading_top_values(df)) == []


def test_threshold_is_strict_and_counts_rows(spark):
    df = frame(spark, "pm10_readings", READINGS)
    assert bag(S.repeat_exceeders(df)) == [("s1", 4), ("s2", 2)]
    assert bag(S.exceedance_dates(df)) == [("s1", [D1, D2, D3, D3]), ("s2", [D1, D2])]
    assert bag(S.exceedance_dates_all(df)) == [
        ("s1", [D1, D2, D3, D3]), ("s2", [D1, D2]), ("s3", []), ("s4", [])]
    assert bag(S.sensors_never_exceeding(df)) == [("s3",), ("s4",)]
    assert rows(S.exceedance_ranking(df)) == [("s1", 4), ("s2", 2)]
    assert rows(S.top_exceeders(df, k=1)) == [("s1", 4)]
    assert bag(S.exceedances_per_date(df)) == [(D1, 2), (D2, 2), (D3, 1)]
    assert bag(S.repeat_exceedance_dates(df, min_count=3)) == [("s1", [D1, D2, D3, D3])]


def test_ranking_ties_go_to_smaller_sensor(spark):
    df = frame(spark, "pm10_readings", [("b", D1, 99.0), ("a", D1, 99.0), ("c", D1, 1.0)])
    assert rows(S.top_exceeders(df, k=1)) == [("a", 1)]
    assert rows(S.top_exceeders(df, k=5)) == [("a", 1), ("b", 1)]


def test_sensor_summaries(spark):
    df = frame(spark, "pm10_readings", READINGS)
    got = {r[0]: tuple(r[1:]) for r in S.sensor_value_range(df).collect()}
    assert got["s4"] == (0, None, None, None)
    assert got["s3"] == (1, 50.0, 50.0, 50.0)
    assert bag(S.sensor_max(df))[3] == ("s4", None)


def test_laws_on_tables(spark, small_tables):
    from quarry.sources.tables import read_table
    df = read_table(spark, small_tables, "pm10_readings")
    exceeders = {r[0]: r[1] for r in S.repeat_exceeders(df).collect()}
    dates = {r[0]: len(r[1]) for r in S.repeat_exceedance_dates(df).collect()}
    assert exceeders == dates
    never = {r[0] for r in S.sensors_never_exceeding(df).collect()}
    ever = {r[0] for r in S.exceedance_dates(df).collect()}
    everyone = {r[0] for r in df.select("sensor_id").distinct().collect()}
    assert never.isdisjoint(ever) and never | ever == everyone
    non_empty = {r[0]: r[1] for r in S.exceedance_dates_all(df).collect() if r[1]}
    assert non_empty == {r[0]: r[1] for r in S.exceedance_dates(df).collect()}


def test_exceedance_streaks(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 5, 6, 9)]
    rows_ = [("s1", d, 80.0) for d in days] + [("s1", dt.date(2024, 1, 2), 90.0),
                                              ("s1", dt.date(2024, 1, 4), 50.0),
                                              ("s2", dt.date(2024, 1, 1), 99.0)]
    df = frame(spark, "pm10_readings", rows_)
    assert bag(S.exceedance_streaks(df)) == [
        ("s1", dt.date(2024, 1, 1), dt.date(2024, 1, 3), 3),
        ("s1", dt.date(2024, 1, 5), dt.date(2024, 1, 6), 2)]
    assert len(rows(S.exceedance_streaks(df, min_days=1))) == 4
