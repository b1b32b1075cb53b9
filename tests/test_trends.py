import random

from quarry.operators.sequences import consecutive_pairs
from quarry.plans import trends as T
from quarry.sources.tables import read_table
from tests.helpers import bag, frame

T0 = 1736152200


def test_runs_with_plateau_gap_offgrid_and_duplicates(spark):
    series = [
        ("a", T0, 1.0), ("a", T0 + 60, 2.0), ("a", T0 + 120, 3.0), ("a", T0 + 180, 4.0),
        ("a", T0 + 240, 4.0),                         # plateau breaks the run
        ("a", T0 + 90, 9.9),                          # off the grid: no effect on the runs
        ("a", T0 + 300, 5.0), ("a", T0 + 360, 6.0),   # gap at +420
        ("a", T0 + 480, 7.0),
        ("b", T0, 1.0), ("b", T0 + 60, 0.5), ("b", T0 + 60, 2.0), ("b", T0 + 120, 3.0),  # max wins
        ("b", T0 + 180, None),
        ("a", T0, 1.0),                               # exact repeat
    ]
    random.Random(7).shuffle(series)
    df = frame(spark, "temperature_series", series)
    assert bag(T.increasing_runs(df)) == [
        ("a", T0, [1.0, 2.0, 3.0]), ("a", T0 + 60, [2.0, 3.0, 4.0]),
        ("a", T0 + 240, [4.0, 5.0, 6.0]), ("b", T0, [1.0, 2.0, 3.0])]
    assert bag(T.series_gaps(df)) == [("a", T0 + 360, T0 + 480)]


def _brute_gaps(rows, step):
    by_sensor = {}
    for s, t, v in rows:
        if v is not None:
            by_sensor.setdefault(s, set()).add(t)
    out = []
    for s, ts in by_sensor.items():
        ordered = sorted(ts)
        out += [(s, a, b) for a, b in zip(ordered, ordered[1:]) if b - a > step]
    return sorted(out, key=repr)


def test_gaps_against_brute_force_and_bucket_width(spark, tiny_tables):
    df = read_table(spark, tiny_tables, "temperature_series")
    want = _brute_gaps([tuple(r) for r in df.collect()], 60)
    assert bag(T.series_gaps(df)) == want
    assert bag(T.series_gaps(df, bucket_width=300)) == want


def test_consecutive_pairs_cross_empty_buckets(spark):
    df = spark.createDataFrame([("k", 5), ("k", 1000), ("k", 1001), ("k", 99999)],
                               "sensor_id string, epoch_seconds long")
    got = bag(consecutive_pairs(df, "sensor_id", "epoch_seconds", bucket_width=100))
    assert got == sorted([("k", 5, 1000), ("k", 1000, 1001), ("k", 1001, 99999)], key=repr)


def test_single_readings_are_runs_of_one(spark):
    from quarry.plans.trends import increasing_runs
    series = frame(spark, "temperature_series", [("s", 60, 1.0), ("s", 120, 0.5), ("s", 180, None)])
    assert bag(increasing_runs(series, size=1).select("start_seconds")) == [(120,), (60,)]
