import datetime as dt

from quarry.plans import prices as P
from tests.helpers import bag, frame

CUT = dt.datetime(2025, 5, 7)


def t(sec, day=7):
    return dt.datetime(2025, 5, day, 0, 0, 0) + dt.timedelta(seconds=sec)


TICKS = [
    ("hist", "S1", 10.0), ("hist", "S1", 20.0), ("hist", "S2", 0.0), ("hist", "S2", 5.0),
    (t(1), "S1", 20.0),      # equal to the bound: normal
    (t(12), "S1", 21.0),     # above the bound
    (t(10), "S2", -1.0),     # below; window boundary at 10 s
    (t(3), "S3", 50.0),      # no history
    (t(4), "S1", None),
]


def _ticks(spark):
    rows_ = [((t(-100, 6) if ts == "hist" else ts), s, p) for ts, s, p in TICKS]
    return frame(spark, "stock_ticks", rows_)


def test_history_bounds_and_anomalies(spark):
    ticks = _ticks(spark)
    bounds = P.price_history_bounds(ticks, CUT)
    assert bag(bounds) == [("S1", 10.0, 20.0), ("S2", 0.0, 5.0)]
    got = bag(P.price_anomalies(ticks, bounds, "10 seconds", cutoff=CUT))
    assert got == [(t(10), t(20), "S1"), (t(10), t(20), "S2")]
    sliding = bag(P.price_anomalies(ticks, bounds, "10 seconds", "5 seconds", cutoff=CUT))
    assert sliding == sorted([(t(5), t(15), "S1"), (t(5), t(15), "S2"), (t(10), t(20), "S1"),
                              (t(10), t(20), "S2")], key=repr)


def test_swings_skip_zero_maximum(spark):
    ticks = frame(spark, "stock_ticks", [(t(1), "Z", 0.0), (t(2), "Z", 0.0), (t(1), "A", 10.0),
                                         (t(2), "A", 9.0), (t(40), "A", 10.0), (t(41), "A", 9.96)])
    assert bag(P.price_swings(ticks, "30 seconds", 0.5)) == [(t(0), t(30), "A", 10.0)]
    extremes = bag(P.stock_window_extremes(ticks))
    assert (t(30), t(60), "A", 10.0, 9.96, 2) in extremes
    assert (t(0), t(30), "Z", 0.0, 0.0, 2) in extremes


def test_cutoff_text_is_utc_whatever_the_session_zone(spark):
    ticks = frame(spark, "stock_ticks", [(dt.datetime(2025, 5, 6, 23, 0), "S", 1.0),
                                         (dt.datetime(2025, 5, 7, 1, 0), "S", 2.0)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in P.price_history_bounds(ticks, "2025-05-07 00:00:00").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [("S", 1.0, 1.0)]
