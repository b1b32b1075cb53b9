"""Nearest free stations against all distances, price quantiles against exact ranks."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from quarry.plans import nearest, quantiles
from tests.helpers import bag, frame, utc
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_nearest_equals_all_distances_over_tables(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert assert_same_rows(nearest.nearest_free_station_from_tables(spark, folder), folder, nearest.NEAREST_FREE_STATION_SQL)


def metres(a, b):
    lat, lon, to_lat, to_lon = map(math.radians, (*a, *b))
    h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return math.floor(2 * 6371000 * math.asin(math.sqrt(min(1, h))) + 0.5)


def test_poles_date_line_and_lonely_stations(spark):
    draw = random.Random(4)
    at = {1: (89.9999, 10.0), 2: (89.9999, -170.0), 3: (0.0, 179.9999), 4: (0.0, -179.9999), 5: (-90.0, 0.0), 6: (-89.99, 77.0),
          7: (45.0, 7.0), 8: (45.0, 7.0), 9: (45.0, 7.0)}
    at |= {k: (draw.uniform(-90, 90), draw.uniform(-180, 180)) for k in range(10, 60)}
    at |= {k: (45 + draw.gauss(0, .02), 7 + draw.gauss(0, .02)) for k in range(60, 120)}
    states = {k: draw.choice([0, 0, 3]) for k in at} | {1: 0, 2: 1, 3: 0, 4: 1, 5: 0, 6: 2, 7: 0, 8: 5, 9: 5}
    start, lonely = utc(2025, 3, 3, 8, 0), utc(2025, 3, 3, 8, 5)
    status = [(k, utc(2025, 3, 3, 8, 4, 59), 1, free) for k, free in states.items()]
    status += [(k, start, 1, 9 - free) for k, free in states.items()]        # older readings of the window
    status += [(7, utc(2025, 3, 3, 8, 4, 59), 1, 4), (7, lonely, 1, 0), (200, lonely, 1, 3), (201, lonely, 1, 0), (8, lonely, 0, 0)]
    register = [(k, lon, lat, "x", None) for k, (lat, lon) in at.items()] + [(200, None, 45.0, "x", None)]
    got = bag(nearest.nearest_free_station(frame(spark, "station_status", status), frame(spark, "stations", register)))
    free = [k for k, n in states.items() if n]
    want = [(start, k, *reversed(min((metres(at[k], at[f]), f) for f in free))) for k, n in states.items() if n == 0]
    assert got == sorted(want + [(lonely, 7, None, None)], key=repr)
    assert (start, 1, 2, 22) in got and (start, 3, 4, 22) in got and (start, 7, 8, 0) in got


def test_closest_stations_are_found_once_and_tried_first(spark, monkeypatch):
    draw = random.Random(6)
    at = {k: (45 + draw.gauss(0, .01), 7 + draw.gauss(0, .01)) for k in range(40)}
    positions = spark.createDataFrame([(k, *p) for k, p in at.items()], "station_id long, latitude double, longitude double")
    want = [(k, to, m) for k in at for m, to in sorted((metres(at[k], at[o]), o) for o in at if o != k)[:3] if m < 900]
    assert bag(nearest.closest_stations(positions, 900, most=3)) == sorted(want, key=repr)

    searches = []
    met = nearest._met
    monkeypatch.setattr(nearest, "_met", lambda *a: searches.append(a[-1]) or met(*a))
    status = [(k, utc(2025, 3, 3, 8, 5 * w), 1, int((k + w) % 5 > 0)) for k in at for w in range(6)]
    register = [(k, lon, lat, "x", None) for k, (lat, lon) in at.items() if min(metres((lat, lon), at[o]) for o in at if o != k) < 900]
    assert nearest.nearest_free_station(frame(spark, "station_status", status), frame(spark, "stations", register)).count() > 40
    assert searches == [[]]      # no search through the stations of each window


def test_stations_listed_twice_and_rows_without_id_or_time(spark):
    at = utc(2025, 3, 3, 8, 0)
    # Station 1 is listed at two places; 2 is nearer to the first of them, 3 to the second.
    register = [(1, 7.0, 45.0, "x", None), (1, 7.1, 45.0, "y", None), (2, 7.001, 45.0, "x", None), (3, 7.1002, 45.0, "x", None),
                (3, 7.1002, 45.0, "x", None), (None, 7.0, 45.0, "x", None), (4, float("nan"), 45.0, "x", None)]
    status = [(1, at, 1, 0), (1, at, 1, 0), (2, at, 1, 3), (3, at, 1, 3), (None, at, 1, 0), (None, at, 1, 2), (1, None, 1, 0), (2, None, 1, 4), (4, at, 1, 0)]
    got = bag(nearest.nearest_free_station(frame(spark, "station_status", status), frame(spark, "stations", register)))
    assert got == sorted([(at, 1, 3, 16)] * 2 + [(None, 1, None, None)] * 2, key=repr)


def assert_within_error(rows, prices, error=quantiles.ERROR):
    last = {}
    for stock, day, quantile, n, price in rows:
        known = prices[stock, day]
        assert n == len(known) and price in known
        assert sum(p < price for p in known) <= (quantile + error) * n
        assert sum(p <= price for p in known) >= (quantile - error) * n
        assert price >= last.get((stock, day), price)
        last[stock, day] = price
    assert set(last) == set(prices)


def test_quantiles_of_many_deliveries_keep_the_bound(spark, scratch):
    draw = random.Random(9)
    ticks = [(utc(2025, 5, 6, draw.randrange(24)), "BUSY", round(draw.lognormvariate(3, 1), 2)) for _ in range(30000)]
    ticks += [(utc(2025, 5, 6 + k % 2, 23, 59, 59), "CALM", [1.0, 0.0, None][k % 3]) for k in range(50)]
    ticks += [(utc(2025, 5, 6), "ONE", 7.0), (utc(2025, 5, 6), "NONE", None)]
    prices = defaultdict(list)
    for ts, stock, price in ticks:
        if price is not None:
            prices[stock, ts.date()].append(price)
    ticks.sort(key=lambda t: t[2] or 0)      # each delivery holds another range of prices
    for k in range(6):
        quantiles.add_prices(frame(spark, "stock_ticks", ticks[k * 5100:(k + 1) * 5100]), f"{scratch}/summaries")
    got = quantiles.price_quantiles(spark.read.parquet(f"{scratch}/summaries")).orderBy("stock_id", "day", "quantile").collect()
    assert_within_error(got, prices)
    assert quantiles.price_quantiles(quantiles.summarise_prices(frame(spark, "stock_ticks", []))).collect() == []


def test_quantiles_over_tables(spark, small_tables):
    prices = defaultdict(list)
    for r in spark.read.parquet(f"{small_tables}/stock_ticks.parquet").where("price IS NOT NULL").collect():
        prices[r["stock_id"], r["ts"].date()].append(r["price"])
    got = quantiles.price_quantiles_from_tables(spark, small_tables)
    assert_within_error(got.orderBy("stock_id", "day", "quantile").collect(), prices)
