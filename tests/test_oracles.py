"""Each job equals its DuckDB statement over the same tables (sf0.01 and the odd copy)."""

from __future__ import annotations

import os

import pytest

from quarry.plans import (
    baskets,
    feed,
    forum,
    logs,
    occupancy,
    prices,
    sensors,
    stations,
    trends,
    viewing,
    visits,
    words,
)
from quarry.streaming import jobs as streams
from tests.oracle import assert_same_rows

ORDERED = {"critical_stations", "critical_station_slots", "critical_timeslots",
           "critical_timeslots_sql", "exceedance_ranking", "top_exceeders",
           "log_hits_per_client", "frequent_pairs", "top_pairs"}

BATCH_MODULES = [baskets, feed, forum, logs, occupancy, prices, sensors, stations, trends,
                 viewing, visits, words]


def _batch_cases():
    for module in BATCH_MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_from_tables"):
                name = attr[: -len("_from_tables")]
                sql = getattr(module, name.upper() + "_SQL", None)
                if sql is not None:
                    yield name, getattr(module, attr), sql


BATCH = list(_batch_cases()) + [
    ("critical_timeslots_sql", stations.critical_timeslots_sql_from_tables,
     stations.CRITICAL_TIMESLOTS_SQL),
]

STREAMS = [
    ("full_station_alerts", streams.full_station_alerts_from_tables, stations.FULL_ALERTS_SQL),
    ("named_station_alerts", streams.named_station_alerts_from_tables,
     stations.NAMED_FULL_ALERTS_SQL),
    ("full_reading_counts", streams.full_reading_counts_from_tables,
     stations.FULL_READING_COUNTS_SQL),
    ("full_stations_per_window", streams.full_stations_per_window_from_tables,
     stations.FULL_STATIONS_PER_WINDOW_SQL),
    ("max_free_slots", streams.max_free_slots_from_tables, stations.MAX_FREE_SLOTS_SQL),
    ("running_station_criticality", streams.running_station_criticality_from_tables,
     stations.RUNNING_STATION_CRITICALITY_SQL),
    ("stock_window_extremes", streams.stock_window_extremes_from_tables,
     prices.STOCK_WINDOW_EXTREMES_SQL),
    ("price_swings", streams.price_swings_from_tables, prices.PRICE_SWINGS_SQL),
    ("price_swings_sliding", streams.price_swings_sliding_from_tables,
     prices.PRICE_SWINGS_SLIDING_SQL),
    ("price_anomalies", streams.price_anomalies_from_tables, prices.PRICE_ANOMALIES_SQL),
    ("price_anomalies_sliding", streams.price_anomalies_sliding_from_tables,
     prices.PRICE_ANOMALIES_SLIDING_SQL),
    ("stream_tokens", streams.stream_tokens_from_tables, streams.STREAM_TOKENS_SQL),
    ("stream_word_counts", streams.stream_word_counts_from_tables, streams.STREAM_WORD_COUNTS_SQL),
]


def test_cases_cover_the_batch_jobs():
    assert len(BATCH) >= 45


@pytest.mark.parametrize("name,job,sql", BATCH, ids=[c[0] for c in BATCH])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_batch_job_matches_sql(spark, data_root, tables, name, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same_rows(job(spark, folder), folder, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name,job,sql", STREAMS, ids=[c[0] for c in STREAMS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_job_matches_sql(spark, data_root, tables, name, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same_rows(job(spark, folder), folder, sql)
