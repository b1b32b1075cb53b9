"""Connected components over shapes that are hard for label propagation."""

from __future__ import annotations

import random

from quarry.operators.graph import connected_components
from tests.helpers import bag


def test_long_chain_and_loops(spark):
    chain = [("g", k, k + 1) for k in range(1200)]
    edges = spark.createDataFrame(chain + [("g", 5000, 5000), ("h", 7, 3), ("h", 3, 7)], "g string, a long, b long")
    got = bag(connected_components(edges, ["g"], "a", "b"))
    assert got == sorted([("g", k, 0) for k in range(1201)] + [("h", 3, 3), ("h", 7, 3)], key=repr)


def test_no_edges(spark):
    assert bag(connected_components(spark.createDataFrame([], "a long, b long"), [], "a", "b")) == []


def test_edges_are_computed_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 4), (None, 5), (6, None)], "a long, b long").mapInArrow(count, "a long, b long")
    assert bag(connected_components(edges, [], "a", "b")) == [(1, 1), (2, 1), (3, 1)]
    assert rows.value == 5


def _labels(edges):
    """Smallest member of each vertex's component, by union-find."""
    parent = {v: v for e in edges for v in e}

    def root(v):
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return sorted(((v, root(v)) for v in parent), key=repr)


def test_random_graphs_with_stars_and_repeats(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(600), draw.randrange(600)) for _ in range(330)]
    edges = [(a, b) for a, b in edges if a != b] + [(1000, 1000 + k) for k in range(1, 400)] + \
        [(3000, 2000 + k) for k in range(400)] + [(1000, 1001)]
    assert bag(connected_components(spark.createDataFrame(edges, "a long, b long"), [], "a", "b")) == _labels(edges)


def test_size_estimates_stay_near_the_real_sizes(spark, monkeypatch):
    """Ten and more rounds over one chain: no round's plan may expect more than the rounds
    before it held."""
    seen = []
    frame_type = type(spark.range(0))
    plain = frame_type.isEmpty

    def noted(df):
        seen.append(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length())
        return plain(df)

    monkeypatch.setattr(frame_type, "isEmpty", noted)
    chain = [(k * 7919 % 100003, (k + 1) * 7919 % 100003) for k in range(30000)]
    groups = connected_components(spark.createDataFrame(chain, "a long, b long"), [], "a", "b")
    assert groups.select("component").distinct().count() == 1
    assert len(seen) > 10 and max(seen) < 30
