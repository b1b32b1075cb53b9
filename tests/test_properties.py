"""Random small inputs against brute-force Python, and invariance under repartitioning."""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.plans import baskets as B
from quarry.plans import sensors as S
from quarry.plans import trends as T
from tests.helpers import bag, frame

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

readings = st.lists(st.tuples(st.sampled_from(["s1", "s2", "S1", "s 3"]),
                              st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 6)),
                              st.one_of(st.none(), st.sampled_from([10.0, 50.0, 50.1, 99.9]))),
                    max_size=25)


@SETTINGS
@given(rows_=readings)
def test_exceedances_match_brute_force(spark, rows_):
    df = frame(spark, "pm10_readings", rows_).repartition(3)
    exceeding = [(s, d) for s, d, v in rows_ if v is not None and v > 50]
    counts = {}
    for s, _ in exceeding:
        counts[s] = counts.get(s, 0) + 1
    assert bag(S.exceedance_ranking(df)) == sorted(counts.items(), key=repr)
    dates = {s: sorted(d for t, d in exceeding if t == s) for s in counts}
    assert bag(S.exceedance_dates(df)) == sorted(dates.items(), key=repr)
    sensors = {s for s, _, _ in rows_}
    assert bag(S.sensors_never_exceeding(df)) == sorted(((s,) for s in sensors - set(counts)),
                                                        key=repr)
    per_date = {}
    for s, d in set(exceeding):
        per_date[d] = per_date.get(d, 0) + 1
    assert bag(S.exceedances_per_date(df)) == sorted(per_date.items(), key=repr)


baskets_ = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "u4"]),
                              st.sampled_from(["p1", "p2", "p3", "p4", "p5", "P1"])),
                    max_size=30)


@SETTINGS
@given(pairs=baskets_, chunk=st.sampled_from([1, 2, 512]))
def test_pair_counts_match_brute_force(spark, pairs, chunk):
    rows_ = [(i, p, u, "n", 0, 0, 1, 0, None, "t") for i, (u, p) in enumerate(pairs)]
    df = frame(spark, "product_reviews", rows_)
    by_user = {}
    for u, p in pairs:
        by_user.setdefault(u, set()).add(p)
    want = {}
    for items in by_user.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert bag(B.pair_counts(df, chunk=chunk)) == sorted(
        ((a, b, n) for (a, b), n in want.items()), key=repr)
    frequent = sorted(((a, b, n) for (a, b), n in want.items() if n >= 2),
                      key=lambda r: (-r[2], r[0], r[1]))
    assert [tuple(r) for r in B.frequent_pairs(df, chunk=chunk).collect()] == frequent


series = st.lists(st.tuples(st.sampled_from(["a", "b"]),
                            st.sampled_from([0, 30, 60, 120, 180, 240, 300, 420]),
                            st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0, 4.0]))),
                  max_size=25)


@SETTINGS
@given(rows_=series)
def test_runs_and_gaps_match_brute_force(spark, rows_):
    df = frame(spark, "temperature_series", rows_).repartition(4)
    best = {}
    for s, t, v in rows_:
        if v is not None:
            best[(s, t)] = max(v, best.get((s, t), v))
    runs = []
    for (s, t), v in best.items():
        frame_ = [best.get((s, t + 60 * i)) for i in range(3)]
        if None not in frame_ and frame_[0] < frame_[1] < frame_[2]:
            runs.append((s, t, frame_))
    assert bag(T.increasing_runs(df)) == sorted(runs, key=repr)
    gaps = []
    for s in {s for s, _ in best}:
        times = sorted(t for k, t in best if k == s)
        gaps += [(s, a, b) for a, b in zip(times, times[1:]) if b - a > 60]
    assert bag(T.series_gaps(df, bucket_width=100)) == sorted(gaps, key=repr)


graphs = st.lists(st.tuples(st.sampled_from([0, 1, 2]), st.integers(0, 12), st.integers(0, 12)),
                  max_size=30)


@SETTINGS
@given(edge_rows=graphs)
def test_components_match_union_find(spark, edge_rows):
    from quarry.operators.graph import connected_components
    edges = spark.createDataFrame(edge_rows, "g int, a long, b long")
    want = []
    for g in {r[0] for r in edge_rows}:
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x
        vertices = set()
        for gg, a, b in edge_rows:
            if gg == g and a != b:
                vertices.update((a, b))
                parent[find(a)] = find(b)
        groups = {}
        for v in vertices:
            groups.setdefault(find(v), []).append(v)
        want += [(g, v, min(members)) for members in groups.values() for v in members]
    assert bag(connected_components(edges, ["g"], "a", "b")) == sorted(want, key=repr)


instants = [dt.datetime(2025, 3, 3, 8, 0), dt.datetime(2025, 3, 3, 8, 5),
            dt.datetime(2025, 3, 3, 8, 10)]
status_rows = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(instants),
                                 st.sampled_from([0, 1, 2]), st.sampled_from([0, 0, 3, None])),
                       max_size=30)
neighbour_lists = st.one_of(st.none(), st.lists(st.integers(1, 9), max_size=4))


@SETTINGS
@given(status=status_rows, lists=st.lists(neighbour_lists, min_size=5, max_size=5))
def test_full_neighborhoods_match_definition(spark, status, lists):
    from quarry.plans import stations as S
    register = [(i + 1, 7.0, 45.0, f"s{i + 1}", nbs) for i, nbs in enumerate(lists)]
    known = {r[0] for r in register}
    full = {(s, t) for s, t, _, f in status if f == 0 and s in known}
    listed = {r[0]: r[4] for r in register}
    want = [(s, t, u, f) for s, t, u, f in status
            if f == 0 and listed.get(s) and all((n, t) in full for n in listed[s])]
    got = bag(S.full_neighborhoods(frame(spark, "station_status", status),
                                   frame(spark, "stations", register)))
    assert got == sorted(want, key=repr)


views_ = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]),
                            st.sampled_from(["m1", "m2", "m3", "m4", "m9"])), max_size=30)
prefs_ = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]),
                            st.sampled_from(["Comedy", "comedy", "Drama", "War"])), max_size=8)


@SETTINGS
@given(views=views_, prefs=prefs_)
def test_viewing_profiles_match_definition(spark, views, prefs):
    from quarry.plans import viewing as V
    catalogue = [("m1", "t", "Comedy"), ("m2", "t", "Drama"), ("m2", "t", "Drama"),
                 ("m3", "t", None), ("m4", "t", "War")]
    genres = {}
    for movie, _, genre in catalogue:
        genres.setdefault(movie, []).append(genre)
    liked = set(prefs)
    per_user = {}
    per_pair = {}
    for user, movie in views:
        for genre in genres.get(movie, []):
            is_liked = genre is not None and (user, genre) in liked
            total, unliked = per_user.get(user, (0, 0))
            per_user[user] = (total + 1, unliked + (not is_liked))
            if genre is not None:
                per_pair[(user, genre)] = per_pair.get((user, genre), 0) + 1
    watched = frame(spark, "watched_movies", [(u, m, "202406010100", None) for u, m in views])
    args = (watched, frame(spark, "movies", catalogue), frame(spark, "preferences", prefs))
    want = sorted(((u, t, n) for u, (t, n) in per_user.items() if n > 0.5 * t), key=repr)
    assert bag(V.misleading_profiles(*args)) == want
    selected = {u for u, _, _ in want}
    want_genres = sorted(((u, g, n) for (u, g), n in per_pair.items()
                          if u in selected and (u, g) not in liked and n >= 2), key=repr)
    assert bag(V.misleading_genres(*args, min_views=2)) == want_genres


stream_rows = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 20),
                                 st.sampled_from([0, 0, 1, 5, None])), min_size=1, max_size=25)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_=stream_rows, cuts=st.integers(1, 3))
def test_window_stream_equals_batch_for_any_arrival_split(spark, tmp_path_factory, rows_, cuts):
    import os

    from quarry.plans import stations as S
    from quarry.streaming import jobs as J
    from quarry.streaming.sources import stream_table
    base = str(tmp_path_factory.mktemp("split"))
    tables, out, chk = (os.path.join(base, n) for n in ("tables", "out", "chk"))
    status = [(s, dt.datetime(2025, 3, 3, 8, 0) + dt.timedelta(seconds=sec), 1, f)
              for s, sec, f in rows_]
    size = -(-len(status) // cuts)
    for i in range(0, len(status), size):
        frame(spark, "station_status", status[i:i + size]).coalesce(1).write.mode("append") \
            .parquet(os.path.join(tables, "station_status.parquet"))
        J.full_reading_counts(stream_table(spark, tables, "station_status"), out, chk)
    got = bag(J.full_reading_counts_result(spark, out))
    assert got == bag(S.full_reading_counts(frame(spark, "station_status", status)))
