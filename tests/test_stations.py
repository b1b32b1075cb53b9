import datetime as dt

from quarry.operators.graph import connected_components
from quarry.plans import stations as S
from quarry.sources.tables import read_table
from tests.helpers import bag, frame, rows

MON = dt.datetime(2025, 3, 3, 3, 0)    # Monday 03:00 UTC
MON4 = dt.datetime(2025, 3, 3, 4, 0)   # Monday 04:00 UTC
FRI = dt.datetime(2025, 3, 7, 3, 0)    # Friday 03:00 UTC

# Made-up station register for the test.
REGISTER = [
    (1, 7.5, 45.0, "Corso Uno ", [2, 3]),
    (2, 7.6, 45.1, "VIA DUE", [1]),
    (3, None, 45.2, "Piazza Tre", []),
    (4, 7.8, 45.3, "Largo Quattro", None),
    (5, 7.9, 45.4, "Viale Cinque", [2, 99]),
]


def test_critical_ratio_is_strict(spark):
    # station 1: 4 of 5 readings below 3 free slots -> exactly 0.8, not selected
    status = [(1, MON, 5, f) for f in (0, 1, 2, 2, 9)] + [(2, MON, 5, f) for f in (0, 0, 1, 2, 9)] \
        + [(2, MON, 5, None)]
    df = frame(spark, "station_status", status + [(2, MON, 0, 0)])
    assert rows(S.critical_stations(df)) == [(2, 5 / 6)]
    assert rows(S.critical_stations(df, min_ratio=0.5)) == [(2, 5 / 6), (1, 0.8)]


def test_slots_pool_dates_and_split_hours(spark):
    status = [(1, MON, 1, 0), (1, FRI, 1, 1), (1, MON4, 1, 0), (1, MON4, 1, 9)]
    df = frame(spark, "station_status", status)
    assert rows(S.critical_station_slots(df, min_ratio=0.4)) == [
        ("ts[0-3]", 1, 1.0), ("ts[4-7]", 1, 0.5)]


def test_worst_timeslot_ties_and_coordinates(spark):
    status = [(3, MON, 1, 0), (3, FRI, 1, 0), (1, MON, 1, 0), (1, MON4, 1, 0),
              (1, MON, 0, 0), (2, MON, 1, 5), (77, MON, 1, 0)]
    df = frame(spark, "station_status", status)
    register = frame(spark, "stations", REGISTER)
    got = bag(S.worst_timeslot(df, register))
    assert got == [(1, "Monday", 3, 1.0, 7.5, 45.0), (3, "Friday", 3, 1.0, None, 45.2)]
    markers = rows(S.kml_markers(S.worst_timeslot(df, register)))
    assert markers == [(
        '<Placemark><name>1</name><ExtendedData><Data name="DayWeek"><value>Monday</value></Data>'
        '<Data name="Hour"><value>3</value></Data><Data name="Criticality"><value>1.0</value>'
        '</Data></ExtendedData><Point><coordinates>7.500000,45.000000</coordinates></Point>'
        '</Placemark>',)]


def test_dataframe_and_sql_forms_agree(spark, small_tables):
    status = read_table(spark, small_tables, "station_status")
    register = read_table(spark, small_tables, "stations")
    by_frames = rows(S.critical_timeslots(status, register))
    by_sql = rows(S.critical_timeslots_sql(spark, status, register))
    assert by_frames == by_sql and len(by_frames) > 0
    assert by_frames == sorted(by_frames, key=lambda r: (-r[5], r[0], r[1], r[2]))


def _brute_neighborhoods(status, register):
    known = {s[0] for s in register}
    full = {(s, t) for s, t, _, f in status if f == 0 and s in known}
    lists = {s[0]: s[4] for s in register}
    out = []
    for s, t, u, f in status:
        nbs = lists.get(s)
        if f == 0 and nbs and all((n, t) in full for n in nbs):
            out.append((s, t, u, f))
    return sorted(out, key=repr)


def test_full_neighborhoods_against_brute_force(spark):
    status = [
        (1, MON, 5, 0), (1, MON, 5, 0), (2, MON, 4, 0), (3, MON, 4, 0),   # all full -> twice
        (2, FRI, 4, 0), (1, FRI, 5, 0),                  # 2 passes; 3 silent for 1 at FRI
        (3, MON4, 1, 0),                                                   # empty list
        (4, MON, 1, 0),                                                    # null list
        (5, MON, 1, 0),                                                    # 99 unknown
        (99, MON, 1, 0), (2, MON4, 1, None), (1, MON4, 0, 0),
    ]
    got = bag(S.full_neighborhoods(frame(spark, "station_status", status),
                                   frame(spark, "stations", REGISTER)))
    assert got == _brute_neighborhoods(status, REGISTER)
    assert got == [(1, MON, 5, 0), (1, MON, 5, 0), (2, MON, 4, 0), (2, FRI, 4, 0)]


def _brute_clusters(status, register):
    known = {s[0] for s in register}
    full = {(s, t) for s, t, _, f in status if f == 0 and s in known}
    out = []
    for t in {t for _, t in full}:
        nodes = {s for s, tt in full if tt == t}
        parent = {n: n for n in nodes}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        linked = set()
        for sid, _, _, _, nbs in register:
            for n in nbs or []:
                if sid in nodes and n in nodes and n != sid:
                    parent[find(sid)] = find(n)
                    linked.update((sid, n))
        groups = {}
        for n in linked:
            groups.setdefault(find(n), []).append(n)
        for members in groups.values():
            for m in members:
                out.append((t, m, min(members), len(members)))
    return sorted(out, key=repr)


def test_clusters_against_brute_force(spark, tiny_tables):
    status = read_table(spark, tiny_tables, "station_status")
    register = read_table(spark, tiny_tables, "stations")
    got = bag(S.full_station_clusters(status, register))
    want = _brute_clusters([tuple(r) for r in status.collect()],
                           [tuple(r) for r in register.collect()])
    assert got == want


def test_components_follow_long_chains(spark):
    # a path 10-11-...-29 inside one graph and a pair in another graph
    chain = [(0, i, i + 1) for i in range(10, 29)] + [(1, 5, 3)]
    edges = spark.createDataFrame(chain, "g int, a long, b long")
    got = bag(connected_components(edges, ["g"], "a", "b"))
    want = sorted([(0, v, 10) for v in range(10, 30)] + [(1, 3, 3), (1, 5, 3)], key=repr)
    assert got == want


def test_quarantine_reasons_and_law(spark, small_tables):
    status = [(1, MON, None, 3), (1, MON, -1, 3), (99, MON, 1, 1), (99, MON, 0, 0),
              (1, MON, 0, 0), (1, MON, 2, 3)]
    got = rows(S.station_status_quarantine(frame(spark, "station_status", status),
                                           frame(spark, "stations", REGISTER)))
    assert [r[4] for r in got] == ["null_slots", "negative_slots", "unknown_station",
                                   "unknown_station", "offline"]
    table = read_table(spark, small_tables, "station_status")
    tagged = S.station_status_reasons(table, read_table(spark, small_tables, "stations"))
    assert tagged.count() == table.count()




def test_hourly_occupancy_skips_offline_rows(spark):
    status = [(1, MON, 4, 2), (1, FRI, 2, 4), (1, MON, 0, 0), (1, MON4, None, 3)]
    got = rows(S.station_hourly_occupancy(frame(spark, "station_status", status)))
    assert got == [(1, 3, 2, 3.0, 3.0)]


def test_clusters_with_unregistered_neighbours(spark):
    # station 5 lists 2 and 99; 99 has readings but is not in the register
    status = [(5, MON, 1, 0), (99, MON, 1, 0), (2, MON, 1, 0), (2, MON4, 1, 0), (99, MON4, 1, 0),
              (5, MON4, 1, 0)]
    df, register = frame(spark, "station_status", status), frame(spark, "stations", REGISTER)
    only_registered = bag(S.full_station_clusters(df, register))
    assert only_registered == sorted([(MON, 2, 2, 2), (MON, 5, 2, 2), (MON4, 2, 2, 2),
                                      (MON4, 5, 2, 2)], key=repr)
    every_station = bag(S.full_station_clusters(df, register, registered_only=False))
    assert every_station == sorted([(t, s, 2, 3) for t in (MON, MON4) for s in (2, 5, 99)],
                                   key=repr)
