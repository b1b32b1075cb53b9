"""Bike-station jobs: critical stations and time slots, full neighbourhoods, clusters of
full stations, data quarantine, and the per-window station reports also run as streams.

A reading is *full* when it has no free slot. Times are bucketed in UTC.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (
    hour_slot_label,
    indicator,
    utc_hour,
    utc_weekday,
    utc_weekday_short,
)
from quarry.operators.graph import connected_components
from quarry.operators.relational import all_match, best_per_key
from quarry.session import new_run_dir
from quarry.sources.sinks import (
    delivers,
    write_csv,
    write_single_text_file,
    write_table,
    write_text,
)
from quarry.sources.tables import read_table
from quarry.sql import register_sql_function, sql_over_views


# ---------------------------------------------------------------- readings

def usable_readings(status: DataFrame) -> DataFrame:
    """Readings with both slot counts known, leaving out off-line rows (both 0)."""
    return status.where(F.col("used_slots").isNotNull() & F.col("free_slots").isNotNull()
                        & ~((F.col("used_slots") == 0) & (F.col("free_slots") == 0)))


def is_full(free_slots: str = "free_slots") -> F.Column:
    return F.col(free_slots) == 0


# ---------------------------------------------------------------- shares of low readings

def critical_stations(status: DataFrame, min_free: int = 3, min_ratio: float = 0.8) -> DataFrame:
    """Stations whose share of readings with fewer than ``min_free`` free slots is above
    ``min_ratio``; highest share first, then station id. Every reading with a known free
    count counts, off-line and repeated ones included."""
    counted = status.where(F.col("free_slots").isNotNull())
    ratios = counted.groupBy("station_id").agg(
        F.avg(indicator(F.col("free_slots") < min_free)).alias("ratio"))
    return (ratios.where(F.col("ratio") > min_ratio)
            .orderBy(F.col("ratio").desc(), F.col("station_id").asc()))


def critical_station_slots(status: DataFrame, hours: int = 4, min_free: int = 3,
                           min_ratio: float = 0.8) -> DataFrame:
    """The critical-station share per (time slot of ``hours`` hours, station), pooled over
    all dates; slots are labelled like 'ts[12-15]'."""
    counted = status.where(F.col("free_slots").isNotNull())
    ratios = counted.groupBy(hour_slot_label(utc_hour("ts"), hours).alias("slot"),
                             F.col("station_id")).agg(
        F.avg(indicator(F.col("free_slots") < min_free)).alias("ratio"))
    return (ratios.where(F.col("ratio") > min_ratio)
            .orderBy(F.col("ratio").desc(), F.col("slot").asc(), F.col("station_id").asc()))


# ---------------------------------------------------------------- criticality per weekday and hour

def station_criticality(status: DataFrame) -> DataFrame:
    """Share of full readings per (station, full weekday name, hour) in UTC."""
    return (usable_readings(status)
            .groupBy(F.col("station_id"), utc_weekday("ts").alias("weekday"),
                     utc_hour("ts").alias("hour"))
            .agg(F.avg(indicator(is_full())).alias("criticality")))


def worst_timeslot(status: DataFrame, stations: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Per station, its most critical weekday and hour among those at or above
    ``threshold``: highest criticality, then smallest hour, then the weekday name first
    in alphabetical order. Stations missing from the register drop out."""
    critical = station_criticality(status).where(F.col("criticality") >= threshold)
    best = best_per_key(critical, ["station_id"],
                        [-F.col("criticality"), F.col("hour"), F.col("weekday")],
                        ["weekday", "hour", "criticality"])
    register = stations.select(F.col("id").alias("station_id"), "longitude", "latitude")
    return best.join(register, "station_id", "inner").select(
        "station_id", "weekday", "hour", "criticality", "longitude", "latitude")


def kml_markers(worst: DataFrame) -> DataFrame:
    """One KML Placemark line per worst slot of a station with known coordinates."""
    located = worst.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    line = F.concat(
        F.lit("<Placemark><name>"), F.col("station_id").cast("string"), F.lit("</name>"),
        F.lit("<ExtendedData>"),
        F.lit('<Data name="DayWeek"><value>'), F.col("weekday"), F.lit("</value></Data>"),
        F.lit('<Data name="Hour"><value>'), F.col("hour").cast("string"), F.lit("</value></Data>"),
        F.lit('<Data name="Criticality"><value>'), F.col("criticality").cast("string"),
        F.lit("</value></Data>"),
        F.lit("</ExtendedData><Point><coordinates>"),
        F.format_string("%.6f,%.6f", F.col("longitude"), F.col("latitude")),
        F.lit("</coordinates></Point></Placemark>"))
    return located.select(line.alias("line"))


def write_kml_markers(markers: DataFrame, path: str) -> None:
    """All marker lines into exactly one text file, for a map viewer."""
    write_single_text_file(markers, path)


def critical_timeslots(status: DataFrame, stations: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(station, weekday abbreviation, hour) groups whose share of full readings is above
    ``threshold``, with the station's coordinates; sorted by criticality descending, then
    station, weekday text and hour."""
    crit = (usable_readings(status)
            .groupBy(F.col("station_id").alias("station"),
                     utc_weekday_short("ts").alias("dayofweek"), utc_hour("ts").alias("hour"))
            .agg(F.avg(indicator(is_full())).alias("criticality"))
            .where(F.col("criticality") > threshold))
    register = stations.select(F.col("id").alias("station"), "longitude", "latitude")
    return (crit.join(register, "station", "inner")
            .select("station", "dayofweek", "hour", "longitude", "latitude", "criticality")
            .orderBy(F.col("criticality").desc(), "station", "dayofweek", "hour"))


CRITICAL_TIMESLOTS_SQL_FILE = Path(__file__).with_name("critical_timeslots.sql")


def critical_timeslots_sql(spark: SparkSession, status: DataFrame, stations: DataFrame,
                           threshold: float = 0.6) -> DataFrame:
    """The critical-timeslots job as SQL over the named views ``readings`` and
    ``stations``, with the SQL function ``full_status`` and ``:threshold`` bound as a
    query parameter. The SQL function is inlined by the optimizer, so no Python runs."""
    register_sql_function(spark, "full_status", "free_slots INT", "INT",
                          "CASE WHEN free_slots = 0 THEN 1 ELSE 0 END")
    return sql_over_views(spark, CRITICAL_TIMESLOTS_SQL_FILE.read_text(),
                          {"readings": status, "stations": stations}, {"threshold": threshold})


def station_hourly_occupancy(status: DataFrame) -> DataFrame:
    """Occupancy profile: per station and UTC hour of day, the number of usable readings
    and the mean free and used slots over all dates."""
    return (usable_readings(status)
            .groupBy(F.col("station_id"), utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("free_slots").alias("mean_free"),
                 F.avg("used_slots").alias("mean_used")))


# ---------------------------------------------------------------- neighbourhoods

def neighbor_edges(stations: DataFrame) -> DataFrame:
    """(station_id, neighbor) for every listed neighbour of a registered station."""
    return (stations.where(F.size("neighbors") > 0)
            .select(F.col("id").alias("station_id"), F.explode("neighbors").alias("neighbor")))


def full_readings(status: DataFrame) -> DataFrame:
    """Full readings with a known station and time."""
    return status.where(is_full() & F.col("station_id").isNotNull() & F.col("ts").isNotNull())


def full_instants(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (station_id, ts) at which a registered station has a full reading."""
    known = stations.select(F.col("id").alias("station_id"))
    return (full_readings(status).select("station_id", "ts").distinct()
            .join(known, "station_id", "left_semi"))


def full_neighborhoods(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Full readings whose listed neighbours are all full at the same instant. A station
    with no (or an empty) neighbour list is never selected; a neighbour without a full
    reading at that instant, or missing from the register, is not full."""
    full_rows = full_readings(status)
    present = full_instants(status, stations).withColumnRenamed("station_id", "neighbor")
    selected = all_match(full_rows, neighbor_edges(stations), present,
                         row_key="station_id", edge_target="neighbor", shared=["ts"])
    return selected.select("station_id", "ts", "used_slots", "free_slots")


def full_station_clusters(status: DataFrame, stations: DataFrame,
                          registered_only: bool = True) -> DataFrame:
    """Per instant, clusters of full stations linked through neighbour lists (either
    direction, any number of hops). Each station of a cluster of two or more gets the
    cluster's smallest station id and its size. Neighbour lists come from the register;
    with ``registered_only`` a listed station missing from the register is never full,
    as in ``full_neighborhoods``."""
    if registered_only:
        full = full_instants(status, stations)
    else:
        full = full_readings(status).select("station_id", "ts").distinct()
    edges = (neighbor_edges(stations).where(F.col("neighbor") != F.col("station_id"))
             .join(full, "station_id", "inner")
             .join(full.withColumnRenamed("station_id", "neighbor"), ["neighbor", "ts"],
                   "left_semi")
             .select("ts", F.col("station_id").alias("a"), F.col("neighbor").alias("b")))
    labels = connected_components(edges, ["ts"], "a", "b")
    sizes = labels.groupBy("ts", "component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, ["ts", "component"])
            .select("ts", F.col("vertex").alias("station_id"),
                    F.col("component").alias("cluster_id"), "cluster_size"))


# ---------------------------------------------------------------- quarantine

def station_status_reasons(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading with the first reason that makes it unusable, or a null reason."""
    known = stations.select(F.col("id").alias("station_id"), F.lit(True).alias("__known"))
    tagged = status.join(known, "station_id", "left")
    reason = (F.when(F.col("used_slots").isNull() | F.col("free_slots").isNull(), "null_slots")
              .when((F.col("used_slots") < 0) | (F.col("free_slots") < 0), "negative_slots")
              .when(F.col("__known").isNull(), "unknown_station")
              .when((F.col("used_slots") == 0) & (F.col("free_slots") == 0), "offline"))
    return tagged.select("station_id", "ts", "used_slots", "free_slots", reason.alias("reason"))


def station_status_quarantine(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Quarantined readings with their reason."""
    return station_status_reasons(status, stations).where(F.col("reason").isNotNull())


def write_quarantine_split(status: DataFrame, stations: DataFrame, usable_path: str,
                           quarantine_path: str) -> None:
    """Write usable readings and quarantined readings (with reason) to two tables."""
    tagged = station_status_reasons(status, stations)
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), usable_path)
    write_table(tagged.where(F.col("reason").isNotNull()), quarantine_path)


# ---------------------------------------------------------------- per-window reports (batch form)

def full_alerts(status: DataFrame) -> DataFrame:
    """(station_id, ts) of every full reading, repeats kept."""
    return status.where(is_full()).select("station_id", "ts")


def named_full_alerts(status: DataFrame, stations: DataFrame) -> DataFrame:
    """(ts, name) of every full reading of a registered station."""
    names = stations.select(F.col("id").alias("station_id"), "name")
    return status.where(is_full()).join(names, "station_id", "inner").select("ts", "name")


def _window_cols(size: str, slide: str | None = None) -> F.Column:
    return F.window("ts", size, slide) if slide else F.window("ts", size)


def full_reading_counts(status: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Full readings per tumbling event-time window."""
    return (status.where(is_full()).groupBy(_window_cols(size).alias("w"))
            .agg(F.count(F.lit(1)).alias("full_readings"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "full_readings"))


def full_stations_per_window(status: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Distinct stations with a full reading per tumbling event-time window."""
    return (status.where(is_full()).select(_window_cols(size).alias("w"), "station_id").distinct()
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "station_id"))


def max_free_slots(status: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Largest free-slot count of any station per tumbling event-time window."""
    return (status.where(F.col("free_slots").isNotNull())
            .groupBy(_window_cols(size).alias("w"))
            .agg(F.max("free_slots").alias("max_free_slots"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "max_free_slots"))


def station_low_counts(status: DataFrame, min_free: int = 3) -> DataFrame:
    """Per station: counted readings, readings below ``min_free`` and their share."""
    counted = status.where(F.col("free_slots").isNotNull())
    return (counted.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("free_slots") < min_free).alias("critical_readings"))
            .withColumn("ratio", F.col("critical_readings") / F.col("readings")))


def write_critical_stations(result: DataFrame, path: str) -> None:
    write_text(result, path)


def write_critical_timeslots(result: DataFrame, path: str) -> None:
    write_csv(result, path)


# ---------------------------------------------------------------- runs over the tables

@delivers(write_critical_stations)
def critical_stations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return critical_stations(read_table(spark, folder, "station_status"))


def critical_station_slots_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return critical_station_slots(read_table(spark, folder, "station_status"))


def station_criticality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return station_criticality(read_table(spark, folder, "station_status"))


def station_hourly_occupancy_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return station_hourly_occupancy(read_table(spark, folder, "station_status"))


def worst_timeslot_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return worst_timeslot(read_table(spark, folder, "station_status"),
                          read_table(spark, folder, "stations"))


@delivers(write_kml_markers)
def kml_markers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kml_markers(worst_timeslot_from_tables(spark, folder))


@delivers(write_critical_timeslots)
def critical_timeslots_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return critical_timeslots(read_table(spark, folder, "station_status"),
                              read_table(spark, folder, "stations"))


@delivers(write_critical_timeslots)
def critical_timeslots_sql_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return critical_timeslots_sql(spark, read_table(spark, folder, "station_status"),
                                  read_table(spark, folder, "stations"))


@delivers()
def full_neighborhoods_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return full_neighborhoods(read_table(spark, folder, "station_status"),
                              read_table(spark, folder, "stations"))


def full_station_clusters_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return full_station_clusters(read_table(spark, folder, "station_status"),
                                 read_table(spark, folder, "stations"))


def station_status_quarantine_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write usable and quarantined readings to two tables; returns the second."""
    run = new_run_dir(spark, "station_status_quarantine")
    write_quarantine_split(read_table(spark, folder, "station_status"),
                           read_table(spark, folder, "stations"),
                           f"{run}/usable", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over views named like the tables; used to check the jobs independently.

CRITICAL_STATIONS_SQL = """
SELECT station_id, avg(CASE WHEN free_slots < 3 THEN 1 ELSE 0 END)::DOUBLE AS ratio
FROM station_status WHERE free_slots IS NOT NULL
GROUP BY station_id HAVING avg(CASE WHEN free_slots < 3 THEN 1 ELSE 0 END) > 0.8
ORDER BY ratio DESC, station_id
"""

CRITICAL_STATION_SLOTS_SQL = """
WITH r AS (
  SELECT station_id, free_slots, CAST(4 * floor(hour(ts AT TIME ZONE 'UTC') / 4) AS BIGINT) AS a
  FROM station_status WHERE free_slots IS NOT NULL)
SELECT 'ts[' || a || '-' || (a + 3) || ']' AS slot, station_id,
       avg(CASE WHEN free_slots < 3 THEN 1 ELSE 0 END)::DOUBLE AS ratio
FROM r GROUP BY a, station_id
HAVING avg(CASE WHEN free_slots < 3 THEN 1 ELSE 0 END) > 0.8
ORDER BY ratio DESC, slot, station_id
"""

_USABLE = """
  SELECT station_id, ts AT TIME ZONE 'UTC' AS t, free_slots FROM station_status
  WHERE used_slots IS NOT NULL AND free_slots IS NOT NULL
    AND NOT (used_slots = 0 AND free_slots = 0)"""

STATION_CRITICALITY_SQL = f"""
WITH r AS ({_USABLE})
SELECT station_id, dayname(t) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       avg(CASE WHEN free_slots = 0 THEN 1 ELSE 0 END)::DOUBLE AS criticality
FROM r GROUP BY station_id, dayname(t), hour(t)
"""

STATION_HOURLY_OCCUPANCY_SQL = f"""
WITH r AS (
  SELECT station_id, hour(ts AT TIME ZONE 'UTC') AS hour, free_slots, used_slots
  FROM station_status WHERE used_slots IS NOT NULL AND free_slots IS NOT NULL
    AND NOT (used_slots = 0 AND free_slots = 0))
SELECT station_id, CAST(hour AS INTEGER) AS hour, count(*) AS readings,
       avg(free_slots)::DOUBLE AS mean_free, avg(used_slots)::DOUBLE AS mean_used
FROM r GROUP BY station_id, hour
"""

WORST_TIMESLOT_SQL = f"""
WITH c AS ({STATION_CRITICALITY_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id
                               ORDER BY criticality DESC, hour, weekday) AS rn
  FROM c WHERE criticality >= 0.6)
SELECT r.station_id, r.weekday, r.hour, r.criticality, s.longitude, s.latitude
FROM ranked r JOIN stations s ON s.id = r.station_id WHERE rn = 1
"""

KML_MARKERS_SQL = f"""
WITH w AS ({WORST_TIMESLOT_SQL})
SELECT '<Placemark><name>' || station_id || '</name><ExtendedData>'
    || '<Data name="DayWeek"><value>' || weekday || '</value></Data>'
    || '<Data name="Hour"><value>' || hour || '</value></Data>'
    || '<Data name="Criticality"><value>' || CAST(criticality AS VARCHAR) || '</value></Data>'
    || '</ExtendedData><Point><coordinates>' || printf('%.6f', longitude) || ','
    || printf('%.6f', latitude) || '</coordinates></Point></Placemark>' AS line
FROM w WHERE longitude IS NOT NULL AND latitude IS NOT NULL
"""

CRITICAL_TIMESLOTS_SQL = f"""
WITH r AS ({_USABLE}),
c AS (
  SELECT station_id AS station, strftime(t, '%a') AS dayofweek, CAST(hour(t) AS INTEGER) AS hour,
         avg(CASE WHEN free_slots = 0 THEN 1 ELSE 0 END)::DOUBLE AS criticality
  FROM r GROUP BY station_id, strftime(t, '%a'), hour(t))
SELECT c.station, c.dayofweek, c.hour, s.longitude, s.latitude, c.criticality
FROM c JOIN stations s ON s.id = c.station
WHERE c.criticality > 0.6
ORDER BY c.criticality DESC, c.station, c.dayofweek, c.hour
"""

FULL_NEIGHBORHOODS_SQL = """
WITH full_at AS (
  SELECT DISTINCT f.station_id, f.ts FROM station_status f
  WHERE f.free_slots = 0 AND f.station_id IN (SELECT id FROM stations)),
edges AS (
  SELECT id AS station_id, unnest(neighbors) AS neighbor FROM stations
  WHERE len(neighbors) > 0),
candidates AS (
  SELECT DISTINCT r.station_id, r.ts FROM station_status r
  WHERE r.free_slots = 0 AND r.station_id IN (SELECT station_id FROM edges)),
failing AS (
  SELECT DISTINCT c.station_id, c.ts FROM candidates c JOIN edges e USING (station_id)
  WHERE NOT EXISTS (SELECT 1 FROM full_at f WHERE f.station_id = e.neighbor AND f.ts = c.ts))
SELECT r.station_id, r.ts, r.used_slots, r.free_slots FROM station_status r
JOIN candidates c ON c.station_id = r.station_id AND c.ts = r.ts
WHERE r.free_slots = 0
  AND NOT EXISTS (SELECT 1 FROM failing x WHERE x.station_id = r.station_id AND x.ts = r.ts)
"""

STATION_STATUS_QUARANTINE_SQL = """
SELECT station_id, ts, used_slots, free_slots,
  CASE WHEN used_slots IS NULL OR free_slots IS NULL THEN 'null_slots'
       WHEN used_slots < 0 OR free_slots < 0 THEN 'negative_slots'
       WHEN station_id NOT IN (SELECT id FROM stations) THEN 'unknown_station'
       WHEN used_slots = 0 AND free_slots = 0 THEN 'offline' END AS reason
FROM station_status
WHERE used_slots IS NULL OR free_slots IS NULL OR used_slots < 0 OR free_slots < 0
   OR station_id NOT IN (SELECT id FROM stations) OR (used_slots = 0 AND free_slots = 0)
"""

FULL_ALERTS_SQL = """
SELECT station_id, ts FROM station_status WHERE free_slots = 0
"""

NAMED_FULL_ALERTS_SQL = """
SELECT r.ts, s.name FROM station_status r JOIN stations s ON s.id = r.station_id
WHERE r.free_slots = 0
"""

FULL_READING_COUNTS_SQL = """
SELECT to_timestamp(2 * floor(epoch_us(ts) / 2000000)) AS window_start,
       to_timestamp(2 * floor(epoch_us(ts) / 2000000) + 2) AS window_end,
       count(*) AS full_readings
FROM station_status WHERE free_slots = 0 GROUP BY 1, 2
"""

FULL_STATIONS_PER_WINDOW_SQL = """
SELECT DISTINCT to_timestamp(2 * floor(epoch_us(ts) / 2000000)) AS window_start,
       to_timestamp(2 * floor(epoch_us(ts) / 2000000) + 2) AS window_end, station_id
FROM station_status WHERE free_slots = 0
"""

MAX_FREE_SLOTS_SQL = """
SELECT to_timestamp(2 * floor(epoch_us(ts) / 2000000)) AS window_start,
       to_timestamp(2 * floor(epoch_us(ts) / 2000000) + 2) AS window_end,
       max(free_slots) AS max_free_slots
FROM station_status WHERE free_slots IS NOT NULL GROUP BY 1, 2
"""

RUNNING_STATION_CRITICALITY_SQL = """
SELECT station_id, count(*) AS readings,
       count(*) FILTER (WHERE free_slots < 3) AS critical_readings,
       (count(*) FILTER (WHERE free_slots < 3))::DOUBLE / count(*) AS ratio
FROM station_status WHERE free_slots IS NOT NULL GROUP BY station_id
"""
