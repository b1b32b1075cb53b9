"""Where to return a bike when a station is full: the nearest station with a free slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.relational import best_per_key
from quarry.plans.stations import is_full, usable_readings
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, stored

EARTH_RADIUS = 6_371_000
WINDOW_SECONDS = 300
CLOSEST = 8


def _cube(edge: int) -> list[Column]:
    """Cube of space, with edges of ``edge`` metres, that a station lies in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS / edge) for axis in point]


def _metres() -> Column:
    """Great-circle distance between (latitude, longitude) and (to_latitude, to_longitude)."""
    lat, to_lat = F.radians("latitude"), F.radians("to_latitude")
    across = F.radians(F.col("to_longitude") - F.col("longitude"))
    a = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin(across / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(a, F.lit(1.0))))).cast("long")


def _met(left: DataFrame, offered: DataFrame, reach: int, shared: list[str]) -> DataFrame:
    """Each station of ``left`` with the offered stations in its own cube and the 26 around it, which
    hold all within ``reach`` metres, and their distance. Both have the same ``shared`` values."""
    x, y, z = _cube(reach)
    near = F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    cube = F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
    there = offered.select(*shared, cube.alias("cube"), F.col("station_id").alias("to_id"),
                           F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"))
    return left.withColumn("cube", F.explode(near)).join(there, [*shared, "cube"]).withColumn("distance_m", _metres())


def closest_stations(positions: DataFrame, reach: int, most: int = CLOSEST) -> DataFrame:
    """(station_id, to_id, distance_m) of the ``most`` nearest other stations less than ``reach`` metres away."""
    met = _met(positions, positions, reach, []).where((F.col("station_id") != F.col("to_id")) & (F.col("distance_m") < reach))
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("distance_m", "to_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= most).select("station_id", "to_id", "distance_m")


def station_states(status: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window and station, the free slots of its latest reading; the fewest of several."""
    width = window_seconds * 1_000_000
    start = F.timestamp_micros((F.floor(F.unix_micros("ts") / width) * width).cast("long"))
    # The time left in the window is a small number, which shuffles in fewer bytes than the time itself.
    readings = usable_readings(status).select(
        start.alias("window_start"), "station_id", "free_slots", (width - F.pmod(F.unix_micros("ts"), F.lit(width))).alias("left"))
    return best_per_key(readings, ["window_start", "station_id"], [F.col("left"), F.col("free_slots")], ["free_slots"])


def nearest_free_station(status: DataFrame, stations: DataFrame, window_seconds: int = WINDOW_SECONDS,
                         first_reach: int = 500) -> DataFrame:
    """For every full station and time window, the nearest station with a free slot then.

    Which stations are closest to each other is the same in all windows and found once. Nearly
    every full station has a free one among its closest, so only these are looked up first. The
    rest search in space, cut into cubes: they meet only the free stations of their window in
    their own cube and the 26 around it, which hold all within the length of an edge. If the
    nearest of these is closer than that, no other can be; the others search on with edges four
    times as long, until an edge spans the Earth. Cubes have no seams at the poles or the date
    line. A dense town thus never compares all its stations, and only remote ones look far.

    Returns window_start, station_id, nearest_id and distance_m in whole metres, ties to the
    smaller id; both are null if no station had a free slot. Stations without both coordinates
    take no part.
    """
    placed = (stations.where("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)")
              .select(F.col("id").alias("station_id"), "latitude", "longitude"))
    folder, keys = new_run_dir(status.sparkSession, "nearest_free_station"), ["window_start", "station_id"]
    states = stored(station_states(status, window_seconds), f"{folder}/states")
    positions = stored(placed.join(states.select("station_id").distinct(), "station_id", "left_semi"), f"{folder}/positions")
    full = states.where(is_full()).select(*keys).join(positions, "station_id")
    free = states.where("free_slots > 0").select(*keys)

    def nearest(met: DataFrame) -> DataFrame:
        return best_per_key(met, keys, [F.col("distance_m"), F.col("to_id")], ["distance_m", "to_id"])

    closest = stored(closest_stations(positions, 4 * first_reach), f"{folder}/closest")
    tried = (states.where(is_full()).select(*keys).join(closest, "station_id")
             .join(free.withColumnRenamed("station_id", "to_id"), ["window_start", "to_id"]))
    answers = [stored(nearest(tried), f"{folder}/among-closest")]
    left = stored(full.join(answers[0], keys, "left_anti"), f"{folder}/beyond-closest")

    # Windows without any free station have no answer, however far one looks.
    free = stored(free.join(left.select("window_start").distinct(), "window_start", "left_semi")
                  .join(positions, "station_id"), f"{folder}/free")
    left = left.join(free.select("window_start").distinct(), "window_start", "left_semi")
    reach = first_reach
    while not left.isEmpty():
        last = reach > 2 * EARTH_RADIUS
        best = nearest(_met(left, free, reach, ["window_start"]))
        sure = stored(best if last else best.where(F.col("distance_m") < reach), f"{folder}/within-{reach}")
        answers.append(sure)
        if last:
            break
        left = stored(left.join(sure, keys, "left_anti"), f"{folder}/beyond-{reach}")
        reach *= 4
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return (full.join(found, keys, "left")
            .select(*keys, F.col("to_id").alias("nearest_id"), "distance_m"))


def nearest_free_station_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_free_station(read_table(spark, folder, "station_status"), read_table(spark, folder, "stations"))


# DuckDB SQL of the same result; it compares all stations of a window.
NEAREST_FREE_STATION_SQL = """
WITH r AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, station_id,
         arg_min(free_slots, (-epoch_us(ts), free_slots)) AS free_slots
  FROM station_status WHERE used_slots IS NOT NULL AND free_slots IS NOT NULL
    AND NOT (used_slots = 0 AND free_slots = 0) GROUP BY ALL),
s AS (
  SELECT window_start, station_id, free_slots, radians(latitude) AS lat, radians(longitude) AS lon
  FROM r JOIN stations ON id = station_id WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.window_start, a.station_id, b.station_id AS nearest_id,
         round(2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))))::BIGINT AS distance_m
  FROM s a JOIN s b ON a.window_start = b.window_start AND b.free_slots > 0 WHERE a.free_slots = 0)
SELECT s.window_start, s.station_id, nearest_id, distance_m
FROM s LEFT JOIN (SELECT * FROM d QUALIFY row_number() OVER (
    PARTITION BY window_start, station_id ORDER BY distance_m, nearest_id) = 1) USING (window_start, station_id)
WHERE free_slots = 0
"""
