"""Viewing-profile jobs: do users watch the genres they say they like?

A *view* is a watched_movies row joined to its catalogue row(s); views of movies
missing from the catalogue drop out, and a movie listed k times counts k times. A view
is *liked* when its genre is known and the user lists exactly that genre; repeated
preferences change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.sinks import delivers
from quarry.sources.tables import read_table


def views_per_user_genre(watched: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, genre, views), genre possibly null.

    Views are counted per (user, movie) before the join, so repeat viewings do not
    travel through the join, then counted per (user, genre).
    """
    per_movie = watched.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("__n"))
    return (per_movie.join(movies.select("movie_id", "genre"), "movie_id", "inner")
            .groupBy("user_id", "genre").agg(F.sum("__n").alias("views")))


def _liked_flags(views: DataFrame, preferences: DataFrame) -> DataFrame:
    liked = preferences.select("user_id", "genre").distinct().withColumn("liked", F.lit(True))
    return (views.join(liked, ["user_id", "genre"], "left")
            .withColumn("liked", F.coalesce(F.col("liked"), F.lit(False))))


def user_genre_views(watched: DataFrame, movies: DataFrame, preferences: DataFrame) -> DataFrame:
    """Views per (user, known genre) and whether the user likes that genre."""
    views = views_per_user_genre(watched, movies).where(F.col("genre").isNotNull())
    return _liked_flags(views, preferences).select("user_id", "genre", "views", "liked")


def _profile_totals(watched: DataFrame, movies: DataFrame, preferences: DataFrame) -> DataFrame:
    flagged = _liked_flags(views_per_user_genre(watched, movies), preferences)
    return flagged.groupBy("user_id").agg(
        F.sum("views").alias("views"),
        F.sum(F.when(~F.col("liked"), F.col("views")).otherwise(F.lit(0))).alias("unliked"))


def misleading_profiles(watched: DataFrame, movies: DataFrame, preferences: DataFrame,
                        threshold: float = 0.5) -> DataFrame:
    """Users whose unliked views exceed ``threshold`` times their views."""
    totals = _profile_totals(watched, movies, preferences)
    return (totals.where(F.col("unliked") > F.col("views") * threshold)
            .select("user_id", F.col("views").cast("long"), F.col("unliked").cast("long")))


def misleading_genres(watched: DataFrame, movies: DataFrame, preferences: DataFrame,
                      threshold: float = 0.5, min_views: int = 5) -> DataFrame:
    """For users with misleading profiles, unliked genres viewed at least ``min_views``
    times."""
    # Views are counted once per user and genre; a user's totals come from those few rows.
    user = Window.partitionBy("user_id")
    flagged = (_liked_flags(views_per_user_genre(watched, movies), preferences)
               .withColumn("__all", F.sum("views").over(user))
               .withColumn("__unliked", F.sum(F.when(~F.col("liked"), F.col("views")).otherwise(0)).over(user)))
    return (flagged.where((F.col("__unliked") > F.col("__all") * threshold) & F.col("genre").isNotNull()
                          & ~F.col("liked") & (F.col("views") >= min_views))
            .select("user_id", "genre", F.col("views").cast("long")))


def unknown_movie_views(watched: DataFrame, movies: DataFrame) -> DataFrame:
    """Viewing rows whose movie is missing from the catalogue, repeats kept."""
    return watched.join(movies.select("movie_id"), "movie_id", "left_anti").select(
        "user_id", "movie_id", "start_time", "end_time")


def viewing_instant(text: str) -> F.Column:
    """A 'yyyyMMddHHmm' string as a wall-clock timestamp; null when it is malformed."""
    c = F.col(text)
    well_formed = c.rlike("^[0-9]{12}$")

    def part(start: int, length: int) -> F.Column:
        return F.when(well_formed, F.substring(c, start, length).cast("int"))
    return F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                                    F.lit(0))


def viewing_time_per_genre(watched: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, known genre): views, views with a usable interval (both times well
    formed, end not before start) and the minutes watched over those. Catalogue copies
    of a movie count once. Times are wall-clock values, so no time zone shifts them."""
    catalogue = movies.select("movie_id", "genre").distinct()
    minutes = F.timestamp_diff("MINUTE", viewing_instant("start_time"), viewing_instant("end_time"))
    timed = watched.select("user_id", "movie_id", minutes.alias("__minutes"))
    usable = F.col("__minutes") >= 0
    return (timed.join(catalogue, "movie_id", "inner").where(F.col("genre").isNotNull())
            .groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("views"), F.count_if(usable).alias("timed_views"),
                 F.coalesce(F.sum(F.when(usable, F.col("__minutes"))), F.lit(0)).cast("long")
                 .alias("minutes")))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, folder, "watched_movies"), read_table(spark, folder, "movies"),
            read_table(spark, folder, "preferences"))


@delivers()
def misleading_profiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return misleading_profiles(*_inputs(spark, folder))


@delivers()
def misleading_genres_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return misleading_genres(*_inputs(spark, folder))


def user_genre_views_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_genre_views(*_inputs(spark, folder))


def viewing_time_per_genre_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return viewing_time_per_genre(read_table(spark, folder, "watched_movies"),
                                  read_table(spark, folder, "movies"))


def unknown_movie_views_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_movie_views(read_table(spark, folder, "watched_movies"),
                               read_table(spark, folder, "movies"))


# DuckDB SQL of the results over views named like the tables, default parameters.

_VIEWS = """
SELECT w.user_id, m.genre,
       (m.genre IS NOT NULL AND EXISTS (SELECT 1 FROM preferences p
          WHERE p.user_id = w.user_id AND p.genre = m.genre)) AS liked
FROM watched_movies w JOIN movies m ON m.movie_id = w.movie_id"""

_TOTALS = f"""
SELECT user_id, count(*) AS views, count(*) FILTER (WHERE NOT liked) AS unliked
FROM ({_VIEWS}) GROUP BY user_id"""

MISLEADING_PROFILES_SQL = f"""
SELECT user_id, views, unliked FROM ({_TOTALS}) WHERE unliked > 0.5 * views
"""

MISLEADING_GENRES_SQL = f"""
SELECT v.user_id, v.genre, count(*) AS views FROM ({_VIEWS}) v
WHERE NOT v.liked AND v.genre IS NOT NULL
  AND v.user_id IN (SELECT user_id FROM ({_TOTALS}) WHERE unliked > 0.5 * views)
GROUP BY v.user_id, v.genre HAVING count(*) >= 5
"""

USER_GENRE_VIEWS_SQL = f"""
SELECT user_id, genre, count(*) AS views, bool_or(liked) AS liked FROM ({_VIEWS})
WHERE genre IS NOT NULL GROUP BY user_id, genre
"""

UNKNOWN_MOVIE_VIEWS_SQL = """
SELECT user_id, movie_id, start_time, end_time FROM watched_movies w
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = w.movie_id)
"""

VIEWING_TIME_PER_GENRE_SQL = """
WITH w AS (
  SELECT user_id, movie_id,
         date_diff('minute',
           CASE WHEN regexp_full_match(start_time, '[0-9]{12}')
                THEN try_strptime(start_time, '%Y%m%d%H%M') END,
           CASE WHEN regexp_full_match(end_time, '[0-9]{12}')
                THEN try_strptime(end_time, '%Y%m%d%H%M') END) AS minutes
  FROM watched_movies),
m AS (SELECT DISTINCT movie_id, genre FROM movies)
SELECT w.user_id, m.genre, count(*) AS views,
       count(*) FILTER (WHERE w.minutes >= 0) AS timed_views,
       coalesce(sum(w.minutes) FILTER (WHERE w.minutes >= 0), 0)::BIGINT AS minutes
FROM w JOIN m USING (movie_id) WHERE m.genre IS NOT NULL GROUP BY w.user_id, m.genre
"""
