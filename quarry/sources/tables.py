"""Parquet tables of the project, one file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw inputs. Reading with them fails fast on a drifted file
# and spares a schema-merging pass over many files.
SCHEMAS: dict[str, T.StructType] = {
    "station_status": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("used_slots", T.IntegerType()),
        T.StructField("free_slots", T.IntegerType()),
    ]),
    "station_feed": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("used_slots", T.IntegerType()),
        T.StructField("free_slots", T.IntegerType()),
    ]),
    "stations": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("neighbors", T.ArrayType(T.LongType())),
    ]),
    "pm10_readings": T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "temperature_series": T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("epoch_seconds", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "access_log": T.StructType([T.StructField("line", T.StringType())]),
    "forum_posts": T.StructType([
        T.StructField("post_id", T.StringType()),
        T.StructField("post_type", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("posted_on", T.DateType()),
        T.StructField("body", T.StringType()),
    ]),
    "watched_movies": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]),
    "preferences": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]),
    "word_frequencies": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("freq", T.LongType()),
    ]),
    "product_reviews": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("helpfulness_numerator", T.IntegerType()),
        T.StructField("helpfulness_denominator", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("review_time", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "stock_ticks": T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("stock_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    """Location of a table: ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a frame as a new table and read it back, so that what follows starts from files
    and is planned by their real size. For the rounds of iterative jobs."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
