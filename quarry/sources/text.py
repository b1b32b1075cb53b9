"""Text and delimited-file readers, most of them with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker for an unquoted empty field. With it, an unquoted empty field reads as null
# while a quoted empty string ("") stays an empty string.
_NULL_MARKER = "\u0000"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",", header: bool = False, time_zone: str = "UTC",
                   timestamp_format: str | None = None) -> DataFrame:
    """Headerless (or headed) delimited records with a declared schema.

    Timestamps are parsed in ``time_zone``; empty fields become null.
    """
    reader = (spark.read.schema(schema)
              .option("sep", sep)
              .option("header", header)
              .option("timeZone", time_zone)
              .option("mode", "PERMISSIVE"))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def read_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed delimited files with column types inferred from the data.

    Inference reads the input an extra time and may change types between runs; prefer
    a declared schema for scheduled jobs.
    """
    return (spark.read.option("sep", sep).option("header", True)
            .option("inferSchema", True).csv(path))


def read_untyped(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed delimited files with every column as text. Quoted fields may hold separators,
    doubled quotes and line breaks; unquoted empty fields are null, quoted ones empty."""
    return (spark.read.option("sep", sep).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("nullValue", _NULL_MARKER)
            .option("emptyValue", "").option("mode", "FAILFAST").csv(path))


# Column layout of review exports: header names in file order, with our column names.
REVIEW_CSV_COLUMNS = [
    ("Id", "id", T.LongType()),
    ("ProductId", "product_id", T.StringType()),
    ("UserId", "user_id", T.StringType()),
    ("ProfileName", "profile_name", T.StringType()),
    ("HelpfulnessNumerator", "helpfulness_numerator", T.IntegerType()),
    ("HelpfulnessDenominator", "helpfulness_denominator", T.IntegerType()),
    ("Score", "score", T.IntegerType()),
    ("Time", "review_time", T.LongType()),
    ("Summary", "summary", T.StringType()),
    ("Text", "text", T.StringType()),
]


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Product reviews from headed CSV whose quoted fields may hold commas, doubled
    quotes and line breaks.

    Records may span lines, so each file is parsed by one task; many files still read
    in parallel. Quoted empty strings stay empty strings and unquoted empty fields are
    null.
    """
    schema = T.StructType([T.StructField(src, typ) for src, _, typ in REVIEW_CSV_COLUMNS])
    raw = (spark.read.schema(schema)
           .option("header", True)
           .option("enforceSchema", False)
           .option("multiLine", True)
           .option("quote", '"')
           .option("escape", '"')
           .option("nullValue", _NULL_MARKER)
           .option("emptyValue", "")
           .option("mode", "FAILFAST")
           .csv(path))
    return raw.select(*[F.col(src).alias(dst) for src, dst, _ in REVIEW_CSV_COLUMNS])


# Station reading layouts. 'a': comma-separated station, date, hour, minute, used, free.
# 'b': tab-separated with a header, station, timestamp, used, free.
# 'c': comma-separated station, free, used, timestamp with microseconds (free before used).
STATION_LAYOUT_A = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("used_slots", T.IntegerType()),
    T.StructField("free_slots", T.IntegerType()),
])
STATION_LAYOUT_B = T.StructType([
    T.StructField("station", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("used_slots", T.IntegerType()),
    T.StructField("free_slots", T.IntegerType()),
])
STATION_LAYOUT_C = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("free_slots", T.IntegerType()),
    T.StructField("used_slots", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
])

_NORMALISED = ["layout", "station_id", "ts", "used_slots", "free_slots"]


def read_station_layout_a(spark: SparkSession, path: str) -> DataFrame:
    raw = read_delimited(spark, path, STATION_LAYOUT_A, sep=",", header=False)
    seconds = (F.unix_date("date").cast("long") * 86400
               + F.col("hour").cast("long") * 3600 + F.col("minute").cast("long") * 60)
    return raw.select(F.lit("a").alias("layout"), "station_id",
                      F.timestamp_seconds(seconds).alias("ts"), "used_slots", "free_slots")


def read_station_layout_b(spark: SparkSession, path: str) -> DataFrame:
    raw = read_delimited(spark, path, STATION_LAYOUT_B, sep="\t", header=True,
                         timestamp_format="yyyy-MM-dd HH:mm:ss")
    return raw.select(F.lit("b").alias("layout"), F.col("station").alias("station_id"),
                      F.col("timestamp").alias("ts"), "used_slots", "free_slots")


def read_station_layout_c(spark: SparkSession, path: str) -> DataFrame:
    raw = read_delimited(spark, path, STATION_LAYOUT_C, sep=",", header=False,
                         timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS")
    return raw.select(F.lit("c").alias("layout"), *_NORMALISED[1:])


def read_station_layouts(spark: SparkSession, path_a: str | None = None,
                         path_b: str | None = None, path_c: str | None = None) -> DataFrame:
    """Station readings from any of the three layouts, normalised to
    (layout, station_id, ts, used_slots, free_slots) with times in UTC."""
    parts = []
    if path_a:
        parts.append(read_station_layout_a(spark, path_a))
    if path_b:
        parts.append(read_station_layout_b(spark, path_b))
    if path_c:
        parts.append(read_station_layout_c(spark, path_c))
    if not parts:
        raise ValueError("give at least one layout path")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
