"""Following live which station readings have reached the register and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.session import new_run_dir
from quarry.streaming.runner import read_batches, run_partial_aggregates
from quarry.streaming.sources import stream_table

MAX_DELAY = "6 hours"
RECEIPT = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("in_register", T.BooleanType()), T.StructField("received_at", T.TimestampType())])


def _one_per_reading(seen: DataFrame) -> DataFrame:
    return seen.groupBy("station_id", "ts").agg(F.max("in_register").alias("in_register"),
                                                F.min("received_at").alias("received_at"))


def reading_receipts(status: DataFrame, feed: DataFrame, table: str, checkpoint: str, max_delay: str = MAX_DELAY,
                     trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    """Match the streams of stored readings and received messages by station and time.

    What a micro-batch has seen of each reading is stored and merged with what others have, so the
    two sides may arrive in any order and however far apart, and the stream holds nothing back:
    a reading shows at once, and its message is added when it comes. Messages received before
    their reading's time, or more than ``max_delay`` after it, are ignored.
    """
    on_time = F.col("received_at").between(F.col("ts"), F.col("ts") + F.expr(f"INTERVAL {max_delay}"))
    seen = (status.select("station_id", "ts", F.lit(True).alias("in_register"),
                          F.lit(None).cast("timestamp").alias("received_at"))
            .unionByName(feed.where(on_time).select("station_id", "ts", F.lit(False).alias("in_register"), "received_at")))
    return run_partial_aggregates(seen, _one_per_reading, table, checkpoint, trigger, timeout, merge=_one_per_reading)


def reading_receipts_result(spark: SparkSession, table: str) -> DataFrame:
    """One row per reading, those without a message included."""
    return _one_per_reading(read_batches(spark, table, RECEIPT))


def reading_receipts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "reading_receipts")
    reading_receipts(stream_table(spark, folder, "station_status"), stream_table(spark, folder, "station_feed"),
                     f"{run}/output", f"{run}/checkpoint")
    return reading_receipts_result(spark, f"{run}/output")


READING_RECEIPTS_SQL = """
SELECT station_id, ts, bool_or(in_register) AS in_register, min(received_at) AS received_at
FROM (SELECT station_id, ts, true AS in_register, NULL::TIMESTAMPTZ AS received_at FROM station_status
      UNION ALL
      SELECT station_id, ts, false, received_at FROM station_feed
      WHERE received_at BETWEEN ts AND ts + INTERVAL 6 HOUR)
GROUP BY station_id, ts
"""
