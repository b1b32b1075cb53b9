"""Streaming jobs over station readings, price ticks and text lines.

Each job takes a streaming DataFrame, output locations and a checkpoint folder, and
returns the started (or finished) query. Without a trigger a job processes everything
available and stops, which is how scheduled runs and restarts work: a rerun with the
same checkpoint resumes after the last committed micro-batch, so output is neither lost
nor repeated. Pass ``trigger={"processingTime": "2 seconds"}`` to run continuously.

Windowed jobs store one partial aggregate per micro-batch and merge them when read, so
their final results count every row however late it arrives; ``*_result`` functions
read the final results back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import prices, stations
from quarry.session import new_run_dir
from quarry.sources.tables import read_table
from quarry.streaming.runner import (
    latest_per_key,
    publish_text,
    read_batches,
    run_append,
    run_batches,
    run_partial_aggregates,
    run_updates,
    write_batch_folder,
)
from quarry.streaming.sources import stream_lines, stream_table, stream_table_lines

# Text timestamps keep microseconds, so alerts round-trip exactly.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WINDOW_FIELDS = [T.StructField("window_start", T.TimestampType()),
                  T.StructField("window_end", T.TimestampType())]


# ---------------------------------------------------------------- station readings

ALERT_SCHEMA = T.StructType([T.StructField("station_id", T.LongType()),
                             T.StructField("ts", T.TimestampType())])


def full_station_alerts(status: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    """Emit (station_id, ts) of every full reading as JSON text lines."""
    return run_append(stations.full_alerts(status), output, checkpoint, fmt="json",
                      options={"timestampFormat": TEXT_TIMESTAMP_FORMAT},
                      trigger=trigger, timeout=timeout)


def full_station_alerts_result(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(ALERT_SCHEMA).option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
            .json(output))


def named_station_alerts(status: DataFrame, register: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    """(ts, name) of every full reading of a registered station: a stream-static join."""
    return run_append(stations.named_full_alerts(status, register), output, checkpoint,
                      trigger=trigger, timeout=timeout)


FULL_COUNT_PARTIAL = T.StructType([*_WINDOW_FIELDS, T.StructField("full_readings", T.LongType())])
FULL_STATION_PARTIAL = T.StructType([*_WINDOW_FIELDS, T.StructField("station_id", T.LongType())])
MAX_FREE_PARTIAL = T.StructType([*_WINDOW_FIELDS, T.StructField("max_free_slots", T.IntegerType())])


def _add_full_readings(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start", "window_end")
            .agg(F.sum("full_readings").cast("long").alias("full_readings")))


def _distinct_full_stations(parts: DataFrame) -> DataFrame:
    return parts.select(*FULL_STATION_PARTIAL.names).distinct()


def _most_free_slots(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "window_end").agg(F.max("max_free_slots").alias("max_free_slots"))


def full_reading_counts(status: DataFrame, table: str, checkpoint: str, size: str = "2 seconds",
                        trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    return run_partial_aggregates(status, lambda b: stations.full_reading_counts(b, size),
                                  table, checkpoint, trigger, timeout, merge=_add_full_readings)


def full_reading_counts_result(spark: SparkSession, table: str) -> DataFrame:
    return _add_full_readings(read_batches(spark, table, FULL_COUNT_PARTIAL))


def full_stations_per_window(status: DataFrame, table: str, checkpoint: str,
                             size: str = "2 seconds", trigger: dict | None = None,
                             timeout: float | None = None) -> StreamingQuery:
    return run_partial_aggregates(status, lambda b: stations.full_stations_per_window(b, size),
                                  table, checkpoint, trigger, timeout, merge=_distinct_full_stations)


def full_stations_per_window_result(spark: SparkSession, table: str) -> DataFrame:
    return _distinct_full_stations(read_batches(spark, table, FULL_STATION_PARTIAL))


def max_free_slots(status: DataFrame, table: str, checkpoint: str, size: str = "2 seconds",
                   trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    return run_partial_aggregates(status, lambda b: stations.max_free_slots(b, size),
                                  table, checkpoint, trigger, timeout, merge=_most_free_slots)


def max_free_slots_result(spark: SparkSession, table: str) -> DataFrame:
    return _most_free_slots(read_batches(spark, table, MAX_FREE_PARTIAL))


def running_station_criticality(status: DataFrame, table: str, checkpoint: str,
                                min_free: int = 3, trigger: dict | None = None,
                                timeout: float | None = None) -> StreamingQuery:
    """Keep per-station counts in streaming state (one entry per station) and publish
    the stations whose counts changed after each micro-batch."""
    counts = (status.where(F.col("free_slots").isNotNull()).groupBy("station_id")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_if(F.col("free_slots") < min_free).alias("critical_readings")))
    return run_updates(counts, table, checkpoint, ["station_id"], trigger, timeout)


RUNNING_COUNTS = T.StructType([T.StructField("station_id", T.LongType()),
                               T.StructField("readings", T.LongType()),
                               T.StructField("critical_readings", T.LongType())])


def running_station_criticality_result(spark: SparkSession, table: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, table, RUNNING_COUNTS), ["station_id"])
    return latest.withColumn("ratio", F.col("critical_readings") / F.col("readings"))


BATCH_COUNT_SCHEMA = T.StructType([T.StructField("full_readings", T.LongType())])


def batch_time_full_counts(status: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None, timeout: float | None = None,
                           echo: bool = True) -> StreamingQuery:
    """Count full readings per processing-time micro-batch, print each batch's count and
    store it by batch id. Unlike the event-time jobs, the result depends on how rows were
    cut into batches (e.g. ``trigger={"processingTime": "2 seconds"}``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(stations.is_full()).agg(F.count(F.lit(1)).alias("full_readings")).collect()
        if echo:
            print(f"batch {batch_id}: {rows[0]['full_readings']} full readings")
        write_batch_folder(batch.sparkSession.createDataFrame(rows, BATCH_COUNT_SCHEMA), table,
                           batch_id)
    return run_batches(status, handle, checkpoint, trigger=trigger, timeout=timeout)


def batch_time_full_counts_result(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, BATCH_COUNT_SCHEMA).select("batch_id", "full_readings")


def live_window_aggregate(stream: DataFrame, aggs: dict[str, F.Column], table: str,
                          checkpoint: str,
                          size: str, slide: str | None = None, keys: tuple[str, ...] = (),
                          time_col: str = "ts", trigger: dict | None = None,
                          timeout: float | None = None) -> StreamingQuery:
    """Windowed aggregate for live dashboards, in Spark's own streaming state.

    After each micro-batch the windows that changed are published again, so a row counts
    however late it arrives. State holds one entry per window and key.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    result = (stream.groupBy(w.alias("w"), *keys)
              .agg(*[column.alias(name) for name, column in aggs.items()])
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, *aggs))
    return run_updates(result, table, checkpoint, ["window_start", "window_end", *keys], trigger, timeout)


def live_windows_result(spark: SparkSession, table: str, schema: T.StructType,
                        keys: tuple[str, ...] = ()) -> DataFrame:
    """The latest version of every window that a live aggregate published."""
    return latest_per_key(read_batches(spark, table, schema), ["window_start", "window_end", *keys])


def live_full_reading_counts(status: DataFrame, table: str, checkpoint: str,
                             size: str = "2 seconds", trigger: dict | None = None,
                             timeout: float | None = None) -> StreamingQuery:
    """Full readings per window, published again whenever a window's count changes."""
    return live_window_aggregate(status.where(stations.is_full()),
                                 {"full_readings": F.count(F.lit(1))}, table, checkpoint,
                                 size, trigger=trigger, timeout=timeout)


# ---------------------------------------------------------------- price ticks

EXTREMES_PARTIAL = T.StructType([*_WINDOW_FIELDS, T.StructField("stock_id", T.StringType()),
                                 T.StructField("max_price", T.DoubleType()),
                                 T.StructField("min_price", T.DoubleType()),
                                 T.StructField("ticks", T.LongType())])
FLAG_PARTIAL = T.StructType([*_WINDOW_FIELDS, T.StructField("stock_id", T.StringType())])


def window_extremes(ticks: DataFrame, table: str, checkpoint: str, size: str,
                    slide: str | None = None, trigger: dict | None = None,
                    timeout: float | None = None) -> StreamingQuery:
    """Per micro-batch, the highest and lowest price and tick count per (window, stock)."""
    return run_partial_aggregates(ticks, lambda b: prices.window_extremes(b, size, slide),
                                  table, checkpoint, trigger, timeout, merge=prices.merge_window_extremes)


def window_extremes_result(spark: SparkSession, table: str) -> DataFrame:
    return prices.merge_window_extremes(read_batches(spark, table, EXTREMES_PARTIAL))


def _distinct_flags(parts: DataFrame) -> DataFrame:
    return parts.select(*FLAG_PARTIAL.names).distinct()


def price_anomalies(ticks: DataFrame, bounds: DataFrame, table: str, checkpoint: str,
                    size: str = "10 seconds", slide: str | None = None,
                    cutoff=prices.DEFAULT_CUTOFF, trigger: dict | None = None,
                    timeout: float | None = None) -> StreamingQuery:
    """Flag (window, stock) pairs with a price outside the stock's historical range.

    A window is anomalous when any of its ticks is, so each micro-batch joins its own
    window extremes with the static bounds and stores the flags; the final result is
    their distinct union, exact however late a tick arrives.
    """
    def partial(batch: DataFrame) -> DataFrame:
        extremes = prices.window_extremes(prices.live_ticks(batch, cutoff), size, slide)
        return prices.anomalies_from_extremes(extremes, bounds)
    return run_partial_aggregates(ticks, partial, table, checkpoint, trigger, timeout, merge=_distinct_flags)


def price_anomalies_result(spark: SparkSession, table: str) -> DataFrame:
    return _distinct_flags(read_batches(spark, table, FLAG_PARTIAL))


# ---------------------------------------------------------------- text lines

TOKEN_SCHEMA = T.StructType([T.StructField("token", T.StringType())])
FIELDS_SCHEMA = T.StructType([T.StructField("fields", T.ArrayType(T.StringType()))])
WORD_COUNT_SCHEMA = T.StructType([T.StructField("token", T.StringType()),
                                  T.StructField("n", T.LongType())])


def space_tokens(lines: DataFrame) -> DataFrame:
    """A row per token of every line split at each single space; empty tokens stay."""
    return lines.select(F.explode(F.split("line", " ", -1)).alias("token"))


def word_tokens(lines: DataFrame) -> DataFrame:
    """Maximal runs of characters other than spaces, tabs and line breaks."""
    return (lines.select(F.explode(F.split("line", "[ \t\r\n]+", -1)).alias("token"))
            .where(F.col("token") != ""))


def tab_fields(lines: DataFrame) -> DataFrame:
    """The fields of each tab-separated line, empty fields kept."""
    return lines.select(F.split("line", "\t", -1).alias("fields"))


def stream_tokens(lines: DataFrame, table: str, checkpoint: str, show_rows: int = 10,
                  trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    """Tokenise streamed lines, show the first rows of each micro-batch and store all."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = space_tokens(batch)
        if show_rows:
            tokens.show(show_rows, truncate=False)
        write_batch_folder(tokens, table, batch_id)
    return run_batches(lines, handle, checkpoint, trigger=trigger, timeout=timeout)


def stream_tokens_result(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, TOKEN_SCHEMA).select("token")


def stream_word_counts(lines: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    """Running count per word in streaming state; changed counts are published after each
    micro-batch."""
    counts = word_tokens(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return run_updates(counts, table, checkpoint, ["token"], trigger, timeout)


def stream_word_counts_result(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(read_batches(spark, table, WORD_COUNT_SCHEMA), ["token"])


def stream_fields(lines: DataFrame, text_output: str, table: str, checkpoint: str,
                  show_rows: int = 10, trigger: dict | None = None,
                  timeout: float | None = None) -> StreamingQuery:
    """Split tab-separated lines into fields; show the first rows of each micro-batch,
    save the batch's lines as text and its fields as a table. Each batch's text is
    published once, however often the batch is attempted."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fields = tab_fields(batch)
        if show_rows:
            fields.show(show_rows, truncate=False)
        publish_text(batch.select("line"), text_output, batch_id)
        write_batch_folder(fields, table, batch_id)
        batch.unpersist()
    return run_batches(lines, handle, checkpoint, trigger=trigger, timeout=timeout)


def stream_fields_result(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, FIELDS_SCHEMA).select("fields")


# ---------------------------------------------------------------- runs over the tables

def _run_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/output", f"{run}/checkpoint"


def full_station_alerts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "full_station_alerts")
    full_station_alerts(stream_table(spark, folder, "station_status"), out, chk)
    return full_station_alerts_result(spark, out)


def named_station_alerts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "named_station_alerts")
    named_station_alerts(stream_table(spark, folder, "station_status"),
                         read_table(spark, folder, "stations"), out, chk)
    return spark.read.parquet(out)


def full_reading_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "full_reading_counts")
    full_reading_counts(stream_table(spark, folder, "station_status"), out, chk)
    return full_reading_counts_result(spark, out)


def full_stations_per_window_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "full_stations_per_window")
    full_stations_per_window(stream_table(spark, folder, "station_status"), out, chk)
    return full_stations_per_window_result(spark, out)


def max_free_slots_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "max_free_slots")
    max_free_slots(stream_table(spark, folder, "station_status"), out, chk)
    return max_free_slots_result(spark, out)


def running_station_criticality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "running_station_criticality")
    running_station_criticality(stream_table(spark, folder, "station_status"), out, chk)
    return running_station_criticality_result(spark, out)


def batch_time_full_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "batch_time_full_counts")
    batch_time_full_counts(stream_table(spark, folder, "station_status"), out, chk)
    return batch_time_full_counts_result(spark, out)


def stock_window_extremes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "stock_window_extremes")
    window_extremes(stream_table(spark, folder, "stock_ticks"), out, chk, "30 seconds")
    return window_extremes_result(spark, out)


def _swings_from_tables(spark: SparkSession, folder: str, job: str, size: str,
                        slide: str | None) -> DataFrame:
    out, chk = _run_dirs(spark, job)
    window_extremes(stream_table(spark, folder, "stock_ticks"), out, chk, size, slide)
    return prices.swings_from_extremes(window_extremes_result(spark, out))


def price_swings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _swings_from_tables(spark, folder, "price_swings", "30 seconds", None)


def price_swings_sliding_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _swings_from_tables(spark, folder, "price_swings_sliding", "60 seconds", "30 seconds")


def _anomalies_from_tables(spark: SparkSession, folder: str, job: str, size: str,
                           slide: str | None) -> DataFrame:
    out, chk = _run_dirs(spark, job)
    bounds_path = f"{out}-bounds"
    prices.write_history_bounds(prices.price_history_bounds(read_table(spark, folder, "stock_ticks")),
                                bounds_path)
    bounds = spark.read.parquet(bounds_path)
    price_anomalies(stream_table(spark, folder, "stock_ticks"), bounds, out, chk, size, slide)
    return price_anomalies_result(spark, out)


def price_anomalies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _anomalies_from_tables(spark, folder, "price_anomalies", "10 seconds", None)


def price_anomalies_sliding_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _anomalies_from_tables(spark, folder, "price_anomalies_sliding", "10 seconds",
                                  "5 seconds")


def stream_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "stream_tokens")
    stream_tokens(stream_table_lines(spark, folder), out, chk)
    return stream_tokens_result(spark, out)


def stream_word_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _run_dirs(spark, "stream_word_counts")
    stream_word_counts(stream_table_lines(spark, folder), out, chk)
    return stream_word_counts_result(spark, out)


def stream_fields_from_folder(spark: SparkSession, lines_folder: str) -> DataFrame:
    """Run the field splitter over the text files of a folder and return all fields."""
    out, chk = _run_dirs(spark, "stream_fields")
    stream_fields(stream_lines(spark, lines_folder), f"{out}-text", out, chk)
    return stream_fields_result(spark, out)


# DuckDB SQL of the final results over views named like the tables, default parameters.

STREAM_TOKENS_SQL = """
SELECT unnest(string_split(line, ' ')) AS token FROM access_log
"""

STREAM_WORD_COUNTS_SQL = """
SELECT token, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(line, '[ \\t\\r\\n]+')) AS token FROM access_log)
WHERE token <> '' GROUP BY token
"""
