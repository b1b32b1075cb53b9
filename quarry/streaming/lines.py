"""Station readings and price ticks that arrive as comma-separated text.

Every line is kept: well-formed ones in a typed table, malformed ones with their raw text in
a table of their own. Both are written per micro-batch and recorded in a commit log, so a
restart neither loses nor repeats a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.prices import price_swings
from quarry.session import new_run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import SCHEMAS
from quarry.streaming.runner import publish_text, read_batches, run_batches, write_batch_folder
from quarry.streaming.sources import stream_lines

_LINE = [T.StructField("line", T.StringType()), T.StructField("malformed", T.BooleanType())]
STATION_LINE_SCHEMA = T.StructType([*_LINE, *SCHEMAS["station_status"].fields])
TICK_LINE_SCHEMA = T.StructType([*_LINE, *SCHEMAS["stock_ticks"].fields])


def utc_timestamp(text: Column) -> Column:
    """Time of a text like 2025-03-03 00:10:00.250000, in UTC; null for any other text."""
    shaped = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z")
    return F.when(shaped, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def _typed(lines: DataFrame, malformed: Column, fields: dict[str, Column]) -> DataFrame:
    return (lines.select("line", F.coalesce(malformed, F.lit(True)).alias("malformed"),
                         *[value.alias(name) for name, value in fields.items()])
            .select("line", "malformed", *[F.when(~F.col("malformed"), F.col(name)).alias(name)
                                           for name in fields]))


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of 'station_id,free_slots,used_slots,ts' lines; empty slots are null."""
    part = F.split("line", ",", -1)

    def number(i: int, kind: str) -> Column:
        text = F.get(part, F.lit(i))
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(kind))

    station, free, used = number(0, "long"), number(1, "int"), number(2, "int")
    ts = utc_timestamp(F.get(part, F.lit(3)))
    malformed = ((F.size(part) != 4) | station.isNull() | ts.isNull()
                 | (free.isNull() & (F.get(part, F.lit(1)) != ""))
                 | (used.isNull() & (F.get(part, F.lit(2)) != "")))
    return _typed(lines, malformed, {"station_id": station, "ts": ts, "used_slots": used,
                                     "free_slots": free})


def parse_tick_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of 'ts,stock_id,price' lines; the stock is all between the outer commas."""
    shape = r"(?s)\A([^,]*),(.*),([^,]*)\z"
    ts = utc_timestamp(F.regexp_extract("line", shape, 1))
    text = F.regexp_extract("line", shape, 3)
    price = F.when(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                   text.try_cast("double"))
    return _typed(lines, ts.isNull() | price.isNull(),
                  {"ts": ts, "stock_id": F.regexp_extract("line", shape, 2), "price": price})


def _split_stream(lines: DataFrame, parse: Callable[[DataFrame], DataFrame], out: str,
                  checkpoint: str, alerts: Callable[[DataFrame], DataFrame] | None,
                  trigger: dict | None, timeout: float | None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        good = parsed.where(~F.col("malformed"))
        if alerts:
            publish_text(alerts(good), f"{out}/alerts", batch_id)
        write_batch_folder(good, f"{out}/readings", batch_id)
        write_batch_folder(parsed.where("malformed"), f"{out}/malformed", batch_id)
        parsed.unpersist()
    return run_batches(lines, handle, checkpoint, trigger=trigger, timeout=timeout)


def full_alert_lines(readings: DataFrame) -> DataFrame:
    """'station_id,ts' of every full reading, with microseconds in UTC."""
    seconds = F.unix_micros("ts")
    micros = F.lpad(F.pmod(seconds, F.lit(1_000_000)).cast("string"), 6, "0")
    zone = F.to_utc_timestamp("ts", F.current_timezone())
    return readings.where("free_slots = 0").select(F.concat_ws(
        ",", F.col("station_id").cast("string"),
        F.concat(F.date_format(zone, "yyyy-MM-dd HH:mm:ss."), micros)).alias("value"))


def station_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  timeout: float | None = None) -> StreamingQuery:
    """Store arriving station lines below ``out``: readings, malformed lines and, as text,
    alerts on full stations."""
    return _split_stream(lines, parse_station_lines, out, checkpoint, full_alert_lines, trigger,
                         timeout)


def tick_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
               timeout: float | None = None) -> StreamingQuery:
    """Store arriving price ticks below ``out``: ticks and malformed lines."""
    return _split_stream(lines, parse_tick_lines, out, checkpoint, None, trigger, timeout)


def all_lines(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Every line stored so far, well-formed or not."""
    good, bad = (read_batches(spark, f"{out}/{part}", schema) for part in ("readings", "malformed"))
    return good.unionByName(bad).select(schema.names)


# ---------------------------------------------------------------- runs over a folder of text files

def station_lines_from_folder(spark: SparkSession, lines_folder: str) -> DataFrame:
    run = new_run_dir(spark, "station_lines_stream")
    station_lines(stream_lines(spark, lines_folder), f"{run}/output", f"{run}/checkpoint")
    return all_lines(spark, f"{run}/output", STATION_LINE_SCHEMA)


def tick_lines_from_folder(spark: SparkSession, lines_folder: str) -> DataFrame:
    """All ticks; their final price swings are written as a table beside them."""
    run = new_run_dir(spark, "tick_lines_stream")
    tick_lines(stream_lines(spark, lines_folder), f"{run}/output", f"{run}/checkpoint")
    ticks = all_lines(spark, f"{run}/output", TICK_LINE_SCHEMA)
    write_table(price_swings(ticks.where(~F.col("malformed"))), f"{run}/swings")
    return ticks.drop("line")
