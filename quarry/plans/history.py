"""Station histories, stored in pages that a viewer can load one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import with_ranks
from quarry.session import new_run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

PAGE_SIZE = 1000
READING = ["ts", "used_slots", "free_slots"]


def station_history_pages(status: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Each station's readings in time order, ``page_size`` to a page, numbered from 1.

    Equal readings are counted first and travel as one row. The places of all readings come from
    ranges of the whole order, so a station with a large share of the table is spread over many
    tasks, and no task holds more of it than a page at once.
    """
    order = ["station_id", *READING]
    counted = status.groupBy(*order).agg(F.count(F.lit(1)).alias("n"))
    placed = (with_ranks(counted, [F.col(c).asc_nulls_first() for c in order], "n")
              .select(*order, (F.col("running") - F.col("n")).alias("first"), F.col("running").alias("end")))
    starts = placed.groupBy(F.col("station_id").alias("station")).agg(F.min("first").alias("start"))
    first, end = F.col("first") - F.col("start"), F.col("end") - F.col("start")
    pages = (placed.join(starts, F.col("station_id").eqNullSafe(F.col("station")))
             .select("station_id", first.alias("first"), end.alias("end"), F.struct(*READING).alias("reading"),
                     F.explode(F.sequence(F.floor(first / page_size), F.floor((end - 1) / page_size))).alias("page")))
    copies = F.least("end", (F.col("page") + 1) * page_size) - F.greatest("first", F.col("page") * page_size)
    lists = (pages.groupBy("station_id", "page")
             .agg(F.sort_array(F.collect_list(F.struct("first", "reading", copies.cast("int").alias("copies"))))
                  .alias("parts")))
    readings = F.flatten(F.transform("parts", lambda part: F.array_repeat(part["reading"], part["copies"])))
    return lists.select("station_id", (F.col("page") + 1).alias("page"),
                        F.col("parts")[0]["reading"]["ts"].alias("first_ts"),
                        F.element_at("parts", -1)["reading"]["ts"].alias("last_ts"), readings.alias("readings"))


def station_history_pages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as a table and return it."""
    table = f"{new_run_dir(spark, 'station_history_pages')}/pages.parquet"
    write_table(station_history_pages(read_table(spark, folder, "station_status")), table)
    return spark.read.parquet(table)


STATION_HISTORY_PAGES_SQL = f"""
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts NULLS FIRST, used_slots NULLS FIRST,
                               free_slots NULLS FIRST) - 1 AS place
  FROM station_status)
SELECT station_id, place // {PAGE_SIZE} + 1 AS page, arg_min(struct_pack(t := ts), place).t AS first_ts,
       arg_max(struct_pack(t := ts), place).t AS last_ts,
       list(struct_pack(ts := ts, used_slots := used_slots, free_slots := free_slots) ORDER BY place) AS readings
FROM placed GROUP BY ALL
"""
