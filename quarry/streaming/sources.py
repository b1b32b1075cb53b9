"""Streaming sources: Parquet tables, text files arriving in a folder, and sockets."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import SCHEMAS, table_path


def _is_local_file(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream; files are taken in arrival (modification) order, rows in
    file order. Works for a single ``<name>.parquet`` file and for a folder of parts."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        # A file stream watches folders, so watch the table's folder for this one file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def stream_lines(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in a folder, files present at start included;
    column ``line``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).withColumnRenamed("value", "line")


def stream_table_lines(spark: SparkSession, folder: str, name: str = "access_log",
                       column: str = "line",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A text column of a table, read as a stream of lines (column ``line``)."""
    return stream_table(spark, folder, name, max_files_per_trigger).select(
        F.col(column).alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (for demonstrations; it keeps no replayable offsets)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load().withColumnRenamed("value", "line"))
