"""Writers for job results.

Writers fail when the target already exists (Spark's default mode) rather than
replacing it; pass ``mode="append"`` to add to an existing table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir


def as_text_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One string column per row: the only column as is, or the columns joined by ``sep``.

    Array columns are written as their elements joined by spaces inside brackets.
    """
    if len(df.columns) == 1 and dict(df.dtypes)[df.columns[0]] == "string":
        return df.select(F.col(df.columns[0]).alias("value"))
    parts = []
    for name, dtype in df.dtypes:
        if dtype.startswith("array"):
            parts.append(F.concat(F.lit("["), F.array_join(F.col(name).cast("array<string>"), " "),
                                  F.lit("]")))
        else:
            parts.append(F.coalesce(F.col(name).cast("string"), F.lit("")))
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_text(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write one line per row into a text folder. Row order within the folder follows the
    partition order, so a globally sorted result stays sorted across part files."""
    as_text_lines(df, sep).write.mode(mode).text(path)


def write_single_text_file(df: DataFrame, path: str, sep: str = ",",
                           mode: str = "errorifexists") -> None:
    """Write every line, sorted, into exactly one part file; meant for small, final results.
    Only the writing is one task's work: the result itself is computed by many."""
    as_text_lines(df, sep).repartition(1).sortWithinPartitions("value").write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header row; blanks around texts are kept."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def print_rows(df: DataFrame, path: str) -> None:
    """Print a short result and store it as text."""
    df.show(truncate=False)
    write_text(df, path)


def delivers(write: Callable[[DataFrame, str], None] = write_text):
    """Make a job over the tables also write its result into a new run folder.

    Nothing stays in the executors' storage: the files are written first, and the caller's frame
    is computed when it is used. The job without the writing stays available as ``__wrapped__``.
    """
    def wrap(job: Callable[[SparkSession, str], DataFrame]):
        @wraps(job)
        def run(spark: SparkSession, folder: str) -> DataFrame:
            result = job(spark, folder)
            name = job.__name__.split("_from_")[0]
            write(result, f"{new_run_dir(spark, name)}/output")
            return result
        return run
    return wrap
