"""Running streaming queries with checkpoints.

Every sink here is exactly-once across restarts. File sinks commit through the checkpoint;
batch handlers write to tables with a commit log of their own (see ``batch_table``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.batch_table import (
    BATCH_COLUMN, FOLD_AFTER, FoldedTable, batch_folder, new_attempt, read_batches, write_batch_folder)

__all__ = ["batch_folder", "latest_per_key", "publish_text", "read_batches", "run_append", "run_batches", "run_console",
           "run_partial_aggregates", "run_updates", "write_batch_folder"]


def _with_trigger(writer, trigger: dict | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(**trigger)


def _finish(query: StreamingQuery, trigger: dict | None, timeout: float | None) -> StreamingQuery:
    if trigger is None:
        query.awaitTermination()
    elif timeout is not None:
        query.awaitTermination(timeout)
        query.stop()
    return query


def run_append(stream: DataFrame, output: str, checkpoint: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, trigger: dict | None = None,
               timeout: float | None = None) -> StreamingQuery:
    """Append every result row to a file sink.

    With no trigger the query processes what is available and stops; otherwise it runs
    on the trigger (e.g. ``{"processingTime": "2 seconds"}``) for ``timeout`` seconds,
    or until stopped when ``timeout`` is None.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return _finish(_with_trigger(writer, trigger).start(), trigger, timeout)


def run_console(stream: DataFrame, num_rows: int = 10, output_mode: str = "append",
                trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch (for watching a stream)."""
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("numRows", num_rows).option("truncate", False))
    return _finish(_with_trigger(writer, trigger).start(), trigger, timeout)


def publish_text(lines: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch's lines as text exactly once, into a folder named by the batch.

    The lines are written under a name that readers skip and renamed when complete, so a
    failed attempt leaves nothing to read, and a replayed batch finds its folder in place.
    """
    spark, path = lines.sparkSession, lines.sparkSession._jvm.org.apache.hadoop.fs.Path
    final = path(f"{root}/{BATCH_COLUMN}={batch_id}")
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(final):
        return
    staged = f"{root}/_staged/{new_attempt()}"
    lines.write.text(staged)
    if not files.rename(path(staged), final):
        raise RuntimeError(f"could not publish {final}")


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", trigger: dict | None = None,
                timeout: float | None = None) -> StreamingQuery:
    """Apply a batch function to every micro-batch (``handle(batch_df, batch_id)``)."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return _finish(_with_trigger(writer, trigger).start(), trigger, timeout)


def run_partial_aggregates(stream: DataFrame, partial: Callable[[DataFrame], DataFrame],
                           table: str, checkpoint: str, trigger: dict | None = None,
                           timeout: float | None = None,
                           merge: Callable[[DataFrame], DataFrame] | None = None,
                           fold_after: int = FOLD_AFTER) -> StreamingQuery:
    """Aggregate each micro-batch on its own and store the partial results per batch.

    Merging the partials (see ``read_batches``) gives results that count every row
    however late it arrives, while the stream itself keeps no state: nothing grows with
    the number of open windows, and no watermark has to drop late rows. With ``merge``, which
    combines partial results, every ``fold_after`` of them become one while the stream runs.
    """
    folded = FoldedTable(table, merge, fold_after) if merge else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        if folded:
            folded.add(partial(batch), batch_id)
        else:
            write_batch_folder(partial(batch), table, batch_id)
    return run_batches(stream, handle, checkpoint, "append", trigger, timeout)


def run_updates(aggregated: DataFrame, table: str, checkpoint: str, keys: list[str],
                trigger: dict | None = None, timeout: float | None = None) -> StreamingQuery:
    """Run a stateful streaming aggregation in update mode and publish the rows that
    changed in each micro-batch to a batch-partitioned table. Folding keeps the latest
    version of each row, known by ``keys``."""
    folded = FoldedTable(table, lambda parts: latest_per_key(parts, keys))

    def handle(batch: DataFrame, batch_id: int) -> None:
        folded.add(batch, batch_id)
    return run_batches(aggregated, handle, checkpoint, "update", trigger, timeout)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent published version of each key's row."""
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])
