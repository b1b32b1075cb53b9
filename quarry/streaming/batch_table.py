"""Tables that a stream writes part by part, with a commit log, folded as the parts pile up.

Each attempt at a micro-batch writes a folder of its own and then commits it by creating one
empty file, named by the batches that the part covers and the attempt. Readers take one
committed part for every batch, so a batch replayed after a failure never counts twice and a
crashed attempt is never read.

Folding merges the last parts of about the same age into one that covers all their batches.
Its single log file switches readers over at once: they see either the old parts or the new
one. As in a counter, ten merged parts are merged again, so a stream that runs for months
keeps few parts and rewrites each row only a few times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMIT_LOG = "_log"
FOLD_AFTER = 10


class Part(NamedTuple):
    """The batches that a part covers and the attempt that wrote it."""

    first: int
    last: int
    attempt: str


def new_attempt() -> str:
    """Identifier of one attempt at writing a micro-batch (always read as text)."""
    return "a" + uuid.uuid4().hex


def batch_folder(root: str, batch_id: int, attempt: str) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}"


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _log_file(table: str, part: Part) -> str:
    return f"{table}/{COMMIT_LOG}/{part.first}-{part.last}.{part.attempt}"


def _commit(spark: SparkSession, table: str, part: Part) -> None:
    path, files = _path(spark, _log_file(table, part))
    files.create(path, False).close()


def write_batch_folder(df: DataFrame, table: str, batch_id: int, attempt: str | None = None) -> Part:
    """Write one attempt of a micro-batch into a batch-partitioned table and commit it."""
    part = Part(batch_id, batch_id, attempt or new_attempt())
    df.write.parquet(batch_folder(table, batch_id, part.attempt))
    _commit(df.sparkSession, table, part)
    return part


def current(parts: list[Part]) -> list[Part]:
    """The parts to read: every batch once, from the widest part that covers it."""
    chosen: list[Part] = []
    for part in sorted(parts, key=lambda p: (p.first, -p.last, p.attempt)):
        if not chosen or part.first > chosen[-1].last:
            chosen.append(part)
    return chosen


def committed_parts(spark: SparkSession, table: str) -> list[Part]:
    """All parts in the commit log, those that a fold has replaced included."""
    path, files = _path(spark, f"{table}/{COMMIT_LOG}")
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    ranges = [name.partition(".") for name in names if not name.startswith((".", "_"))]
    return [Part(*map(int, batches.split("-")), attempt) for batches, _, attempt in ranges]


def _read_parts(spark: SparkSession, table: str, schema: T.StructType, parts: list[Part]) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType()),
                         T.StructField(ATTEMPT_COLUMN, T.StringType())])
    if not parts:
        return spark.createDataFrame([], full).drop(ATTEMPT_COLUMN)
    folders = [batch_folder(table, part.last, part.attempt) for part in parts]
    return spark.read.schema(full).option("basePath", table).parquet(*folders).drop(ATTEMPT_COLUMN)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a batch-partitioned table: every micro-batch once, with its ``batch_id``; merged
    rows have that of the last batch they cover. Empty if no batch was committed."""
    return _read_parts(spark, table, schema, current(committed_parts(spark, table)))


def due(parts: list[Part], fold_after: int) -> list[Part]:
    """The last parts of about the same width if there are ``fold_after`` of them, else none."""
    def level(part: Part) -> int:
        width, steps = part.last - part.first + 1, 0
        while width >= fold_after:
            width, steps = width // fold_after, steps + 1
        return steps

    tail = parts[-fold_after:]
    return tail if len(tail) == fold_after and len(set(map(level, tail))) == 1 else []


class FoldedTable:
    """A batch table that folds itself while a stream writes to it.

    ``merge`` turns rows of several batches (with ``batch_id``) into fewer with the same meaning
    and columns. Parts that a batch's folds replaced stay until a later batch folds, so that readers
    who began before can finish. Then those that this run wrote itself are removed; any of earlier runs
    stay in place, unread.
    """

    def __init__(self, table: str, merge: Callable[[DataFrame], DataFrame], fold_after: int = FOLD_AFTER) -> None:
        self.table, self.merge, self.fold_after = table, merge, fold_after
        self.own: set[Part] = set()
        self.replaced: list[Part] = []

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a micro-batch, then fold what is due."""
        self.own.add(write_batch_folder(df, self.table, batch_id))
        spark, replaced = df.sparkSession, []
        while parts := due(current(committed_parts(spark, self.table)), self.fold_after):
            self._fold(spark, df.schema, parts)
            replaced += [part for part in parts if part in self.own]
        if replaced:
            for part in self.replaced:
                self._remove(spark, part)
            self.replaced = replaced

    def _fold(self, spark: SparkSession, schema: T.StructType, parts: list[Part]) -> None:
        whole = Part(parts[0].first, parts[-1].last, new_attempt())
        merged = self.merge(_read_parts(spark, self.table, schema, parts)).select(schema.names)
        merged.hint("rebalance").write.parquet(batch_folder(self.table, whole.last, whole.attempt))
        _commit(spark, self.table, whole)
        self.own.add(whole)

    def _remove(self, spark: SparkSession, part: Part) -> None:
        for name in (_log_file(self.table, part), batch_folder(self.table, part.last, part.attempt)):
            path, files = _path(spark, name)
            files.delete(path, True)
        if not files.listStatus(path.getParent()):
            files.delete(path.getParent(), False)
        self.own.discard(part)
