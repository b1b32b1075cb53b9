"""Packing documents into training windows as they arrive, by the sum-of-squares rule.

Each document goes to the fill level that keeps the sum of squared counts of partly filled
windows smallest, so no level piles up and later documents find windows they fill exactly.
Only the counts by level decide; a level array holds them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import first_number, id_and_text, slices
from quarry.llm.tokens import default_tokenizer, encoder
from quarry.sources.tables import read_table

WINDOW = 4096
END_ID = 2

# A piece is (doc_id, start in its document, ids as bytes, tokens of its document).
Piece = tuple[int | None, int, bytes, int]


def _size(piece: Piece) -> int:
    return len(piece[2]) // 4


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[:4 * at], total), (doc, start + at, ids[4 * at:], total)


class LevelPacker:
    """Windows under construction, kept by fill level."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self._open: dict[int, list[list[Piece]]] = {}
        # What the sum of squares gains when a window enters a level, and loses when one
        # leaves it. Full windows are done and new ones cost nothing.
        self._gain = np.ones(window + 1, np.int64)
        self._loss = np.full(window + 1, np.iinfo(np.int64).min // 4)
        self._gain[window] = self._loss[0] = 0

    def _recount(self, level: int) -> None:
        count = len(self._open.get(level, ()))
        self._gain[level] = 2 * count + 1
        self._loss[level] = 2 * count - 1 if count else np.iinfo(np.int64).min // 4

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document's ids; yields the windows that this fills."""
        while _size(piece) >= self.window:
            full, piece = _cut(piece, self.window)
            yield [full]
        size = _size(piece)
        if not size:
            return
        level = int(np.argmin(self._gain[size:] - self._loss[:self.window + 1 - size]))
        held = self._open[level].pop() if level else []
        if level:
            self._recount(level)
        held.append(piece)
        if level + size == self.window:
            yield held
        else:
            self._open.setdefault(level + size, []).append(held)
            self._recount(level + size)

    def finish(self) -> Iterator[list[Piece]]:
        """Pour the emptiest windows into the gaps of the fullest, cutting where needed.
        What remains is less than a window and is cut at powers of two, which need no padding."""
        left = [w for level in sorted(self._open, reverse=True) for w in self._open[level]]
        self._open.clear()
        rest: list[Piece] = []
        front, back = 0, len(left) - 1
        while front <= back:
            held, front = left[front], front + 1
            gap = self.window - sum(map(_size, held))
            while gap and (rest or front <= back):
                if not rest:
                    rest, back = left[back], back - 1
                piece = rest.pop()
                if _size(piece) > gap:
                    piece, later = _cut(piece, gap)
                    rest.append(later)
                held.append(piece)
                gap -= _size(piece)
            if gap:
                rest = held
                break
            yield held
        while rest:
            gap = 1 << (sum(map(_size, rest)).bit_length() - 1)
            held = []
            while gap:
                piece = rest.pop()
                if _size(piece) > gap:
                    piece, later = _cut(piece, gap)
                    rest.append(later)
                held.append(piece)
                gap -= _size(piece)
            yield held


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, window: int = WINDOW, end_id: int = END_ID,
                   tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pack every document's ids, with ``end_id`` behind each, into windows.

    Returns a row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), doc_tokens, the
    sequence_id of its window and its offset there; with ``keep_ids`` also the ids, as those
    bytes. Every id is in one piece. Each input partition is packed as it streams by, so
    a hot source or a very long document needs no extra memory, and each leaves no
    padding: its last windows have power-of-two lengths. Null and empty texts are just
    ``end_id``; repeated rows are packed again.
    """
    path = tokenizer or default_tokenizer()
    schema = _SCHEMA.append(pa.field("ids", pa.binary())) if keep_ids else _SCHEMA
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        coder, packer, number, rows = encoder(path), LevelPacker(window), first_number(), []

        def store(held: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for doc, start, ids, total in held:
                row = (doc, start, len(ids) // 4, zlib.crc32(ids), total, number, offset)
                rows.append((*row, ids) if keep_ids else row)
                offset += len(ids) // 4
            number += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return out

        for batch in slices(batches):
            for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                coder.encode_all(batch.column("text"))):
                for held in packer.add((doc, 0, ids + end, len(ids) // 4 + 1)):
                    store(held)
            if rows:
                yield flush()
        for held in packer.finish():
            store(held)
        if rows:
            yield flush()

    return id_and_text(docs).mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + (", ids binary" if keep_ids else ""))


def packed_documents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens, one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"))
