"""Binary training matrices: documents packed best-fit-decreasing into rows of token ids.

Documents longer than a row are split without loss. Pieces are placed longest first, each
into the row whose free room exceeds it least; a segment tree over room sizes finds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import first_number, id_and_text, slices
from quarry.llm.tokens import default_tokenizer, encoder
from quarry.sources.tables import read_table

ROW = 2048
END_ID = 2
BLOCK_TOKENS = 4_000_000


class RoomTree:
    """Counts of rows by free room; finds the smallest room that is large enough."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def at_least(self, size: int) -> int | None:
        node = size + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit_decreasing(sizes: np.ndarray, row: int) -> list[list[int]]:
    """Rows of piece numbers; every size is between 1 and ``row``."""
    tree, by_room, rows = RoomTree(row), {}, []
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        room = tree.at_least(size)
        if room is None:
            rows.append([])
            at, room = len(rows) - 1, row
        else:
            at = by_room[room].pop()
            tree.change(room, -1)
        rows[at].append(k)
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            tree.change(room - size, 1)
    return rows


_SCHEMA = pa.schema([("row_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("starts", pa.list_(pa.int64())), ("cu_seqlens", pa.list_(pa.int32())),
                     ("input_ids", pa.binary()), ("position_ids", pa.binary())])


def token_matrix(docs: DataFrame, row: int = ROW, end_id: int = END_ID,
                 tokenizer: str | None = None) -> DataFrame:
    """Rows of a token matrix over all documents.

    Per row: row_id, the doc_ids of its pieces, their starts in their documents' ids,
    cu_seqlens (0 and the cumulative piece lengths), input_ids (``row`` ids, zeros behind
    the last piece) and position_ids (counting from 0 again in every piece), both as
    little-endian unsigned 16-bit numbers, or 32-bit ones if an id needs more. Each
    document's ids end with ``end_id``; null and empty texts are that id alone. Blocks of
    about four million tokens are packed together, so a task's memory is bounded by a
    block and its longest document.
    """
    path = tokenizer or default_tokenizer()

    def emit(pieces: list[tuple[int | None, int, np.ndarray]], number: int) -> pa.RecordBatch:
        sizes = np.array([len(p[2]) for p in pieces])
        out = []
        for held in best_fit_decreasing(sizes, row):
            ids, positions = np.zeros((2, row), "<u4")
            ends = np.concatenate([[0], np.cumsum(sizes[held])])
            for k, lo, hi in zip(held, ends, ends[1:]):
                ids[lo:hi] = pieces[k][2]
                positions[lo:hi] = np.arange(hi - lo)
            kind = "<u2" if ids.max() < 1 << 16 and row <= 1 << 16 else "<u4"
            out.append((number + len(out), [pieces[k][0] for k in held], [pieces[k][1] for k in held],
                        ends.tolist(), ids.astype(kind).tobytes(), positions.astype(kind).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SCHEMA)],
                                          schema=_SCHEMA)

    def build(batches):
        coder, number, pieces, held = encoder(path), first_number(), [], 0
        for batch in slices(batches):
            for doc, coded in zip(batch.column("doc_id").to_pylist(),
                                  coder.encode_all(batch.column("text"))):
                ids = np.append(np.frombuffer(coded, "<u4"), np.uint32(end_id))
                pieces += [(doc, at, ids[at:at + row]) for at in range(0, len(ids), row)]
                held += len(ids)
            if held >= BLOCK_TOKENS:
                yield (made := emit(pieces, number))
                number, pieces, held = number + made.num_rows, [], 0
        if pieces:
            yield emit(pieces, number)

    return id_and_text(docs).mapInArrow(
        build, "row_id long, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, "
               "input_ids binary, position_ids binary")


def token_matrix_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The token matrix of all documents, in rows of 2048 ids."""
    return token_matrix(read_table(spark, folder, "documents"))
