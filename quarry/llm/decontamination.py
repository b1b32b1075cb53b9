"""Finding benchmark passages in documents, allowing for small edits.

Two texts within k edits share at least m - q + 1 - k * q of their character q-grams (m is
the passage's length), and those lie on diagonals at most k apart. Shared q-grams are
counted in overlapping diagonal bands; only regions that reach the bound are aligned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import id_and_text, slices, text_bytes
from quarry.sources.tables import read_table

Q = 10
EDIT_SHARE = 0.06
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22
_PORTION = 1 << 21

_SPACED = np.array([32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, in lower case with every blank a space, and where each starts."""
    text, starts = text_bytes(pc.utf8_lower(texts))
    return _SPACED[text], starts


def grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit code of the ten bytes at every position."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    b = text.astype(np.uint64)
    two = b[:-1] | b[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return (eight[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (two[8:] * np.uint64(0xC2B2AE3D27D4EB4F))


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _FILTER_BITS)


def edits(passage: np.ndarray, region: np.ndarray, budget: int) -> int:
    """Fewest edits that turn some part of the region into the passage; over ``budget``
    only means that it is exceeded."""
    column = np.zeros(len(region) + 1, np.int64)  # by end in the region; a start is free
    steps = np.arange(len(region) + 1)
    for i, byte in enumerate(passage, 1):
        moved = np.empty_like(column)
        moved[0] = i
        moved[1:] = np.minimum(column[:-1] + (region != byte), column[1:] + 1)
        column = np.minimum.accumulate(moved - steps) + steps
        if column.min() > budget:
            return budget + 1
    return int(column.min())


def shortened(text: np.ndarray, starts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts with runs of one repeated byte cut to ``most`` bytes."""
    if len(text) <= most:
        return text, starts
    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    if np.diff(begins, append=len(text)).max() <= most:
        return text, starts
    begins = np.union1d(begins, starts[:-1][starts[:-1] < len(text)])
    lengths = np.diff(begins, append=len(text))
    kept = np.arange(len(text)) - np.repeat(begins, lengths) < most
    return text[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


@dataclass
class PassageIndex:
    """The q-grams of some passages, and the edit budget and bound of each passage."""

    ids: list[int | None]
    passages: list[np.ndarray]

    def __post_init__(self):
        sizes = np.array([len(p) for p in self.passages])
        self.budget = np.minimum((EDIT_SHARE * sizes).astype(int), (sizes - Q) // Q)
        self.bound = sizes - Q + 1 - self.budget * Q
        codes = [grams(p) for p in self.passages]
        flat = np.concatenate(codes)
        order = np.argsort(flat, kind="stable")
        self.codes = flat[order]
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.at = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[_slot(self.codes)] = True
        # No match within its edit budget can hold a longer run of one byte, so texts may do
        # without the rest of such runs.
        runs = [np.diff(np.flatnonzero(np.concatenate([[True], p[1:] != p[:-1], [True]]))).max() for p in self.passages]
        self.longest_run = int(((self.budget + 1) * (np.array(runs) + 1)).max()) + 1

    def _bands(self, hits: np.ndarray, low: np.ndarray, many: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Diagonal bands with shared q-grams, as packed numbers, and how many each has."""
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at, item = np.repeat(hits, many), self.item[entry]
        doc = np.searchsorted(starts, at, "right") - 1
        # Passages start at or before a document's text only within their edit budget.
        band = (at - starts[doc] - self.at[entry] + (1 << 20)) // (self.budget[item] + 1)
        packed = (doc * len(self.passages) + item) << 32
        return np.unique(np.concatenate([packed | band, packed | (band - 1)]), return_counts=True)

    def find(self, text: np.ndarray, starts: np.ndarray) -> dict[tuple[int, int], int]:
        """Edits by (document, passage) for texts in a row."""
        text, starts = shortened(text, starts, self.longest_run)
        codes = grams(text)
        hits = np.flatnonzero(self.known[_slot(codes)])
        low = np.searchsorted(self.codes, codes[hits], "left")
        many = np.searchsorted(self.codes, codes[hits], "right") - low
        hits, low, many = hits[many > 0], low[many > 0], many[many > 0]
        if not len(hits):
            return {}
        # Frequent q-grams have many hits, so these are counted a portion at a time.
        portion = np.cumsum(many) // _PORTION
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(hits)]
        counted = [self._bands(hits[a:b], low[a:b], many[a:b], starts) for a, b in zip(cuts, cuts[1:])]
        bands, place = np.unique(np.concatenate([c[0] for c in counted]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c[1] for c in counted]))
        doc, item = np.divmod(bands >> 32, len(self.passages))
        found: dict[tuple[int, int], int] = {}
        for k in np.flatnonzero(counts >= self.bound[item]).tolist():
            pair, budget = (int(doc[k]), int(item[k])), int(self.budget[item[k]])
            if found.get(pair) == 0:
                continue
            passage = self.passages[pair[1]]
            first = int(bands[k] & 0xFFFFFFFF) * (budget + 1) - (1 << 20) + int(starts[pair[0]])
            region = text[max(int(starts[pair[0]]), first - budget):
                          min(int(starts[pair[0] + 1]), first + 3 * budget + 2 + len(passage))]
            exact = passage.tobytes() in region.tobytes()
            least = 0 if exact else edits(passage, region, budget)
            if least <= budget:
                found[pair] = min(least, found.get(pair, least))
        return found


def passage_blocks(benchmark: DataFrame) -> list[PassageIndex]:
    """Indexes over the benchmark in blocks of about 4 MB, so that each may be sent to all
    executors. Texts under ten bytes, and nulls, are no passages."""
    items = benchmark.select("item_id", "text").where(F.octet_length("text") >= Q)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    out = []
    for block in range(blocks):
        rows = sorted(items.where(part == block).collect(), key=repr)
        if rows:
            text, starts = folded(pa.array([r["text"] for r in rows]))
            out.append(PassageIndex([r["item_id"] for r in rows], np.split(text, starts[1:-1])))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it holds, within an edit for
    every 17 bytes or so: doc_id, item_id, edits. Case and kind of blanks do not count.
    Null and empty texts have no pairs; repeated rows each have theirs."""
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int64())])
    docs = id_and_text(docs)

    def over(index):
        def search(batches):
            for batch in slices(batches, limit=1 << 20):
                found = index.value.find(*folded(batch.column("text")))
                if found:
                    ids = batch.column("doc_id").to_pylist()
                    rows = [(ids[doc], index.value.ids[item], least) for (doc, item), least in found.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
        return docs.mapInArrow(search, "doc_id long, item_id long, edits long")

    found = [over(docs.sparkSession.sparkContext.broadcast(index)) for index in passage_blocks(benchmark)]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long")
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, as they are."""
    def over(kept: DataFrame, index) -> DataFrame:
        def keep(batches):
            for batch in slices(batches, limit=1 << 20):
                clean = np.ones(batch.num_rows, bool)
                clean[[doc for doc, _ in index.value.find(*folded(batch.column("text")))]] = False
                yield batch.filter(pa.array(clean))
        return kept.mapInArrow(keep, kept.schema)

    for index in passage_blocks(benchmark):
        docs = over(docs, docs.sparkSession.sparkContext.broadcast(index))
    return docs


def leaks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item found in it."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
