"""Removing long byte strings that occurred earlier in the corpus.

Equal strings must meet to be compared, but sorting every suffix of a corpus moves it many
times over. Each 100-byte string therefore names an anchor: the 24 bytes in it with the
smallest hash. Equal strings name equal anchors at equal distances, so it is enough to
compare the text around equal anchors. There the text pieces are lined up at the anchor and
their suffix order, which the Burrows-Wheeler transform lists, is built by columns: each
round puts one more symbol in front of every piece and updates the order and the common
prefixes. Strings with a common prefix of 100 bytes are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices, text_bytes
from quarry.llm.shingles import mix
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

LENGTH = 100
ANCHOR = 24
CHOICES = LENGTH - ANCHOR + 1
SECTION = 1 << 22
BLOCK_PIECES = 200_000

_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE_BITS = np.uint64(24)


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    b = text.astype(np.uint64)
    two = b[:-1] | b[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return mix(eight[:-16] * _BASE + mix(eight[8:-8]) * np.uint64(3) + eight[16:] * np.uint64(0xC2B2AE3D27D4EB4F))


def anchor_runs(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For texts in a row: runs of 100-byte strings that name the same anchor, as the
    anchor's hash, a hash of the run's bytes, its document, first start, strings and the
    anchor's distance from that start."""
    if len(text) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = _anchor_hashes(text)
    # The leftmost of equal hashes wins, as it does wherever the same string occurs.
    least = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= CHOICES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < CHOICES:
        least = np.minimum(least[:span - CHOICES], least[CHOICES - span:])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    at = np.arange(len(anchor))
    ends = np.repeat(starts[1:], np.diff(starts))[:len(anchor)]
    whole = at + LENGTH <= ends
    fresh = np.ones(len(anchor), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    first = np.flatnonzero(fresh & whole)
    count = np.diff(np.append(np.flatnonzero(fresh | ~whole), len(anchor)))[np.searchsorted(np.flatnonzero(fresh | ~whole), first)]
    powers = np.cumprod(np.full(len(text) + 1, _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SYMBOLS[text] * powers[:-1])])
    bytes_in = sums[first + count + LENGTH - 1] - sums[first]
    # Scaled back to the run's start, so that equal runs have equal hashes wherever they are.
    piece = mix(bytes_in * np.cumprod(np.full(len(text), _INVERSE))[first]) ^ (count.astype(np.uint64) * _BASE)
    doc = np.searchsorted(starts, first, "right") - 1
    return hashes[anchor[first]], piece, doc, first - starts[doc], count, anchor[first] - first


def _sections(text: np.ndarray, starts: np.ndarray):
    """Texts in a row as they are, or one very long text in parts that share no string."""
    if len(text) <= 2 * SECTION:
        yield text, starts, 0
        return
    for at in range(0, len(text) - LENGTH + 1, SECTION):
        part = text[at:at + SECTION + LENGTH - 1]
        yield part, np.array([0, len(part)]), at


def column_order_matches(pieces: np.ndarray, begin: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which 100-byte strings of which pieces also occur in a piece of lower rank.

    Row i of ``pieces`` holds symbols in the columns from begin[i] to end[i]; all rows have
    their anchor in the same column. Returns a flag by piece and start column.
    """
    n, width = pieces.shape
    order, common = np.arange(n), np.zeros(n, np.int16)
    earlier = np.zeros((n, CHOICES), bool)
    for column in range(width - 1, -1, -1):
        symbol = np.where((begin <= column) & (column < end), pieces[:, column].astype(np.int16) + 1, 0)[order]
        moved = np.argsort(symbol, kind="stable")
        updated = np.zeros(n, np.int16)
        edges = np.searchsorted(symbol[moved], np.arange(1, 258)).tolist()
        for lo, hi in zip(edges, edges[1:]):
            if hi - lo > 1:
                # Neighbours in the new order share what all rows between them shared before.
                place = moved[lo:hi] + 1
                least = np.minimum.reduceat(common[:place[-1]], place[:-1])
                updated[lo + 1:hi] = np.minimum(least + 1, LENGTH)
        order, common = order[moved], updated
        if column < CHOICES and (common == LENGTH).any():
            group = np.flatnonzero(common < LENGTH)
            ranks = rank[order]
            lowest = np.repeat(np.minimum.reduceat(ranks, group), np.diff(np.append(group, n)))
            earlier[order, column] = ranks > lowest
    return earlier


_RUN = [("anchor", pa.int64()), ("piece", pa.int64()), ("doc", pa.int64()), ("version", pa.int32()),
        ("start", pa.int32()), ("strings", pa.int16()), ("shift", pa.int16())]
_SPAN = [("doc", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]
_KEY = ["doc", "version"]


def _find_runs(batches):
    for batch in slices(batches):
        text, starts = text_bytes(batch.column("text"))
        doc, version = (batch.column(c).to_numpy(zero_copy_only=False) for c in _KEY)
        for part, bounds, at in _sections(text, starts):
            anchor, piece, row, start, strings, shift = anchor_runs(part, bounds)
            if len(anchor):
                row = row if len(bounds) > 2 else np.full(len(anchor), np.searchsorted(starts, at, "right") - 1)
                columns = [anchor.view(np.int64), piece.view(np.int64), doc[row], version[row], start + at, strings, shift]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _RUN)],
                                                 [name for name, _ in _RUN])


def _sort_out(batches):
    """All runs of each anchor are in one partition. Runs equal to an earlier one repeat as a
    whole; the first of each kind stays open if the anchor has other kinds."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None or not rows.num_rows:
        return
    a, p, d, s = (rows.column(c).to_numpy() for c in ("anchor", "piece", "doc", "start"))
    order = np.lexsort((s, d, p, a))
    a, p, d, s = a[order], p[order], d[order], s[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_piece = new_anchor | np.append(True, p[1:] != p[:-1])
    leader = np.maximum.accumulate(np.where(new_piece, np.arange(len(a)), 0))
    repeats = (d != d[leader]) | (s != s[leader])
    kinds = np.add.reduceat(new_piece, np.flatnonzero(new_anchor), dtype=np.int64)
    open_ = ~repeats & (np.repeat(kinds, np.diff(np.append(np.flatnonzero(new_anchor), len(a)))) > 1)
    kept = np.flatnonzero(repeats | open_)
    out = rows.take(pa.array(order[kept])).drop_columns(["piece"]).append_column("repeats", pa.array(repeats[kept]))
    yield from out.to_batches(max_chunksize=50_000)


def _cut_pieces(batches):
    names = ["anchor", "doc", "version", "start", "shift", "bytes"]
    for batch in slices(batches):
        text, starts = text_bytes(batch.column("text"))
        runs = batch.column("runs")
        run = runs.flatten()
        row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False).astype(int))
        lo = starts[row] + run.field("start").to_numpy()
        hi = lo + run.field("strings").to_numpy() + LENGTH - 1
        data = text.tobytes()
        pieces = pa.array([data[i:j] for i, j in zip(lo.tolist(), hi.tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [run.field("anchor"), *(batch.column(k).take(pa.array(row)) for k in _KEY), run.field("start"),
             run.field("shift"), pieces], names)


def _match_pieces(batches):
    """All pieces of each anchor are in one partition."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None or not rows.num_rows:
        return
    rows = rows.sort_by("anchor").combine_chunks()
    anchors = rows.column("anchor").to_numpy()
    bounds = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
    lo = 0
    while lo < len(anchors):
        hi = int(bounds[max(np.searchsorted(bounds, lo + BLOCK_PIECES, "right") - 1, np.searchsorted(bounds, lo, "right"))])
        part, lo = rows.slice(lo, hi - lo), hi
        doc, version, start, shift = (part.column(c).to_numpy() for c in ("doc", "version", "start", "shift"))
        begin = CHOICES - 1 - shift.astype(np.int64)
        data, at = text_bytes(part.column("bytes").combine_chunks())
        sizes = np.diff(at)
        table = np.zeros((len(sizes), LENGTH + CHOICES - 1), np.uint8)
        place = np.arange(len(data)) - np.repeat(at[:-1] - begin, sizes)
        table[np.repeat(np.arange(len(sizes)), sizes), place] = data
        first = start - begin  # of the piece's column 0 in its document
        order = np.lexsort((first, doc))
        step = np.append(False, (doc[order][1:] != doc[order][:-1]) | (first[order][1:] != first[order][:-1]))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(step)
        found = np.pad(column_order_matches(table, begin, begin + sizes, rank), ((0, 0), (1, 1)))
        change = np.diff(found.astype(np.int8), axis=1)
        i, on = np.nonzero(change == 1)
        _, off = np.nonzero(change == -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, (_, t) in zip([doc[i], version[i], first[i] + on, first[i] + off + LENGTH - 1], _SPAN)],
            [name for name, _ in _SPAN])


def _remove(batches):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in slices(batches):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text, kept, at, merged = (text or "").encode(), [], 0, 0
            stop = -1
            for span in sorted(spans or [], key=lambda s: (s["start"], s["stop"])):
                if span["start"] > stop:
                    kept.append(text[at:span["start"]])
                    merged += 1
                at = stop = max(stop, span["stop"])
            kept = b"".join(kept) + text[at:]
            out.append((len(text), len(text) - len(kept), merged, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], names)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier: in a document
    with a smaller id, or earlier in the same one. Strings are judged on the input.

    Returns per document doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept, the remaining bytes. Null texts are empty. Copies of a row start at the same place,
    so neither is earlier. Documents without an id come last.
    """
    spark = docs.sparkSession
    version = F.coalesce(F.pmod(F.hash("text"), F.lit(1 << 15)).cast("int"), F.lit(0))
    last = F.lit(2 ** 63 - 1)
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"),
                         version.alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    runs = "anchor long, piece long, doc long, version int, start int, strings short, shift short"
    path = new_run_dir(spark, "repeated_runs")
    (source.select(*_KEY, "text").mapInArrow(_find_runs, runs).repartition("anchor")
     .mapInArrow(_sort_out, runs.replace("piece long, ", "") + ", repeats boolean").write.parquet(path))
    sorted_out = spark.read.parquet(path)
    open_runs = (sorted_out.where("NOT repeats").groupBy(*_KEY)
                 .agg(F.collect_list(F.struct("anchor", "start", "strings", "shift")).alias("runs")))
    pieces = (source.join(open_runs, _KEY).select(*_KEY, "text", "runs")
              .mapInArrow(_cut_pieces, "anchor long, doc long, version int, start int, shift short, bytes binary"))
    matched = pieces.repartition("anchor").mapInArrow(_match_pieces, "doc long, version int, start int, stop int")
    whole = sorted_out.where("repeats").select(
        *_KEY, "start", (F.col("start") + F.col("strings") + (LENGTH - 1)).cast("int").alias("stop"))
    spans = whole.unionByName(matched).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    # Both joins read the same columns of the documents, so Spark shuffles the texts once.
    return (source.join(spans, _KEY, "left").select(F.nullif("doc", last).alias("doc_id"), "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                 "kept_sha256 string, kept binary"))


def repeated_bytes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the long strings that occurred before."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")
