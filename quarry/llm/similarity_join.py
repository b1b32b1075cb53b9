"""Near-duplicate documents: an exact Jaccard join over word shingles as a metric space.

Jaccard distance obeys the triangle inequality, so distances to a pivot tell which
documents cannot be close. Unrelated texts are all at distance one, where no document is a
useful pivot; the outer regions therefore have single shingles as pivots. Inside a region
documents are pivots: those near one form a region of their own, those in a window around its
border belong to both sides, and both are joined in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import id_and_text, slices, text_bytes
from quarry.llm.shingles import SLICE_BYTES, mix, shingle_sets
from quarry.operators.graph import connected_components
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, stored

PERCENT = 80
SKETCH = 24
MERGED_SHINGLES = 4_000_000


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document: its shingle count, a key of its whole set and its smallest hashes."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("sketch", pa.list_(pa.int64()))])

    def sign(batches):
        for batch in slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(*text_bytes(batch.column("text")))
            keys = [np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([s[:SKETCH].view(np.int64) for s in sets], schema.field("sketch").type)], schema=schema)

    return id_and_text(docs).mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def _sure_keys(percent: int) -> int:
    """How many of their smallest hashes two sets at ``percent`` share but for a chance of
    about 1 in 10^10. Each of the smallest hashes of both together is shared with that share."""
    share, chance, n = percent / 100, 0.0, -1
    while chance < 1e-10 and n < SKETCH:
        n += 1
        chance += math.comb(SKETCH, n) * share ** n * (1 - share) ** (SKETCH - n)
    return max(1, n)


def _regions(classes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(region, doc_id, n, shingles) for all documents that may have a partner, one region per
    group, with its number of documents and of all their shingles.

    Partners share at least ``needed`` hashes. The rarest of those has needed - 1 more common
    ones behind it in both documents, so each document can leave out that many of its most
    common hashes. Passages found in very many texts then make no region.
    """
    keys = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("region"))
    shared = keys.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    needed = F.least(F.lit(_sure_keys(percent)), F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    members = (keys.join(shared, "region").groupBy("doc_id", "n_shingles")
               .agg(F.sort_array(F.collect_list(F.struct("n", "region"))).alias("keys"))
               .where(F.size("keys") >= needed)
               .select("doc_id", "n_shingles", F.explode(F.slice("keys", F.lit(1), F.size("keys") - needed + 1)).alias("key"))
               .select("key.region", "doc_id", "n_shingles"))
    groups = (members.groupBy("region")
              .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                   F.sum(F.hash("doc_id").cast("long")).alias("y")).where("n > 1")
              .groupBy("n", "x", "y", "shingles").agg(F.min("region").alias("region")))
    return members.join(groups, "region").select("region", "doc_id", "n", "shingles")


def _merged(regions: DataFrame, limit: int = MERGED_SHINGLES) -> DataFrame:
    """(region, doc_id) with regions that overlap merged, unless they exceed ``limit`` shingles together.

    Near copies share many hashes and so meet in many regions of nearly the same documents. Each
    region goes into the largest one that any of its documents is in; a text is then read and
    compared once there, not again in every region.
    """
    largest = regions.groupBy("doc_id").agg(F.max(F.struct("n", "region")).alias("largest"))
    targets = (regions.join(largest, "doc_id").groupBy("region", "shingles")
               .agg(F.max("largest")["region"].alias("into")))
    sizes = targets.groupBy("into").agg(F.sum("shingles").alias("total"))
    merged = (targets.join(sizes, "into")
              .select("region", F.when(F.col("total") <= limit, F.col("into")).otherwise(F.col("region")).alias("into")))
    return regions.join(merged, "region").select(F.col("into").alias("region"), "doc_id").distinct()


def _inner_regions(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Smaller regions around single shingles that together hold every linked pair, largest first.

    Linked sets share ``percent`` of either one's shingles, so they share one of the few
    rarest that remain in each after leaving out one less than that. Sets without a partner
    have mostly shingles of their own and are in no region.
    """
    # Any fixed order of the shingles is right; counts by 24 bits of them are close enough.
    counts = np.zeros(1 << 24, np.int32)
    for s in sets:
        counts[s >> np.uint64(40)] += 1
    rarest = [s[np.lexsort((s, counts[s >> np.uint64(40)]))[:len(s) - -(-percent * len(s) // 100) + 1]] for s in sets]
    owners = np.repeat(np.arange(len(sets)), [len(r) for r in rarest])
    keys = np.concatenate(rarest)
    order = np.argsort(keys, kind="stable")
    groups = np.split(owners[order], np.flatnonzero(np.diff(keys[order])) + 1)
    different = {g.tobytes(): g for g in groups if len(g) > 1}
    return sorted(different.values(), key=len, reverse=True)


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Component numbers of sets that link when 100 * intersection >= percent * union."""
    component, done = np.arange(len(sets)), np.zeros(len(sets), bool)
    sizes = np.array([len(s) for s in sets])
    reach = 1 - percent / 100 + 1e-9
    todo = _inner_regions(sets, percent) if len(sets) > 100 else [np.flatnonzero(sizes > 0)]
    around: list[list[np.ndarray]] = [[] for _ in sets]
    for region in todo:
        for i in region.tolist():
            around[i].append(region)
    while todo:
        region = todo.pop()
        region = region[~done[region]]
        numbers, counts = np.unique(component[region], return_counts=True)
        if len(numbers) < 2:
            continue
        # Once all members of the smaller components were pivots, no pair is left to test.
        own = component[region] == numbers[counts.argmin()]
        pivot = region[own.argmax()]
        # A pivot meets the sets of all its regions at once and is then done in each.
        done[pivot] = True
        others = np.unique(np.concatenate(around[pivot]))
        others = others[~done[others]]
        flat = np.concatenate([sets[i] for i in others])
        at = np.searchsorted(sets[pivot], flat).clip(max=sizes[pivot] - 1)
        inside = np.add.reduceat(sets[pivot][at] == flat, np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)
        union = sizes[others] + sizes[pivot] - inside
        joined = np.append(component[others[100 * inside >= percent * union]], component[pivot])
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined.min()
        region = region[region != pivot]
        distance = (1 - inside / union)[np.searchsorted(others, region)]
        near, border = distance <= 0.6, (distance > 0.6 - reach) & (distance <= 0.6)
        if near.any() and not near.all() and 4 * border.sum() <= near.sum():
            todo += [region[near], region[~near | border]]
        else:
            todo.append(region)
    return component


def _region_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Document ids and shingle sets of one region after another, from rows ordered by region.
    Most regions are small, so texts are split for many of them at once."""
    last, ids, sets = None, [], []
    for batch in slices(batches, limit=SLICE_BYTES):
        regions, numbers = batch.column("region").to_numpy(), batch.column("doc_id").to_numpy()
        found = shingle_sets(*text_bytes(batch.column("text")))
        cuts = [0, *(np.flatnonzero(np.diff(regions)) + 1).tolist(), len(regions)]
        for lo, hi in zip(cuts, cuts[1:]):
            if ids and regions[lo] != last:
                yield np.concatenate(ids), sets
                ids, sets = [], []
            last = regions[lo]
            ids.append(numbers[lo:hi])
            sets += found[lo:hi]
    if ids:
        yield np.concatenate(ids), sets


def _links(docs: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """Edges that connect each region's components: (a, b) with b the smallest doc_id."""

    def join(batches):
        for ids, sets in _region_sets(batches):
            component = link_sets(sets, percent)
            smallest = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(smallest, component, ids)
            edges = ids != smallest[component]
            if edges.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[edges]), pa.array(smallest[component][edges])], ["a", "b"])

    return (regions.join(id_and_text(docs), "doc_id").select("region", "doc_id", "text")
            .repartition("region").sortWithinPartitions("region").mapInArrow(join, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by near-equal sets of five-word shingles.

    Returns per document doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to. Texts with equal sets are one class from the start, so only different texts
    are compared. Two sets at 80 % share five of their 24 smallest hashes but for a chance of
    about 1 in 10^10; every pair that does is decided exactly. Null and empty texts have
    no shingles and no links. Rows with the same doc_id are one node of the graph; a null
    doc_id stays alone.
    """
    folder = new_run_dir(docs.sparkSession, "near_duplicate_groups")
    signed = stored(_signatures(docs), f"{folder}/signatures")
    classes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
               .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"),
                    F.first("sketch").alias("sketch")))
    regions = stored(_regions(classes.withColumnRenamed("first", "doc_id"), percent), f"{folder}/regions")
    groups = connected_components(_links(docs, _merged(regions), percent), [], "a", "b")
    # A document belongs to its class, and the class to a component.
    named = (classes.join(groups.withColumnRenamed("vertex", "first"), "first", "left")
             .select("set_key", F.coalesce("component", "first").alias("component_id")))
    return (signed.join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_groups_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
