"""How the sources of each language differ in their words.

Tasks fold whole documents into stripes: per language and source, how often each term occurs
and in how many documents. Full stripes are passed on and merged by term. A merged stripe
holds a term's counts in all sources of the language, which is all that the term adds to the
divergence of every pair of sources, so the words are never read again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import SLICE_BYTES, slices
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
STRIPE_ENTRIES = 400_000

# ASCII letters in lower case and bytes of all other characters make terms; the rest ends them.
_TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, those of a very long one in several lists."""
    text = text.translate(_TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, source, count, docs): occurrences and documents, in parts to be added up."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("count", pa.int64()), ("docs", pa.int64())])

    def passed_on(stripes: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in stripes.items():
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms,
                 pa.array(list(counts.values()), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())], schema=schema)

    def fold(batches):
        stripes: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            for lang, source, text in zip(batch.column("lang"), batch.column("source"), texts):
                counts, docs = stripes.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                seen: set[bytes] = set()
                for terms in _terms(text.as_py()):
                    counts.update(terms)
                    seen.update(terms)
                docs.update(seen)
            if sum(len(counts) for counts, _ in stripes.values()) > STRIPE_ENTRIES:
                yield from passed_on(stripes)
                stripes = {}
        yield from passed_on(stripes)

    return docs.select("lang", "source", "text").mapInArrow(
        fold, "lang string, source string, term string, count long, docs long")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals), exact for totals up to 10^15: three digits at a time."""
    share, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _divergences(stripes: DataFrame) -> DataFrame:
    """What merged stripes add to each pair of sources, and the terms that may be among a
    source's most divergent ones."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()),
                        ("item", pa.string()), ("value", pa.int64())])

    def emit(batches):
        pairs: dict[str, tuple[list[str], np.ndarray]] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                sources = rows.column("sources")[0].as_py()
                totals = np.array(rows.column("totals")[0].as_py(), np.int64)
                smooth = 2 * rows.column("kept")[0].as_py()
                counts = rows.column("counts").flatten().to_numpy().reshape(len(rows), len(sources))
                p = _shares(counts + 2, totals + smooth)
                q = _shares(counts.sum(1) + 2, totals.sum() + smooth)
                _, sums = pairs.setdefault(lang, (sources, np.zeros((len(sources), len(sources)), np.int64)))
                for a, source in enumerate(sources):
                    sums[a] += _gaps(p[:, a:a + 1], p).sum(0)
                    above = np.flatnonzero((counts[:, a] > 0) & (p[:, a] > q))
                    values = _gaps(p[above, a], q[above])
                    # Terms behind the tenth value here can't be among the first ten of all.
                    if len(values) > TOP_TERMS:
                        high = values >= np.partition(values, -TOP_TERMS)[-TOP_TERMS]
                        above, values = above[high], values[high]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(above)), pa.repeat(source, len(above)), pa.repeat("term", len(above)),
                         rows.column("term").take(pa.array(above)), pa.array(values, pa.int64())], schema=schema)
        for lang, (sources, sums) in pairs.items():
            for a, source in enumerate(sources):
                others = [b for b in range(len(sources)) if b != a]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(others)), pa.repeat(source, len(others)), pa.repeat("pair", len(others)),
                     pa.array([sources[b] for b in others], pa.string()), pa.array(sums[a, others], pa.int64())],
                    schema=schema)

    return stripes.mapInArrow(emit, "lang string, source string, part string, item string, value long")


def source_divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms behind it.

    Terms are runs of letters and of characters outside ASCII, with A-Z in lower case; each
    language keeps those in at least ``min_documents`` of its documents. A term's smoothed
    share of a source's words is held in billionths, rounded down, and two shares p and q
    differ by (p - q)^2 / (p + q), rounded down: whole numbers throughout, so results never
    depend on how the documents are dealt to tasks.

    Returns lang, source, part, item, value, rank. Part ``pair`` compares the source with
    every other source (item) over all kept terms, part ``term`` lists the ten terms that are
    most typical of the source compared with its whole language. Ranks start at one, from the
    greatest value, ties by item. Null texts, languages and sources count as empty; a source
    without any kept term is compared all the same, a language's only source has no pairs.
    Repeated rows count each time.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt by term once: the counts of a term in each source and its stripe meet in one task.
    merged = (term_stripes(docs).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.sum("docs").alias("docs"),
                                           F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("stripe"))
              .where(F.col("docs") >= min_documents).drop("docs"))
    folder = new_run_dir(docs.sparkSession, "term_stripes")
    kept = stored(merged, f"{folder}/kept")

    groups = docs.select("lang", "source").distinct()
    totals = (kept.select("lang", F.explode("stripe").alias("source", "count")).groupBy("lang", "source")
              .agg(F.sum("count").alias("total")))
    order = F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))))
    languages = (groups.join(totals, ["lang", "source"], "left").groupBy("lang").agg(order.alias("in_order"))
                 .join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang")
                 .select("lang", "kept", F.col("in_order.source").alias("sources"), F.col("in_order.total").alias("totals")))
    # One row a language: as a stored table its size is known, and the stripes stay where they are.
    languages = stored(languages, f"{folder}/languages")
    full = kept.join(languages, "lang").select(
        "lang", "term", "kept", "sources", "totals",
        F.transform("sources", lambda s: F.coalesce(F.try_element_at("stripe", s), F.lit(0))).alias("counts"))

    # Sources of a language without kept terms still have their pairs, at zero.
    pairs = (groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (_divergences(full).unionByName(pairs).groupBy("lang", "source", "part", "item")
            .agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(best_first))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def source_divergences_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return source_divergences(read_table(spark, folder, "documents"))


# DuckDB SQL of the same result over a view ``documents``.
SOURCE_DIVERGENCES_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         coalesce(text, '') AS text FROM documents),
t AS (
  SELECT n, lang, source,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM d),
k AS (SELECT lang, term FROM t GROUP BY ALL HAVING count(DISTINCT n) >= 10),
v AS (SELECT lang, count(*) AS v FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS c FROM t JOIN k USING (lang, term) GROUP BY ALL),
full_counts AS (
  SELECT lang, source, term, coalesce(c, 0)::HUGEINT AS c FROM g JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (
  SELECT lang, source, term, c,
         1 + (1000000000 * (c + 2)) // (sum(c) OVER (PARTITION BY lang, source)::HUGEINT + 2 * v) AS p
  FROM full_counts JOIN v USING (lang)),
q AS (
  SELECT lang, term, 1 + (1000000000 * (c + 2)) // (sum(c) OVER (PARTITION BY lang)::HUGEINT + 2 * v) AS q
  FROM (SELECT lang, term, sum(c)::HUGEINT AS c FROM full_counts GROUP BY ALL) JOIN v USING (lang)),
r AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
             FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
  ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p JOIN q USING (lang, term) WHERE c > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM r QUALIFY part = 'pair' OR rank <= 10
"""
