"""Language identification by the nearest centroid of character n-grams.

Each language has several centroids, clustered from labelled documents, so different kinds
of text in one language need not share an average. Texts become normalised TF-IDF vectors
of hashed letter trigrams and get the language of the centroid with the largest cosine. A
text that is far from every centroid is marked as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.batches import slices
from quarry.sources.tables import read_table

BUCKETS = 8192
SAMPLE_PER_LANGUAGE = 300
CENTROIDS = 3
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
# Lower-case letters and bytes of other scripts stay; everything else separates words.
_KEPT = np.array([b if chr(b).islower() and b < 128 or b >= 128 else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    return any(m.group().isalpha() for m in _LETTER.finditer(text))


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Hashed trigram counts, one row per text."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        b = _KEPT[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
        if len(b) < 3:
            continue
        codes = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        codes = codes[codes != 0x202020]
        row += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return out


@dataclass
class Centroids:
    """A fitted model: weights by trigram, and centroids with their language and reach."""

    weights: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least_cosine: np.ndarray

    def place(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid and its cosine for every text."""
        cosines = _unit(trigram_counts(texts) * self.weights) @ self.vectors.T
        best = cosines.argmax(1)
        return best, cosines[np.arange(len(texts)), best].clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    # Spherical k-means; each next seed is the row that is farthest from the ones before.
    centres = _unit(rows.mean(0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = _unit(np.vstack([rows[nearest == c].mean(0) if (nearest == c).any() else centres[c]
                                   for c in range(len(centres))]))
    return centres


def fit_centroids(rows: list[tuple[str, str]], k: int = CENTROIDS) -> Centroids | None:
    """Fit on (text, language) pairs; None without any."""
    rows = [(t, lang) for t, lang in rows if has_letter(t)]
    if not rows:
        return None
    counts = trigram_counts([t for t, _ in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors, labels = _unit(counts * weights), np.array([lang for _, lang in rows])
    centres, languages, reach = [], [], []
    for lang in sorted(set(labels)):
        own = vectors[labels == lang]
        found = _cluster(own, k)
        centres.append(found)
        languages += [lang] * len(found)
        # A quarter of the cosine of the language's more distant documents: short texts lie far out.
        reach += [0.25 * np.quantile((own @ found.T).max(1), 0.02)] * len(found)
    return Centroids(weights, np.vstack(centres).astype(np.float32), languages, np.array(reach))


def held_out() -> Column:
    """Documents that are never learnt from: a third of all, by a checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Centroids | None:
    """Fit on about ``per_language`` labelled documents of each language that are not held
    out, chosen by a hash of their ids; at most twice as many come to Spark's driver."""
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = (known.where(draw < F.element_at(share, F.col("lang"))).select("text", "lang")
              .limit(2 * per_language * len(sizes)).collect())
    return fit_centroids(sorted((r["text"], r["lang"]) for r in sample))


def identify(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """Add lang_pred, score (cosine of the nearest centroid) and rejected to documents.

    Only the text decides. A text that is null or has no letter is ``und`` with score 0 and
    rejected, as is every text if there was nothing to learn from. The new columns replace
    any of the same names.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    kept = docs.columns

    def predict(batches):
        for batch in slices(batches, limit=1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [(UNKNOWN, 0.0, True)] * len(texts)
            known = [i for i, t in enumerate(texts) if has_letter(t)] if model else []
            for at in range(0, len(known), 256):
                part = known[at:at + 256]
                for i, c, cosine in zip(part, *model.place([texts[i] for i in part])):
                    rows[i] = (model.languages[c], float(cosine), bool(cosine < model.least_cosine[c]))
            langs, scores, rejected = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs), pa.array(scores, pa.float64()), pa.array(rejected)],
                [*kept, "lang_pred", "score", "rejected"])

    schema = (StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double")
              .add("rejected", "boolean"))
    return docs.mapInArrow(predict, schema)


def languages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from labelled ones."""
    docs = read_table(spark, folder, "documents")
    return (identify(docs.select("doc_id", "text"), learn(docs))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"))
