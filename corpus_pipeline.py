"""From raw documents to packed training windows.

Each stage works on all that the one before kept: documents in no known language go, one
document of each group of near-duplicates stays, documents that hold benchmark passages go,
secrets are blacked out, and the rest is packed. Stages are written as Parquet in the
shared folder named by spark.checkpoint.dir, so a restart or a lost executor never repeats
the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_leaks
from quarry.llm.language import identify, learn
from quarry.llm.packing import pack_documents
from quarry.llm.secrets import redact, with_spans
from quarry.llm.similarity_join import near_duplicate_groups
from quarry.session import new_run_dir
from quarry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or far from every known language."""
    return identify(docs, learn(docs)).where("NOT rejected").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of
    several rows with the same id and text."""
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return (docs.join(copies, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "__text"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; documents without any stay as they are."""
    found = with_spans(docs, new_run_dir(spark, "secret_ledger"))
    clean = found.withColumn("text", redact("text", "secret_spans"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what remains into windows of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", black_out_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
