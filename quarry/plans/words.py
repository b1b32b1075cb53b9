"""Word-frequency statistics over (word, freq) rows: prefix counts, words near the
prefix maximum and a histogram of frequency bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import band_label, capped_band
from quarry.operators.ranking import with_ranks
from quarry.sources.sinks import delivers, print_rows, write_text
from quarry.sources.tables import read_table

# Prefix used when none is given.
DEFAULT_PREFIX = "ho"


def prefix_words(words: DataFrame, prefix: str) -> DataFrame:
    """Rows whose word starts with ``prefix`` (case-sensitive); pushed into the scan."""
    return words.where(F.col("word").startswith(prefix))


def prefix_stats(words: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Number of prefix rows and their greatest known frequency, in one pass."""
    return prefix_words(words, prefix).agg(F.count(F.lit(1)).alias("n_words"),
                                           F.max("freq").alias("max_freq"))


def near_max_words(words: DataFrame, prefix: str = DEFAULT_PREFIX,
                   ratio: float = 0.8) -> DataFrame:
    """Prefix rows whose frequency is above ``ratio`` times the prefix maximum.

    The maximum is a scalar subquery, evaluated once and used as a constant in the
    filter, so the job stays one lazy plan without a join.
    """
    selected = prefix_words(words, prefix).select("word", "freq")
    top = selected.agg(F.max("freq")).scalar()
    return selected.where(F.col("freq") > top * ratio)


def frequency_histogram(words: DataFrame, width: int = 100, last: int = 5) -> DataFrame:
    """Rows per frequency band of ``width``, with one open band from ``last * width`` up;
    empty bands are absent."""
    return (words.where(F.col("freq").isNotNull())
            .groupBy(band_label(capped_band("freq", width, last)).alias("grp"))
            .agg(F.count(F.lit(1)).alias("words")))


def word_coverage(words: DataFrame) -> DataFrame:
    """Every word with its rank by frequency and the share of the text that it and all words
    before it cover, to choose the size of a vocabulary. A word's rows are added up; words
    without a known frequency above 0 are left out, equal ones are ranked by word."""
    counted = words.groupBy("word").agg(F.sum("freq").alias("freq")).where("freq > 0")
    ranked = with_ranks(counted, [F.col("freq").desc(), F.col("word")], "freq")
    return ranked.select("word", "freq", "rank", (F.col("running") / F.col("total")).alias("coverage"))


def write_near_max_words(result: DataFrame, path: str) -> None:
    """The words as text; their number is printed."""
    write_text(result, path)
    print("words near the maximum:", result.count())


def _words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_frequencies")


@delivers(print_rows)
def prefix_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return prefix_stats(_words(spark, folder))


@delivers(write_near_max_words)
def near_max_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return near_max_words(_words(spark, folder))


@delivers()
def frequency_histogram_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return frequency_histogram(_words(spark, folder))


def word_coverage_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_coverage(_words(spark, folder))


# DuckDB SQL of the results over a view named word_frequencies, default parameters.

PREFIX_STATS_SQL = """
SELECT count(*) AS n_words, max(freq) AS max_freq FROM word_frequencies
WHERE starts_with(word, 'ho')
"""

NEAR_MAX_WORDS_SQL = """
SELECT word, freq FROM word_frequencies
WHERE starts_with(word, 'ho')
  AND freq > 0.8 * (SELECT max(freq) FROM word_frequencies WHERE starts_with(word, 'ho'))
"""

FREQUENCY_HISTOGRAM_SQL = """
SELECT 'Group ' || CAST(least(floor(freq / 100), 5) AS BIGINT) AS grp, count(*) AS words
FROM word_frequencies WHERE freq IS NOT NULL GROUP BY 1
"""

WORD_COVERAGE_SQL = """
WITH w AS (SELECT word, sum(freq)::BIGINT AS freq FROM word_frequencies GROUP BY word HAVING sum(freq) > 0)
SELECT word, freq, row_number() OVER o AS rank, (sum(freq) OVER o)::DOUBLE / (sum(freq) OVER ())::DOUBLE AS coverage
FROM w WINDOW o AS (ORDER BY freq DESC, word ROWS UNBOUNDED PRECEDING)
"""
