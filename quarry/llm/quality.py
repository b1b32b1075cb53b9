"""Quality rules for documents, applied as a short-circuit cascade.

A sample tells what share of documents each rule rejects and what it costs. The rules then
run in the order of rejection per cost, and a document leaves at the first one it fails.
The order changes the work, never which documents are kept. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    # Evaluates the value once, however often the lambdas inside ``use`` look at it.
    return F.transform(F.array(value), use)[0]


def words_of(text: Column | str) -> Column:
    """Words between ASCII blanks; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def repeated_words(words: Column | str, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows that occur twice or more in the text, first ones included."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.coalesce(
            F.least(F.lit(window), F.get(starts, i + 1) - at), F.lit(window)).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def again(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        starts = F.transform(ordered, lambda w, i: F.when(
            same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1)), w["p"]))
        return _let(F.sort_array(F.array_compact(starts)), covered)

    def count(hashes: Column) -> Column:
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.when(unique, F.lit(0).cast("long")).otherwise(_let(F.sort_array(placed), again))

    def windows(hashed: Column) -> Column:
        return F.transform(F.slice(hashed, 1, F.size(hashed) - (window - 1)),
                           lambda _, i: F.xxhash64(F.slice(hashed, i + 1, window)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, F.lit(0).cast("long")).otherwise(
        _let(_let(hashed, windows), count))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, text and the counts that the rules read. A null text counts as empty."""
    visible = lambda text: F.translate(text, BLANKS, "")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: visible(line) != "")
    return (docs.select("doc_id", text.alias("text"))
            .withColumns({"words": words_of("text"), "lines": lines})
            .select("doc_id", "text", "words",
                    F.size("words").cast("long").alias("n_words"),
                    F.length(visible("text")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words("words").alias("n_repeat_words")))


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document: a condition over the columns of ``measure``."""

    name: str
    fails: Callable[[], Column]


def standard_rules() -> list[Rule]:
    """Rejects text overloaded with symbols, repeated lines, odd word lengths or non-words."""
    lettered = lambda: F.size(F.filter("words", lambda w: w.rlike("\\p{L}")))
    return [
        Rule("letters", lambda: 10 * lettered() < 7 * F.col("n_words")),
        Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("word_length", lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
    ]


def order_rules(measured: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected share per second, both taken from the first ``sample_rows`` rows."""

    def timed(flag: Column) -> tuple[float, float]:
        start = time.perf_counter()
        flags = [r[0] for r in measured.select(flag.alias("flag")).limit(sample_rows).collect()]
        return sum(map(bool, flags)) / max(1, len(flags)), time.perf_counter() - start

    timed(F.col("n_words") < 0)  # compiles what all rules share
    _, reading = timed(F.col("n_words") < 0)
    rates = {}
    for rule in rules:
        rejected, seconds = timed(rule.fails())
        rates[rule.name] = rejected / max(seconds - reading, 1e-3)
    return sorted(rules, key=lambda rule: -rates[rule.name])


def assess_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Counts and verdict per document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 20 words, or over 30 % of them in repeated windows) and kept. The
    rules see only documents that pass the base test. A null or empty text has no words,
    so it fails. Repeated rows are judged alike.
    """
    measured = measure(docs)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passed = F.lit(True)
    for rule in reversed(order_rules(measured, rules or standard_rules())):
        passed = F.when(rule.fails(), False).otherwise(passed)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base_failed.alias("base_failed"),
                           F.when(base_failed, False).otherwise(passed).alias("kept"))


def document_quality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return assess_quality(read_table(spark, folder, "documents"))
