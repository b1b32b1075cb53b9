"""Finding credentials in documents with a ledger of what was scanned before.

A version of a document is known by the SHA-256 of its text. The ledger tells which rules, in
which version, have seen a text and what they found. A scan reads only pairs of a text and a
rule that it lacks, adds them, and joins the findings back to every document that has the text.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

# A private key runs to its END line if only headers, long chunks and a short rest lie between;
# a text that merely mentions both lines keeps its words. A key that was cut off runs over the key
# lines that follow, with real or written-out line breaks, or over long chunks if the line breaks
# were lost.
_BREAK = r"(?:\s|\\[nr])"
_HEADERS = rf"(?:{_BREAK}*(?:Proc-Type|DEK-Info):[^\S\n]*[^\s\\]+)*"
_BETWEEN = r"(?:\\[nr]|[^A-Za-z0-9+/=-]|-(?!----))++"
_END_LINE = r"-----END [A-Z ]*PRIVATE KEY-----"
# Nothing is tried twice (``++``), however long the text behind a key's first line is.
_WHOLE_KEY = (rf"{_HEADERS}(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}}+)*+(?:{_BETWEEN}[A-Za-z0-9+/=]{{1,15}}+){{0,2}}+"
              rf"(?:{_BETWEEN})?{_END_LINE}")
_CUT_OFF_KEY = (rf"{_HEADERS}"
                rf"(?:{_BREAK}+[A-Za-z0-9+/]{{24,}}=*(?:{_BREAK}+[A-Za-z0-9+/]+(?:==?|(?=\s*\Z)))?"
                r"|[^\S\n]*(?:\n|\\[nr])(?:\s|\\[nr]|>)*[A-Za-z0-9+/]+=*(?=[^\S\n]*(?:\n|\\[nr]|\Z)))*"
                rf"(?:(?:{_BREAK}|>)*{_END_LINE})?")
_KEY_BLOCK = rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_WHOLE_KEY}|{_CUT_OFF_KEY})"

# Base kinds come first; spans with the same start are listed in this order. A match counts
# if the given group is long enough; one that is too short still uses up its characters.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "key_block": (_KEY_BLOCK, 0, 1),
    "host_token": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
# A text without any of these cannot match the rule; looking for them is much faster.
HINTS = {"assign": ("passw", "secret", "token", "api"), "access": ("akia",), "key_block": ("-----begin",),
         "host_token": ("gh",), "web_token": ("eyj",)}
SPANS = "array<struct<kind:string,start:int,end:int>>"


def rule_versions(rules: dict[str, tuple[str, int, int]]) -> dict[str, str]:
    """A name per rule that changes whenever the rule does."""
    return {kind: f"{kind}:{hashlib.sha256(repr(rule).encode()).hexdigest()[:16]}" for kind, rule in rules.items()}


def find_spans(text: str, compiled: dict[str, tuple[re.Pattern, int, int]]) -> list[dict]:
    """Leftmost matches of each rule that do not overlap, by start, in code points."""
    lowered, found = text.lower(), []
    for order, (kind, (pattern, group, least)) in enumerate(compiled.items()):
        if kind in HINTS and not any(h in lowered for h in HINTS[kind]):
            continue
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _blob() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def scan_new_texts(docs: DataFrame, ledger: str, rules: dict[str, tuple[str, int, int]] | None = None) -> DataFrame:
    """Scan the texts with those rules that have not seen them yet, add the findings to the
    ledger, and return what these rules found: blob and spans, for texts with any. ``ledger`` is
    a folder on shared storage. Two scans at once may both add a text; it counts once."""
    rules = rules or RULES
    spark, versions = docs.sparkSession, rule_versions(rules)
    schema = f"blob binary, rules array<string>, spans {SPANS}"
    current = F.array(*map(F.lit, versions.values()))
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    texts = docs.select(_blob().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        seen = (spark.read.schema(schema).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
                .where(F.col("rule").isin(*versions.values())).groupBy("blob").agg(F.collect_set("rule").alias("seen")))
        unseen = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
        texts = texts.join(seen, "blob", "left").select("blob", "text", unseen.alias("rules")).where(F.size("rules") > 0)
    else:
        texts = texts.withColumn("rules", current)

    def scan(batches):
        # ASCII: other letters that fold to these must not match.
        compiled = {kind: (re.compile(p, re.ASCII), group, least) for kind, (p, group, least) in rules.items()}
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            spans = [find_spans(text, {kind: rule for kind, rule in compiled.items() if versions[kind] in unseen})
                     for text, unseen in zip(batch.column("text").to_pylist(), batch.column("rules").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(spans, kind)],
                                             ["blob", "rules", "spans"])

    texts.dropDuplicates(["blob"]).mapInArrow(scan, schema).write.mode("append").parquet(ledger)
    # Findings of other versions of a rule are left out, those of several scans are put together.
    version = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])
    valid = F.filter("spans", lambda s: F.array_contains("rules", version[s["kind"]]))
    place = F.create_map(*[F.lit(x) for pair in enumerate(rules) for x in reversed(pair)])
    in_order = F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans"))), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(place[a["kind"]] - place[b["kind"]]))
    return (spark.read.schema(schema).parquet(ledger).where(F.size("spans") > 0)
            .select("blob", valid.alias("spans")).where(F.size("spans") > 0)
            .groupBy("blob").agg(in_order.alias("spans")))


def with_spans(docs: DataFrame, ledger: str) -> DataFrame:
    """The documents with a column ``secret_spans`` from the ledger, empty if there are none."""
    found = scan_new_texts(docs, ledger).select(F.col("blob").alias("__blob"), F.col("spans").alias("secret_spans"))
    return (docs.withColumn("__blob", _blob()).join(found, "__blob", "left").drop("__blob")
            .withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(SPANS))))


def redact(text: Column | str, spans: Column | str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans share one."""
    text = F.col(text) if isinstance(text, str) else text

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, ledger: str) -> DataFrame:
    """Counts by base kind, a digest of the base spans and all spans of every document.
    A null text counts as empty and has no spans; repeated rows get the same findings."""
    base = F.filter("secret_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("secret_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return with_spans(docs.select("doc_id", "text"), ledger).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"))


def secret_spans_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, with a new ledger for the run."""
    return secret_spans(read_table(spark, folder, "documents"), new_run_dir(spark, "secret_ledger"))
