"""Exact token counts at every prefix of a text.

The count at each word end is the count at the word end before it plus the word's own
tokens. With the counts stored, questions such as "how many tokens has this prefix" and
"where must this text be cut to fit a budget" are look-ups; nothing is encoded again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import id_and_text, slices
from quarry.llm.tokens import default_tokenizer, encoder
from quarry.sources.tables import read_table

_WORD = re.compile(r"\S+")
_FIELDS = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
           ("fit_chars", pa.int64())]
_PREFIXES = [("prefix_ends", pa.list_(pa.int32())), ("prefix_tokens", pa.list_(pa.int32()))]


def prefix_token_counts(docs: DataFrame, budget: int, tokenizer: str | None = None,
                        keep_prefixes: bool = False) -> DataFrame:
    """Token counts of every document by its prefixes.

    Returns doc_id, n_bytes, n_tokens and fit_chars, the code points of the longest prefix
    ending at a word end (or the whole text) that has at most ``budget`` tokens. With
    ``keep_prefixes`` also prefix_ends and prefix_tokens: each word end, in code points,
    and the tokens up to it. A null text counts as empty: no bytes, no tokens and empty
    lists. A text whose words may not encode on their own (rare characters, special tokens)
    is encoded once as a whole, and its prefixes are counted by where the tokens lie.
    """
    path = tokenizer or default_tokenizer()
    fields = _FIELDS + (_PREFIXES if keep_prefixes else [])
    schema = pa.schema(fields)

    def count(batches):
        coder = encoder(path)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            words = [t.split() if coder.splits(t) else None for t in texts]
            ids_of = coder.by_word([w for w in words if w]).__getitem__
            rows = []
            for text, parts in zip(texts, words):
                ends = None
                if parts is None:
                    ends = [m.end() for m in _WORD.finditer(text)]
                    total, totals = coder.prefix_counts(text, ends)
                else:
                    totals = np.cumsum(np.fromiter(map(len, map(ids_of, parts)), np.int64, len(parts))) // 4
                    total = int(totals[-1]) if len(totals) else 0
                if ends is None and (keep_prefixes or total > budget):
                    ends = [m.end() for m in _WORD.finditer(text)]
                fits = int(np.searchsorted(totals, budget, "right"))
                fit = len(text) if total <= budget else ends[fits - 1] if fits else 0
                rows.append((len(text.encode()), total, fit, ends, totals.tolist() if keep_prefixes else None))
            columns = [batch.column("doc_id"), *map(list, zip(*rows))][:len(fields)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) if isinstance(c, list) else c for c, (_, t) in zip(columns, fields)],
                schema=schema)

    lists = ", prefix_ends array<int>, prefix_tokens array<int>" if keep_prefixes else ""
    return id_and_text(docs).mapInArrow(
        count, f"doc_id long, n_bytes long, n_tokens long, fit_chars long{lists}")


def tokens_before(chars: Column | int) -> Column:
    """Tokens of the words that end within the first ``chars`` code points, from stored counts."""
    within = F.size(F.filter("prefix_ends", lambda end: end <= chars))
    return F.when(within > 0, F.element_at("prefix_tokens", within)).otherwise(0)


def token_counts_from_tables(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counted = prefix_token_counts(read_table(spark, folder, "documents"), limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                          "fit_chars")
