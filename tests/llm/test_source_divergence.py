"""Divergences between sources against their SQL statement and odd rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from quarry.llm import source_divergence
from quarry.llm.source_divergence import SOURCE_DIVERGENCES_SQL, source_divergences

SCHEMA = "doc_id long, text string, lang string, source string, term string, counts string"


def expected(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(SOURCE_DIVERGENCES_SQL).fetchall())


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_sql_over_documents(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = found(source_divergence.source_divergences_from_tables(spark, folder))
    assert got == expected(f"{folder}/documents.parquet") and len(got) > 1000


def test_odd_rows_equal_sql(spark, scratch, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 64)
    texts = ["One two THREE été Été", None, "", "12 34 !?", "one-one_one two", "ÀB c one", "x" * 300 + " two one"]
    rows = [(i, texts[i % 7], ["en", "fr", None][i % 3], ["a", "b", None, ""][i % 4], "clash", "clash") for i in range(170)]
    rows += [rows[0]] * 12 + [(900, "lonely words", "xx", "only", None, None), (901, None, "yy", "p", None, None),
                              (902, "word", "yy", "q", None, None)]
    path = f"{scratch}/documents.parquet"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    got = found(source_divergences(spark.read.parquet(path)))
    assert got == expected(f"{path}/*.parquet")
    assert ("yy", "p", "pair", "q", 0, 1) in got and not any(r[0] == "xx" for r in got)


def test_no_documents(spark):
    assert source_divergences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_great_totals():
    import numpy as np
    counts, totals = np.array([10**14 + 7, 3, 10**15]), np.array([10**15 - 1, 10**15, 10**15])
    assert source_divergence._shares(counts, totals).tolist() == [
        1 + 10**9 * c // t for c, t in zip(counts.tolist(), totals.tolist())]
