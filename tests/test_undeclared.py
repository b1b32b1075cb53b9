"""Column types found in delimited files, on made-up fields that are easily mistaken."""

from __future__ import annotations

import os

from quarry.plans.ingest import load_undeclared


def test_types_come_from_every_field(spark, scratch):
    head = ["small", "large", "too_large", "mixed", "time", "no_time", "text", "none", "exp"]
    rows = [["1", "1", "1", "1", "2025-03-30 02:30:00", "2025-02-30 00:00:00", '"a\tb ""c""\nd"', "", "1e5"]] * 3000
    rows += [["-2147483648", "2147483648", "9223372036854775808", "1.5", "", "2025-02-03 00:00:00", '""', "", ".5"],
             ["", "", "", "", "", "", "", "", ""]]
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/a.tsv", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join("\t".join(r) for r in [head, *rows]) + "\n")
    got = load_undeclared(spark, {"a": f"{scratch}/in/a.tsv"}, f"{scratch}/tables").collect()
    assert [tuple(r)[:4] for r in got] == [("a", i, name, kind) for i, (name, kind) in enumerate(zip(head, [
        "INT", "BIGINT", "DOUBLE", "DOUBLE", "TIMESTAMP", "STRING", "STRING", "STRING", "DOUBLE"]), 1)]
    assert [r["empty_fields"] for r in got] == [1, 1, 1, 1, 2, 1, 1, 3002, 1]
    table = spark.read.parquet(f"{scratch}/tables/a.parquet")
    assert [t for _, t in table.dtypes] == ["int", "bigint", "double", "double", "timestamp", "string", "string", "string", "double"]
    assert table.where("text = 'a\tb \"c\"\nd'").count() == 3000
