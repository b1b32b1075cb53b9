"""Ranks over range partitions, and log jobs over text files."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators.ranking import with_ranks
from quarry.plans import logs, words
from quarry.sources.tables import read_table
from tests.helpers import bag, frame
from tests.oracle import assert_same_rows


def test_ranks_and_running_sums_equal_a_sorted_list(spark):
    draw = random.Random(2)
    rows = [(f"w{k}", draw.choice([1, 1, 1, 5, 900])) for k in range(5000)]    # long ties
    got = with_ranks(spark.createDataFrame(rows, "word string, n long").repartition(7), [F.col("n").desc(), F.col("word")], "n")
    want, running = [], 0
    for rank, (word, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        running += n
        want.append((word, n, rank, running, sum(n for _, n in rows)))
    assert sorted(map(tuple, got.select("word", "n", "rank", "running", "total").collect()), key=lambda r: r[2]) == want


def test_coverage_of_odd_words(spark):
    rows = [("a", 3), ("a", 3), ("b", 6), ("A", None), ("c", 0), ("é", 1), ("d", -1), (" b", 7)]
    got = bag(words.word_coverage(frame(spark, "word_frequencies", rows)))
    assert got == sorted([(" b", 7, 1, 7 / 20), ("a", 6, 2, 13 / 20), ("b", 6, 3, 19 / 20), ("é", 1, 4, 1.0)], key=repr)
    assert words.word_coverage(frame(spark, "word_frequencies", [])).collect() == []


def test_log_jobs_read_text_files(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    read_table(spark, folder, "access_log").write.text(f"{scratch}/log")
    for job, sql in ((logs.log_search_from_text, logs.LOG_SEARCH_SQL), (logs.log_distinct_clients_from_text, logs.LOG_DISTINCT_CLIENTS_SQL),
                     (logs.access_log_without_crawlers_from_text, logs.ACCESS_LOG_WITHOUT_CRAWLERS_SQL)):
        assert assert_same_rows(job(spark, f"{scratch}/log"), folder, sql)


def test_crawlers_lose_all_their_lines(spark):
    lines = ["1.1.1.1 - - x", " 1.1.1.1 - lumasearchBOT", "1.1.1.1 - - x", "2.2.2.2 - y", "2.2.2.2 - y", "", "-", "only text"]
    kept = logs.without_crawlers(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(r[0] for r in kept.collect()) == sorted(lines[3:])
    assert bag(logs.without_crawlers(kept)) == bag(kept)
