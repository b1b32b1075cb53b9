from quarry.plans import words as W
from tests.helpers import bag, frame, rows

WORDS = [("house", 100), ("hot", 80), ("Hour", 500), ("hole", 81), ("hot", 99), ("ho", None),
         ("thé", 499), ("x", 0), ("y", 12000)]


def test_prefix_stats_and_near_max(spark):
    df = frame(spark, "word_frequencies", WORDS)
    assert rows(W.prefix_stats(df, "ho")) == [(5, 100)]
    # 0.8 * 100 = 80: a frequency of exactly 80 is not above it
    assert bag(W.near_max_words(df, "ho")) == [("hole", 81), ("hot", 99), ("house", 100)]
    assert rows(W.prefix_stats(df, "zz")) == [(0, None)]
    assert rows(W.near_max_words(df, "zz")) == []


def test_histogram_bands(spark):
    df = frame(spark, "word_frequencies", WORDS)
    assert bag(W.frequency_histogram(df)) == [
        ("Group 0", 4), ("Group 1", 1), ("Group 4", 1), ("Group 5", 2)]
