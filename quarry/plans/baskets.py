"""Review-basket jobs over product reviews: baskets per user, products reviewed
together, per-product summaries and repeated reviews.

A user's *basket* is the set of distinct products the user reviewed. A pair (a, b),
a < b in binary string order, is counted once per user whose basket holds both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.sinks import delivers, print_rows
from quarry.sources.tables import read_table
from quarry.sources.text import read_reviews_csv

# Basket items handled per pairing task. A user with a basket larger than this has the
# left side of its self-join split into ceil(size / chunk) salted parts, so one heavy
# reviewer's pairs are produced by many tasks instead of one.
DEFAULT_PAIR_CHUNK = 128


def basket_items(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) with both known.

    Both sides of the pair self-join start from this same plan, so Spark computes and
    shuffles the deduplicated items once and reuses that exchange for the other side.
    """
    return (reviews.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id").distinct())


def user_baskets(reviews: DataFrame) -> DataFrame:
    """Per user, the sorted list of distinct products reviewed."""
    return (reviews.groupBy("user_id")
            .agg(F.sort_array(F.collect_set("product_id")).alias("products")))


def _pairs(items: DataFrame, chunk: int) -> DataFrame:
    """(user_id, product_a, product_b) for every pair inside every basket.

    The self-join is on (user, salt). A basket of n items gets s = ceil(n / chunk) salts:
    each left item takes one salt from its hash, each right item is copied to all s
    salts. Every pair is still produced exactly once, and the work of a heavy basket is
    split over s join keys, so the join tasks stay balanced.
    """
    sizes = items.groupBy("user_id").agg(F.count(F.lit(1)).alias("__size"))
    # A heavy reviewer's items meet in one task for the join with the size; they leave it
    # before they are copied, so the copying is spread as well.
    salted = items.join(sizes, "user_id").repartition("user_id", "product_id").withColumn(
        "__salts", F.greatest(F.lit(1), F.ceil(F.col("__size") / F.lit(chunk))).cast("int"))
    left = salted.select("user_id", F.col("product_id").alias("product_a"),
                         F.pmod(F.xxhash64("product_id"), F.col("__salts")).cast("int").alias("__salt"))
    right = salted.select("user_id", F.col("product_id").alias("product_b"),
                          F.explode(F.sequence(F.lit(0), F.col("__salts") - 1)).alias("__salt"))
    return (left.join(right, ["user_id", "__salt"])
            .where(F.col("product_a") < F.col("product_b"))
            .select("user_id", "product_a", "product_b"))


def pair_counts(reviews: DataFrame, chunk: int = DEFAULT_PAIR_CHUNK) -> DataFrame:
    """Every product pair reviewed together, with the number of users who did."""
    return (_pairs(basket_items(reviews), chunk).groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("n")))


def _frequent_pair_counts(reviews: DataFrame, min_count: int, chunk: int) -> DataFrame:
    items = basket_items(reviews)
    if min_count > 1:
        # A pair cannot reach min_count users if either product has fewer users, so those
        # products are dropped before pairing; the surviving counts are unchanged.
        popular = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__users"))
                   .where(F.col("__users") >= min_count).select("product_id"))
        items = items.join(popular, "product_id", "left_semi")
    return (_pairs(items, chunk).groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def frequent_pairs(reviews: DataFrame, min_count: int = 2,
                   chunk: int = DEFAULT_PAIR_CHUNK) -> DataFrame:
    """Pairs reviewed together by at least ``min_count`` users, most frequent first,
    then by product_a and product_b."""
    return _frequent_pair_counts(reviews, min_count, chunk).orderBy(
        F.col("n").desc(), "product_a", "product_b")


def top_pairs(reviews: DataFrame, k: int = 10, min_count: int = 2,
              chunk: int = DEFAULT_PAIR_CHUNK) -> DataFrame:
    """The first k frequent pairs (a top-k without a full sort)."""
    return frequent_pairs(reviews, min_count, chunk).limit(k)


def product_review_stats(reviews: DataFrame) -> DataFrame:
    """Per product: distinct reviews, distinct reviewers and mean score of distinct
    reviews. Copies of a review (same id) count once."""
    distinct_reviews = reviews.select("id", "product_id", "user_id", "score").distinct()
    return distinct_reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("user_id").alias("users"),
        F.avg("score").alias("mean_score"))


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """(user, product) pairs reviewed under two or more distinct review ids."""
    return (reviews.select("id", "user_id", "product_id").distinct()
            .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("reviews"))
            .where(F.col("reviews") >= 2))


def review_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per product: reviews with consistent helpfulness votes (0 <= helpful <= total,
    total > 0), the share of helpful votes among them, and the number of reviews whose
    helpful count exceeds their total (left out of the share). Copies count once."""
    distinct_reviews = reviews.select("id", "product_id", "helpfulness_numerator",
                                      "helpfulness_denominator").distinct()
    num, den = F.col("helpfulness_numerator"), F.col("helpfulness_denominator")
    consistent = (den > 0) & (num >= 0) & (num <= den)
    return distinct_reviews.groupBy("product_id").agg(
        F.count_if(consistent).alias("rated_reviews"),
        F.try_divide(F.sum(F.when(consistent, num)), F.sum(F.when(consistent, den)))
        .cast("double").alias("helpful_share"),
        F.count_if(num > den).alias("inconsistent_reviews"))


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_reviews")


def user_baskets_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return user_baskets(_reviews(spark, folder))


def pair_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pair_counts(_reviews(spark, folder))


def frequent_pairs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_pairs(_reviews(spark, folder))


def top_pairs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_pairs(_reviews(spark, folder))


def pair_counts_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Pair counts of a headed CSV export of reviews."""
    return pair_counts(read_reviews_csv(spark, path))


@delivers()
def frequent_pairs_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Frequent pairs of a headed CSV export of reviews, also written as text."""
    return frequent_pairs(read_reviews_csv(spark, path))


@delivers(print_rows)
def top_pairs_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The top pairs of a headed CSV export of reviews, also printed."""
    return top_pairs(read_reviews_csv(spark, path))


def product_review_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_review_stats(_reviews(spark, folder))


def review_helpfulness_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return review_helpfulness(_reviews(spark, folder))


def repeated_reviews_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_reviews(_reviews(spark, folder))


# DuckDB SQL of the results over a view named product_reviews, default parameters.

USER_BASKETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT product_id)) AS products FROM product_reviews
GROUP BY user_id
"""

_ITEMS = "SELECT DISTINCT user_id, product_id FROM product_reviews"

PAIR_COUNTS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
FROM ({_ITEMS}) a JOIN ({_ITEMS}) b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

FREQUENT_PAIRS_SQL = f"""
SELECT * FROM ({PAIR_COUNTS_SQL}) WHERE n >= 2 ORDER BY n DESC, product_a, product_b
"""

TOP_PAIRS_SQL = FREQUENT_PAIRS_SQL.strip() + " LIMIT 10"

PRODUCT_REVIEW_STATS_SQL = """
WITH r AS (SELECT DISTINCT id, product_id, user_id, score FROM product_reviews)
SELECT product_id, count(*) AS reviews, count(DISTINCT user_id) AS users,
       avg(score)::DOUBLE AS mean_score
FROM r GROUP BY product_id
"""

REPEATED_REVIEWS_SQL = """
SELECT user_id, product_id, count(DISTINCT id) AS reviews FROM product_reviews
GROUP BY user_id, product_id HAVING count(DISTINCT id) >= 2
"""

REVIEW_HELPFULNESS_SQL = """
WITH r AS (SELECT DISTINCT id, product_id, helpfulness_numerator AS num,
                  helpfulness_denominator AS den FROM product_reviews)
SELECT product_id,
       count(*) FILTER (WHERE den > 0 AND num >= 0 AND num <= den) AS rated_reviews,
       (sum(num) FILTER (WHERE den > 0 AND num >= 0 AND num <= den))::DOUBLE
         / (sum(den) FILTER (WHERE den > 0 AND num >= 0 AND num <= den)) AS helpful_share,
       count(*) FILTER (WHERE num > den) AS inconsistent_reviews
FROM r GROUP BY product_id
"""
