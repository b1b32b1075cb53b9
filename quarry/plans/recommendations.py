"""What goes together: association rules between products, and movies to watch next."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.tables import read_table, stored


def product_association_rules(reviews: DataFrame, min_holders: int = 5, min_share: float = 0.005,
                              min_confidence: float = 0.2) -> DataFrame:
    """Rules 'who reviewed these products also reviewed that one', for sets of any size.

    Frequent sets come from parallel FP-growth over the users' baskets. A set needs
    ``min_holders`` users that are also ``min_share`` of all. The result has the sorted
    antecedent, the consequent, the users holding all of them, the rule's confidence and
    its lift over the consequent's share of all users.
    """
    folder = new_run_dir(reviews.sparkSession, "product_association_rules")
    baskets = stored(reviews.where("user_id IS NOT NULL AND product_id IS NOT NULL")
                     .groupBy("user_id").agg(F.collect_set("product_id").alias("items")), f"{folder}/baskets")
    users = baskets.count()
    if users == 0:
        return reviews.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, holders long, confidence double, "
                "lift double")
    # Half a user below the bound, so that rounding cannot move it.
    bound = max(min_holders - 0.5, min_share * users - 1e-6)
    model = FPGrowth(itemsCol="items", minSupport=min(bound / users, 1.0)).fit(baskets)
    sets = stored(model.freqItemsets.where(F.col("freq") >= bound)
                  .select(F.sort_array("items").alias("items"), F.col("freq").alias("holders")), f"{folder}/sets")
    rules = (sets.where(F.size("items") > 1)
             .select("items", "holders", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"),
                     "consequent", "holders"))
    whole = sets.select(F.col("items").alias("antecedent"), F.col("holders").alias("__with"))
    single = (sets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("consequent"), F.col("holders").alias("__all")))
    confidence = F.col("holders") / F.col("__with")
    return (rules.join(whole, "antecedent").where(confidence >= min_confidence)
            .join(single, "consequent")
            .select("antecedent", "consequent", "holders", confidence.alias("confidence"),
                    (confidence / (F.col("__all") / F.lit(users))).alias("lift")))


def movie_recommendations(watched: DataFrame, movies: DataFrame, top: int = 10) -> DataFrame:
    """Unseen movies for every user with two or more, best first, beside the movie held out.

    The movie a user started last is hidden from learning, so that a hit can be counted.
    Unseen movies are ranked by their viewers times the user's share of views in their
    genre. Within a genre that is the order of the viewers, so the best of a genre in which
    the user has seen n movies are among its n + ``top`` most watched. A movie of any other
    genre must be among the most watched of all to come before those.
    """
    catalogue = movies.groupBy("movie_id").agg(F.min("genre").alias("genre"))
    first = (watched.join(catalogue, "movie_id")
             .groupBy("user_id", "movie_id", "genre").agg(F.min("start_time").alias("started")))
    latest = Window.partitionBy("user_id").orderBy(F.col("started").desc(), "movie_id")
    ordered = stored(first.withColumn("__n", F.row_number().over(latest))
                     .withColumn("__held", (F.col("__n") == 1) & (F.count(F.lit(1)).over(
                         Window.partitionBy("user_id")) > 1)),
                     new_run_dir(first.sparkSession, "movie_recommendations"))
    seen = ordered.where("NOT __held")
    held = ordered.where("__held").select("user_id", F.col("movie_id").alias("held_out"))
    users = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("__seen")).join(
        held.select("user_id"), "user_id", "left_semi")
    taste = (seen.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("__liked"))
             .join(held.select("user_id"), "user_id", "left_semi"))
    most = users.agg(F.max("__seen")).first()[0] or 0
    viewers = seen.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("__viewers"))
    by_viewers = [F.col("__viewers").desc(), F.col("movie_id")]
    popular = (viewers.orderBy(*by_viewers).limit(most + top)
               .withColumn("__place", F.row_number().over(Window.orderBy(*by_viewers))))
    of_genre = (viewers.withColumn("__place", F.row_number().over(
        Window.partitionBy("genre").orderBy(*by_viewers))).where(F.col("__place") <= most + top))

    def first_places(n: str) -> Column:
        return F.explode(F.sequence(F.lit(1), (F.col(n) + top).cast("int"))).alias("__place")

    candidate = ["user_id", "movie_id", "genre", "__viewers"]
    offered = (users.select("user_id", first_places("__seen")).join(popular, "__place").select(candidate)
               .union(taste.select("user_id", "genre", first_places("__liked"))
                      .join(of_genre, ["genre", "__place"]).select(candidate)).distinct()
               .join(seen.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
               .join(taste, ["user_id", "genre"], "left"))
    # One view more in every genre, so that no genre is ruled out.
    score = F.col("__viewers") * (F.coalesce("__liked", F.lit(0)) + 1)
    best = Window.partitionBy("user_id").orderBy(score.desc(), *by_viewers)
    return (offered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(held, "user_id").select("user_id", "rank", "movie_id", "held_out"))


def product_association_rules_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_association_rules(read_table(spark, folder, "product_reviews"))


def movie_recommendations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_recommendations(read_table(spark, folder, "watched_movies"),
                                 read_table(spark, folder, "movies"))
