"""Which movies are liked together, as rules mined from each rater's liked movies."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.plans.quality import latest_rating_per_pair

RULES_SCHEMA = "liked array<bigint>, also_liked bigint, n_users bigint, confidence double, lift double"


def movies_liked_together(ratings: DataFrame, min_share: str = "0.05", liked_from: int = 4) -> DataFrame:
    """Rules 'who likes these movies also likes that one' from all sets of movies that enough users like together.

    A user likes a movie whose current rating has at least `liked_from` stars. A
    set counts if at least `min_share` (a decimal number as text) of all users in
    the feed like every movie in it; sets have any size. Movies that too few users
    like are dropped before the users' lists are built, which keeps these short.
    """
    spark = ratings.sparkSession
    n_users = ratings.select("user_id").distinct().count()
    least = max(1, ceil(Fraction(min_share) * n_users))
    likes = latest_rating_per_pair(ratings).where(F.col("stars") >= liked_from).select("user_id", "movie_id")
    popular = likes.groupBy("movie_id").count().where(F.col("count") >= least).select("movie_id")
    lists = likes.join(popular, "movie_id").groupBy("user_id").agg(F.collect_list("movie_id").alias("items")).persist()
    n_lists = lists.count()
    if not n_lists:
        return spark.createDataFrame([], RULES_SCHEMA)
    # The miner rounds its share of the lists up to a whole number of users, here to `least`.
    found = FPGrowth(minSupport=(least - 0.5) / n_lists).fit(lists).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_users")).persist()
    rules = sets.where(F.size("items") > 1).select("items", "n_users", F.explode("items").alias("also_liked"))
    rules = rules.withColumn("liked", F.array_remove("items", F.col("also_liked")))
    before = sets.select(F.col("items").alias("liked"), F.col("n_users").alias("n_before"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also_liked"), F.col("n_users").alias("n_single"))
    confidence = F.col("n_users") / F.col("n_before")
    return (
        rules.join(before, "liked")
        .join(single, "also_liked")
        .select("liked", "also_liked", "n_users", confidence.alias("confidence"), (confidence / (F.col("n_single") / n_users)).alias("lift"))
    )
