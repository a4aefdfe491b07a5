"""Ratings for every combination of year, season, age and gender, with all subtotals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.calendar import utc_season, utc_year
from reelscope.functions.ratings import whole_stars

ROWS_PER_TASK = 500_000
_SUMS = ["n_rows", "n_users", "n_stars", "sum_stars"]


def segment_rating_cube(ratings: DataFrame, users: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows, distinct raters and mean stars for all 16 subsets of the four dimensions.

    by_year, by_season, by_age and by_gender tell a dimension that is left out
    from one whose value is null. The feed is reduced once, to a row per
    user, year and season. Distinct raters need care only there: for each subset
    of the two time dimensions a user becomes one row, and since a user has one
    age and one gender, raters simply add up over these. More ratings are dealt to
    more tasks, so none has to remember more users than with few ratings.
    """
    parts = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(ratings.count() / rows_per_task))
    per_user = ratings.select("user_id", utc_year("ts").alias("year"), utc_season("ts").alias("season"), whole_stars("rating").alias("stars"))
    per_user = per_user.repartition(parts, "user_id", "year", "season").groupBy("user_id", "year", "season").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("stars").alias("n_stars"), F.sum("stars").alias("sum_stars")
    )
    # All of a user's rows are in one task from here on: the subsets of time need no further exchange.
    subsets = F.array(*[F.struct(F.lit(by_year).alias("by_year"), F.lit(by_season).alias("by_season")) for by_year in (True, False) for by_season in (True, False)])
    time = ["by_year", "by_season", "year", "season"]
    over_time = (
        per_user.repartition(parts, "user_id").select("*", F.inline(subsets))
        .withColumns({"year": F.when(F.col("by_year"), F.col("year")), "season": F.when(F.col("by_season"), F.col("season"))})
        .groupBy("user_id", *time)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_stars").alias("n_stars"), F.sum("sum_stars").alias("sum_stars"))
    )
    segments = (
        over_time.join(users.select("user_id", "age", "gender"), "user_id", "left")
        .groupBy(*time, "age", "gender")
        .agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_users"), F.sum("n_stars").alias("n_stars"), F.sum("sum_stars").alias("sum_stars"))
    )
    own, age, gender = [F.col(name) for name in time], F.col("age"), F.col("gender")
    cube = segments.groupingSets([[*own, age, gender], [*own, age], [*own, gender], own], *own, age, gender).agg(
        (F.grouping("age") == 0).alias("by_age"), (F.grouping("gender") == 0).alias("by_gender"), *[F.sum(name).alias(name) for name in _SUMS]
    )
    mean = F.try_divide(F.col("sum_stars").cast("double"), F.col("n_stars"))
    return cube.select("by_year", "by_season", "by_age", "by_gender", "year", "season", "age", "gender", "n_rows", "n_users", mean.alias("avg_rating"))
