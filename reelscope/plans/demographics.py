"""Who rates: activity and propensity by the raters' age and gender.

The ratings feed is first reduced to one count per user_id (partial
aggregation in every task, so a busy rater costs one row per task), and
only those per-user counts meet the users table. The joins therefore see
at most one row per rater, however skewed the feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.calendar import utc_year
from reelscope.operators.ranking import asc_nulls_last, desc_nulls_last, top_k
from reelscope.operators.shares import share_of_total

DEMOGRAPHIC = ["age", "gender"]


def _ratings_per_user(ratings: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return ratings.groupBy("user_id", *extra_keys).agg(F.count(F.lit(1)).alias("n"))


def count_by_demographic(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Activity rows per (age, gender), as counted over the users-ratings full outer join.

    A rating by a known user counts for that user's group; a rating by an
    unknown user counts for (NULL, NULL); a user without ratings counts
    once for their own group. Columns: age, gender, n_rows.
    """
    return count_by_demographic_from_user_counts(users, _ratings_per_user(ratings))


def count_by_demographic_from_user_counts(users: DataFrame, per_user: DataFrame) -> DataFrame:
    """`count_by_demographic` over ratings already counted per user_id (column `n`)."""
    u = users.select("user_id", *DEMOGRAPHIC).alias("u")
    p = per_user.alias("p")
    joined = u.join(p, F.col("u.user_id") == F.col("p.user_id"), "full")
    activity = F.when(F.col("u.user_id").isNull(), F.col("p.n")).otherwise(F.coalesce(F.col("p.n"), F.lit(1)))
    return joined.groupBy(F.col("u.age").alias("age"), F.col("u.gender").alias("gender")).agg(
        F.sum(activity).cast("long").alias("n_rows")
    )


def demographic_shares(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every (age, gender) group with its activity rows, share and share rounded half up."""
    return share_of_total(count_by_demographic(users, ratings), "n_rows", rounded_col="share_rounded")


def demographic_activity(users: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k (age, gender) groups with the most rating activity and their share of it.

    Shares are computed over all groups before the limit. Columns: rank,
    age, gender, n_rows, share, share_rounded.
    """
    return top_demographic_groups(count_by_demographic(users, ratings), k)


def top_demographic_groups(counts: DataFrame, k: int = 10) -> DataFrame:
    """Shares and top k of (age, gender, n_rows) activity counts."""
    groups = share_of_total(counts, "n_rows", rounded_col="share_rounded")
    order = [desc_nulls_last("n_rows"), asc_nulls_last("age"), asc_nulls_last("gender")]
    ranked = top_k(groups, order, k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "age", "gender", "n_rows", "share", "share_rounded")


def demographic_activity_by_year(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows per (UTC year, age, gender) and each group's share of its year.

    Ratings without a time are left out; unknown users count as (NULL, NULL).
    """
    timed = ratings.where(F.col("ts").isNotNull()).withColumn("year", utc_year("ts"))
    per_user_year = _ratings_per_user(timed, ("year",))
    joined = per_user_year.join(users.select("user_id", *DEMOGRAPHIC), "user_id", "left")
    groups = joined.groupBy("year", *DEMOGRAPHIC).agg(F.sum("n").cast("long").alias("n_rows"))
    out = share_of_total(groups, "n_rows", within=["year"])
    return out.select(F.col("year").cast("int").alias("year"), "age", "gender", "n_rows", "share")


def demographic_rating_propensity(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (age, gender) group of users: how many rate at all and how much.

    Columns: age, gender, n_users, n_active, n_ratings, active_share,
    ratings_per_user. Ratings by unknown users count nowhere.
    """
    per_user = _ratings_per_user(ratings)
    joined = users.select("user_id", *DEMOGRAPHIC).join(per_user, "user_id", "left")
    groups = joined.groupBy(*DEMOGRAPHIC).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count("n").alias("n_active"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
    )
    return groups.select(
        *DEMOGRAPHIC,
        "n_users",
        "n_active",
        "n_ratings",
        (F.col("n_active") / F.col("n_users")).alias("active_share"),
        (F.col("n_ratings") / F.col("n_users")).alias("ratings_per_user"),
    )
