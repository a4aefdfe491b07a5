"""Volume and behaviour over time: per month, per movie, per rater, per cohort.

All of these are grouped aggregations of the ratings feed with partial
aggregation before the shuffle. Distinct counts go through Spark's
two-level distinct aggregation (first by group and value, then by group),
so a hot movie or a busy month is spread over many tasks. Running totals
and previous-year lookups are windows over the already aggregated
(movie, period) rows, never over raw ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.calendar import epoch_micros_ntz, month_start, utc_date, utc_month, utc_season, utc_year
from reelscope.functions.ratings import is_half_star, is_valid_star_text, whole_stars
from reelscope.operators.movie_groups import mean_of
from reelscope.operators.ranking import asc_nulls_last, desc_nulls_last, top_k
from reelscope.operators.shares import share_of_total


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Rows, distinct raters and movies, and mean whole-star rating per UTC month.

    Ratings without a time form one row with NULL year and month.
    """
    r = ratings.select(
        utc_year("ts").alias("year"), utc_month("ts").alias("month"), "user_id", "movie_id", whole_stars("rating").alias("stars")
    )
    return r.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("stars").alias("avg_rating"),
    )


def most_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k movie ids with the most ratings rows, with their distinct raters.

    Unknown ids keep their id and get a NULL title. Columns: rank,
    movie_id, title, n_rows, n_users.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k(per_movie, [desc_nulls_last("n_rows"), asc_nulls_last("movie_id")], k)
    # Raters are counted for the ranked movies only; a missing movie id is a group like any other.
    same_movie = F.col("r.movie_id").eqNullSafe(F.col("k.movie_id"))
    raters = (
        ratings.alias("r")
        .join(F.broadcast(ranked.select("movie_id").alias("k")), same_movie, "left_semi")
        .groupBy(F.col("movie_id").alias("__id"))
        .agg(F.countDistinct("user_id").alias("n_users"))
    )
    counted = ranked.join(raters, F.col("movie_id").eqNullSafe(F.col("__id"))).drop("__id")
    titled = counted.join(movies.select("movie_id", "title"), "movie_id", "left")
    return titled.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_rows", "n_users")


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rated movie id: counts, mean, min, max, sample deviation and first/last UTC day."""
    r = ratings.select("movie_id", whole_stars("rating").alias("stars"), utc_date("ts").alias("day"))
    return r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("stars").alias("n_stars"),
        F.avg("stars").alias("avg_rating"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.stddev_samp("stars").alias("stddev_stars"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def movie_season_profile(ratings: DataFrame) -> DataFrame:
    """Per rated movie id, its rows in each season (a NULL time is winter) and the winter share."""
    r = ratings.select("movie_id", utc_season("ts").alias("season"))

    def n(season: str):
        return F.count(F.when(F.col("season") == season, 1)).alias(f"n_{season}")

    out = r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), n("spring"), n("summer"), n("fall"), n("winter")
    )
    return out.withColumn("winter_share", F.col("n_winter") / F.col("n_rows"))


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """How often each whole-star value (NULL for junk, out-of-range kept) occurs per UTC year."""
    r = ratings.select(utc_year("ts").alias("year"), whole_stars("rating").alias("stars"))
    groups = r.groupBy("year", "stars").agg(F.count(F.lit(1)).alias("n_rows"))
    out = share_of_total(groups, "n_rows", within=["year"])
    return out.select(F.col("year").cast("int").alias("year"), "stars", "n_rows", "share")


def half_star_share_by_year(ratings: DataFrame) -> DataFrame:
    """Per UTC year (NULL for untimed rows): valid ratings, half-star ratings and their share."""
    valid = is_valid_star_text("rating")
    r = ratings.select(utc_year("ts").alias("year"), valid.alias("valid"), (valid & is_half_star("rating")).alias("half"))
    out = r.groupBy("year").agg(
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("half"), 1)).alias("n_half"),
    )
    return out.select(
        F.col("year").cast("int").alias("year"),
        "n_valid",
        "n_half",
        F.when(F.col("n_valid") > 0, F.col("n_half") / F.col("n_valid")).alias("half_share"),
    )


def user_activity_profile(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per rater id in the feed: volume, distinct movies, mean, active days and whether known."""
    r = ratings.select("user_id", "movie_id", whole_stars("rating").alias("stars"), utc_date("ts").alias("day"))
    per_user = r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("stars").alias("avg_rating"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    out = per_user.join(known, "user_id", "left")
    return out.select(
        "user_id", "n_rows", "n_movies", "avg_rating", "first_date", "last_date", F.coalesce("known", F.lit(False)).alias("known")
    )


def rating_year_over_year(ratings: DataFrame) -> DataFrame:
    """Each movie's mean per UTC year next to its mean in the previous year it was rated."""
    r = ratings.where(F.col("ts").isNotNull()).select(
        "movie_id", utc_year("ts").alias("year"), whole_stars("rating").alias("stars")
    )
    per_year = r.groupBy("movie_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("stars").alias("avg_rating")
    )
    w = Window.partitionBy("movie_id").orderBy("year")
    out = per_year.withColumn("prev_year", F.lag("year").over(w)).withColumn("prev_avg", F.lag("avg_rating").over(w))
    return out.select(
        "movie_id",
        F.col("year").cast("int").alias("year"),
        "n_rows",
        "avg_rating",
        F.col("prev_year").cast("int").alias("prev_year"),
        "prev_avg",
        (F.col("avg_rating") - F.col("prev_avg")).alias("change"),
    )


def cumulative_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC month: that month's rows and the movie's running total so far."""
    r = ratings.where(F.col("ts").isNotNull()).select("movie_id", month_start("ts").alias("month_start"))
    per_month = r.groupBy("movie_id", "month_start").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("movie_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("cumulative_rows", F.sum("n_rows").over(w).cast("long"))


def rater_cohort_activity(ratings: DataFrame) -> DataFrame:
    """Raters grouped by the UTC year of their first rating, and how many rate in each later year.

    Each rater's set of active years is built with one bounded aggregation
    (at most one entry per calendar year), so a busy rater costs one row.
    Every rater is active in their own cohort year, so a cohort's size is
    its active count in that year: the feed is read once.
    """
    r = ratings.where(F.col("ts").isNotNull()).select("user_id", utc_year("ts").alias("year"))
    years = r.groupBy("user_id").agg(F.collect_set("year").alias("years"))
    active = years.select(F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
    cells = active.groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("year") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    out = cells.withColumn("cohort_size", size)
    return out.select(
        F.col("cohort").cast("int").alias("cohort"),
        F.col("year").cast("int").alias("year"),
        "n_active",
        "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("active_share"),
    )


def late_rating_audit(ratings: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows received, rows without a time, rows more than a day late, largest delay."""
    delay_us = epoch_micros_ntz("received_at") - F.col("ts") * F.lit(1_000_000)
    r = ratings.select(F.to_date("received_at").alias("arrival_date"), F.col("ts"), delay_us.alias("delay_us"))
    return r.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("n_untimed"),
        F.count(F.when(F.col("delay_us") > F.lit(86_400 * 1_000_000), 1)).alias("n_late"),
        F.max(F.floor(F.col("delay_us") / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )


def avg_rating_by_group(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Unweighted mean whole-star rating per group of `keys`; NULL when a group has no stars."""
    r = ratings.withColumn("stars", whole_stars("rating"))
    return r.groupBy(*keys).agg(F.sum("stars").alias("sum_stars"), F.count("stars").alias("n_stars")).select(
        *keys, mean_of().alias("avg_rating")
    )
