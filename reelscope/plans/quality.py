"""Data-quality reports and typed loads of the ratings, users and tags feeds.

Exact repeats are found by grouping on all five ratings columns with
partial aggregation, so even a very large group of identical copies is
counted without moving its rows to one task. Where individual copies
must be told apart (the quarantine marks k-1 of k copies), they are
written out again from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.calendar import season_of_month, utc_date, utc_month, utc_year
from reelscope.functions.ratings import is_valid_star_text, is_valid_star_value, whole_stars

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "received_at"]

COPIES_PER_CHUNK = 10_000

# Ages the users table documents as bracket codes.
AGE_CODES = (1, 18, 25, 35, 45, 50, 56)


def _flag_known(df: DataFrame, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Add boolean `flag`: whether df[id_col] occurs in `ids` (a one-column id table)."""
    present = ids.select(F.col(ids.columns[0]).alias(id_col)).distinct().withColumn(flag, F.lit(True))
    return df.join(present, id_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ------------------------------------------------------------ validation


def expand_copies(counted: DataFrame, copies_col: str) -> DataFrame:
    """One row per copy instead of one per distinct row, with boolean `is_repeat`: False for the first copy only.

    A count is cut into chunks before it is spelled out, so that no array grows with it.
    """
    last = F.col(copies_col) - 1
    chunks = counted.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_PER_CHUNK).cast("long"))))
    copy = F.explode(F.sequence("__chunk", F.least(last, F.col("__chunk") + COPIES_PER_CHUNK - 1)))
    return chunks.withColumn("__copy", copy).withColumn("is_repeat", F.col("__copy") > 0).drop("__chunk", "__copy", copies_col)


def rating_reasons(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Every ratings row with `reason`: the first check it fails, or NULL when clean.

    Checks, in order: bad_rating, out_of_range, no_time, unknown_movie,
    unknown_user, repeat (k-1 of k rows identical in all five columns).
    Copies share every value and therefore every other reason, so identical
    rows are counted first and only the distinct ones are joined and checked.
    """
    counted = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    r = _flag_known(counted, movies.select("movie_id"), "movie_id", "__known_movie")
    r = _flag_known(r, users.select("user_id"), "user_id", "__known_user")
    checked = r.select(
        *RATING_COLUMNS,
        "__copies",
        is_valid_star_text("rating").alias("__valid"),
        is_valid_star_value("rating").alias("__in_range"),
        "__known_movie",
        "__known_user",
    )
    first_failure = (
        F.when(~F.col("__valid"), "bad_rating")
        .when(~F.col("__in_range"), "out_of_range")
        .when(F.col("ts").isNull(), "no_time")
        .when(~F.col("__known_movie"), "unknown_movie")
        .when(~F.col("__known_user"), "unknown_user")
    )
    with_reason = checked.select(*RATING_COLUMNS, "__copies", first_failure.alias("__reason"))
    marked = expand_copies(with_reason, "__copies")
    reason = F.coalesce(F.col("__reason"), F.when(F.col("is_repeat"), F.lit("repeat")))
    return marked.select(*RATING_COLUMNS, reason.alias("reason"))


def rating_validation(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (clean rows, quarantined rows with their reason).

    Both come from one evaluation of `rating_reasons` when the caller
    persists it; see the validation job.
    """
    reasons = rating_reasons(ratings, movies, users)
    clean = reasons.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    quarantine = reasons.where(F.col("reason").isNotNull())
    return clean, quarantine


def users_validation(users: DataFrame) -> DataFrame:
    """Users rows with at least one demographic field outside the documented codes."""
    gender_ok = F.col("gender").isin("M", "F")
    age_ok = F.col("age").isin(*AGE_CODES)
    occupation_ok = F.col("occupation").rlike(r"^(0|[1-9]|1[0-9]|20)\z")
    zip_ok = F.col("zip_code").rlike(r"^[0-9]{5}(-[0-9]{4})?\z")
    flags = users.select(
        "user_id",
        F.coalesce(gender_ok, F.lit(False)).alias("gender_ok"),
        F.coalesce(age_ok, F.lit(False)).alias("age_ok"),
        F.coalesce(occupation_ok, F.lit(False)).alias("occupation_ok"),
        F.coalesce(zip_ok, F.lit(False)).alias("zip_ok"),
    )
    return flags.where(~(F.col("gender_ok") & F.col("age_ok") & F.col("occupation_ok") & F.col("zip_ok")))


# ------------------------------------------------------ orphans, repeats


def orphan_ratings_report(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings ids matching no movie (kind 'movie') or no user (kind 'user'), with row counts.

    One grouping-sets aggregation counts the feed per movie id and per user
    id in a single pass, each row tagged with its kind; one anti-join
    against the tagged ids of both tables then keeps the orphans.
    """
    per_id = ratings.groupingSets([["movie_id"], ["user_id"]], "movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.grouping_id().alias("__set"),
    )
    is_movie = F.col("__set") == 1
    tagged = per_id.select(
        F.when(is_movie, F.lit("movie")).otherwise(F.lit("user")).alias("kind"),
        F.when(is_movie, F.col("movie_id")).otherwise(F.col("user_id")).alias("id"),
        "n_rows",
        "first_received",
        "last_received",
    )
    known = movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id")).unionByName(
        users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    )
    return tagged.join(known, ["kind", "id"], "left_anti")


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """Combinations of all five ratings columns that occur more than once, with their copies."""
    groups = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2)


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies that no ratings row refers to (any row counts, even junk ratings)."""
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title", "genres")


# ------------------------------------------------- current rating per pair


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The current rating of each (user_id, movie_id): the newest event wins.

    Newest means greatest ts (a NULL ts loses), then greatest received_at,
    then largest rating text in binary order (NULL loses). Arrival order
    never matters. A single max over an ordering struct, partially
    aggregated, so repeated pairs collapse before the shuffle.
    """
    order = F.struct(
        F.col("ts").isNotNull().alias("has_ts"),
        F.col("ts").alias("ts"),
        F.col("received_at").alias("received_at"),
        F.col("rating").isNotNull().alias("has_rating"),
        F.col("rating").alias("rating"),
    )
    best = ratings.groupBy("user_id", "movie_id").agg(
        F.max(order).alias("w"), F.count(F.lit(1)).alias("n_versions")
    )
    return best.select(
        "user_id",
        "movie_id",
        F.col("w.rating").alias("rating"),
        whole_stars(F.col("w.rating")).alias("stars"),
        F.col("w.ts").alias("ts"),
        F.col("w.received_at").alias("received_at"),
        "n_versions",
    )


def user_rerating_changes(ratings: DataFrame) -> DataFrame:
    """Pairs rated at two or more distinct times, with the first and last star value.

    At a time with several rows the largest stars value counts.
    """
    r = ratings.select("user_id", "movie_id", "ts", whole_stars("rating").alias("stars")).where(
        F.col("ts").isNotNull() & F.col("stars").isNotNull()
    )
    per_time = r.groupBy("user_id", "movie_id", "ts").agg(F.max("stars").alias("stars"))
    per_pair = per_time.groupBy("user_id", "movie_id").agg(
        F.min(F.struct("ts", "stars")).alias("first"),
        F.max(F.struct("ts", "stars")).alias("last"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_pair.where(F.col("n_versions") >= 2).select(
        "user_id",
        "movie_id",
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        F.col("first.stars").alias("first_stars"),
        F.col("last.stars").alias("last_stars"),
        (F.col("last.stars") - F.col("first.stars")).alias("change"),
        "n_versions",
    )


# ----------------------------------------------------------- typed loads


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings as the reports read them: whole stars, epoch seconds as double, UTC day."""
    return ratings.select(
        "user_id",
        "movie_id",
        whole_stars("rating").alias("stars"),
        F.col("ts").cast("double").alias("ts_seconds"),
        utc_date("ts").alias("event_date"),
        "received_at",
    )


def typed_tags(tags: DataFrame) -> DataFrame:
    """Tags with their text unchanged, epoch seconds as double and UTC day."""
    return tags.select(
        "user_id", "movie_id", "tag", F.col("ts").cast("double").alias("ts_seconds"), utc_date("ts").alias("event_date")
    )


def rating_calendar(ratings: DataFrame) -> DataFrame:
    """Every rating with its UTC day, year, month and season (a NULL time is winter)."""
    month = utc_month("ts")
    return ratings.select(
        "user_id",
        "movie_id",
        utc_date("ts").alias("event_date"),
        utc_year("ts").alias("year"),
        month.alias("month"),
        season_of_month(month).alias("season"),
    )
