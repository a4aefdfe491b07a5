"""The cleaned rating star: one catalog, tidy raters, and each pair's current usable rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.calendar import utc_date
from reelscope.functions.ratings import exact_stars, trim_ws
from reelscope.plans.quality import AGE_CODES


def tidy_raters(users: DataFrame) -> DataFrame:
    """Raters with gender 'M' or 'F' and a documented age code; anything else becomes null."""
    letter = F.upper(trim_ws("gender"))
    return users.select(
        "user_id", F.when(letter.isin("M", "F"), letter).alias("gender"), F.when(F.col("age").isin(*AGE_CODES), F.col("age")).alias("age"),
        "occupation", "zip_code",
    )


def current_ratings(usable: DataFrame) -> DataFrame:
    """The newest usable rating of each (user_id, movie_id), with the number of rows that it stands for."""
    order = F.struct("ts", "received_at", exact_stars("rating").alias("rating"))
    newest = usable.groupBy("user_id", "movie_id").agg(F.max(order).alias("newest"), F.count(F.lit(1)).alias("n_versions"))
    return newest.select("user_id", "movie_id", F.col("newest.rating").alias("rating"), utc_date("newest.ts").alias("event_date"), "n_versions")


def widen(current: DataFrame, catalog: DataFrame, raters: DataFrame) -> DataFrame:
    """Current ratings with their movie's title and genres and their rater's gender and age.

    Titles come last, so that they are not moved with every rating to its rater.
    """
    titles = catalog.select("movie_id", trim_ws("title").alias("title"), "genres")
    return (
        current.join(raters.select("user_id", "gender", "age"), "user_id").join(titles, "movie_id")
        .select("user_id", "movie_id", "rating", "event_date", "title", "genres", "gender", "age")
    )
