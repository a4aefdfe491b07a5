"""Ratings next to what was known before them, and what they let one expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.calendar import SECONDS_PER_DAY, month_start, utc_year
from reelscope.functions.ratings import whole_stars
from reelscope.workspace import shared_dir


#: A movie or user with more ratings than this has them spread over several tasks.
ONE_TASK_ROWS = 2_000_000


def _with_history(rows: DataFrame, key: str, name: str, one_task_rows: int) -> DataFrame:
    """Add the number of the key's earlier rows ({name}_n), of their star values ({name}_n_stars) and their sum ({name}_sum).

    Every row is moved once, to the others of its key. A key with very many rows is
    split into months: rows are counted within their month, and what was before
    that month, a small table, is added.
    """
    many = rows.groupBy(key).count().where(F.col("count") > one_task_rows).select(key).checkpoint()
    month = F.floor(F.col("ts") / (30 * SECONDS_PER_DAY))
    counts = {"n": F.count(F.lit(1)), "n_stars": F.count("stars"), "sum": F.sum(F.coalesce("stars", F.lit(0)))}
    months = rows.join(F.broadcast(many), key).groupBy(key, month.alias("month")).agg(*[count.alias(c) for c, count in counts.items()])
    until = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(key, "month", *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(f"{c}_until") for c in counts]).checkpoint()

    split = rows.join(F.broadcast(many.withColumn("split", F.lit(True))), key, "left").withColumn("month", F.when(F.col("split"), month)).drop("split")
    earlier = Window.partitionBy(key, "month").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    counted = split.select("*", *[count.over(earlier).alias(f"{name}_{c}") for c, count in counts.items()])
    added = [(F.coalesce(f"{name}_{c}", F.lit(0)) + F.coalesce(f"{c}_until", F.lit(0))).cast("long").alias(f"{name}_{c}") for c in counts]
    return counted.join(F.broadcast(months), [key, "month"], "left").select(*rows.columns, *added)


def rating_prior_history(ratings: DataFrame, one_task_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """Every timed rating with the number and mean of its movie's and of its user's ratings in earlier seconds."""
    shared_dir(ratings.sparkSession)
    rows = ratings.where(F.col("ts").isNotNull()).select("user_id", "movie_id", "ts", whole_stars("rating").alias("stars"))
    # Users come first: their numbers are small, so they take little space on the way to the movies.
    found = _with_history(_with_history(rows, "user_id", "user", one_task_rows), "movie_id", "movie", one_task_rows)
    movie_mean, user_mean = (F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_n_stars")) for name in ("movie", "user"))
    return found.select(
        "user_id", "movie_id", "ts", "stars", F.col("movie_n").alias("movie_n_before"), movie_mean.alias("movie_avg_before"),
        F.col("user_n").alias("user_n_before"), user_mean.alias("user_avg_before"),
    )


def movie_demand_forecast(ratings: DataFrame, year: int = 2008) -> DataFrame:
    """Expected ratings of every known movie in each month of `year`, next to last year's and the actual number.

    One movie's monthly counts are mostly chance. The forecast therefore takes
    the movie's whole last year, spreads it over the months as all movies
    together were spread over them in the past, and scales it by how the whole
    feed grew from the year before to the last one.
    """
    counts = (
        ratings.where(F.col("ts").isNotNull() & (utc_year("ts") <= year))
        .groupBy("movie_id", month_start("ts").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("year", F.year("month_start"))
        .withColumn("month", F.month("month_start"))
    )
    past = counts.where(F.col("year") < year)
    of_year = [F.coalesce(F.sum(F.when(F.col("year") == year - back, F.col("n"))), F.lit(0)) for back in (1, 2)]
    growth = past.agg(F.coalesce(F.try_divide(*of_year), F.lit(1.0)).alias("growth"))
    months = past.groupBy("month").agg(F.sum("n").alias("n_month"))
    months = months.withColumn("share", F.col("n_month") / F.sum("n_month").over(Window.partitionBy()))
    movies = past.groupBy("movie_id").agg(of_year[0].alias("last_year"))
    calendar = movies.select("movie_id", "last_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))

    def counted(back: int, name: str) -> DataFrame:
        return counts.where(F.col("year") == year - back).select("movie_id", "month", F.col("n").alias(name))

    rows = calendar.join(F.broadcast(months), "month", "left").join(counted(1, "n_baseline"), ["movie_id", "month"], "left")
    rows = rows.join(counted(0, "n_rows"), ["movie_id", "month"], "left")
    factor = growth.first()["growth"]
    return rows.select(
        "movie_id", F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
        (F.col("last_year") * F.coalesce("share", F.lit(0.0)) * factor).alias("n_forecast"),
        F.coalesce("n_baseline", F.lit(0)).alias("n_baseline"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Summed absolute error of a demand forecast and of repeating last year's counts."""
    return forecast.agg(
        F.sum(F.abs(F.col("n_forecast") - F.col("n_rows"))).alias("forecast_error"),
        F.sum(F.abs(F.col("n_baseline") - F.col("n_rows"))).alias("baseline_error"),
    )
