"""Movies that men and women rate differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.significance import welch_t_test, with_q_values
from reelscope.plans.quality import latest_rating_per_pair
from reelscope.workspace import shared_dir


def gender_rating_gap(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean stars by men and by women per movie, and how likely luck alone explains the difference.

    Current ratings with a star value count, by users whose gender is exactly 'M'
    or 'F'. Movies need two of each, and stars that vary within a gender.
    p_value is Welch's t-test, q_value the same corrected for the number of movies.

    Ratings are counted per star value first, so that a popular movie reaches the
    second step as a few rows, and its sums are exact whatever their order.
    """
    shared_dir(ratings.sparkSession)
    known = users.where(F.col("gender").isin("M", "F")).select("user_id", "gender").distinct()
    rated = latest_rating_per_pair(ratings).where(F.col("stars").isNotNull()).select("user_id", "movie_id", "stars")
    counted = rated.join(known, "user_id").groupBy("movie_id", "gender", "stars").agg(F.count("*").alias("n"))

    exact = "decimal(38,0)"
    n, stars = F.col("n").cast(exact), F.col("stars").cast("decimal(10,0)")
    sums = []
    for gender in ("m", "f"):
        own = F.col("gender") == gender.upper()
        sums += [
            F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(f"n_{gender}"),
            F.sum(F.when(own, (n * stars).cast(exact))).alias(f"sum_{gender}"),
            F.sum(F.when(own, (n * stars * stars).cast(exact))).alias(f"squares_{gender}"),
        ]
    movies = counted.groupBy("movie_id").agg(*sums).where("n_m >= 2 and n_f >= 2")
    for gender in ("m", "f"):
        n, total = F.col(f"n_{gender}"), F.col(f"sum_{gender}")
        spread = (n.cast(exact) * F.col(f"squares_{gender}")).cast(exact) - (total * total).cast(exact)
        movies = movies.withColumn(f"avg_{gender}", total.cast("double") / n)
        movies = movies.withColumn(f"var_{gender}", spread.cast("double") / (n.cast("double") * (n - 1)))
    p_value = welch_t_test(*[(F.col(f"{name}_m"), F.col(f"{name}_f")) for name in ("n", "avg", "var")])
    tested = movies.where("var_m > 0 or var_f > 0").withColumn("p_value", p_value)
    return with_q_values(tested.select("movie_id", "n_m", "n_f", "avg_m", "avg_f", "p_value"))
