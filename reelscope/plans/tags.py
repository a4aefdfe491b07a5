"""Tags and genres: normalized tag counts, top tags, tag reach and genre profiles.

Tags are normalized in the projection (Unicode NFC, trim, lower case):
plain ASCII ones natively, the others with an Arrow-batched pandas UDF, the
only Python in these plans. Genre lists are split natively.
Ratings always meet tags or genres through a per-movie pre-aggregate, so
the ratings feed is shuffled once, as sums per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.calendar import utc_year
from reelscope.functions.ratings import whole_stars
from reelscope.functions.text import genre_list, is_ascii, normalize_ascii_tag, normalize_tag
from reelscope.operators.movie_groups import mean_of, star_sums
from reelscope.operators.ranking import asc_nulls_last, top_k


def normalized_tags(tags: DataFrame) -> DataFrame:
    """Tags rows with `tag` normalized; rows whose tag is null or blank are dropped.

    Plain ASCII tags, nearly all of them, never leave Spark.
    """
    plain = tags.where(is_ascii("tag")).withColumn("tag", normalize_ascii_tag("tag"))
    others = tags.where(~is_ascii("tag")).withColumn("tag", normalize_tag("tag"))
    return plain.unionByName(others).where(F.col("tag").isNotNull())


def normalized_tag_counts(tags: DataFrame) -> DataFrame:
    """Per (movie_id, normalized tag): rows and distinct taggers."""
    t = normalized_tags(tags)
    return t.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users"))


def top_tags_per_movie(tags: DataFrame, k: int = 3) -> DataFrame:
    """The k most widely used normalized tags of every tagged movie.

    Order: distinct taggers, then rows, both descending, then the tag text.
    """
    counts = normalized_tag_counts(tags)
    order = [F.col("n_users").desc(), F.col("n_rows").desc(), asc_nulls_last("tag")]
    ranked = top_k(counts, order, k, partition_by=["movie_id"])
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "tag", "n_users", "n_rows")


def tag_popularity_by_year(tags: DataFrame) -> DataFrame:
    """Per (UTC year, normalized tag): distinct movies, distinct users and rows."""
    t = normalized_tags(tags.where(F.col("ts").isNotNull())).withColumn("year", utc_year("ts"))
    out = t.groupBy("year", "tag").agg(
        F.countDistinct("movie_id").alias("n_movies"),
        F.countDistinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return out.select(F.col("year").cast("int").alias("year"), "tag", "n_movies", "n_users", "n_rows")


def tagged_movie_mean_ratings(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per normalized tag: its distinct movies and the mean whole-star rating of their ratings."""
    tag_movies = normalized_tags(tags).select("tag", "movie_id").distinct()
    sums = star_sums(ratings.withColumn("stars", whole_stars("rating")), ["movie_id"])
    joined = tag_movies.join(sums, "movie_id", "left")
    out = joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.sum("n_stars").alias("n_stars"),
        F.sum("sum_stars").alias("sum_stars"),
    )
    return out.select("tag", "n_movies", "n_rows", mean_of().alias("avg_rating"))


def _movie_genres(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))


def genre_mean_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies holding it, their ratings rows and mean whole-star rating."""
    genres = _movie_genres(movies)
    sums = star_sums(ratings.withColumn("stars", whole_stars("rating")), ["movie_id"])
    joined = genres.join(sums, "movie_id", "left")
    out = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.sum("n_stars").alias("n_stars"),
        F.sum("sum_stars").alias("sum_stars"),
    )
    return out.select("genre", "n_movies", "n_rows", mean_of().alias("avg_rating"))


def genre_share_by_age(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """For each rater age code (NULL is its own group), how its ratings spread over genres.

    Only ratings of known users on known movies with genres count. A
    rating counts once per genre of its movie; the share's denominator
    counts each rating once.
    """
    # Ratings stay the streamed side of the join with the raters' ages, and
    # are reduced to counts per (age, movie) with partial aggregation.
    with_age = ratings.select("user_id", "movie_id").join(users.select("user_id", "age"), "user_id", "inner")
    per_age_movie = with_age.groupBy("age", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    genred = movies.where(F.col("genres").isNotNull()).select("movie_id", genre_list("genres").alias("genres"))
    joined = per_age_movie.join(genred, "movie_id", "inner")
    exploded = joined.select("age", "n", F.posexplode("genres").alias("pos", "genre"))
    # One aggregation gives both the (age, genre) cells and the per-age
    # totals, where each rating counts once (through its first genre).
    sets = exploded.groupingSets([["age", "genre"], ["age"]], "age", "genre").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("pos") == 0, F.col("n"))).alias("age_rows"),
        F.grouping_id().alias("__set"),
    )
    cells = sets.where(F.col("__set") == 0).select("age", "genre", "n_rows")
    totals = sets.where(F.col("__set") == 1).select(F.col("age").alias("total_age"), "age_rows")
    out = cells.join(totals, F.col("age").eqNullSafe(F.col("total_age")), "inner")
    return out.select("age", "genre", "n_rows", (F.col("n_rows") / F.col("age_rows")).alias("share"))


def tag_rating_in_force(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tag with the rating that its author had last given the movie by then.

    Tags and ratings of a pair are laid out on one timeline, on which each tag
    looks back at the newest rating so far, one of the same second included. Of
    ratings in the same second, that received last counts, then the largest text.
    """
    rated = ratings.where(F.col("ts").isNotNull())
    newest = F.struct(F.col("ts").alias("at"), "received_at", F.col("rating").isNotNull().alias("has_rating"), "rating")
    given = tags.select("user_id", "movie_id", "ts", F.struct("tag").alias("given"))
    both = given.unionByName(rated.select("user_id", "movie_id", "ts", newest.alias("rated")), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "movie_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("in_force", F.max("rated").over(so_far)).where(F.col("given").isNotNull())
    rating = F.col("in_force.rating")
    return found.select(
        "user_id", "movie_id", F.col("given.tag").alias("tag"), "ts", rating.alias("rating"), whole_stars(rating).alias("stars"),
        F.col("in_force.at").alias("rated_at"),
    )
