"""Movie rankings by mean rating: all time, per year, season, age, gender, genre, decade.

Every ranking follows one plan shape:

1. Parse the star value from the raw rating text (native expression).
2. Aggregate the ratings feed to sums and counts per (segment, movie_id),
   with partial aggregation in every task, so the hot title and the busy
   rater are reduced before any shuffle.
3. Join that small per-movie result to the catalog (or to the raters, via
   a per-(user, movie) pre-aggregate) to pick up titles and segments.
4. Keep the top k per segment in a total order: mean descending with NULLs
   last, then movie_id and title ascending with NULLs last.

Unknown movie ids (ratings whose movie_id is in no movies row) pool into
one group with NULL id and title in the catalog-driven rankings; the
rater-driven rankings keep each rating's own movie id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.calendar import SEASONS, in_utc_year, utc_season, utc_year
from reelscope.functions.ratings import stars as stars_expr
from reelscope.functions.text import genre_list, release_year
from reelscope.operators.movie_groups import attach_catalog, mean_of, star_sums
from reelscope.operators.ranking import asc_nulls_last, desc_nulls_last, top_k


def ranking_order() -> list:
    """Mean descending, then movie_id and title ascending, NULLs last throughout."""
    return [desc_nulls_last("avg_rating"), asc_nulls_last("movie_id"), asc_nulls_last("title")]


def _with_stars(ratings: DataFrame, rating_mode: str = "truncate") -> DataFrame:
    return ratings.withColumn("stars", stars_expr("rating", rating_mode))


def ranked_groups(groups: DataFrame, k: int, segment: list[str] = (), out_segment: list[str] = ()) -> DataFrame:
    """Top k ranking groups (sums per movie with titles) by mean, with rank."""
    return _ranked(groups, k, list(segment), list(out_segment))


def _ranked(groups: DataFrame, k: int, segment: list[str], out_segment: list[str]) -> DataFrame:
    g = groups.withColumn("avg_rating", mean_of())
    ranked = top_k(g, ranking_order(), k, partition_by=segment)
    return ranked.select(*out_segment, F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating")


# ---------------------------------------------------------------- all time


def movie_mean_ratings(movies: DataFrame, ratings: DataFrame, rating_mode: str = "truncate") -> DataFrame:
    """Mean rating and counts of every movie, plus one pooled group for unknown ids.

    Columns: movie_id, title, n_rows, n_stars, avg_rating. Unrated movies
    have n_rows 0 and a NULL mean.
    """
    sums = star_sums(_with_stars(ratings, rating_mode), ["movie_id"])
    groups = attach_catalog(sums, movies, include_unrated=True)
    return groups.select("movie_id", "title", "n_rows", "n_stars", mean_of().alias("avg_rating"))


def top_rated_all_time(movies: DataFrame, ratings: DataFrame, k: int = 10, rating_mode: str = "truncate") -> DataFrame:
    """The k movies with the highest mean rating over all ratings.

    Columns: rank, movie_id, title, avg_rating. `rating_mode='exact'` keeps
    half stars; the default truncates them to whole stars.
    """
    sums = star_sums(_with_stars(ratings, rating_mode), ["movie_id"])
    groups = attach_catalog(sums, movies, include_unrated=True)
    return _ranked(groups, k, [], [])


# ------------------------------------------------------------------- years


def top_rated_by_year(
    movies: DataFrame, ratings: DataFrame, year: int = 2000, k: int = 10, rating_mode: str = "truncate"
) -> DataFrame:
    """The k movies with the highest mean among ratings made in one UTC calendar year.

    The year test is a range on the raw epoch seconds, pushed into the scan.
    Columns: year, rank, movie_id, title, avg_rating.
    """
    in_year = _with_stars(ratings.where(in_utc_year("ts", year)), rating_mode)
    groups = attach_catalog(star_sums(in_year, ["movie_id"]), movies)
    return _ranked(groups, k, [], []).select(F.lit(year).cast("int").alias("year"), "*")


def top_rated_every_year(movies: DataFrame, ratings: DataFrame, k: int = 10, rating_mode: str = "truncate") -> DataFrame:
    """For every UTC year with ratings, that year's top k (as `top_rated_by_year`)."""
    timed = _with_stars(ratings.where(F.col("ts").isNotNull()), rating_mode).withColumn("year", utc_year("ts"))
    groups = attach_catalog(star_sums(timed, ["year", "movie_id"]), movies, segment=["year"])
    return _ranked(groups, k, ["year"], ["year"])


# ----------------------------------------------------------------- seasons


def _season_sums(ratings: DataFrame, rating_mode: str) -> DataFrame:
    rated = _with_stars(ratings, rating_mode).withColumn("season", utc_season("ts"))
    return star_sums(rated, ["season", "movie_id"])


def top_rated_by_season(
    movies: DataFrame, ratings: DataFrame, season: str = "winter", k: int = 10, rating_mode: str = "truncate"
) -> DataFrame:
    """The k movies with the highest mean among ratings made in one season, all years pooled.

    A NULL ts counts as winter, and so do movies with no ratings at all
    (with a NULL mean). Columns: season, rank, movie_id, title, avg_rating.
    """
    if season not in SEASONS:
        raise ValueError(f"season must be one of {SEASONS}")
    groups = season_groups(_season_sums(ratings, rating_mode), movies).where(F.col("season") == season)
    return _ranked(groups, k, [], ["season"])


def top_rated_every_season(movies: DataFrame, ratings: DataFrame, k: int = 10, rating_mode: str = "truncate") -> DataFrame:
    """For each of the four seasons, its top k (as `top_rated_by_season`)."""
    groups = season_groups(_season_sums(ratings, rating_mode), movies)
    return _ranked(groups, k, ["season"], ["season"])


def season_groups(sums: DataFrame, movies: DataFrame) -> DataFrame:
    """Ranking groups per season from per-(season, movie_id) sums; never-rated movies are winter groups."""
    return attach_catalog(sums, movies, segment=["season"], include_unrated=True, unrated_segment={"season": "winter"})


# ------------------------------------------------------ rater demographics


def _rater_segment_groups(
    users_in_segment: DataFrame, ratings: DataFrame, movies: DataFrame, segment: list[str], rating_mode: str,
    with_unrated_users: bool = True,
) -> DataFrame:
    """Groups by (segment, rating's own movie_id) over ratings of the segment's users.

    With `with_unrated_users`, users of a segment without any rating add one
    group with NULL movie_id (and a NULL mean) to their segment.
    """
    raters = None
    if with_unrated_users:
        # Only the segment's users matter here, so the distinct runs on their ids alone.
        seg_ids = users_in_segment.select("user_id")
        raters = ratings.select("user_id").join(seg_ids, "user_id", "left_semi").distinct()
    return rater_segment_groups(users_in_segment, _with_stars(ratings, rating_mode), movies, segment, raters)


def rater_segment_groups(
    users_in_segment: DataFrame,
    rated: DataFrame,
    movies: DataFrame,
    segment: list[str],
    raters: DataFrame | None = None,
) -> DataFrame:
    """Star sums per (segment, movie_id) of the ratings (with `stars`) by the segment's users.

    The ratings feed is the streamed side of an inner join with the
    segment's users, so it is never shuffled when the users side is small
    enough to broadcast, and a busy rater's partition can be split by
    adaptive execution when it is not. With `raters` (the distinct user
    ids that have ratings), users of a segment without any rating add one
    group with NULL movie_id and a NULL mean.
    """
    seg = users_in_segment.select("user_id", *segment)
    joined = rated.join(seg, "user_id", "inner")
    sums = star_sums(joined, [*segment, "movie_id"])
    if raters is not None:
        idle = (
            seg.join(raters, "user_id", "left_anti")
            .select(*segment)
            .distinct()
            .withColumn("movie_id", F.lit(None).cast("long"))
            .withColumn("n_rows", F.lit(0).cast("long"))
            .withColumn("n_stars", F.lit(0).cast("long"))
            .withColumn("sum_stars", F.lit(None).cast("long"))
        )
        sums = sums.unionByName(idle)
    titles = movies.select("movie_id", "title")
    return sums.join(titles, "movie_id", "left")


def top_rated_by_age(
    movies: DataFrame, ratings: DataFrame, users: DataFrame, age: int = 25, k: int = 10, rating_mode: str = "truncate"
) -> DataFrame:
    """The k movies rated highest on average by raters with one age code.

    Unknown movies keep their own id with a NULL title. Columns: age, rank,
    movie_id, title, avg_rating.
    """
    seg_users = users.where(F.col("age") == age)
    groups = _rater_segment_groups(seg_users, ratings, movies, ["age"], rating_mode)
    return _ranked(groups, k, [], ["age"]).select(F.lit(age).cast("int").alias("age"), "rank", "movie_id", "title", "avg_rating")


def top_rated_every_age(movies: DataFrame, ratings: DataFrame, users: DataFrame, k: int = 10, rating_mode: str = "truncate") -> DataFrame:
    """For every non-null age code among users, its top k (as `top_rated_by_age`)."""
    seg_users = users.where(F.col("age").isNotNull())
    groups = _rater_segment_groups(seg_users, ratings, movies, ["age"], rating_mode)
    return _ranked(groups, k, ["age"], ["age"])


def top_rated_by_gender(
    movies: DataFrame, ratings: DataFrame, users: DataFrame, gender: str = "F", k: int = 10, rating_mode: str = "truncate"
) -> DataFrame:
    """The k movies rated highest on average by raters whose gender equals `gender` exactly."""
    seg_users = users.where(F.col("gender") == gender)
    groups = _rater_segment_groups(seg_users, ratings, movies, ["gender"], rating_mode)
    return _ranked(groups, k, [], ["gender"]).select(F.lit(gender).alias("gender"), "rank", "movie_id", "title", "avg_rating")


def top_rated_by_age_gender(movies: DataFrame, ratings: DataFrame, users: DataFrame, k: int = 10, rating_mode: str = "truncate") -> DataFrame:
    """For every (age, gender) cell of users with both values present, its raters' top k.

    Order inside a cell: mean descending with NULLs last, then movie_id.
    Columns: age, gender, rank, movie_id, title, avg_rating.
    """
    seg_users = users.where(F.col("age").isNotNull() & F.col("gender").isNotNull())
    groups = _rater_segment_groups(seg_users, ratings, movies, ["age", "gender"], rating_mode, with_unrated_users=False)
    g = groups.withColumn("avg_rating", mean_of())
    order = [desc_nulls_last("avg_rating"), asc_nulls_last("movie_id")]
    ranked = top_k(g, order, k, partition_by=["age", "gender"])
    return ranked.select("age", "gender", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating")


# ------------------------------------------------------- catalog segments


def _movie_means(movies: DataFrame, ratings: DataFrame, rating_mode: str) -> DataFrame:
    """Mean of each catalog movie over its ratings (NULL if none); unknown ids dropped."""
    sums = star_sums(_with_stars(ratings, rating_mode), ["movie_id"])
    return movies.join(sums, "movie_id", "left").withColumn("avg_rating", mean_of())


def top_rated_by_genre(movies: DataFrame, ratings: DataFrame, k: int = 10, rating_mode: str = "truncate") -> DataFrame:
    """For every genre, the k movies holding it with the highest mean rating.

    Columns: genre, rank, movie_id, title, avg_rating.
    """
    means = _movie_means(movies, ratings, rating_mode)
    by_genre = means.select("movie_id", "title", "avg_rating", F.explode(genre_list("genres")).alias("genre"))
    order = [desc_nulls_last("avg_rating"), asc_nulls_last("movie_id")]
    ranked = top_k(by_genre, order, k, partition_by=["genre"])
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating")


def top_rated_by_release_decade(movies: DataFrame, ratings: DataFrame, k: int = 10, rating_mode: str = "truncate") -> DataFrame:
    """For every release decade (from the '(yyyy)' in the title), its k best-rated movies.

    Columns: decade, rank, movie_id, title, avg_rating.
    """
    dated = movies.withColumn("release_year", release_year("title")).where(F.col("release_year").isNotNull())
    means = _movie_means(dated, ratings, rating_mode).withColumn(
        "decade", (F.floor(F.col("release_year") / 10) * 10).cast("int")
    )
    order = [desc_nulls_last("avg_rating"), asc_nulls_last("movie_id")]
    ranked = top_k(means, order, k, partition_by=["decade"])
    return ranked.select("decade", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating")
