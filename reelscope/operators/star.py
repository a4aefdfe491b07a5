"""Full outer joins of the rating star: movies, ratings and users.

These produce the row-level joined tables the demographic and movie
reports are defined over; the reports themselves aggregate before joining
and do not need them. Spark cannot split a very common key in a full outer
join, so each join is written as two: all ratings with what they match, and
the rows of the small table that no rating matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_join(facts: DataFrame, dimension: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Full outer equi-join of `facts` (which may repeat a key very often) and `dimension`.

    `columns` names the result's columns as `fact.<name>` or `dim.<name>`. Keys
    are never coalesced: a row without a match has NULL in the other side's
    columns, its key included, and a NULL key matches nothing.
    """
    matched = facts.alias("fact").join(dimension.alias("dim"), F.col(f"fact.{key}") == F.col(f"dim.{key}"), "left").select(*columns)
    unmatched = dimension.join(facts.select(key).distinct(), key, "left_anti")
    own = [c.removeprefix("dim.") for c in columns if c.startswith("dim.")]
    return matched.unionByName(unmatched.select(*own), allowMissingColumns=True)


def join_movies_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every movie/rating pair with equal movie_id, plus unmatched rows of both sides.

    Keeps the catalog's movie_id: ratings of unknown movies get NULL movie
    columns, including movie_id.
    """
    columns = ["dim.movie_id", "dim.title", "dim.genres", "fact.user_id", "fact.rating", "fact.ts", "fact.received_at"]
    return full_join(ratings, movies, "movie_id", columns)


def join_users_ratings(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every user/rating pair with equal user_id, plus unmatched rows of both sides.

    Keeps the users' user_id: ratings by unknown users get NULL user columns.
    """
    own = [f"dim.{c}" for c in ("user_id", "gender", "age", "occupation", "zip_code")]
    return full_join(ratings, users, "user_id", [*own, "fact.movie_id", "fact.rating", "fact.ts"])


def join_users_ratings_movies(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The full star: users-ratings full-joined to movies, keeping the ratings' movie_id.

    Unknown movies keep their own id with NULL title; movies matched by no
    row appear once with every other column NULL, movie_id included.
    """
    rated = [f"fact.{c}" for c in ("user_id", "gender", "age", "movie_id", "rating", "ts")]
    return full_join(join_users_ratings(users, ratings), movies, "movie_id", [*rated, "dim.title", "dim.genres"])
