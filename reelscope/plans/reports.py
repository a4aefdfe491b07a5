"""The standard question reports: five questions over movies, ratings and users,
and three over movies, ratings and tags (the half-star layout).

Instead of re-reading the ratings feed once per question, the report
builds two shared aggregates and answers every question from them:

* star sums per (UTC year, season, movie_id): the all-time, one-year and
  one-season rankings are all sums over it;
* row counts per user_id: the demographic activity joins them to the
  raters, and they tell which raters of an age have ratings at all.

Both are persisted for the duration of the report. The age ranking reads
only the ratings of that age's raters, through a join on the streamed
ratings side. Each answer equals the
stand-alone report of the same name with the same parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.calendar import utc_season, utc_year
from reelscope.functions.ratings import whole_stars
from reelscope.operators.movie_groups import SUM_COLUMNS, attach_catalog, star_sums
from reelscope.plans import demographics, rankings

REPORT_COLUMNS = [
    "question",
    "rank",
    "segment",
    "movie_id",
    "title",
    "avg_rating",
    "age",
    "gender",
    "n_rows",
    "share",
    "share_rounded",
]


def _calendar_sums(ratings: DataFrame) -> DataFrame:
    r = ratings.select(
        "movie_id", whole_stars("rating").alias("stars"), utc_year("ts").alias("year"), utc_season("ts").alias("season")
    )
    return star_sums(r, ["year", "season", "movie_id"])


def _resum(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def _calendar_answers(movies: DataFrame, cal: DataFrame, k: int, year: int, season: str) -> dict[str, DataFrame]:
    all_groups = attach_catalog(_resum(cal, ["movie_id"]), movies, include_unrated=True)
    year_groups = attach_catalog(_resum(cal.where(F.col("year") == year), ["movie_id"]), movies)
    season_groups = rankings.season_groups(_resum(cal, ["season", "movie_id"]), movies).where(F.col("season") == season)
    return {
        "top_rated_all_time": rankings.ranked_groups(all_groups, k).withColumn("segment", F.lit(None).cast("string")),
        "top_rated_by_year": rankings.ranked_groups(year_groups, k).withColumn("segment", F.lit(str(year))),
        "top_rated_by_season": rankings.ranked_groups(season_groups.drop("season"), k).withColumn(
            "segment", F.lit(season)
        ),
    }


def _as_report_rows(question: str, answer: DataFrame) -> DataFrame:
    cols = []
    for c, t in [
        ("rank", "int"),
        ("segment", "string"),
        ("movie_id", "bigint"),
        ("title", "string"),
        ("avg_rating", "double"),
        ("age", "int"),
        ("gender", "string"),
        ("n_rows", "bigint"),
        ("share", "double"),
        ("share_rounded", "double"),
    ]:
        cols.append((F.col(c) if c in answer.columns else F.lit(None)).cast(t).alias(c))
    return answer.select(F.lit(question).alias("question"), *cols)


def five_question_answers(
    movies: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    k: int = 10,
    year: int = 2000,
    age: int = 25,
    season: str = "winter",
    cached: list | None = None,
) -> dict[str, DataFrame]:
    """The five answers, keyed by question name, each in its own report's columns.

    The shared aggregates are cached; pass a list as `cached` to receive
    them and unpersist them once the answers are written.
    """
    cal = _calendar_sums(ratings).persist()
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).persist()
    if cached is not None:
        cached.extend([cal, per_user])
    answers = _calendar_answers(movies, cal, k, year, season)
    rated = ratings.withColumn("stars", whole_stars("rating"))
    seg_users = users.where(F.col("age") == age)
    age_groups = rankings.rater_segment_groups(seg_users, rated, movies, ["age"], raters=per_user.select("user_id"))
    answers["top_rated_by_age"] = rankings.ranked_groups(age_groups, k, [], []).withColumn("segment", F.lit(str(age)))
    counts = demographics.count_by_demographic_from_user_counts(users, per_user)
    answers["demographic_activity"] = demographics.top_demographic_groups(counts, k).withColumn(
        "segment", F.lit(None).cast("string")
    )
    return answers


def three_question_answers(
    movies: DataFrame, ratings: DataFrame, k: int = 10, year: int = 2000, season: str = "winter", cached: list | None = None
) -> dict[str, DataFrame]:
    """The three demographic-free answers (half stars truncated), keyed by question name."""
    cal = _calendar_sums(ratings).persist()
    if cached is not None:
        cached.append(cal)
    return _calendar_answers(movies, cal, k, year, season)


def union_answers(answers: dict[str, DataFrame], columns: list[str] = REPORT_COLUMNS) -> DataFrame:
    """All answers as one table with a `question` column, in the report's columns."""
    parts = [_as_report_rows(q, a).select(*columns) for q, a in answers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
