"""Hand-computed answers on the tiny edge fixture (see tests/fixtures.py)."""

from __future__ import annotations

import datetime

import pytest

from reelscope.operators import star
from reelscope.plans import demographics, rankings, reports
from tests import fixtures


@pytest.fixture(scope="module")
def star_tables(spark):
    return fixtures.movies(spark), fixtures.ratings(spark), fixtures.users(spark)


def _pairs(df, key="movie_id"):
    return [(r[key], r["avg_rating"]) for r in df.orderBy("rank").collect()]


def test_all_time_ranking(star_tables):
    movies, ratings, _ = star_tables
    got = _pairs(rankings.top_rated_all_time(movies, ratings, k=100))
    assert got == [(2, 5.0), (3, 5.0), (1, 3.5), (5, 2.5), (None, 2.5), (6, 1.0), (4, None)]


def test_year_ranking_uses_utc_year_of_the_rating(star_tables):
    movies, ratings, _ = star_tables
    got = _pairs(rankings.top_rated_by_year(movies, ratings, year=2000, k=100))
    assert got == [(2, 5.0), (1, 4.0), (5, 2.5), (None, 2.5), (6, 1.0)]


def test_age_ranking_keeps_unknown_movies_and_idle_users(star_tables):
    movies, ratings, users = star_tables
    got = _pairs(rankings.top_rated_by_age(movies, ratings, users, age=25, k=100))
    assert got == [(2, 5.0), (3, 5.0), (1, 4.5), (98, 4.0), (99, 1.0), (5, None), (None, None)]


def test_winter_ranking_counts_undated_and_unrated(star_tables):
    movies, ratings, _ = star_tables
    got = _pairs(rankings.top_rated_by_season(movies, ratings, season="winter", k=100))
    assert got == [(2, 5.0), (3, 5.0), (1, 3.5), (5, 3.0), (None, 2.5), (4, None)]


def test_summer_ranking_has_no_unrated_movies(star_tables):
    movies, ratings, _ = star_tables
    got = _pairs(rankings.top_rated_by_season(movies, ratings, season="summer", k=100))
    assert got == [(1, 3.0), (6, 1.0)]


def test_demographic_activity(star_tables):
    _, ratings, users = star_tables
    rows = demographics.demographic_activity(users, ratings, k=10).orderBy("rank").collect()
    got = [(r.age, r.gender, r.n_rows, r.share_rounded) for r in rows]
    assert got == [(25, "F", 4, 0.31), (25, "M", 4, 0.31), (35, "M", 4, 0.31), (None, None, 1, 0.08)]
    assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_star_join_row_counts(star_tables):
    movies, ratings, users = star_tables
    assert star.join_movies_ratings(movies, ratings).count() == 13
    assert star.join_users_ratings(users, ratings).count() == 13
    assert star.join_users_ratings_movies(users, ratings, movies).count() == 14


def test_join_keeps_the_catalog_key(star_tables):
    movies, ratings, _ = star_tables
    j = star.join_movies_ratings(movies, ratings)
    unknown = j.where("title is null").collect()
    assert len(unknown) == 2 and all(r.movie_id is None for r in unknown)


def test_exact_mode_keeps_half_stars(star_tables):
    movies, ratings, _ = star_tables
    got = dict(_pairs(rankings.top_rated_all_time(movies, ratings, k=100, rating_mode="exact")))
    assert got[6] == 1.5


def test_five_question_report_equals_the_single_reports(star_tables):
    movies, ratings, users = star_tables
    answers = reports.five_question_answers(movies, ratings, users, k=10)
    assert _pairs(answers["top_rated_all_time"]) == _pairs(rankings.top_rated_all_time(movies, ratings))
    assert _pairs(answers["top_rated_by_year"]) == _pairs(rankings.top_rated_by_year(movies, ratings))
    assert _pairs(answers["top_rated_by_age"]) == _pairs(rankings.top_rated_by_age(movies, ratings, users))
    assert _pairs(answers["top_rated_by_season"]) == _pairs(rankings.top_rated_by_season(movies, ratings))
    rows = reports.union_answers(answers).collect()
    assert {r.question for r in rows} == set(answers)


def test_tag_days(spark):
    from reelscope.plans.quality import typed_tags

    rows = typed_tags(fixtures.tags(spark)).orderBy("user_id").collect()
    assert [r.event_date for r in rows] == [datetime.date(2000, 12, 31), datetime.date(2001, 1, 1), None]
    assert [r.tag for r in rows] == [t[2] for t in fixtures.TAGS]
