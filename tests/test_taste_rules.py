"""Rules about movies liked together, against counting every set of popular movies."""

from __future__ import annotations

from functools import reduce
from operator import and_

import pytest

from reelscope import jobs
from reelscope.plans.taste_rules import movies_liked_together
from tests.compare import duckdb_result


def counted_rules(likes: dict[int, set[int]], n_users: int, percent: int) -> dict:
    """Grow frequent sets by one movie at a time and count each over all users."""

    likers = {m: sum(1 << i for i, found in enumerate(likes.values()) if m in found) for m in set().union(*likes.values())}

    def n_likers(movies: tuple[int, ...]) -> int:
        return reduce(and_, (likers[m] for m in movies)).bit_count()

    singles = {(m,): n for m in sorted(likers) if 100 * (n := n_likers((m,))) >= percent * n_users}
    counts, level = dict(singles), singles
    while level:
        larger = {tuple(sorted({*a, *b})) for a in level for b in singles if b[0] not in a}
        level = {s: n for s in larger if 100 * (n := n_likers(s)) >= percent * n_users}
        counts |= level
    rules = {}
    for movies, n in counts.items():
        for other in movies if len(movies) > 1 else ():
            liked = tuple(m for m in movies if m != other)
            confidence = n / counts[liked]
            rules[liked, other] = (n, confidence, confidence / (counts[(other,)] / n_users))
    return rules


def assert_rules(found, expected: dict) -> None:
    rows = {(tuple(r["liked"]), r["also_liked"]): (r["n_users"], r["confidence"], r["lift"]) for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, values in rows.items():
        assert values == pytest.approx(expected[key])


def test_rules_of_the_odd_tables(spark, odd_dir):
    sql = """
        SELECT user_id, movie_id, regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS txt
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS n FROM ratings)
        WHERE n = 1"""
    likes: dict[int, set[int]] = {}
    for user, movie, text in duckdb_result(sql, odd_dir).itertuples(index=False):
        liked = likes.setdefault(user, set())
        if isinstance(text, str) and text.replace(".", "", 1).lstrip("+").isdigit() and float(text) >= 4:
            liked.add(movie)
    assert_rules(jobs.movies_liked_together(spark, odd_dir), counted_rules(likes, len(likes), 5))


def test_sets_of_any_size_and_exact_shares(spark):
    likes = {user: {1, 2, 3, 4} if user < 2 else {1, 2} if user < 4 else {5} for user in range(40)}
    rows = [(user, movie, "4.5", user, None) for user, movies in likes.items() for movie in movies]
    rows += rows[:5] + [(0, 9, None, None, None)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating string, ts long, received_at timestamp_ntz")
    expected = counted_rules(likes, 40, 5)
    assert max(len(liked) for liked, _ in expected) == 3
    assert_rules(movies_liked_together(ratings), expected)
    assert movies_liked_together(ratings.limit(0)).count() == 0
