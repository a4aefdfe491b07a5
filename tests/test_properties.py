"""Properties that must hold whatever the data: shares, prefixes, partitioning, repeats."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from reelscope.plans import demographics, quality, rankings
from reelscope.sources import tables as T


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return T.movies(spark, odd_dir), T.ratings(spark, odd_dir), T.users(spark, odd_dir)


def test_shares_sum_to_one(odd):
    _, ratings, users = odd
    total = demographics.demographic_shares(users, ratings).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def test_top_k_is_a_prefix_of_top_k_plus_one(odd):
    movies, ratings, _ = odd
    top10 = [tuple(r) for r in rankings.top_rated_all_time(movies, ratings, 10).orderBy("rank").collect()]
    top11 = [tuple(r) for r in rankings.top_rated_all_time(movies, ratings, 11).orderBy("rank").collect()]
    assert top11[:10] == top10


def test_repartitioning_changes_nothing(odd):
    movies, ratings, users = odd
    base = sorted(map(tuple, rankings.top_rated_every_age(movies, ratings, users).collect()))
    shuffled = sorted(map(tuple, rankings.top_rated_every_age(movies, ratings.repartition(13, "rating"), users).collect()))
    assert base == shuffled


def test_validation_accounts_for_every_row(odd):
    movies, ratings, users = odd
    clean, quarantine = quality.rating_validation(ratings, movies, users)
    assert clean.count() + quarantine.count() == ratings.count()


def test_exact_repeats_keep_one_copy_per_group(spark):
    rng = random.Random(3)
    # Made-up rows: a few keys, one of them copied very many times.
    rows = [(1, "hot")] * 25_000 + [(rng.randrange(50), rng.choice("abc")) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, v string")
    marked = quality.expand_copies(df.groupBy(*df.columns).agg(F.count("*").alias("copies")), "copies")
    assert marked.count() == len(rows)
    originals = marked.where(~F.col("is_repeat")).groupBy("k", "v").count()
    assert originals.where("count != 1").count() == 0
    assert originals.count() == len(set(rows))
