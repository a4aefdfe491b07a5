"""Taste clusters: what they hold, and how ratings move together within them."""

from __future__ import annotations

import numpy as np
import pytest

from reelscope import jobs
from reelscope.plans.taste_clusters import movie_taste_clusters_profile
from tests.compare import duckdb_result


def test_ratings_move_together_within_clusters(spark, sf001):
    found = jobs.movie_taste_clusters_profile(spark, sf001).toPandas()
    assert found["cluster"].tolist() == list(range(1, 9))
    cluster_of = {movie: c for c, movies in zip(found["cluster"], found["movie_ids"]) for movie in movies}
    assert found["n_movies"].tolist() == sorted((len(movies) for movies in found["movie_ids"]), reverse=True)
    assert len(cluster_of) == found["n_movies"].sum()

    rated = jobs.latest_rating_per_pair(spark, sf001).where("stars is not null").select("user_id", "movie_id", "stars").toPandas()
    catalog = duckdb_result("SELECT movie_id, genres FROM movies", sf001)
    rated = rated[rated["movie_id"].isin(catalog["movie_id"])]
    assert set(rated["movie_id"]) == set(cluster_of)
    rated["cluster"] = rated["movie_id"].map(cluster_of)
    assert found["avg_rating"].to_numpy() == pytest.approx(rated.groupby("cluster")["stars"].mean().to_numpy())

    stars = rated["stars"]
    rated["surprise"] = stars - rated.groupby("user_id")["stars"].transform("mean") - rated.groupby("movie_id")["stars"].transform("mean") + stars.mean()
    same, apart = [0.0, 0], [0.0, 0]
    for _, own in rated.groupby("user_id"):
        products, alike = np.outer(own["surprise"], own["surprise"]), np.equal.outer(own["cluster"].to_numpy(), own["cluster"].to_numpy())
        pairs = ~np.eye(len(own), dtype=bool)
        for total, chosen in ((same, pairs & alike), (apart, pairs & ~alike)):
            total[0] += products[chosen].sum()
            total[1] += chosen.sum()
    assert same[0] / same[1] - apart[0] / apart[1] >= 0.05 * rated["surprise"].var()

    genres = dict(zip(catalog["movie_id"], catalog["genres"]))
    for movies, top in zip(found["movie_ids"], found["top_genres"]):
        counts: dict[str, int] = {}
        for movie in movies:
            for genre in set(genres[movie].split("|")) if isinstance(genres[movie], str) else ():
                counts[genre] = counts.get(genre, 0) + 1
        assert list(top) == sorted(counts, key=lambda g: (-counts[g], g))[:3]


def test_few_movies_and_none(spark):
    rows = [(user, movie, str(1 + (user + movie) % 5), 5, None) for user in range(6) for movie in range(3)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating string, ts long, received_at timestamp_ntz")
    movies = spark.createDataFrame([(0, None), (1, "Drama|Drama"), (2, "War")], "movie_id long, genres string")
    found = movie_taste_clusters_profile(ratings, movies).collect()
    assert [(r["cluster"], r["movie_ids"], r["top_genres"]) for r in found] == [(1, [0], []), (2, [1], ["Drama"]), (3, [2], ["War"])]
    assert movie_taste_clusters_profile(ratings.limit(0), movies).count() == 0
