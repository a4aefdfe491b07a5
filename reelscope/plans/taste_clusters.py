"""Clusters of movies that the same raters like or dislike together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.operators.rater_blocks import Block, RaterBlocks, rater_blocks
from reelscope.plans.quality import latest_rating_per_pair
from reelscope.workspace import shared_dir


def _surprise(block: Block, movie_means: np.ndarray, overall: float) -> np.ndarray:
    """Each rating's stars minus its user's mean minus its movie's mean plus the overall mean."""
    user_means = block.per_rater(block.values) / block.n_rated
    return block.values - user_means[block.raters] - movie_means[block.places] + overall


def cluster_by_surprise(stars: RaterBlocks, spark: SparkSession, n_clusters: int = 8, rounds: int = 12) -> DataFrame:
    """Put movies whose surprises go together, rater by rater, into one cluster.

    Every round sums each rater's surprises per cluster. A movie then fits the
    cluster whose sums agree most with its own surprises, next to what chance
    would give for as many pairs of ratings. Half of the movies may move in a
    round, so that they don't all swap places. The least rated movie of each
    cluster stays, so no cluster runs empty; fewer movies than clusters get one each.

    Ratings stay in their blocks. A round moves one row of sums per task and movie
    that may change its cluster. Columns: movie_id, cluster from 0, n and total of its stars.
    """
    ids, n = stars.movie_ids, max(1, min(n_clusters, len(stars.movie_ids)))
    means, overall = stars.totals / stars.n_ratings, stars.totals.sum() / max(1, stars.n_ratings.sum())
    movies = spark.createDataFrame(pa.table({"movie_id": ids, "n": stars.n_ratings, "total": stars.totals}), "movie_id long, n long, total double")
    turns = [F.pmod(F.xxhash64("movie_id", F.lit(turn)), F.lit(2)) == 0 for turn in range(rounds)]
    drawn = movies.select("movie_id", F.pmod(F.xxhash64("movie_id"), F.lit(n)).alias("cluster"), *[may.alias(f"turn{k}") for k, may in enumerate(turns)])
    drawn = drawn.toArrow().sort_by("movie_id")
    clusters, staying = drawn["cluster"].to_numpy().astype(np.int8 if n < 128 else np.int64), np.lexsort((ids, stars.n_ratings))[:n]
    clusters[staying] = np.arange(len(staying))

    def best(sums: np.ndarray) -> np.ndarray:
        fit = sums[:n] / np.sqrt(sums[n:] + 1)
        return n - 1 - np.argmax(fit[::-1], axis=0)  # the last one of equals

    for turn in range(rounds):
        moves = drawn[f"turn{turn}"].to_numpy().copy()
        moves[staying] = False
        if not moves.any():
            continue

        def agreement(block: Block, at: np.ndarray, clusters=clusters, moves=moves) -> np.ndarray:
            surprise, raters, own = _surprise(block, means[at], overall), block.raters, clusters[at][block.places]
            cell, size = raters * n + own, len(block.user_ids) * n
            sums, counts = np.bincount(cell, surprise, size).reshape(-1, n), np.bincount(cell, minlength=size).reshape(-1, n)
            some = moves[at][block.places]
            surprise, raters, own, places = surprise[some], raters[some], own[some], block.places[some]
            # A rating makes no pair with itself.
            agree = [np.bincount(places, surprise * (sums[raters, k] - (own == k) * surprise), len(at)) for k in range(n)]
            pairs = [np.bincount(places, counts[raters, k] - (own == k), len(at)) for k in range(n)]
            return np.stack(agree + pairs)

        clusters = clusters.copy()
        clusters[moves] = stars.sums(agreement, moves, best)[0]
    found = pa.table({"movie_id": ids, "cluster": clusters.astype(np.int32), "n": stars.n_ratings, "total": stars.totals})
    return spark.createDataFrame(found, "movie_id long, cluster int, n long, total double")


def movie_taste_clusters_profile(ratings: DataFrame, movies: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Movies, size, most common genres and mean stars of every taste cluster, the largest first.

    Learned from the current ratings of catalog movies that have a star value.
    Clusters are numbered from 1 by size, then by their smallest movie id.
    """
    shared_dir(ratings.sparkSession)
    rated = latest_rating_per_pair(ratings).where(F.col("stars").isNotNull()).select("user_id", "movie_id", "stars")
    rated = rated.join(movies.select("movie_id").distinct(), "movie_id", "left_semi").withColumnRenamed("stars", "value").checkpoint()
    stars = rater_blocks(rated)
    clusters = cluster_by_surprise(stars, ratings.sparkSession, n_clusters).checkpoint()
    stars.unpersist()

    profiles = clusters.groupBy("cluster").agg(
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids"), F.count("*").alias("n_movies"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )
    genres = movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre")).distinct()
    common = genres.join(clusters, "movie_id").groupBy("cluster", "genre").agg(F.count_distinct("movie_id").alias("n"))
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), "genre"))
    top = common.withColumn("place", place).where("place <= 3").groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("place", "genre"))).alias("top"))
    number = F.row_number().over(Window.orderBy(F.desc("n_movies"), F.col("movie_ids")[0]))
    return profiles.join(top, "cluster", "left").select(
        number.alias("cluster"), "movie_ids", "n_movies", F.coalesce("top.genre", F.array().cast("array<string>")).alias("top_genres"), "avg_rating"
    )
