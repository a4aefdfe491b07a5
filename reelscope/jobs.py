"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job loads the tables it needs with their declared schemas, runs one
report and returns its DataFrame (lazy unless the job writes tables).
Parameters keep the documented defaults and can be passed by keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.plans import activity, approximate, bursts, catalog, clean_star, cube, demographics, gender_gap, history, holdout, models, monthly_raters, quality, rankings, reports, tags, taste_clusters, taste_rules
from reelscope.functions import scalars
from reelscope.functions.calendar import in_utc_year, utc_date, utc_month, utc_year
from reelscope.operators import ranking, segments, star
from reelscope.sources import delimited
from reelscope.sources import tables as T
from reelscope.sources.sinks import read_back, write_table
from reelscope.streaming import jobs as streams
from reelscope.workspace import join_path, new_run_dir

# ---------------------------------------------------------------- rankings


def top_rated_all_time(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_all_time(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k)


def exact_star_top_all_time(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_all_time(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k, rating_mode="exact")


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.movie_mean_ratings(T.movies(spark, tables_dir), T.ratings(spark, tables_dir))


def top_rated_by_year(spark: SparkSession, tables_dir: str, year: int = 2000, k: int = 10) -> DataFrame:
    return rankings.top_rated_by_year(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), year, k)


def top_rated_every_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_every_year(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k)


def top_rated_by_season(spark: SparkSession, tables_dir: str, season: str = "winter", k: int = 10) -> DataFrame:
    return rankings.top_rated_by_season(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), season, k)


def top_rated_every_season(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_every_season(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k)


def top_rated_by_age(spark: SparkSession, tables_dir: str, age: int = 25, k: int = 10) -> DataFrame:
    return rankings.top_rated_by_age(
        T.movies(spark, tables_dir), T.ratings(spark, tables_dir), T.users(spark, tables_dir), age, k
    )


def top_rated_every_age(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_every_age(
        T.movies(spark, tables_dir), T.ratings(spark, tables_dir), T.users(spark, tables_dir), k
    )


def top_rated_by_gender(spark: SparkSession, tables_dir: str, gender: str = "F", k: int = 10) -> DataFrame:
    return rankings.top_rated_by_gender(
        T.movies(spark, tables_dir), T.ratings(spark, tables_dir), T.users(spark, tables_dir), gender, k
    )


def top_rated_by_age_gender(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_by_age_gender(
        T.movies(spark, tables_dir), T.ratings(spark, tables_dir), T.users(spark, tables_dir), k
    )


def top_rated_by_genre(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_by_genre(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k)


def top_rated_by_release_decade(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_rated_by_release_decade(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k)


def half_star_top_all_time(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """All-time ranking of a half-star feed with half stars truncated (3.5 counts as 3)."""
    return rankings.top_rated_all_time(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k, rating_mode="truncate")


def half_star_top_by_year(spark: SparkSession, tables_dir: str, year: int = 2000, k: int = 10) -> DataFrame:
    return rankings.top_rated_by_year(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), year, k, rating_mode="truncate")


def half_star_top_by_season(spark: SparkSession, tables_dir: str, season: str = "winter", k: int = 10) -> DataFrame:
    return rankings.top_rated_by_season(
        T.movies(spark, tables_dir), T.ratings(spark, tables_dir), season, k, rating_mode="truncate"
    )


# ------------------------------------------------------------ demographics


def demographic_activity(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return demographics.demographic_activity(T.users(spark, tables_dir), T.ratings(spark, tables_dir), k)


def demographic_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.demographic_activity_by_year(T.users(spark, tables_dir), T.ratings(spark, tables_dir))


def demographic_rating_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.demographic_rating_propensity(T.users(spark, tables_dir), T.ratings(spark, tables_dir))


def count_by_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.count_by_demographic(T.users(spark, tables_dir), T.ratings(spark, tables_dir))


def demographic_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.demographic_shares(T.users(spark, tables_dir), T.ratings(spark, tables_dir))


def segment_rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube.segment_rating_cube(T.ratings(spark, tables_dir), T.users(spark, tables_dir))


# ---------------------------------------------------------------- activity


def rating_burst_report(spark: SparkSession, tables_dir: str, min_ratings: int = 10) -> DataFrame:
    return bursts.rating_burst_report(T.ratings(spark, tables_dir), min_ratings)


def rating_prior_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rating_prior_history(T.ratings(spark, tables_dir))


def movie_demand_forecast(spark: SparkSession, tables_dir: str, year: int = 2008, out_dir: str | None = None) -> DataFrame:
    """Write the forecast, and its summed error beside that of repeating last year; return the forecast."""
    out = out_dir or new_run_dir(spark, "movie_demand_forecast")
    forecast = read_back(spark, write_table(history.movie_demand_forecast(T.ratings(spark, tables_dir), year), join_path(out, "forecast")))
    write_table(history.forecast_errors(forecast), join_path(out, "errors"))
    return forecast


def raters_by_month_range(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one summary per month and answer every range of months from these alone."""
    out = out_dir or new_run_dir(spark, "raters_by_month_range")
    path = write_table(monthly_raters.month_summaries(T.ratings(spark, tables_dir)), join_path(out, "month_summaries"))
    return monthly_raters.raters_by_month_range(read_back(spark, path))


def movies_liked_together(spark: SparkSession, tables_dir: str, min_share: str = "0.05") -> DataFrame:
    return taste_rules.movies_liked_together(T.ratings(spark, tables_dir), min_share)


def gender_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_gap.gender_rating_gap(T.ratings(spark, tables_dir), T.users(spark, tables_dir))


def tag_rating_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_rating_in_force(T.tags(spark, tables_dir), T.ratings(spark, tables_dir))


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_activity(T.ratings(spark, tables_dir))


def most_rated_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return activity.most_rated_movies(T.movies(spark, tables_dir), T.ratings(spark, tables_dir), k)


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.movie_rating_stats(T.ratings(spark, tables_dir))


def movie_season_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.movie_season_profile(T.ratings(spark, tables_dir))


def rating_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rating_value_distribution(T.ratings(spark, tables_dir))


def half_star_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.half_star_share_by_year(T.ratings(spark, tables_dir))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_activity_profile(T.ratings(spark, tables_dir), T.users(spark, tables_dir))


def rating_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rating_year_over_year(T.ratings(spark, tables_dir))


def cumulative_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.cumulative_movie_ratings(T.ratings(spark, tables_dir))


def rater_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rater_cohort_activity(T.ratings(spark, tables_dir))


def late_rating_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_rating_audit(T.ratings(spark, tables_dir))


# ----------------------------------------------------------------- quality


def rating_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all ratings in one pass, clean and quarantined rows in folders of their own; return the quarantined rows."""
    out = join_path(out_dir or new_run_dir(spark, "rating_validation"), "ratings")
    reasons = quality.rating_reasons(T.ratings(spark, tables_dir), T.movies(spark, tables_dir), T.users(spark, tables_dir))
    checked = reasons.withColumn("quarantined", F.col("reason").isNotNull())
    write_table(checked, out, partition_by=["quarantined"])
    return read_back(spark, out, schema=checked.schema).where("quarantined").drop("quarantined")


def users_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.users_validation(T.users(spark, tables_dir))


def orphan_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_ratings_report(T.ratings(spark, tables_dir), T.movies(spark, tables_dir), T.users(spark, tables_dir))


def duplicate_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ratings_report(T.ratings(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unrated_movies(T.movies(spark, tables_dir), T.ratings(spark, tables_dir))


def latest_rating_per_pair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current rating per (user_id, movie_id), clustered by that key; return the table."""
    out = out_dir or new_run_dir(spark, "latest_rating_per_pair")
    current = quality.latest_rating_per_pair(T.ratings(spark, tables_dir))
    path = join_path(out, "current_ratings")
    write_table(current.sortWithinPartitions("user_id", "movie_id"), path)
    return read_back(spark, path)


def user_rerating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.user_rerating_changes(T.ratings(spark, tables_dir))


def typed_ratings_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "typed_ratings_load")
    path = join_path(out, "typed_ratings")
    write_table(quality.typed_ratings(T.ratings(spark, tables_dir)), path)
    return read_back(spark, path)


def typed_tags_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "typed_tags_load")
    path = join_path(out, "typed_tags")
    write_table(quality.typed_tags(T.tags(spark, tables_dir)), path)
    return read_back(spark, path)


def rating_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rating_calendar(T.ratings(spark, tables_dir))


# ----------------------------------------------------------------- catalog


def catalog_text_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw delivery with its fixed schema and write the typed rows as a table."""
    out = out_dir or new_run_dir(spark, "catalog_text_ingest")
    path = join_path(out, "delivered_movies")
    write_table(catalog.catalog_text_ingest(T.catalog_lines(spark, tables_dir)), path)
    return read_back(spark, path)


def catalog_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write quarantined delivery lines to their own table, apart from the parsed catalog."""
    out = out_dir or new_run_dir(spark, "catalog_quarantine")
    lines = T.catalog_lines(spark, tables_dir)
    quarantined = catalog.catalog_quarantine(lines)
    clean_lines = lines.join(quarantined.select("line_no"), "line_no", "left_anti")
    write_table(catalog.catalog_text_ingest(clean_lines), join_path(out, "parsed_catalog"))
    write_table(quarantined, join_path(out, "quarantined_lines"))
    return read_back(spark, join_path(out, "quarantined_lines"))


def catalog_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivery into the catalog and write the result as the new movies table."""
    out = out_dir or new_run_dir(spark, "catalog_upsert")
    path = join_path(out, "movies")
    merged = catalog.catalog_upsert(T.movies(spark, tables_dir), T.catalog_lines(spark, tables_dir))
    write_table(merged, path)
    return read_back(spark, path)


def clean_star_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged catalog, tidy raters, wide current ratings and a quarantine; return the wide rows.

    The table `row_counts` beside them says how many ratings rows were kept,
    superseded by a newer one of the same pair, and quarantined. A build whose
    counts don't add up to the feed fails.
    """
    out = out_dir or new_run_dir(spark, "clean_star_build")
    ratings, users = T.ratings(spark, tables_dir), T.users(spark, tables_dir)

    def written(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        return read_back(spark, write_table(df, join_path(out, name), partition_by=partition_by), schema=df.schema)

    def counted(df: DataFrame, name: str, partition_by: list[str] | None = None, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
        """The written table, and `counts` over its rows, taken while they were written."""
        seen = Observation()
        table = written(df.observe(seen, *[count.alias(key) for key, count in counts.items()]), name, partition_by)
        return table, seen.get

    movies = written(catalog.catalog_upsert(T.movies(spark, tables_dir), T.catalog_lines(spark, tables_dir)), "movies")
    raters = written(clean_star.tidy_raters(users), "raters")
    reasons = quality.rating_reasons(ratings, movies, users).withColumn("quarantined", F.col("reason").isNotNull())
    n_rows = F.count(F.lit(1))
    checked, of_checked = counted(reasons, "checked_ratings", ["quarantined"], quarantined=F.count_if("quarantined"))
    newest = clean_star.current_ratings(checked.where("not quarantined"))
    current, of_current = counted(newest, "current_ratings", pairs=n_rows, versions=F.coalesce(F.sum("n_versions"), F.lit(0)))
    wide, of_wide = counted(clean_star.widen(current, movies, raters), "wide_ratings", kept=n_rows)
    kept, total = of_wide["kept"], ratings.count()
    counts = [("kept", kept), ("superseded", of_current["versions"] - kept), ("quarantined", of_checked["quarantined"])]
    written(spark.createDataFrame(counts, "outcome string, n_rows bigint"), "row_counts")
    if sum(n for _, n in counts) != total or kept != of_current["pairs"]:
        raise ValueError(f"{counts} do not add up to the {total} ratings rows")
    return wide


def movie_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.movie_release_years(T.movies(spark, tables_dir))


def duplicate_titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.duplicate_titles_report(T.movies(spark, tables_dir))


# -------------------------------------------------------------------- tags


def normalized_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.normalized_tag_counts(T.tags(spark, tables_dir))


def top_tags_per_movie(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return tags.top_tags_per_movie(T.tags(spark, tables_dir), k)


def tag_popularity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_popularity_by_year(T.tags(spark, tables_dir))


def tagged_movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tagged_movie_mean_ratings(T.tags(spark, tables_dir), T.ratings(spark, tables_dir))


def genre_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.genre_mean_ratings(T.movies(spark, tables_dir), T.ratings(spark, tables_dir))


def genre_share_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.genre_share_by_age(T.users(spark, tables_dir), T.ratings(spark, tables_dir), T.movies(spark, tables_dir))


# ------------------------------------------------------------- star joins


def join_movies_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.join_movies_ratings(T.movies(spark, tables_dir), T.ratings(spark, tables_dir))


def join_users_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.join_users_ratings(T.users(spark, tables_dir), T.ratings(spark, tables_dir))


def join_users_ratings_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.join_users_ratings_movies(T.users(spark, tables_dir), T.ratings(spark, tables_dir), T.movies(spark, tables_dir))


# --------------------------------------------------------------- streaming
# A table's files are consumed as the files that have arrived so far.
# Progress and results go to a fresh run folder.


def streaming_daily_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_daily_counts")
    return streams.streaming_daily_counts(spark, T.feed_path(tables_dir, "ratings"), run)


def streaming_windowed_counts_watermark(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_windowed_counts_watermark")
    return streams.streaming_windowed_counts_watermark(spark, T.feed_path(tables_dir, "ratings"), run)


def streaming_windowed_counts_watermark_final(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Exact counts of all closed windows, the feed arriving year by year."""
    run = run_dir or new_run_dir(spark, "streaming_windowed_counts_watermark_final")
    return streams.streaming_windowed_counts_by_increment(spark, T.ratings(spark, tables_dir), run)


def streaming_tags_while_rating(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Tags next to their author's ratings within an hour, both feeds arriving year by year."""
    run = run_dir or new_run_dir(spark, "streaming_tags_while_rating")
    return streams.streaming_tags_while_rating(spark, T.tags(spark, tables_dir), T.ratings(spark, tables_dir), run)


def streaming_latest_rating_upsert(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_latest_rating_upsert")
    return streams.streaming_latest_rating_upsert(spark, T.feed_path(tables_dir, "ratings"), run)


def streaming_dedup_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_dedup_ingest")
    return streams.streaming_dedup_ingest(spark, T.feed_path(tables_dir, "ratings"), run)


def streaming_demographic_activity(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_demographic_activity")
    return streams.streaming_demographic_activity(spark, T.feed_path(tables_dir, "ratings"), T.users(spark, tables_dir), run)


def streaming_tag_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_tag_counts")
    return streams.streaming_tag_counts(spark, T.feed_path(tables_dir, "tags"), run)


def streaming_late_row_routing(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_late_row_routing")
    return streams.streaming_late_row_routing(spark, T.feed_path(tables_dir, "ratings"), run)


def streaming_top_rated(spark: SparkSession, tables_dir: str, k: int = 10, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "streaming_top_rated")
    return streams.streaming_top_rated(spark, T.feed_path(tables_dir, "ratings"), T.movies(spark, tables_dir), run, k)


# ------------------------------------------------------------- approximate


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_raters_per_movie(T.ratings(spark, tables_dir))


def approx_distinct_users_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_users_per_month(T.ratings(spark, tables_dir))


def approx_median_rating_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_median_rating_per_movie(T.ratings(spark, tables_dir))


def approx_most_rated_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return approximate.approx_most_rated_movies(T.ratings(spark, tables_dir), k)


# ------------------------------------------------------------------ models


def rating_bias_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.rating_bias_model(T.ratings(spark, tables_dir))


def rating_prediction_factorization(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on ratings before 2008, save the model below the run folder, predict the later ratings."""
    out = out_dir or new_run_dir(spark, "rating_prediction_factorization")
    predictions = models.rating_prediction_factorization(T.ratings(spark, tables_dir), model_dir=join_path(out, "model"))
    path = join_path(out, "predictions")
    write_table(predictions, path)
    return read_back(spark, path)


# ----------------------------------------------------------------- reports

FIVE_QUESTIONS = ("top_rated_all_time", "top_rated_by_year", "top_rated_by_age", "demographic_activity", "top_rated_by_season")
THREE_QUESTIONS = ("top_rated_all_time", "top_rated_by_year", "top_rated_by_season")
THREE_COLUMNS = ["question", "rank", "segment", "movie_id", "title", "avg_rating"]


def _write_answers(spark: SparkSession, answers: dict, out: str, columns: list[str], cached: list) -> DataFrame:
    """Write all answers in one go, each to the folder `question=<name>`, and return them as written."""
    union = reports.union_answers(answers, columns)
    path = join_path(out, "answers")
    try:
        write_table(union, path, partition_by=["question"])
    finally:
        for df in cached:
            df.unpersist()
    return read_back(spark, path, union.schema).select(*columns)


def five_question_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    year: int = 2000,
    age: int = 25,
    season: str = "winter",
    fmt: str = "parquet",
    movies_encoding: str = delimited.LATIN1,
) -> DataFrame:
    """Answer the five standard questions, write each answer as its own table, return them all.

    `fmt="dat"` reads movies.dat (in `movies_encoding`), ratings.dat and users.dat instead of Parquet tables.
    """
    out = out_dir or new_run_dir(spark, "five_question_report")
    cached: list = []
    movies, ratings, users = (delimited.report_table(spark, tables_dir, name, fmt, movies_encoding) for name in ("movies", "ratings", "users"))
    answers = reports.five_question_answers(movies, ratings, users, k, year, age, season, cached)
    return _write_answers(spark, {q: answers[q] for q in FIVE_QUESTIONS}, out, reports.REPORT_COLUMNS, cached)


def three_question_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    year: int = 2000,
    season: str = "winter",
    fmt: str = "parquet",
) -> DataFrame:
    """Half-star layout: load movies, ratings and tags (typed, with their day), answer three questions.

    The tags are loaded and written as the typed tags table; no answer uses them.
    `fmt="dat"` reads movies.dat, ratings.dat and tags.dat, all UTF-8, instead of
    Parquet tables.
    """
    out = out_dir or new_run_dir(spark, "three_question_report")
    movies, ratings, tag_rows = (
        delimited.report_table(spark, tables_dir, name, fmt, delimited.UTF8) for name in ("movies", "ratings", "tags")
    )
    write_table(quality.typed_tags(tag_rows), join_path(out, "typed_tags"))
    cached: list = []
    answers = reports.three_question_answers(movies, ratings, k, year, season, cached)
    return _write_answers(spark, {q: answers[q] for q in THREE_QUESTIONS}, out, THREE_COLUMNS, cached)


# ---------------------------------------------------- steps and functions
# The row-level steps and column functions the reports are built from,
# each applied to the whole ratings feed (or the star joins) as a job.


def write_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the all-time ranking as a CSV report table with a header and read it back typed."""
    out = out_dir or new_run_dir(spark, "write_report")
    answer = rankings.top_rated_all_time(T.movies(spark, tables_dir), T.ratings(spark, tables_dir))
    path = join_path(out, "top_rated_all_time_csv")
    write_table(answer, path, fmt="csv")
    return read_back(spark, path, schema=answer.schema, fmt="csv")


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.with_rating_calendar(T.ratings(spark, tables_dir)).select(
        "user_id", "movie_id", "rating", "ts", "stars", "event_date", "year", "month", "season"
    )


def drop_join_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies-ratings full outer join keeping the ratings' movie id and dropping the catalog's."""
    return star.full_join(
        T.ratings(spark, tables_dir), T.movies(spark, tables_dir), "movie_id", ["fact.movie_id", "fact.user_id", "fact.rating", "dim.title"]
    )


def filter_segment(spark: SparkSession, tables_dir: str, column: str = "year", value: int = 2000) -> DataFrame:
    ratings = T.ratings(spark, tables_dir)
    if column == "year":  # a range of ts, unlike a computed year, reaches the scan
        ratings = ratings.where(in_utc_year("ts", value))
    calendar = segments.with_rating_calendar(ratings)
    return segments.filter_segment(calendar, column, value).select("user_id", "movie_id", "stars", "year")


def fill_missing_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    calendar = segments.with_rating_calendar(T.ratings(spark, tables_dir)).select("user_id", "movie_id", "month")
    return segments.fill_missing_month(calendar)


def label_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    months = T.ratings(spark, tables_dir).select("user_id", "movie_id", utc_month("ts").alias("month"))
    return segments.label_season(months)


def avg_rating_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean whole-star rating per (UTC year, movie_id)."""
    r = T.ratings(spark, tables_dir).withColumn("year", utc_year("ts"))
    return activity.avg_rating_by_group(r, ["year", "movie_id"])


def count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the users-ratings full outer join, counted from per-user counts without materializing it."""
    counts = demographics.count_by_demographic(T.users(spark, tables_dir), T.ratings(spark, tables_dir))
    return counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.demographic_shares(T.users(spark, tables_dir), T.ratings(spark, tables_dir))


def divide_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (age, gender) group's activity divided by the total, as a double."""
    counts = demographics.count_by_demographic(T.users(spark, tables_dir), T.ratings(spark, tables_dir))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("age", "gender", "n_rows", scalars.divide_ratio(F.col("n_rows"), total).alias("share"))


def round_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (age, gender) group's share rounded half up to two decimals."""
    shares = divide_ratio(spark, tables_dir)
    return shares.withColumn("share_rounded", scalars.round_share("share", 2))


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie group sorted by mean rating, highest first (ties by movie_id, title)."""
    means = rankings.movie_mean_ratings(T.movies(spark, tables_dir), T.ratings(spark, tables_dir))
    return ranking.sort_desc(means, "avg_rating", "movie_id", "title")


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movie groups with the most ratings rows (ties by movie_id)."""
    means = rankings.movie_mean_ratings(T.movies(spark, tables_dir), T.ratings(spark, tables_dir))
    order = ranking.ranking_order("n_rows", "movie_id")
    return ranking.top_k(means, order, k).select("rank", "movie_id", "title", "n_rows")


def _rating_columns(spark: SparkSession, tables_dir: str, **columns) -> DataFrame:
    r = T.ratings(spark, tables_dir)
    return r.select("user_id", "movie_id", "rating", "ts", *[c.alias(n) for n, c in columns.items()])


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rating_columns(spark, tables_dir, rating_int=scalars.cast_int("rating"))


def truncate_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rating_columns(spark, tables_dir, rating_truncated=scalars.truncate_rating("rating"))


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rating_columns(
        spark, tables_dir, rating_double=scalars.cast_double("rating"), ts_seconds=scalars.cast_double("ts")
    )


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rating_columns(spark, tables_dir, rated_at=scalars.epoch_to_timestamp("ts"))


def format_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rating_columns(spark, tables_dir, day_text=F.date_format(utc_date("ts"), "yyyy-MM-dd"))


def extract_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rating_columns(spark, tables_dir, year=utc_year("ts"))


def extract_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rating_columns(spark, tables_dir, month=utc_month("ts"))


def movie_similarity_neighbors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return models.movie_similarity_neighbors(T.ratings(spark, tables_dir), k)


def user_top_k_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Fit the rating model, save it below the run folder, and recommend k unseen movies per known rater."""
    out = out_dir or new_run_dir(spark, "user_top_k_recommendations")
    recs = models.user_top_k_recommendations(
        T.ratings(spark, tables_dir), T.movies(spark, tables_dir), T.users(spark, tables_dir), k, model_dir=join_path(out, "model")
    )
    path = join_path(out, "recommendations")
    write_table(recs, path)
    return read_back(spark, path)


def movie_taste_clusters(spark: SparkSession, tables_dir: str, n_clusters: int = 8) -> DataFrame:
    return models.movie_taste_clusters(T.ratings(spark, tables_dir), T.movies(spark, tables_dir), n_clusters)


def movie_taste_clusters_profile(spark: SparkSession, tables_dir: str, n_clusters: int = 8) -> DataFrame:
    return taste_clusters.movie_taste_clusters_profile(T.ratings(spark, tables_dir), T.movies(spark, tables_dir), n_clusters)


def recommendation_holdout_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None, split_year: int = 2008) -> DataFrame:
    """Write the precision of every rater's recommendations and, in a table beside it, the means over all raters."""
    out = out_dir or new_run_dir(spark, "recommendation_holdout_quality")
    found = holdout.recommendation_holdout_quality(T.ratings(spark, tables_dir), split_year)
    quality = read_back(spark, write_table(found, join_path(out, "raters")), found.schema)
    write_table(holdout.mean_precision(quality), join_path(out, "mean_precision"))
    return quality
