"""Forecasts and stored month summaries, against their quality bounds and exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.plans.history import forecast_errors, rating_prior_history
from reelscope.plans.monthly_raters import merge_summaries, month_summaries, raters_by_month_range
from reelscope.sources import tables as T
from tests import fixtures
from tests.compare import duckdb_result


def test_forecast_beats_last_year(spark, sf001):
    forecast = jobs.movie_demand_forecast(spark, sf001)
    errors = forecast_errors(forecast).first()
    assert errors["forecast_error"] <= 0.9 * errors["baseline_error"]
    known, actual = duckdb_result(
        "SELECT count(DISTINCT movie_id) FILTER (ts < 1199145600), count(*) FILTER (ts >= 1199145600 AND ts < 1230768000) FROM ratings", sf001
    ).iloc[0]
    assert forecast.count() == 12 * known
    assert forecast.agg(F.sum("n_rows")).first()[0] <= actual


def test_ranges_of_months_are_close_to_exact_counts(spark, sf001):
    ratings = T.ratings(spark, sf001)
    early, late = (ratings.where((F.col("received_at") < "2005-06-15") == first) for first in (True, False))
    merged = raters_by_month_range(merge_summaries(month_summaries(early), month_summaries(late)))
    found = {(r[0], r[1]): (r[2], r[3]) for r in merged.collect()}
    assert found == {(r[0], r[1]): (r[2], r[3]) for r in jobs.raters_by_month_range(spark, sf001).collect()}
    exact = duckdb_result("""
        WITH r AS (SELECT DISTINCT user_id, CAST(date_trunc('month', to_timestamp(ts)) AS DATE) AS month FROM ratings WHERE ts IS NOT NULL),
        m AS (SELECT DISTINCT month FROM r)
        SELECT a.month AS first, b.month AS last, count(DISTINCT user_id) AS n
        FROM m a JOIN m b ON a.month <= b.month JOIN r ON r.month BETWEEN a.month AND b.month GROUP BY ALL""", sf001)
    errors = sorted(abs(found[row.first_.date(), row.last_.date()][1] / row.n - 1) for row in exact.rename(columns={"first": "first_", "last": "last_"}).itertuples())
    assert len(errors) == len(found) and errors[int(0.95 * len(errors))] <= 0.03 and errors[-1] <= 0.1


def test_prior_history_of_movies_and_users_spread_over_tasks(spark):
    # Made-up ratings over some years, several in the same second.
    rows = [(n % 5, n % 7 // 3, ("5", "2.5", "x", None)[n % 4], 1_000_000_000 + n * n % 41 * 3_000_000) for n in range(200)]
    stars = {"5": 5, "2.5": 2}

    def before(ts, others):
        earlier = [stars.get(rating) for *_, rating, at in others if at < ts]
        known = [value for value in earlier if value is not None]
        return len(earlier), sum(known) / len(known) if known else None

    expected = [
        (u, m, ts, stars.get(r), *before(ts, [x for x in rows if x[1] == m]), *before(ts, [x for x in rows if x[0] == u])) for u, m, r, ts in rows
    ]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating string, ts long")
    for one_task_rows in (50, 1_000):
        assert sorted(map(str, map(tuple, rating_prior_history(ratings, one_task_rows).collect()))) == sorted(map(str, expected))


def test_prior_history_moves_every_rating_only_twice(spark):
    plan = rating_prior_history(fixtures.ratings(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_jobs_of_an_empty_feed(spark):
    empty = spark.createDataFrame([], "user_id long, movie_id long, rating string, ts long, received_at timestamp_ntz")
    assert raters_by_month_range(month_summaries(empty)).count() == 0
