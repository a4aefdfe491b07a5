"""Physical plan shape: native expressions, pushed-down filters, pruned scans, top-k without a full sort."""

from __future__ import annotations

import pytest

from reelscope import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "name",
    ["top_rated_all_time", "top_rated_by_year", "top_rated_by_age", "top_rated_by_season", "demographic_activity",
     "top_rated_every_year", "movie_rating_stats", "latest_rating_per_pair", "rating_calendar"],
)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _formatted(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_global_top_k_keeps_k_rows_per_task(spark, sf0001):
    plan = _formatted(jobs.top_rated_all_time(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_year_filter_reaches_the_scan(spark, sf0001):
    plan = _formatted(jobs.top_rated_by_year(spark, sf0001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,946684800), LessThan(ts,978307200)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _formatted(jobs.top_rated_all_time(spark, sf0001))
    assert "ReadSchema: struct<movie_id:bigint,rating:string>" in plan
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in plan


@pytest.mark.parametrize("name", ["top_rated_all_time", "top_rated_by_season", "top_rated_every_season", "movie_mean_ratings"])
def test_ratings_are_scanned_once_and_aggregated_before_the_catalog(spark, sf0001, name):
    plan = _formatted(getattr(jobs, name)(spark, sf0001))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "ratings.parquet" in line]
    assert len(scans) == 1
    assert "partial_sum" in plan


def test_only_tags_beyond_ascii_go_to_python_and_only_once(spark, sf0001):
    plan = _plan(jobs.normalized_tag_counts(spark, sf0001))
    assert plan.count("ArrowEvalPython") == 1
    below = plan[plan.index("ArrowEvalPython") :]
    assert "octet_length" in below and "char_length" in below
