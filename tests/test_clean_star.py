"""The wide rating star."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelscope import jobs, schemas
from reelscope.plans.clean_star import tidy_raters, widen
from reelscope.sources.tables import table_path
from tests import fixtures


def _tables(spark, ratings, users) -> str:
    tables = tempfile.mkdtemp(prefix="reelscope-star-")
    rows = {"movies": fixtures.movies(spark), "users": users, "ratings": ratings, "catalog_lines": spark.createDataFrame([], schemas.TABLES["catalog_lines"])}
    for name, df in rows.items():
        df.write.parquet(table_path(tables, name))
    return tables


def _row_counts(spark, out: str) -> dict[str, int]:
    return {row["outcome"]: row["n_rows"] for row in spark.read.parquet(os.path.join(out, "row_counts")).collect()}


def test_written_tables_are_not_read_again_to_count_them(spark, monkeypatch):
    # Made-up feed: the tiny one twice, so that every row has an exact repeat.
    feed = fixtures.ratings(spark)
    tables, out = _tables(spark, feed.unionByName(feed), fixtures.users(spark)), tempfile.mkdtemp(prefix="reelscope-out-")
    counted, frame = [], type(feed)
    for action in ("count", "first"):
        monkeypatch.setattr(frame, action, lambda df, run=getattr(frame, action): counted.append(df.inputFiles()) or run(df))
    wide = jobs.clean_star_build(spark, tables, out)
    monkeypatch.undo()
    assert counted and all("/ratings.parquet/" in file for files in counted for file in files)
    assert wide.count() == 7 and _row_counts(spark, out) == {"kept": 7, "superseded": 0, "quarantined": 17}


def test_an_empty_feed_counts_nothing_and_a_repeated_rater_fails_the_build(spark):
    out, users = tempfile.mkdtemp(prefix="reelscope-out-"), fixtures.users(spark)
    assert jobs.clean_star_build(spark, _tables(spark, fixtures.ratings(spark).limit(0), users), out).count() == 0
    assert _row_counts(spark, out) == {"kept": 0, "superseded": 0, "quarantined": 0}
    with pytest.raises(ValueError, match="do not add up"):
        jobs.clean_star_build(spark, _tables(spark, fixtures.ratings(spark), users.unionByName(users)))


def test_titles_are_not_moved_to_the_raters(spark):
    current = spark.createDataFrame([(1, 1, 4.5, None), (2, 98, 3.0, None)], "user_id long, movie_id long, rating double, event_date date")
    wide = widen(current, fixtures.movies(spark), tidy_raters(fixtures.users(spark)))
    joins = [line for line in wide._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert ["movie_id" in line for line in joins] == [True, False]
    assert [tuple(row) for row in wide.collect()] == [(1, 1, 4.5, None, "Harbor Lights (1995)", "Drama|Romance", "M", 25)]
