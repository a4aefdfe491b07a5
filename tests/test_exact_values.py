"""Values that are easy to lose: spaces, line breaks, clock changes, row order and rounding."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.functions.calendar import epoch_micros_ntz
from reelscope.functions.scalars import round_share
from reelscope.operators.ranking import sort_desc
from reelscope.plans.quality import users_validation
from reelscope.sources.sinks import read_back, write_table


def test_csv_reports_keep_spaces_around_titles(spark, tmp_path):
    table = spark.createDataFrame([(1, " Padded Title ")], "rank int, title string")
    path = write_table(table, str(tmp_path / "report"), fmt="csv")
    assert read_back(spark, path, table.schema, "csv").collect() == table.collect()


def test_codes_with_a_line_break_at_the_end_are_invalid(spark):
    rows = [(1, "M", 25, "4", "02139"), (2, "M", 25, "4", "02139\n"), (3, "M", 25, "4\n", "02139")]
    users = spark.createDataFrame(rows, "user_id bigint, gender string, age int, occupation string, zip_code string")
    assert {r["user_id"] for r in users_validation(users).collect()} == {2, 3}


def test_arrival_times_do_not_depend_on_the_session_zone(spark):
    times = [datetime.datetime(2005, 4, 3, 2, 30, 0, 123456), datetime.datetime(1969, 12, 31, 23, 59, 59)]
    table = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    epoch = datetime.datetime(1970, 1, 1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        found = [r[0] for r in table.select(epoch_micros_ntz("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [(t - epoch) // datetime.timedelta(microseconds=1) for t in times]


def test_sort_desc_orders_rows(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0), (4, 3.5)], "id int, x double")
    assert [r["id"] for r in sort_desc(rows, "x").collect()] == [3, 4, 1, 2]


def test_round_share_rounds(spark):
    values = [0.30415243214168236, 0.126, 0.125, 1.0]
    assert list(spark.range(1).select(*[round_share(F.lit(v)) for v in values]).first()) == [0.3, 0.13, 0.13, 1.0]


@pytest.mark.parametrize("name", ["join_movies_ratings", "join_users_ratings", "join_users_ratings_movies", "drop_join_key"])
def test_no_full_outer_join_on_the_ratings_feed(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan
