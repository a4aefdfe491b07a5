"""Distinct raters of any range of months, from one stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.calendar import month_start

#: 2 ** 14 registers: the standard error of an estimate is 0.8%.
SKETCH_SIZE = 14


def month_summaries(ratings: DataFrame) -> DataFrame:
    """(month, n_rows, raters) of a feed, raters being a sketch of its distinct users; rows without a time are left out."""
    timed = ratings.where(F.col("ts").isNotNull()).select(month_start("ts").alias("month"), "user_id")
    return timed.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("raters"))


def merge_summaries(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Summaries of two parts of a feed as those of both together; neither part is read again."""
    both = stored.unionByName(added).groupBy("month")
    return both.agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("raters").alias("raters"))


def raters_by_month_range(summaries: DataFrame) -> DataFrame:
    """Rows and estimated distinct raters from every month to every later one, itself included.

    Ranges that start in the same month grow by one summary at a time, so each
    costs one union. There are as many ranges as pairs of calendar months,
    however large the feed is.
    """
    months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spread = summaries.withColumn("first_months", F.collect_list("month").over(months))
    spread = spread.select("month", "n_rows", "raters", F.explode("first_months").alias("first_month"))
    growing = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spread.select(
        "first_month", F.col("month").alias("last_month"), F.sum("n_rows").over(growing).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("raters").over(growing)).alias("n_users_est"),
    )
