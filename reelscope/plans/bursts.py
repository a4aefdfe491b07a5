"""Raters who give many ratings within a minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.calendar import SECONDS_PER_DAY


def rating_burst_report(ratings: DataFrame, min_ratings: int = 10, seconds: int = 60) -> DataFrame:
    """Per user and UTC day: bursts that began that day, and the ratings in them.

    A second is a peak if at least `min_ratings` of the user's ratings fall into
    the `seconds` that start with it. Peaks less than `seconds` apart make one
    burst, which holds all ratings in the time that its peaks span.

    A user's ratings are counted per second and cut into days, so that even the
    busiest rater is spread over many tasks. Each day also gets the seconds just
    before and after it, enough to see all its peaks and whether its first one
    goes on from the day before. What a burst holds past midnight is then moved
    to the day on which it began.
    """
    reach = seconds - 1
    day = F.floor(F.col("ts") / SECONDS_PER_DAY)
    days = F.array_distinct(F.array(*[F.floor((F.col("ts") + step) / SECONDS_PER_DAY) for step in (-reach, 0, reach)]))
    counted = ratings.where(F.col("ts").isNotNull()).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    pieces = counted.select("user_id", "ts", "n", day.alias("own_day"), F.explode(days).alias("day"))

    timeline = Window.partitionBy("user_id", "day").orderBy("ts")
    pieces = pieces.withColumn("peak", F.when(F.sum("n").over(timeline.rangeBetween(0, reach)) >= min_ratings, F.col("ts")))
    pieces = pieces.withColumn("peak_before", F.max("peak").over(timeline.rangeBetween(-reach, -1)))
    is_own, is_start = F.col("day") == F.col("own_day"), F.col("peak").isNotNull() & F.col("peak_before").isNull()
    pieces = pieces.withColumn("started", F.when(is_own & is_start, 1))
    pieces = pieces.withColumn("any_started", F.max("started").over(timeline.rowsBetween(Window.unboundedPreceding, 0)))
    in_burst = F.coalesce("peak", "peak_before").isNotNull()
    per_day = (
        pieces.where(is_own & in_burst)
        .groupBy("user_id", "day")
        .agg(
            F.coalesce(F.sum("started"), F.lit(0)).alias("n_bursts"),
            F.sum(F.when(F.col("any_started").isNotNull(), F.col("n")).otherwise(0)).alias("n_rows"),
            F.sum(F.when(F.col("any_started").isNull(), F.col("n")).otherwise(0)).alias("n_carried"),
        )
    )
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    began = F.last(F.when(F.col("n_bursts") > 0, F.col("day")), ignorenulls=True).over(earlier)
    per_day = per_day.withColumn("began", began)
    own = F.struct("day", "n_bursts", "n_rows")
    carried = F.struct(F.col("began").alias("day"), F.lit(0).cast("long").alias("n_bursts"), F.col("n_carried").alias("n_rows"))
    moved = per_day.select("user_id", F.explode(F.array(own, carried)).alias("part")).select("user_id", "part.*")
    totals = moved.where("n_rows > 0").groupBy("user_id", "day").agg(F.sum("n_bursts").alias("n_bursts"), F.sum("n_rows").alias("n_rows"))
    return totals.select("user_id", F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"), "n_bursts", "n_rows")
