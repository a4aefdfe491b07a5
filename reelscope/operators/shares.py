"""Shares of a total: each group's count divided by the sum over all groups.

The grand total stays inside the plan (a window sum over the already
grouped rows), so nothing is collected to Python and the input is scanned
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.scalars import divide_ratio, round_fraction_half_up


def share_of_total(
    grouped: DataFrame,
    count_col: str = "n_rows",
    within: Sequence[str] = (),
    share_col: str = "share",
    rounded_col: str | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add `share_col` = count / total count (per `within` segment, or overall).

    Meant for already grouped rows: the window moves them to one partition
    per segment. With `rounded_col`, also adds the exact fraction rounded
    half up to two decimals.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(count_col).over(w)
    out = grouped.withColumn("__total", total)
    out = out.withColumn(share_col, divide_ratio(F.col(count_col), F.col("__total")))
    if rounded_col:
        out = out.withColumn(rounded_col, round_fraction_half_up(F.col(count_col), F.col("__total")))
    if total_col:
        out = out.withColumnRenamed("__total", total_col)
    else:
        out = out.drop("__total")
    return out


def count_total(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of `df`, kept lazy."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
