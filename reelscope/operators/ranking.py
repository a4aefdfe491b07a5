"""Top-k selection with a deterministic order and a 1-based rank column.

A global top-k is `orderBy(...).limit(k)`, which Spark plans as
TakeOrderedAndProject: every task keeps only its own k best rows, so no
full sort or single-partition shuffle of the input happens. A top-k per
segment is a row_number window filtered to k, which Spark turns into a
per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc_nulls_last(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def ranking_order(measure: str, *tie_keys: str) -> list[Column]:
    """`measure` descending, then tie keys ascending, NULLs last throughout."""
    return [desc_nulls_last(measure), *[asc_nulls_last(k) for k in tie_keys]]


def sort_desc(df: DataFrame, measure: str, *tie_keys: str) -> DataFrame:
    """Whole table sorted by `measure` descending with ties broken by `tie_keys`."""
    return df.orderBy(*ranking_order(measure, *tie_keys))


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of `df` in `order`, overall or per `partition_by` segment.

    Adds `rank_col`, numbering rows from 1 in that order. `order` must be a
    total order for the result to be deterministic.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    limited = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, so its single partition is tiny.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
