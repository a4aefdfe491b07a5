"""Per-movie star sums and their attachment to the catalog.

Rankings aggregate the ratings feed *before* touching the catalog: the
feed is reduced to one row per movie id (partial aggregation runs in each
task, so the hot title never crowds one shuffle partition), and only that
small result is joined to movies. Sums and counts are carried instead of
means so that groups can be merged exactly (the pooled group of unknown
movie ids is a sum of sums, never a mean of means).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_COLUMNS = ("n_rows", "n_stars", "sum_stars")


def star_sums(ratings: DataFrame, keys: Sequence[str | Column], stars: Column | str = "stars") -> DataFrame:
    """Group `ratings` by `keys`: row count, non-null stars count and their sum."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(s).alias("n_stars"),
        F.sum(s).alias("sum_stars"),
    )


def mean_of(sum_col: str = "sum_stars", count_col: str = "n_stars") -> Column:
    """Mean from a sum and a count; NULL when the count is 0 or NULL."""
    return F.when(F.col(count_col) > 0, F.col(sum_col).cast("double") / F.col(count_col))


def attach_catalog(
    sums: DataFrame,
    movies: DataFrame,
    segment: Sequence[str] = (),
    include_unrated: bool = False,
    pool_unknown: bool = True,
    unrated_segment: dict | None = None,
) -> DataFrame:
    """Turn per-(segment, movie_id) sums into ranking groups with titles, in one join.

    * Known movies keep their id and get their catalog title.
    * Ratings of ids in no movies row either pool into one group per
      segment with NULL movie_id and NULL title (`pool_unknown=True`), or
      keep their own id with a NULL title.
    * With `include_unrated`, catalog movies without any row in `sums` are
      added with zero counts; their segment columns take the values in
      `unrated_segment` (NULL otherwise).

    The sums meet the catalog once (a left join, or a full outer join when
    unrated movies count), and a small regroup over the joined rows pools
    the unknown ids. Output: *segment, movie_id, title, n_rows, n_stars,
    sum_stars.
    """
    seg = list(segment)
    fills = unrated_segment or {}
    catalog = movies.select(F.col("movie_id").alias("__cid"), F.col("title").alias("__title"))
    joined = sums.join(catalog, F.col("movie_id") == F.col("__cid"), "full" if include_unrated else "left")
    unrated = F.col("movie_id").isNull()
    seg_cols = [F.when(unrated, F.lit(fills.get(c))).otherwise(F.col(c)).alias(c) if c in fills else F.col(c) for c in seg]
    movie_id = F.col("__cid") if pool_unknown else F.coalesce(F.col("__cid"), F.col("movie_id"))
    rows = joined.select(
        *seg_cols,
        movie_id.alias("movie_id"),
        F.col("__title").alias("title"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_stars"), F.lit(0)).cast("long").alias("n_stars"),
        F.col("sum_stars"),
    )
    if not pool_unknown:
        return rows
    return rows.groupBy(*seg, "movie_id", "title").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_stars").alias("n_stars"), F.sum("sum_stars").alias("sum_stars")
    )
