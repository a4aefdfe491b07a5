"""Row-level steps of the segmented reports: derived calendar columns and segment filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.calendar import season_of_month, utc_date, utc_month, utc_year
from reelscope.functions.ratings import whole_stars


def derive_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Append computed columns (or replace same-named ones) in one projection."""
    return df.withColumns(columns)


def with_rating_calendar(ratings: DataFrame) -> DataFrame:
    """Ratings with whole stars and their UTC day, year, month and season."""
    return derive_columns(
        ratings,
        {
            "stars": whole_stars("rating"),
            "event_date": utc_date("ts"),
            "year": utc_year("ts"),
            "month": utc_month("ts"),
        },
    ).withColumn("season", season_of_month("month"))


def filter_segment(df: DataFrame, column: str, value) -> DataFrame:
    """Keep the rows whose `column` equals `value`; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def fill_missing_month(df: DataFrame, month_col: str = "month", fill: int = 12) -> DataFrame:
    """Replace a NULL month with `fill` (12), leaving other columns untouched."""
    return df.withColumn(month_col, F.coalesce(F.col(month_col), F.lit(fill)))


def label_season(df: DataFrame, month_col: str = "month", season_col: str = "season") -> DataFrame:
    """Add the season of each month: spring 3-5, summer 6-8, fall 9-11, winter otherwise (NULL too)."""
    return df.withColumn(season_col, season_of_month(month_col))
