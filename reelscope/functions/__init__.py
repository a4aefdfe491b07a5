"""Column functions: rating parsing, UTC calendar, text and scalar casts."""

from reelscope.functions.calendar import (
    SEASONS,
    in_utc_year,
    month_start,
    season_of_month,
    utc_date,
    utc_month,
    utc_season,
    utc_year,
    year_bounds,
)
from reelscope.functions.ratings import (
    exact_stars,
    is_half_star,
    is_in_star_range,
    is_valid_star_text,
    stars,
    trim_ws,
    whole_stars,
)
from reelscope.functions.text import base_title, genre_list, normalize_tag, release_year

__all__ = [
    "SEASONS",
    "base_title",
    "exact_stars",
    "genre_list",
    "in_utc_year",
    "is_half_star",
    "is_in_star_range",
    "is_valid_star_text",
    "month_start",
    "normalize_tag",
    "release_year",
    "season_of_month",
    "stars",
    "trim_ws",
    "utc_date",
    "utc_month",
    "utc_season",
    "utc_year",
    "whole_stars",
    "year_bounds",
]
