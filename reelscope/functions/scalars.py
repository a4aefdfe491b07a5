"""Small scalar column functions used by the loaders and the share reports.

Casts are lenient: text that does not parse gives NULL instead of failing
the job, which is what a dirty feed needs under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_int(c: Column | str) -> Column:
    """Text (or number) to int; bad text gives NULL."""
    return F.trim(_col(c).cast("string")).try_cast("int")


def cast_long(c: Column | str) -> Column:
    """Text (or number) to a 64-bit id; bad text gives NULL."""
    return F.trim(_col(c).cast("string")).try_cast("long")


def cast_double(c: Column | str) -> Column:
    """Text (or number) to double; bad text gives NULL."""
    return F.trim(_col(c).cast("string")).try_cast("double")


def truncate_rating(c: Column | str) -> Column:
    """Numeric rating text to whole stars, dropping the fraction: '3.5' gives 3."""
    return cast_double(c).try_cast("int")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (possibly fractional) to a timestamp instant."""
    return F.timestamp_micros((_col(seconds).cast("double") * F.lit(1_000_000)).cast("long"))


def format_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp as 'yyyy-MM-dd' text, in the session time zone."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def divide_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point ratio of two counts; a zero or NULL denominator gives NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_share(c: Column | str, digits: int = 2) -> Column:
    """Round half up to `digits` decimals, as a double."""
    return F.round(_col(c), digits)


def round_fraction_half_up(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """Exact fraction numerator/denominator rounded half up, without binary rounding error.

    Computed in integer arithmetic, so 29/200 gives 0.15 rather than the
    0.14 that rounding the nearest double can give.
    """
    scale = 10 ** digits
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    # floor(scale * num / den + 1/2) == floor((2*scale*num + den) / (2*den))
    top = num * F.lit(2 * scale) + den
    bottom = den * F.lit(2)
    scaled = (top - F.pmod(top, bottom)) / bottom
    return F.when(den > 0, scaled / F.lit(float(scale)))
