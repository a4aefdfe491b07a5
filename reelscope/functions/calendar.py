"""Calendar columns derived from epoch seconds, always in UTC.

Dates are computed by integer arithmetic on the epoch seconds instead of
through a session-zone timestamp, so the calendar day, year, month and
season of a rating never depend on the machine or the session time zone.
Year filters are expressed as ranges on the raw seconds so that Spark can
push them into the Parquet scan.
"""

from __future__ import annotations

import calendar as _pycal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Season labels and the months that belong to them; every other month,
# and a missing month, is winter.
SEASON_MONTHS = {"spring": (3, 4, 5), "summer": (6, 7, 8), "fall": (9, 10, 11)}
SEASONS = ("spring", "summer", "fall", "winter")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds; NULL stays NULL."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch_seconds: Column | str) -> Column:
    return F.year(utc_date(epoch_seconds))


def utc_month(epoch_seconds: Column | str) -> Column:
    return F.month(utc_date(epoch_seconds))


def month_start(epoch_seconds: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_date(epoch_seconds), "month")


def season_of_month(month: Column | str) -> Column:
    """Season label of a month number; months 12, 1, 2 and NULL are winter."""
    m = _col(month)
    expr = F.when(m.isin(*SEASON_MONTHS["spring"]), "spring")
    expr = expr.when(m.isin(*SEASON_MONTHS["summer"]), "summer")
    expr = expr.when(m.isin(*SEASON_MONTHS["fall"]), "fall")
    return expr.otherwise("winter")


def utc_season(epoch_seconds: Column | str) -> Column:
    return season_of_month(utc_month(epoch_seconds))


def year_bounds(year: int) -> tuple[int, int]:
    """Epoch seconds of the first second of `year` and of the next year, in UTC."""
    start = _pycal.timegm((year, 1, 1, 0, 0, 0))
    end = _pycal.timegm((year + 1, 1, 1, 0, 0, 0))
    return start, end


def in_utc_year(epoch_seconds: Column | str, year: int) -> Column:
    """Predicate 'the UTC year of these seconds is `year`', as a range the scan can use."""
    start, end = year_bounds(year)
    c = _col(epoch_seconds)
    return (c >= F.lit(start)) & (c < F.lit(end))


def epoch_micros_ntz(ts_ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp read as UTC, whatever the session's zone."""
    c = _col(ts_ntz)
    minutes = (F.unix_date(c.cast("date")).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * F.lit(60_000_000) + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
