"""Column expressions that read the raw rating text of the ratings feed.

The feed delivers the star value as text, and it is dirty: surrounding
spaces, junk words, commas, exponents and out-of-range numbers all occur.
Every report reads it through one of the expressions below, so that a
value means the same thing everywhere. All of them are native Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating number: ASCII digits, optionally signed, optionally followed by
# '.' and more digits.
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same without a sign, which is what a valid star value looks like.
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"

# The star texts a clean feed delivers: whole and half stars from 0.5 to 5.
COMMON_STAR_TEXTS = ("0.5", "1", "1.5", "2", "2.5", "3", "3.5", "4", "4.5", "5")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def whole_stars(rating: Column | str) -> Column:
    """Whole-star value of a rating text, truncated toward zero.

    '3.5' gives 3, ' 4' gives 4, '-1' gives -1 and '6' gives 6; text that
    is not a signed decimal number ('1e1', 'NaN', '3,5', '', NULL) gives
    NULL. There is no range check: callers decide what is in range.
    """
    raw = _col(rating)
    t = trim_ws(raw)
    integer_part = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    # Clean texts skip the regular expressions: their first character is the whole star.
    return F.when(raw.isin(*COMMON_STAR_TEXTS), F.substring(raw, 1, 1).cast("int")).when(
        t.rlike(SIGNED_DECIMAL), integer_part.try_cast("int")
    )


def exact_stars(rating: Column | str) -> Column:
    """Rating text read as a decimal number, keeping half stars (3.5)."""
    raw = _col(rating)
    t = trim_ws(raw)
    return F.when(raw.isin(*COMMON_STAR_TEXTS), raw.cast("double")).when(t.rlike(SIGNED_DECIMAL), t.try_cast("double"))


def stars(rating: Column | str, mode: str = "truncate") -> Column:
    """Star value in the given rating mode: 'truncate' (whole stars) or 'exact'."""
    if mode == "truncate":
        return whole_stars(rating)
    if mode == "exact":
        return exact_stars(rating)
    raise ValueError(f"unknown rating mode {mode!r}; use 'truncate' or 'exact'")


def is_valid_star_text(rating: Column | str) -> Column:
    """True when the trimmed text is an unsigned decimal number; NULL text gives False."""
    raw = _col(rating)
    return F.when(raw.isin(*COMMON_STAR_TEXTS), F.lit(True)).otherwise(
        F.coalesce(trim_ws(raw).rlike(UNSIGNED_DECIMAL), F.lit(False))
    )


def _fraction_digits(t: Column) -> Column:
    return F.regexp_extract(t, r"\.([0-9]+)$", 1)


def is_half_star(rating: Column | str) -> Column:
    """For a valid star text: True when its value minus its integer part is exactly 0.5.

    Decided on the digits themselves, so no floating-point rounding is involved.
    """
    raw = _col(rating)
    halves = [t for t in COMMON_STAR_TEXTS if t.endswith(".5")]
    return F.when(raw.isin(*COMMON_STAR_TEXTS), raw.isin(*halves)).otherwise(
        _fraction_digits(trim_ws(raw)).rlike(r"^50*$")
    )


def is_in_star_range(text: Column | str) -> Column:
    """For a valid, already trimmed star text: True when it is a multiple of 0.5 from 0.5 to 5.

    Decided exactly on the digits: a whole number 1..5 (any number of
    trailing zero decimals) or a half number 0.5..4.5.
    """
    t = _col(text)
    whole = F.regexp_extract(t, r"^([0-9]+)", 1)
    # Strip leading zeros so '0004' compares as 4; a very long digit run overflows to NULL.
    whole_value = F.regexp_replace(whole, r"^0+(?=[0-9])", "").try_cast("long")
    frac = _fraction_digits(t)
    frac_zero = frac.rlike(r"^0*$")
    frac_half = frac.rlike(r"^50*$")
    return F.coalesce(
        (frac_zero & whole_value.between(1, 5)) | (frac_half & whole_value.between(0, 4)),
        F.lit(False),
    )


def is_valid_star_value(rating: Column | str) -> Column:
    """True when the rating text is a valid star value: 0.5 to 5 in steps of 0.5 (after trimming)."""
    raw = _col(rating)
    return F.when(raw.isin(*COMMON_STAR_TEXTS), F.lit(True)).otherwise(is_in_star_range(trim_ws(raw)))
