"""Text helpers: tag normalization, genre lists and release years in titles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker the catalog uses for a movie without genres; it is kept as a genre value.
NO_GENRES = "(no genres listed)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.StringType())
def _normalize_tag_batch(tags: pd.Series) -> pd.Series:
    # Unicode NFC, then surrounding white space removed, then the Unicode
    # default lower-case mapping; Spark has no built-in NFC normalization.
    out = tags.str.normalize("NFC").str.strip().str.lower()
    return out.where(out.str.len() > 0, None)


# Spark repeats a deterministic function wherever its result is used, in a filter above it too.
_normalize_tag_batch = _normalize_tag_batch.asNondeterministic()

# What Python's str.strip() takes off both ends of ASCII text.
_ASCII_SPACE = r"[\x09-\x0D\x1C-\x20]+"


def is_ascii(text: Column | str) -> Column:
    return F.octet_length(_col(text)) == F.char_length(_col(text))


def normalize_ascii_tag(tag: Column | str) -> Column:
    """`normalize_tag` for tags without a character beyond ASCII, which need no Python."""
    return F.nullif(F.lower(F.regexp_replace(_col(tag), rf"^{_ASCII_SPACE}|{_ASCII_SPACE}\z", "")), F.lit(""))


def normalize_tag(tag: Column | str) -> Column:
    """Canonical spelling of a tag, or NULL for a null or blank tag.

    'Slow Burn ', 'slow burn' and a decomposed-accent spelling all give the
    same value. Every row passes through Python; where that matters, send only
    the tags that are not `is_ascii`.
    """
    return _normalize_tag_batch(_col(tag))


def genre_list(genres: Column | str) -> Column:
    """Distinct '|'-separated parts of a genres text; NULL text gives an empty list."""
    parts = F.split(_col(genres), r"\|", -1)
    return F.coalesce(F.array_distinct(parts), F.array().cast("array<string>"))


_YEAR_SUFFIX = r"\(([0-9]{4})\)$"


def release_year(title: Column | str) -> Column:
    """Year in the trailing '(yyyy)' of a trimmed title, or NULL."""
    t = F.regexp_replace(_col(title), r"^\s+|\s+$", "")
    return F.when(t.rlike(_YEAR_SUFFIX), F.regexp_extract(t, _YEAR_SUFFIX, 1).cast("int"))


def base_title(title: Column | str) -> Column:
    """Trimmed title without its trailing '(yyyy)'; other parentheses stay."""
    t = F.regexp_replace(_col(title), r"^\s+|\s+$", "")
    stripped = F.regexp_replace(F.regexp_replace(t, _YEAR_SUFFIX, ""), r"\s+$", "")
    return F.when(t.rlike(_YEAR_SUFFIX), stripped).otherwise(t)
