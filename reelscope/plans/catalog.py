"""The movie catalog: raw '::' deliveries, quarantine, upsert, titles and years.

A catalog delivery arrives as raw lines of ISO-8859-1 text. Lines are
decoded byte for byte (so UTF-8 lines show up as two Latin-1 characters
per accented letter, which the quarantine flags), split on '::' with
Spark's native split and typed with lenient casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.ratings import trim_ws
from reelscope.functions.text import base_title, release_year

DELIVERY_ENCODING = "ISO-8859-1"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _decoded(lines: DataFrame) -> DataFrame:
    """Decode raw bytes as ISO-8859-1, drop one trailing carriage return and split on '::'."""
    text = F.regexp_replace(F.decode("raw", DELIVERY_ENCODING), r"\r\z", "")
    return lines.withColumn("text", text).withColumn("fields", F.split(F.col("text"), "::", -1))


def _field(i: int):
    value = F.get(F.col("fields"), i)
    return F.when(value != "", value)


def _parsed_id():
    first = trim_ws(F.get(F.col("fields"), 0))
    return F.when(first.rlike(WHOLE_NUMBER), first.try_cast("long"))


def catalog_text_ingest(lines: DataFrame) -> DataFrame:
    """Typed movie rows from raw catalog lines: line_no, movie_id, title, genres.

    Empty lines give no row; a missing or empty field is NULL; fields after
    the third are ignored; title and genres keep spaces, quotes and case.
    """
    d = _decoded(lines).where(F.col("text") != "")
    return d.select("line_no", _parsed_id().alias("movie_id"), _field(1).alias("title"), _field(2).alias("genres"))


def catalog_quarantine(lines: DataFrame) -> DataFrame:
    """Raw catalog lines that are not clean movie rows, each with its first failing reason.

    Reasons, in order: blank, bad_id, short_row, extra_fields, not_latin1
    (high bytes that form valid UTF-8) and repeat (same bytes as an earlier
    line). Earlier copies are found with a partially aggregated minimum per
    distinct line, joined back on the raw bytes.
    """
    d = _decoded(lines)
    first_copy = lines.groupBy("raw").agg(F.min("line_no").alias("__first_line"))
    d = d.join(first_copy, "raw", "left")
    n_fields = F.size("fields")
    high_bytes = F.col("text").rlike("[\\u0080-\\u00ff]")
    utf8 = F.expr("is_valid_utf8(cast(raw as string))")
    reason = (
        F.when(F.col("text") == "", "blank")
        .when(_parsed_id().isNull(), "bad_id")
        .when(n_fields < 3, "short_row")
        .when(n_fields > 3, "extra_fields")
        .when(high_bytes & utf8, "not_latin1")
        .when(F.col("line_no") > F.col("__first_line"), "repeat")
    )
    out = d.select("line_no", "raw", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def catalog_upsert(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge a delivery into the catalog: the last delivered row per id replaces or adds it.

    Columns: movie_id, title, genres, source ('delivery' or 'catalog').
    Applying the same delivery again gives the same table.
    """
    parsed = catalog_text_ingest(lines).where(F.col("movie_id").isNotNull())
    last = parsed.groupBy("movie_id").agg(F.max_by(F.struct("title", "genres"), "line_no").alias("row"))
    delivered = last.select(
        "movie_id", F.col("row.title").alias("title"), F.col("row.genres").alias("genres"), F.lit("delivery").alias("source")
    )
    kept = movies.join(delivered.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id", "title", "genres", F.lit("catalog").alias("source")
    )
    return delivered.unionByName(kept)


def movie_release_years(movies: DataFrame) -> DataFrame:
    """Each catalog title split into its base title and the '(yyyy)' release year it ends with."""
    return movies.select("movie_id", base_title("title").alias("base_title"), release_year("title").alias("release_year"))


def duplicate_titles_report(movies: DataFrame) -> DataFrame:
    """Trimmed titles held by two or more movie ids, with the ids in ascending order."""
    t = movies.select(trim_ws("title").alias("title"), "movie_id")
    groups = t.groupBy("title").agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
    groups = groups.withColumn("n_movies", F.size("movie_ids").cast("long"))
    return groups.where(F.col("n_movies") >= 2).select("title", "n_movies", "movie_ids")
