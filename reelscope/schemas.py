"""Declared schemas of the five input tables of the ratings service.

Tables are always read with these schemas, never inferred, so a drifting
file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

CATALOG_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

TABLES = {
    "movies": MOVIES,
    "users": USERS,
    "ratings": RATINGS,
    "tags": TAGS,
    "catalog_lines": CATALOG_LINES,
}

# Field order of the '::'-delimited text files, as delivered.
DAT_FIELDS = {
    "movies": ("movie_id", "title", "genres"),
    "ratings": ("user_id", "movie_id", "rating", "ts"),
    "users": ("user_id", "gender", "age", "occupation", "zip_code"),
    "tags": ("user_id", "movie_id", "tag", "ts"),
}
