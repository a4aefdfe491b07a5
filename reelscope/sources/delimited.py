"""Headerless '::'-delimited text files (movies.dat, ratings.dat, users.dat, tags.dat).

Files are read with Spark's CSV source and a fixed all-string schema,
never an inferred one. Quoting is off, so a field that starts with a
double quote keeps it and cannot swallow the next delimiter. Reading is
permissive: a short row gets NULLs, extra fields are dropped and an empty
field is NULL. The typed loaders then cast with lenient expressions, so
bad text becomes NULL instead of failing the job.

The 1M-style catalog is ISO-8859-1 text; other files are UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.calendar import utc_date
from reelscope.functions.ratings import whole_stars
from reelscope.functions.scalars import cast_double, cast_int, cast_long
from reelscope.schemas import DAT_FIELDS
from reelscope.sources.tables import read_table
from reelscope.workspace import join_path

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"


def scan_delimited(spark: SparkSession, path: str, n_fields: int, sep: str = "::", encoding: str = UTF8) -> DataFrame:
    """Read delimited text as string columns `_c0` .. `_c{n_fields-1}`."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n_fields)])
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("header", False)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def rename_positional(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Give positional columns their names, in order."""
    return df.toDF(*names)


def _scan_named(spark: SparkSession, path: str, table: str, encoding: str) -> DataFrame:
    names = DAT_FIELDS[table]
    return rename_positional(scan_delimited(spark, path, len(names), encoding=encoding), names)


def load_movies(spark: SparkSession, path: str, encoding: str = LATIN1) -> DataFrame:
    """movies.dat as movie_id, title, genres."""
    raw = _scan_named(spark, path, "movies", encoding)
    return raw.select(cast_long("movie_id").alias("movie_id"), "title", "genres")


def load_ratings(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """ratings.dat typed: user_id, movie_id, raw rating text, whole stars, epoch seconds, UTC day."""
    raw = _scan_named(spark, path, "ratings", encoding)
    ts = cast_double("ts")
    return raw.select(
        cast_long("user_id").alias("user_id"),
        cast_long("movie_id").alias("movie_id"),
        F.col("rating"),
        whole_stars("rating").alias("stars"),
        ts.alias("ts_seconds"),
        utc_date(ts).alias("event_date"),
    )


def load_users(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """users.dat typed: user_id, gender, age, occupation, zip_code (codes stay text, leading zeros kept)."""
    raw = _scan_named(spark, path, "users", encoding)
    return raw.select(
        cast_long("user_id").alias("user_id"), "gender", cast_int("age").alias("age"), "occupation", "zip_code"
    )


def load_tags(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """tags.dat typed: user_id, movie_id, tag text unchanged, epoch seconds, UTC day."""
    raw = _scan_named(spark, path, "tags", encoding)
    ts = cast_double("ts")
    return raw.select(
        cast_long("user_id").alias("user_id"),
        cast_long("movie_id").alias("movie_id"),
        "tag",
        ts.alias("ts_seconds"),
        utc_date(ts).alias("event_date"),
    )


def report_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", movies_encoding: str = LATIN1) -> DataFrame:
    """A table as the reports read it, from `<name>.parquet` or from `<name>.dat` in `folder`.

    Text files know no arrival times, so their ratings have no `received_at`.
    """
    if fmt == "parquet":
        return read_table(spark, folder, name)
    if fmt != "dat":
        raise ValueError("fmt must be 'parquet' or 'dat'")
    path = join_path(folder, f"{name}.dat")
    if name == "movies":
        return load_movies(spark, path, movies_encoding)
    if name == "users":
        return load_users(spark, path)
    raw = _scan_named(spark, path, name, UTF8)
    return raw.withColumns({c: cast_long(c) for c in ("user_id", "movie_id", "ts")})
