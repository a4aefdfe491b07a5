"""A tiny hand-checkable rating star, built in the test session.

All rows are made up for the tests. They cover: an accent and a leading
double quote in titles, a single colon, an unrated movie, a repeated
title, ZIP codes with leading zeros, a user without ratings, an unknown
user, two unknown movies, a junk rating, an undated rating, a half star,
and UTC boundaries (a leap day, the first seconds of spring, summer,
fall and of 2001).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from reelscope import schemas

MOVIES = [
    (1, "Harbor Lights (1995)", "Drama|Romance"),
    (2, "Café Nocturne, Le (1988)", "Comedy"),
    (3, "Signal: Part II (2000)", "Sci-Fi"),
    (4, "Nobody Saw It (1971)", "Horror"),
    (5, "Harbor Lights (1995)", "Documentary"),
    (6, '"June" Only (1999)', "Comedy"),
]

USERS = [
    (1, "M", 25, "4", "02139"),
    (2, "F", 25, "7", "94110-1234"),
    (3, "M", 35, "0", "60601"),
    (4, "F", 25, "1", "00501"),
]

_RECEIVED = datetime.datetime(2001, 6, 1, 12, 0, 0)

# (user_id, movie_id, rating, ts): see the module docstring for what each row tests.
RATINGS = [
    (1, 1, "5", 951868799),  # 2000-02-29 23:59:59, last second of winter
    (2, 1, "4", 951868800),  # 2000-03-01 00:00:00, first second of spring
    (3, 1, "3", 959817600),  # 2000-06-01, first second of summer
    (1, 2, "5", 978307199),  # 2000-12-31 23:59:59
    (2, 3, "5", 978307200),  # 2001-01-01 00:00:00
    (3, 5, "2", 967766400),  # 2000-09-01, first second of fall
    (1, 98, "4", 975628800),  # unknown movie
    (2, 99, "1", 975628800),  # second unknown movie
    (77, 5, "3", 975628800),  # unknown user
    (1, 5, "x", 967766400),  # junk rating
    (3, 1, "2", None),  # undated: winter, in no year
    (3, 6, "1.5", 959817600),  # half star, truncated to 1
]

TAGS = [
    (1, 1, "slow burn", 978307199),
    (2, 3, '"so bad" it is good', 978307200),
    (3, 99, "rewatch: maybe", None),
]


def movies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MOVIES, schemas.MOVIES)


def users(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(USERS, schemas.USERS)


def ratings(spark: SparkSession) -> DataFrame:
    rows = [(u, m, r, t, _RECEIVED) for u, m, r, t in RATINGS]
    return spark.createDataFrame(rows, schemas.RATINGS)


def tags(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TAGS, schemas.TAGS)


def dat_bytes(movies_encoding: str = "iso-8859-1") -> dict[str, bytes]:
    """The same tables as '::' text files."""

    def lines(rows) -> str:
        return "".join("::".join("" if v is None else str(v) for v in row) + "\n" for row in rows)

    return {
        "movies.dat": lines(MOVIES).encode(movies_encoding),
        "users.dat": lines(USERS).encode("utf-8"),
        "ratings.dat": lines(RATINGS).encode("utf-8"),
        "tags.dat": lines(TAGS).encode("utf-8"),
    }
