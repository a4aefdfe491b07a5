"""Column functions: rating text parsing, UTC calendar, seasons, rounding and tag spelling."""

from __future__ import annotations

import calendar
import datetime

import pytest
from pyspark.sql import functions as F

from reelscope.functions import calendar as cal
from reelscope.functions import ratings as rt
from reelscope.functions import scalars
from reelscope.functions.text import base_title, genre_list, normalize_tag, release_year

# Made-up rating texts as they arrive in a dirty feed, with the whole-star value expected.
WHOLE = [
    ("5", 5), ("3.5", 3), (" 4", 4), ("4 ", 4), ("4.0", 4), ("-1", -1), ("6", 6), ("0", 0), ("+2", 2),
    ("-0.5", 0), ("1e1", None), ("NaN", None), ("3,5", None), ("", None), (None, None), ("x", None),
    ("N/A", None), ("4 stars", None), ("five", None), ("\t2\n", 2),
]


def test_whole_stars(spark):
    df = spark.createDataFrame([(t,) for t, _ in WHOLE], "rating string")
    got = [r[0] for r in df.select(rt.whole_stars("rating")).collect()]
    assert got == [w for _, w in WHOLE]


def test_exact_stars(spark):
    df = spark.createDataFrame([("3.5",), ("0.5",), (" 4",), ("x",), (None,)], "rating string")
    assert [r[0] for r in df.select(rt.exact_stars("rating")).collect()] == [3.5, 0.5, 4.0, None, None]


@pytest.mark.parametrize(
    "text,valid,half,in_range",
    [
        ("3.5", True, True, True), ("3.50", True, True, True), ("4", True, False, True), ("4.0", True, False, True),
        ("0.5", True, True, True), ("0", True, False, False), ("5.5", True, True, False), ("6", True, False, False),
        ("0004", True, False, True), ("3.25", True, False, False), ("-1", False, False, False), ("x", False, False, False),
    ],
)
def test_star_validity(spark, text, valid, half, in_range):
    df = spark.createDataFrame([(text,)], "rating string")
    row = df.select(
        rt.is_valid_star_text("rating"), rt.is_half_star("rating"), rt.is_in_star_range(rt.trim_ws("rating"))
    ).first()
    assert row[0] == valid
    if valid:
        assert row[1] == half and row[2] == in_range


def _utc(y, mo, d, h=0, mi=0, s=0):
    return calendar.timegm((y, mo, d, h, mi, s))


def test_utc_calendar_boundaries(spark):
    seconds = [_utc(2000, 2, 29, 23, 59, 59), _utc(2000, 3, 1), _utc(2000, 12, 31, 23, 59, 59), _utc(2001, 1, 1), None, -1]
    df = spark.createDataFrame([(s,) for s in seconds], "ts bigint")
    rows = df.select(cal.utc_date("ts"), cal.utc_year("ts"), cal.utc_month("ts"), cal.utc_season("ts")).collect()
    assert [tuple(r) for r in rows] == [
        (datetime.date(2000, 2, 29), 2000, 2, "winter"),
        (datetime.date(2000, 3, 1), 2000, 3, "spring"),
        (datetime.date(2000, 12, 31), 2000, 12, "winter"),
        (datetime.date(2001, 1, 1), 2001, 1, "winter"),
        (None, None, None, "winter"),
        (datetime.date(1969, 12, 31), 1969, 12, "winter"),
    ]


def test_calendar_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(978307200,)], "ts bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        assert df.select(cal.utc_year("ts")).first()[0] == 2001
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_year_range_predicate(spark):
    start, end = cal.year_bounds(2000)
    assert (start, end) == (_utc(2000, 1, 1), _utc(2001, 1, 1))
    df = spark.createDataFrame([(start - 1,), (start,), (end - 1,), (end,)], "ts bigint")
    assert df.where(cal.in_utc_year("ts", 2000)).count() == 2


def test_season_of_month(spark):
    df = spark.createDataFrame([(m,) for m in [None, *range(1, 13)]], "m int")
    got = [r[0] for r in df.select(cal.season_of_month("m")).collect()]
    assert got == ["winter"] * 3 + ["spring"] * 3 + ["summer"] * 3 + ["fall"] * 3 + ["winter"]


# The ten published (age, gender) counts of the demographic question, over 1,000,209 joined rows.
PUBLISHED = [
    (25, "M", 304216, 0.3), (35, "M", 149530, 0.15), (18, "M", 138109, 0.14), (25, "F", 91340, 0.09),
    (45, "M", 59523, 0.06), (50, "M", 54426, 0.05), (35, "F", 49473, 0.05), (18, "F", 45427, 0.05),
    (56, "M", 29581, 0.03), (45, "F", 24110, 0.02),
]


def test_shares_reproduce_published_arithmetic(spark):
    from reelscope.operators.shares import share_of_total

    filler = 1000209 - sum(n for _, _, n, _ in PUBLISHED)
    rows = [(a, g, n) for a, g, n, _ in PUBLISHED] + [(None, None, filler)]
    df = spark.createDataFrame(rows, "age int, gender string, n_rows bigint")
    got = {(r.age, r.gender): r for r in share_of_total(df, "n_rows", rounded_col="share_rounded").collect()}
    for a, g, n, rounded in PUBLISHED:
        assert got[(a, g)].share == pytest.approx(n / 1000209, rel=1e-15)
        assert got[(a, g)].share_rounded == rounded


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(29, 200), (1, 8), (5, 1000), (0, 7), (7, 7)], "n long, d long")
    got = [r[0] for r in df.select(scalars.round_fraction_half_up("n", "d")).collect()]
    assert got == [0.15, 0.13, 0.01, 0.0, 1.0]


def test_lenient_casts(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("3.5",), ("12a",), (None,)], "s string")
    rows = df.select(scalars.cast_int("s"), scalars.cast_double("s"), scalars.truncate_rating("s")).collect()
    assert [tuple(r) for r in rows] == [(12, 12.0, 12), (7, 7.0, 7), (None, 3.5, 3), (None, None, None), (None, None, None)]


def test_tag_normalization(spark):
    decomposed = "cafe\u0301 noir"
    df = spark.createDataFrame([("Slow Burn ",), ("slow burn",), (decomposed,), ("café noir",), ("   ",), (None,)], "tag string")
    got = [r[0] for r in df.select(normalize_tag("tag")).collect()]
    assert got == ["slow burn", "slow burn", "café noir", "café noir", None, None]


def test_titles_and_genres(spark):
    df = spark.createDataFrame(
        [(" Año Cero (Northern Meridian) (1976) ", "Drama|Drama|Comedy"), ("No Year", None), ("Odd (19x9)", "(no genres listed)")],
        "title string, genres string",
    )
    rows = df.select(base_title("title"), release_year("title"), genre_list("genres")).collect()
    assert [tuple(r) for r in rows] == [
        ("Año Cero (Northern Meridian)", 1976, ["Drama", "Comedy"]),
        ("No Year", None, []),
        ("Odd (19x9)", None, ["(no genres listed)"]),
    ]


def test_epoch_to_timestamp_and_day_text(spark):
    df = spark.createDataFrame([(951868799.0,)], "ts double")
    row = df.select(scalars.epoch_to_timestamp("ts").alias("t")).select(F.unix_timestamp("t")).first()
    assert row[0] == 951868799
