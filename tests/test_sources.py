"""'::' text loaders on byte files written by the test, and the table sink round trip."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from reelscope import jobs
from reelscope.sources import delimited, sinks
from tests import fixtures


@pytest.fixture(scope="module")
def dat_dir():
    folder = tempfile.mkdtemp(prefix="reelscope-dat-")
    for name, data in fixtures.dat_bytes().items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    return folder


def test_movies_decode_latin1_and_keep_quotes(spark, dat_dir):
    rows = delimited.load_movies(spark, os.path.join(dat_dir, "movies.dat")).orderBy("movie_id").collect()
    assert [(r.movie_id, r.title, r.genres) for r in rows] == fixtures.MOVIES


def test_ratings_are_typed_leniently(spark, dat_dir):
    rows = delimited.load_ratings(spark, os.path.join(dat_dir, "ratings.dat")).collect()
    assert len(rows) == len(fixtures.RATINGS)
    by_key = {(r.user_id, r.movie_id, r.rating): r for r in rows}
    assert by_key[(1, 5, "x")].stars is None
    assert by_key[(3, 6, "1.5")].stars == 1
    assert by_key[(3, 1, "2")].ts_seconds is None and by_key[(3, 1, "2")].event_date is None
    assert by_key[(1, 1, "5")].event_date == datetime.date(2000, 2, 29)


def test_users_keep_zip_codes_as_text(spark, dat_dir):
    rows = delimited.load_users(spark, os.path.join(dat_dir, "users.dat")).orderBy("user_id").collect()
    assert [r.zip_code for r in rows] == ["02139", "94110-1234", "60601", "00501"]
    assert [r.age for r in rows] == [25, 25, 35, 25]


def test_tags_keep_text_and_add_days(spark, dat_dir):
    rows = delimited.load_tags(spark, os.path.join(dat_dir, "tags.dat")).orderBy("user_id").collect()
    assert [r.tag for r in rows] == [t[2] for t in fixtures.TAGS]
    assert [r.event_date for r in rows] == [datetime.date(2000, 12, 31), datetime.date(2001, 1, 1), None]


def test_short_and_long_rows_are_permissive(spark):
    folder = tempfile.mkdtemp(prefix="reelscope-dat-")
    path = os.path.join(folder, "odd.dat")
    # Made-up malformed lines: a short row, an extra field, an empty field and a leading quote.
    with open(path, "wb") as fh:
        fh.write(b'7::Short Row (1990)\n8::Extra (1991)::Drama::surplus\n9::::Comedy\n10::"Quote, The (1992)::Drama\n')
    rows = delimited.scan_delimited(spark, path, 3).collect()
    assert [tuple(r) for r in rows] == [
        ("7", "Short Row (1990)", None),
        ("8", "Extra (1991)", "Drama"),
        ("9", None, "Comedy"),
        ("10", '"Quote, The (1992)', "Drama"),
    ]


def test_rename_positional(spark):
    df = spark.createDataFrame([("1", "2")], "_c0 string, _c1 string")
    assert delimited.rename_positional(df, ["a", "b"]).columns == ["a", "b"]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_report_sink_round_trip(spark, fmt):
    df = spark.createDataFrame([(1, 2, "Title, with comma", 4.5)], "rank int, movie_id bigint, title string, avg_rating double")
    path = os.path.join(tempfile.mkdtemp(prefix="reelscope-sink-"), "report")
    sinks.write_table(df, path, fmt=fmt)
    back = sinks.read_back(spark, path, schema=df.schema, fmt=fmt)
    assert back.collect() == df.collect()


@pytest.mark.parametrize("report", [jobs.five_question_report, jobs.three_question_report])
def test_reports_answer_alike_from_text_files_and_parquet(spark, tmp_path, report):
    for name in ("movies", "ratings", "users", "tags"):
        getattr(fixtures, name)(spark).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name, data in fixtures.dat_bytes("utf-8" if report is jobs.three_question_report else "iso-8859-1").items():
        (tmp_path / name).write_bytes(data)
    from_text = report(spark, str(tmp_path), fmt="dat").collect()
    assert sorted(map(repr, from_text)) == sorted(map(repr, report(spark, str(tmp_path)).collect()))
    assert {"top_rated_all_time", "top_rated_by_year", "top_rated_by_season"} <= {r.question for r in from_text}
