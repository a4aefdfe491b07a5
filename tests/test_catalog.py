"""Raw catalog deliveries: parsing, quarantine reasons and the idempotent upsert."""

from __future__ import annotations

import pytest

from reelscope import schemas
from reelscope.plans import catalog

# Made-up delivery lines as raw bytes, one per quarantine case and some clean ones.
LINES = [
    (1, b"1::Harbor Lights (1995)::Drama"),  # clean, replaces movie 1
    (2, b""),  # blank
    (3, b"12a::Bad Id (1990)::Drama"),  # bad_id
    (4, b"::No Id (1990)::Drama"),  # bad_id (missing)
    (5, b"7::Short (1990)"),  # short_row
    (6, b"8::Long (1990)::Drama::extra"),  # extra_fields
    (7, "9::Café (1991)::Drama".encode("utf-8")),  # not_latin1
    (8, "10::Café (1991)::Drama".encode("iso-8859-1")),  # clean Latin-1
    (9, b"1::Harbor Lights (1995)::Drama"),  # repeat of line 1
    (10, b" 11 ::  Spaced  ::Comedy\r"),  # clean, trailing CR removed, spaces kept
    (11, b"1::Harbor Lights, The (1995)::"),  # clean, later delivery of movie 1 with empty genres
    (12, b"\r"),  # blank once the CR is removed
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(n, bytearray(b)) for n, b in LINES], schemas.CATALOG_LINES)


def test_ingest(lines):
    rows = {r.line_no: r for r in catalog.catalog_text_ingest(lines).collect()}
    assert 2 not in rows and 12 not in rows
    assert rows[3].movie_id is None and rows[4].movie_id is None
    assert (rows[5].movie_id, rows[5].title, rows[5].genres) == (7, "Short (1990)", None)
    assert rows[7].title == "CafÃ© (1991)"  # UTF-8 bytes read as two Latin-1 characters
    assert rows[8].title == "Café (1991)"
    assert (rows[10].movie_id, rows[10].title, rows[10].genres) == (11, "  Spaced  ", "Comedy")
    assert rows[11].genres is None


def test_quarantine_reasons(lines):
    got = {r.line_no: r.reason for r in catalog.catalog_quarantine(lines).collect()}
    assert got == {
        2: "blank",
        3: "bad_id",
        4: "bad_id",
        5: "short_row",
        6: "extra_fields",
        7: "not_latin1",
        9: "repeat",
        12: "blank",
    }


def test_upsert_takes_last_line_per_id_and_is_idempotent(spark, lines):
    movies = spark.createDataFrame(
        [(1, "Old Title (1995)", "Drama"), (2, "Kept (1990)", "Comedy")], schemas.MOVIES
    )
    merged = catalog.catalog_upsert(movies, lines)
    rows = {r.movie_id: r for r in merged.collect()}
    assert (rows[1].title, rows[1].genres, rows[1].source) == ("Harbor Lights, The (1995)", None, "delivery")
    assert (rows[2].title, rows[2].source) == ("Kept (1990)", "catalog")
    assert rows[7].source == "delivery"
    again = catalog.catalog_upsert(merged.drop("source"), lines)
    assert sorted(again.collect()) == sorted(merged.collect())
