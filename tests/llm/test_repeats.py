"""Removal of repeated passages against a brute-force search, and suffix arrays against sorting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies as st

from reelscope.llm import repeats
from reelscope.llm.suffixes import suffix_array

MIN_BYTES = 30
SCHEMA = "doc_id long, text string, row string, kept int"


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    assert suffix_array(np.array(symbols, int)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def brute_force(texts: list[str | None]) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + MIN_BYTES] for t in data for i in range(len(t) - MIN_BYTES + 1))
    kept = []
    for t in data:
        keep = [True] * len(t)
        for i in range(len(t) - MIN_BYTES + 1):
            if seen[t[i : i + MIN_BYTES]] > 1:
                keep[i : i + MIN_BYTES] = [False] * MIN_BYTES
        kept.append(bytes(b for b, k in zip(t, keep) if k))
    return kept


def texts() -> list[str | None]:
    draw = random.Random(3)

    def prose(n: int) -> str:
        return "".join(draw.choice("abcdé \n") for _ in range(n))

    passages = [prose(n) for n in (29, 30, 31, 45, 80, 200)]
    out: list[str | None] = [None, "", "short", "a" * 100, "ab" * 70, prose(5000)]
    for _ in range(60):
        out.append("".join(prose(draw.randrange(60)) + draw.choice(passages) for _ in range(draw.randrange(1, 4))))
    return out + out[-3:]


@pytest.mark.parametrize("at_once", [10_000, 1])
def test_removes_what_brute_force_removes(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "SURROUNDINGS_AT_ONCE", at_once)
    rows = [(i, t, f"r{i}", i) for i, t in enumerate(texts())]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), min_bytes=MIN_BYTES).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for (i, text, name, _), expected in zip(rows, brute_force(texts())):
        assert bytes(by_id[i]["kept"]) == expected
        assert by_id[i]["row"] == name and by_id[i]["text"] == text
        removed = sum(r["end"] - r["start"] for r in by_id[i]["removed"])
        assert removed == len((text or "").encode()) - len(expected)


def test_repeated_rows_lose_everything_and_an_empty_table_stays_empty(spark):
    text = "This sentence is repeated word by word in two rows with one id."
    table = spark.createDataFrame([(1, text, None, 0), (1, text, None, 0), (None, None, None, None)], SCHEMA)
    found = repeats.remove_repeats(table, min_bytes=MIN_BYTES)
    assert [bytes(r["kept"]) for r in found.collect()] == [b"", b"", b""]
    assert repeats.remove_repeats(table.limit(0), min_bytes=MIN_BYTES).count() == 0


def test_cut_texts_keep_all_whole_characters(spark):
    text = "a\ufffdé–😀b\ufffd"
    spans = [[], [(0, 1)], [(1, 2)], [(5, 6)], [(5, 7), (8, 9)], [(9, 10), (12, 13)], [(0, 17)], [(14, 17)], [(3, 5), (6, 10)]]
    table = spark.createDataFrame([(i, text, s) for i, s in enumerate(spans)], "id int, text string, removed array<struct<start: int, end: int>>")
    for row in table.withColumn("left", repeats.cut_at_characters("text", "removed")).collect():
        at, left = 0, ""
        for character in text:
            size = len(character.encode())
            left += "" if any(a < at + size and b > at for a, b in spans[row["id"]]) else character
            at += size
        assert row["left"] == left
