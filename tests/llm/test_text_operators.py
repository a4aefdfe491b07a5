"""Archives, main text, fingerprints and toxicity on small rows made up for the tests."""

from __future__ import annotations

import io
import os
import random
import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from reelscope.llm.html import extract_text, main_text
from reelscope.llm.simhash import drop_near_duplicates, fingerprint, simhash_components, trie_components
from reelscope.llm.tables import held_out
from reelscope.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from reelscope.llm.warc import digest, read_archives, read_records, record_bytes, write_archives

PAGES = "page_id long, url string, html string, digest string"


def test_archives_give_back_every_page(spark, tmp_path):
    texts = ["<p>é</p>", None, "", "<p>é</p>", "x" * 3_000_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i + 5, None if i == 2 else f"http://a.example/ä {i}", t, "own") for i, t in enumerate(texts)], PAGES)
    rows = {r["record_id"]: r for r in read_archives(write_archives(pages, str(tmp_path / "a"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        first, payload = texts.index(text) if text else 1, (text or "").encode()
        row = rows[f"urn:row:{i + 5}"]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), digest(payload))
        assert row["refers_to"] == (None if first == i else f"urn:row:{first + 5}")
        assert row["payload"] is None if first != i else bytes(row["payload"]) == payload
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_damaged_archives_are_refused():
    record = record_bytes("urn:row:1", "http://a.example", "2000-01-01T00:00:00Z", b"payload", None)
    assert next(read_records(io.BytesIO(record)))[-1] == b"payload"
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record[:-20])))


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><a>Home</a></nav>
    <main><article><h1>Tea &amp; time</h1><p>The kettle, on its
    third   morning, sang <b>again</b>.</p><p>Nobody minded; it was, after all, a kettle.</p></article>
    <section class="comments"><p>First! I read it all, and liked it.</p></section></main>
    <aside>Buy now</aside><footer>Imprint</footer><script>var a = "<p>no</p>";</script></body></html>"""
    expected = "Tea & time\nThe kettle, on its third morning, sang again.\nNobody minded; it was, after all, a kettle."
    assert main_text(page) == expected
    table = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None), (4, "<", None)], "id int, html string, text string")
    assert {r["id"]: r["text"] for r in extract_text(table).collect()} == {1: expected, 2: "", 3: "", 4: "<"}


def test_main_text_keeps_headings_and_all_sections():
    long, short = "A long sentence, with commas, and more. " * 20, "A short section, but one of the article. " * 4
    page = f"<body><div>Menu</div><article><h1>Title</h1><div><p>{long}</p><p>{long}</p></div><section><h2>More</h2><p>{short}</p></section></article></body>"
    assert main_text(page).split("\n") == ["Title", long.strip(), long.strip(), "More", short.strip()]
    page = f"<body><div><div><p>{long}</p><p>{long}</p></div><div><h2>More</h2><p>{short}</p></div></div>{'<div>Menu</div>' * 5}</body>"
    assert main_text(page).split("\n") == [long.strip(), long.strip(), "More", short.strip()]


@pytest.mark.parametrize("names", ["content has-sidebar", "widget Blog"])
def test_main_text_reads_articles_in_wrappers_named_like_asides(names):
    long, aside = "A long sentence, with commas, and more. " * 20, '<div class="comments"><article class="comment"><p>Nice, thanks!</p></article></div>'
    for article in (f"<article><p>{long}</p></article>", f"<div><p>{long}</p><p>{long}</p></div>"):
        found = main_text(f'<body><div class="menu">Home</div><div class="{names}">{article}</div>{aside}</body>')
        assert set(found.split("\n")) == {long.strip()}
    assert main_text(f'<body><p><span class="{names}">{long}</span> <span class="share">Share</span></p></body>') == long.strip()


def test_main_text_is_the_article_of_every_given_page(sf001):
    pages = pq.read_table(os.path.join(os.path.dirname(sf001), "sf0.1", "pages.parquet"), columns=["html"])["html"].to_pylist()
    compared = 0
    for page in pages:
        articles = re.findall("<article>(.*?)</article>", page or "", re.S)
        if len(articles) == 1:
            blocks = re.split("</?(?:p|h[1-6]|div|ul|li|section|blockquote)(?:\\s[^>]*)?>", articles[0])
            plain = [" ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks]
            assert main_text(page) == "\n".join(filter(None, plain))
            compared += 1
    assert compared > len(pages) / 2


def test_main_text_of_pages_in_forms_and_tables():
    long = "A long sentence, with commas, and more. " * 10
    article = f"<p>{long}</p><p>{long}</p>"
    for page in (
        f"<body><form action='/'><div>{article}</div></form></body>",
        f"<table><tr><td><a>Home</a> <a>News</a></td><td>{article}</td></tr></table>",
        f"<div class='ad'><p>{long * 9}</p></div><article>{article}<form><p>Write to us, if you like.</p></form></article>",
    ):
        assert main_text(page).split("\n") == [long.strip()] * 2


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text("aBcÄ \n ", max_size=60))
def test_fingerprints_follow_their_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_trie_join_links_what_brute_force_links():
    draw = random.Random(1)
    codes = {draw.getrandbits(64) for _ in range(100)}
    for code in list(codes):
        for _ in range(draw.randrange(8)):
            for bit in draw.sample(range(64), draw.randrange(7)):
                code ^= 1 << bit
            codes.add(code)
    codes = np.array(sorted(codes), np.uint64)
    expected = np.arange(len(codes))
    while True:
        near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
        lowest = np.where(near, expected[None, :], len(codes)).min(axis=1)
        if np.array_equal(lowest, expected):
            break
        expected = lowest
    assert np.array_equal(trie_components(codes, 0, 4), expected)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    draw = random.Random(2)
    text = " ".join(draw.choice("river stone lamp garden winter road".split()) + str(i) for i in range(400))
    texts = {1: text, 2: text + " end", 3: "something else entirely, of a few words", 4: None, 5: "", 6: text, 7: "word"}
    table = spark.createDataFrame([*[(i, t, i) for i, t in texts.items()], (6, text, 6)], "doc_id long, text string, fp int")
    found = {r["doc_id"]: r["component_id"] for r in simhash_components(table).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 1, 7: 7}
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 7]
    assert drop_near_duplicates(table.limit(0)).count() == 0


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_best_segment_is_among_the_maximal_ones(scores):
    found = maximal_segments([(i, float(s)) for i, s in enumerate(scores)], len(scores), -1.0)
    assert all(sum(scores[a:b]) == s > 0 for a, b, s in found)
    best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
    assert max((s for _, _, s in found), default=0) == max(best, 0)


def test_toxic_documents_that_were_never_learned_from_are_found(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").select("doc_id", "text", "toxic")
    model = fit_toxicity(rows.where(~held_out(F.col("doc_id"))).select("text", "toxic"))
    found = score_toxicity(rows.where(held_out(F.col("doc_id"))), model).select("toxic", (F.col("toxicity") >= 0.3).alias("hit")).toPandas()
    assert found[found["toxic"] == 1]["hit"].mean() > 0.8
    assert found[found["toxic"] == 0]["hit"].mean() < 0.01
    odd = spark.createDataFrame([(None, 1), ("", 2), ("1 2 3", 3)], "text string, toxicity int")
    assert all(0 <= r["toxicity"] < 0.3 and not r["toxic_passages"] for r in score_toxicity(odd, model).collect())


def test_every_word_that_tells_toxic_from_clean_counts(spark):
    # Made-up words of six letters, some in every toxic text only and as many in every clean one.
    toxic, clean = (["".join(letters[int(d)] for d in f"{i:06d}") for i in range(0, 1_000_000, 34)] for letters in ("abcdefghij", "klmnopqrst"))
    table = spark.createDataFrame([(" ".join(toxic), 1), (" ".join(clean), 0)] * 30, "text string, toxic int")
    model = fit_toxicity(table.repartition(4))
    assert {*toxic, *clean} <= model.scores.keys() and len(toxic + clean) > 50_000
