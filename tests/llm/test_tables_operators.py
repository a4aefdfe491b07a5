"""Vectors, mixing, packing and the pipeline against brute force and exact round trips."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelscope.llm.jobs import word_tokenizer
from reelscope.llm.mixing import IdealStream, mix_sources, periods, pfair_slots
from reelscope.llm.packing import pack_documents
from reelscope.llm.vectors import nearest_vectors, similar_vectors

VECTORS = "vec_id long, embedding array<float>, label int, node string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 16))
    x = (centres[random.integers(12, size=400)] + random.normal(size=(400, 16)) * 0.12).astype(np.float32)
    x[-20:] = x[0]
    return [(i, v.tolist(), i % 2, "own") for i, v in enumerate(x)]


def test_similar_vectors_match_brute_force(spark, vectors):
    odd = [(1000, None, 0, ""), (1001, [0.0] * 16, 0, ""), (1002, [NAN] * 16, 0, ""), (1003, [INF] * 16, 0, ""), (1004, vectors[0][1], None, "")]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(spark.createDataFrame(vectors + odd, VECTORS)).collect()}
    x = np.array([v for _, v, _, _ in vectors], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([label for _, _, label, _ in vectors])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    lowest = np.arange(len(x))
    while not np.array_equal(new := np.where(linked, lowest[None, :], len(x)).min(axis=1), lowest):
        lowest = new
    expected = {i: (int(linked[i].sum()) - 1, int(lowest[i])) for i in range(len(x))}
    assert found == expected | {i: (0, i) for i, *_ in odd}
    assert linked.sum() > 2 * len(x)
    assert similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_nearest_vectors_find_nine_in_ten(spark, vectors):
    table = spark.createDataFrame([*vectors, (2000, None, 0, ""), (2020, [0.0] * 16, 0, "")], VECTORS)
    found = nearest_vectors(table.where("vec_id % 20 = 0"), table, rows_per_block=150, queries_per_block=7).toPandas()
    x = np.array([v for _, v, _, _ in vectors], float)
    hits = []
    for query in range(0, len(x), 20):
        score = x @ x[query]
        best = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != query][:20]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own["score"], score[own["vec_id"]])
        hits.append(len(set(best) & set(own["vec_id"])) / 20)
    assert np.mean(hits) >= 0.9 and found["query_id"].nunique() == len(x) // 20


@pytest.mark.parametrize("weights", [[1, 5, 26, 32], [19] + [1] * 19, [0.5, 0.3, 0.1999, 0.0001], [1 / (k + 1) for k in range(300)]])
def test_no_source_strays_a_block_from_its_share(weights):
    weights = np.array(weights, float) / sum(weights)
    blocks = np.maximum(1, (weights * 60_000).astype(int))
    blocks[-1] += 500  # the last source goes on after the others
    ideal = IdealStream(blocks, weights)
    order = np.concatenate([pfair_slots(ideal, done, then)[0] for done, then in periods(ideal, 5000)])
    assert np.array_equal(np.bincount(order), blocks)
    share = np.array([ideal.progress(slot) for slot in range(1, len(order) + 1)])
    for source in range(len(weights)):
        assert np.abs(np.cumsum(order == source) - share[:, source]).max() < 1
    # While all sources last, their shares are the exact weights.
    lasts = int((blocks / weights).min())
    assert np.allclose(share[:lasts], np.arange(1, lasts + 1)[:, None] * weights)


def test_mixing_keeps_every_row_and_spreads_sources(spark):
    rows = [(i, "big" if i % 10 else None, "own", 1) for i in range(5000)] + [(None, "small", "own", 1)] * 20
    table = spark.createDataFrame(rows, "doc_id long, source string, row string, mix_position int")
    found = mix_sources(table).orderBy("mix_position").toPandas()
    assert Counter(found["source"].fillna("")) == Counter(s or "" for _, s, _, _ in rows)
    assert found["mix_position"].is_unique
    # The small source has about a 55th of the slots of 16 rows, so its first block is due within 900 rows.
    assert set(found["source"].fillna("")[:900]) == {"", "big", "small"}
    assert mix_sources(table.limit(0)).count() == 0


def test_mixing_takes_thousands_of_sources(spark):
    rows = [(i, "big" if i % 2 else f"site{i % 5000}") for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    found = mix_sources(table, weights={"big": 2500.0} | {f"site{k}": 1.0 for k in range(0, 5000, 2)}, rows_per_block=1)
    found = found.orderBy("mix_position").toPandas()
    assert Counter(found["source"]) == Counter(s for _, s in rows)
    assert found["mix_position"].tolist() == list(range(20_000))
    assert np.abs((found["source"] == "big").cumsum() - np.arange(1, 20_001) / 2).max() < 1
    # Every site has a fourth of its rows in each fourth of the stream, up to two blocks.
    small = found[found["source"] != "big"]
    each = small.groupby(["source", small["mix_position"] // 5000]).size().unstack(fill_value=0).cumsum(axis=1)
    assert (each - np.arange(1, 5)).abs().to_numpy().max() < 2


def test_packed_pieces_hold_every_token_once(spark):
    texts = [None, "", "Tea, please!", "many words here " * 4000, "</s> and \x1c odd ones", "été 東京 🙂"] + [f"line {i} " * (i % 300) for i in range(400)]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    found = pack_documents(table, word_tokenizer()).toPandas()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for doc, pieces in found.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(pieces["token_ids"]) == ids.tobytes() and set(pieces["doc_tokens"]) == {len(ids)}
    assert found["doc_id"].nunique() == len(texts)
    filled = found.groupby("sequence_id")["length"].sum()
    placed = found.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert filled.max() <= 4096 and filled.sum() / (4096 * len(filled)) > 0.95
    assert pack_documents(table.limit(0), word_tokenizer()).count() == 0


def test_sequences_follow_the_mix_of_sources(spark):
    # Long texts of two sources, delivered one source after the other: each fills sequences of its own.
    rows = [(i, "a" if i < 60 else "b", "many words here " * 2500) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = corpus_pipeline.pack(spark, table, "").toPandas()
    place = {r["doc_id"]: r["mix_position"] for r in mix_sources(table).collect()}
    assert sorted(set(found["sequence_id"])) == list(range(found["sequence_id"].nunique()))
    full = found[found["length"] == 4096].sort_values("sequence_id")
    order = list(zip(full["doc_id"].map(place), full["start"]))
    assert len(order) >= 120 and order == sorted(order)
    assert found.groupby("doc_id")["length"].sum().eq(found.groupby("doc_id")["doc_tokens"].first()).all()


def test_sequences_follow_the_stored_order(spark, tmp_path):
    # The stage before decides: here, documents stored backwards and in several files.
    rows = [(i, "a" if i % 3 else "b", "many words here " * 2500) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    table.repartitionByRange(4, F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id")).write.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "docs")), "").toPandas()
    full = found[found["length"] == 4096].sort_values("sequence_id")
    order = list(zip(-full["doc_id"], full["start"]))
    assert len(order) >= 60 and order == sorted(order)


def test_documents_without_language_labels_are_kept(spark):
    texts = ["Tea, please!", "été", "東京", "12 + 3", "", None]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == {0, 1, 2}


def test_every_stage_but_the_last_returns_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns, name
        assert 0.5 * n < docs.count() <= n
