"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelscope.llm.language import fit_languages, identify_language, trigram_profile
from reelscope.llm.tables import held_out

WORDS = {
    "en": "the house and of with water this that which people would there",
    "de": "das haus und von mit wasser dieses nicht welche leute würde dort",
    "fr": "la maison et de avec eau cette que laquelle les gens serait là",
    "es": "la casa y de con agua esta que cual la gente sería allí",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(" ".join(w.split()[i % 5 :]), lang) for lang, w in WORDS.items() for i in range(20)]
    return fit_languages(spark.createDataFrame([*rows, (None, "en"), ("123", "de"), ("x", None)], "text string, lang string"))


def test_odd_texts_and_clashing_columns(spark, model):
    texts = [None, "", " 12 ?! ", "☃ 3", "the people and the water", "LES GENS AVEC LA MAISON", "the water and " * 50_000]
    table = spark.createDataFrame([(t, "old", 1.0, "x") for t in texts], "text string, lang_pred string, row double, found string")
    found = identify_language(table, model)
    assert sorted(found.columns) == ["found", "lang_pred", "lang_score", "row", "text"]
    rows = {r["text"]: r for r in found.collect()}
    assert [rows[t]["lang_pred"] for t in texts] == ["und"] * 4 + ["en", "fr", "en"]
    assert all(0 <= r["lang_score"] <= 1 for r in rows.values())
    assert identify_language(table.limit(0), model).count() == 0


def test_without_labels_every_text_is_undetermined(spark):
    empty = fit_languages(spark.createDataFrame([("text", None)], "text string, lang string"))
    assert empty.predict("any text") == ("und", 0.0)


def test_letters_of_any_script_count():
    assert trigram_profile("東京") is not None and trigram_profile("٣٤") is None


def test_accuracy_on_documents_never_learned_from(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang is not null and text rlike '[a-z]'")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    right = identify_language(docs.where(held_out(F.col("doc_id"))), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_languages_of_one_text_and_many_languages_are_learned(spark):
    rows = [(WORDS["en"], "en")] * 3000 + [(WORDS["fr"], "fr")] * 3000 + [(WORDS["de"] + f" {i}", "de") for i in range(3000)]
    table = spark.createDataFrame(rows, "text string, lang string")
    for limits in ({"texts_per_language": 30}, {"texts_in_all": 90}):
        found = fit_languages(table, **limits)
        assert [found.predict(WORDS[lang])[0] for lang in ("en", "fr", "de")] == ["en", "fr", "de"]
