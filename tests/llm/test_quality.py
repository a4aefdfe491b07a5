"""Quality rules that vote: measures against plain counting, and verdicts against labels. Small texts are made up."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from reelscope.llm.quality import GOOD, POOR, RULES, fit_votes, judge_texts, learn_votes, measure, measure_texts


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if seen[window] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@settings(deadline=None)
@given(st.lists(st.text("ab #\n\té\x1c", max_size=60), max_size=8))
def test_measures_follow_their_definition(texts):
    found = measure(pa.array(texts, pa.string()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(int(found[name][i]) for name in names) for i in range(len(texts))] == list(map(plain_measures, texts))


def test_reliability_is_learned_without_labels():
    draw = np.random.default_rng(1)
    is_good = draw.random(20_000) < 0.8
    right_on_good, right_on_poor = np.array([0.97, 0.9, 0.99, 0.8]), np.array([0.9, 0.6, 0.5, 0.7])
    right = draw.random((len(is_good), 4)) < np.where(is_good[:, None], right_on_good, right_on_poor)
    votes = np.where(right == is_good[:, None], GOOD, POOR) * (draw.random(right.shape) < 0.9)
    combinations, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_votes(combinations, counts)
    assert abs(model.good_share - 0.8) < 0.05
    assert np.abs(np.array(model.right_on_good) - right_on_good).max() < 0.05
    assert np.abs(np.array(model.right_on_poor) - right_on_poor).max() < 0.1
    assert ((model.log_odds(votes) > 0) == is_good).mean() > 0.93


def test_verdicts_agree_with_labels_that_were_never_seen(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    measured = measure_texts(docs).cache()
    judged = judge_texts(measured, learn_votes(measured), quality_col="chance").join(labels, "doc_id").toPandas()
    kept, good = judged["chance"] >= 0.5, judged["quality"] == 1
    assert kept[good].mean() > 0.97 and kept[~good].mean() < 0.15


def test_odd_tables(spark):
    long = "A word, and some more words. " * 100_000
    texts = [(1, None), (1, None), (2, ""), (3, " \n"), (None, "Some words, once."), (4, long)]
    measured = measure_texts(spark.createDataFrame(texts, "doc_id long, text string"))
    rows = {row["doc_id"]: row for row in judge_texts(measured, learn_votes(measured)).collect()}
    assert rows[1]["n_words"] == rows[2]["n_words"] == rows[3]["n_lines"] == 0 and rows[4]["n_repeat_words"] == rows[4]["n_words"] == 600_000
    assert all(0 <= row["quality"] <= 1 for row in rows.values())
    empty = measured.limit(0)
    assert judge_texts(empty, learn_votes(empty)).count() == 0 and len(learn_votes(empty).right_on_good) == len(RULES)
