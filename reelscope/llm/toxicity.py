"""Find toxic passages as maximum-scoring segments of a text.

Each word scores its log-odds between toxic and clean documents, smoothed with a
Dirichlet prior that follows the whole corpus; an inflected form that is too rare
to judge takes the score of its stem. A linear scan finds all maximal
segments, the passages that can't be extended or cut without losing score. By
extreme-value theory the best score that chance alone reaches in a text of n
words grows with log n, so a passage counts by what it has beyond that; the sum
over a document is calibrated to a probability on the labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelscope.llm.tables import stored

WORDS_AT_ONCE = 200_000
WORDS_KEPT = 500_000
_WORD = re.compile(r"[^\W\d_]+")
EULER = 0.5772156649


def words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def forms(word: str) -> tuple[str, str, str]:
    """The word itself and its stems, surest first."""
    return word, word[:5] + "*", word[:4] + "*"


class _WordScores(dict):
    """Scores of words seen so far; 0 for those that no form of is known."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> float:
        if len(self) >= WORDS_KEPT:
            self.clear()
        score = next((self.scores[f] for f in forms(word) if f in self.scores), 0.0)
        self[word] = score
        return score


def maximal_segments(scores: list[tuple[int, float]], n: int, rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score) in one pass.

    `scores` has the (position, score) pairs of words that don't score `rest`,
    which is negative; `n` is the number of words.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, nearest earlier one with a smaller sum before
    extra = 0.0
    for at, score in scores:
        before = rest * at + extra
        extra += score - rest
        if score <= 0:
            continue
        first, after, link = at, before + score, len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= after:
                break
            first, _, before, _, earlier = found[link]
            del found[link:]
            link = earlier
        found.append((first, at + 1, before, after, link))
    return [(first, min(end, n), after - before) for first, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    scores: dict[str, float]
    rest: float
    scale: float = 1.0
    chance: float = 0.0
    slope: float = 1.0
    offset: float = -20.0
    table: _WordScores | None = field(default=None, repr=False)

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments as (first word, end, score)."""
        if self.table is None:
            self.table = _WordScores(self.scores)
        own = words(text)
        scored = [(i, s) for i, s in enumerate(map(self.table.__getitem__, own)) if s]
        return len(own), maximal_segments(scored, len(own), self.rest)

    def evidence(self, n: int, segments: list[float]) -> float:
        """What the segments score beyond the best that chance reaches in n words."""
        limit = log(max(n, 1)) + self.chance
        return sum(max(0.0, self.scale * s - limit) for s in segments)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and clean documents have each form of a word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}

        def rows() -> pd.DataFrame:
            keys = list(counts[0].keys() | counts[1].keys())
            return pd.DataFrame({"word": keys, "toxic": [counts[1][k] for k in keys], "clean": [counts[0][k] for k in keys]})

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[int(toxic)].update({form for word in set(words(text)) for form in forms(word)})
                if len(counts[0]) + len(counts[1]) > WORDS_AT_ONCE:
                    yield rows()
                    counts = {0: Counter(), 1: Counter()}
        if counts[0] or counts[1]:
            yield rows()

    summed = labelled.mapInPandas(count, "word string, toxic long, clean long").groupBy("word")
    return summed.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity(labelled: DataFrame, *, prior_share: float = 0.02, min_z: float = 4.8) -> ToxicityModel:
    """Learn from all rows of `labelled` (text, toxic: 0 or 1).

    A word counts once for each document that has it; the prior weighs as much as
    the share `prior_share` of the whole corpus.
    The model keeps the words whose counts differ by `min_z` standard errors or more
    (signed root of the likelihood ratio); all others share one score. Such a word
    is in several documents at least, so a sample of labelled texts bounds the model.
    Without labels of both kinds every text scores near 0.
    """
    counts = stored(_word_counts(labelled), "word-counts")
    toxic, clean = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return ToxicityModel({}, -1.0)
    both, prior_words = F.col("toxic") + F.col("clean"), prior_share * (toxic + clean)
    prior = prior_share * both
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (toxic + prior_words - in_toxic)) - F.log(in_clean / (clean + prior_words - in_clean))

    def surprise(count: str, total: int) -> Column:
        expected = both * total / (toxic + clean)
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    ratio = F.greatest(F.lit(0.0), surprise("toxic", toxic) + surprise("clean", clean))
    surest = (
        counts.select("word", "toxic", "clean", odds.alias("odds"), F.sqrt(2 * ratio).alias("z"))
        .where(F.col("z") >= min_z)
        .toPandas()
        .sort_values(["z", "word"], ascending=[False, True])
    )
    other_toxic, other_clean = toxic - surest["toxic"].sum() + 1, clean - surest["clean"].sum() + 1
    rest = min(-1e-3, log(other_toxic / (toxic + 1)) - log(other_clean / (clean + 1)))
    model = ToxicityModel(dict(zip(surest["word"], surest["odds"].astype(float))), rest)

    # The scale at which scores in clean text average to one under exp(), as extreme-value theory asks for.
    odds, share = np.append(surest["odds"], rest), np.append(surest["clean"], other_clean) / (clean + 1)
    low, high = 0.05, 5.0
    for _ in range(50):
        model.scale = (low + high) / 2
        low, high = (model.scale, high) if share @ np.exp(model.scale * odds) < 1 else (low, model.scale)

    shared = labelled.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("n int, segments array<double>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = (shared.value.passages(t) for t in texts)
        return pd.DataFrame([(n, [s for _, _, s in segments]) for n, segments in found], columns=["n", "segments"])

    scanned = stored(labelled.select("toxic", scan("text").alias("found")).select("toxic", "found.*"), "toxic-segments")
    best = F.array_max("segments") * model.scale - F.log("n")
    model.chance = (scanned.where("toxic = 0 and size(segments) > 0").agg(F.avg(best)).first()[0] or EULER) - EULER
    beyond = F.aggregate("segments", F.lit(0.0), lambda total, s: total + F.greatest(F.lit(0.0), s * model.scale - F.log(F.greatest("n", F.lit(1))) - model.chance))
    histogram = scanned.groupBy(F.round(F.least(beyond, F.lit(200.0)), 1).alias("evidence"), "toxic").count().toPandas()
    model.slope, model.offset = _fit_logistic(histogram["evidence"], histogram["toxic"], histogram["count"])
    return model


def _fit_logistic(x: pd.Series, y: pd.Series, weight: pd.Series) -> tuple[float, float]:
    """Slope and offset of a lightly regularized logistic curve, by Newton's method."""
    x, y, weight = (np.asarray(v, float) for v in (x, y, weight))
    slope, offset = 0.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        gain, bend = weight * (y - p), weight * p * (1 - p)
        g = np.array([(gain * x).sum() - slope, gain.sum() - 0.01 * offset])
        a, b, c = (bend * x * x).sum() + 1, (bend * x).sum(), bend.sum() + 0.01
        step = np.array([c * g[0] - b * g[1], a * g[1] - b * g[0]]) / (a * c - b * b)
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        slope, offset = slope + step[0], offset + step[1]
    return float(max(slope, 0.0)), float(offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", *, score_col: str = "toxicity", passages_col: str = "toxic_passages") -> DataFrame:
    """Add each whole text's chance of being toxic and its significant passages.

    Passages are (first word, end word, score). Null and empty texts have none
    and get the lowest score. Rows are judged one by one; existing columns of
    the same names are replaced, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("score double, passages array<struct<first: int, end: int, score: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        model, out = shared.value, []
        for text in texts:
            n, segments = model.passages(text)
            strong = [{"first": a, "end": b, "score": s} for a, b, s in segments if model.evidence(n, [s]) > 0]
            out.append((model.probability(model.evidence(n, [s for _, _, s in segments])), strong))
        return pd.DataFrame(out, columns=["score", "passages"])

    found = docs.select(F.struct(*docs.columns).alias("row"), scan(text_col).alias("found"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in (score_col.lower(), passages_col.lower())]
    return found.select(*kept, F.col("found.score").alias(score_col), F.col("found.passages").alias(passages_col))
