"""Language identification in two steps: the language family first, then the language within it.

Both steps vote with one linear support vector machine for each pair of classes,
so that close relatives are told apart by a model trained on nothing else.
Features are the frequencies of letter trigrams over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

FEATURES = 4096
BYTES_AT_ONCE = 1 << 20
UNDETERMINED = "und"

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id ms",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: A-Z in lower case, other ASCII characters than letters as a space, all other bytes unchanged.
_LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def family(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def trigram_profile(text: str | None) -> np.ndarray | None:
    """Square roots of the trigram frequencies of a whole text; None if it has no letter."""
    if not text:
        return None
    letters = text.encode("utf-8", "surrogatepass").translate(_LETTERS)
    if not letters.strip() or not (letters.strip()[:1] < b"\x80" or any(map(str.isalpha, text))):
        return None
    padded = np.frombuffer(b" " + letters + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(padded) - 2, BYTES_AT_ONCE):
        part = padded[at : at + BYTES_AT_ONCE + 2].astype(np.uint32)
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:])[part[1:-1] != 32]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _fit_svm(x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 32, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine by averaged subgradient steps; y is 1 or -1."""
    random, w, total, steps, taken = np.random.default_rng(0), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0, 0
    cost = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum()))) * y
    for epoch in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at : at + batch]
            steps += 1
            rate = 1 / (penalty * (steps + 100))
            short = rows[y[rows] * np.einsum("ij,j->i", x[rows], w) < 1]
            w = (1 - rate * penalty) * w + rate / len(rows) * np.einsum("ij,i->j", x[short], cost[short])
            if epoch >= epochs // 2:
                total += w
                taken += 1
    return total / taken


@dataclass
class PairwiseVote:
    """One support vector machine per pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        classes = sorted(set(labels))
        fitted = []
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            fitted.append(_fit_svm(x[own], np.where(labels[own] == a, 1, -1)))
        return cls(classes, np.array(fitted).reshape(len(fitted), FEATURES))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the most likely worst duel, and the chance that it wins it."""
        worst = np.ones(len(self.classes))
        chances = 1 / (1 + np.exp(-3 * (self.weights @ x)))
        for (a, b), chance in zip(combinations(range(len(self.classes)), 2), chances):
            worst[a], worst[b] = min(worst[a], chance), min(worst[b], 1 - chance)
        best = int(worst.argmax())
        return self.classes[best], float(worst[best])


@dataclass
class LanguageModel:
    families: PairwiseVote
    languages: dict[str, PairwiseVote]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); a text without letters is undetermined with score 0."""
        profile = trigram_profile(text)
        if profile is None or not self.languages:
            return UNDETERMINED, 0.0
        group, sure = self.families.predict(profile)
        language, surer = self.languages[group].predict(profile)
        return language, sure * surer


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *, texts_per_language: int = 500, texts_in_all: int = 20_000) -> LanguageModel:
    """Learn from a random sample of about `texts_per_language` labelled texts of each language.

    Copies of a text are drawn one by one, so a language that consists of few texts
    is learned too. With so many languages that the sample would pass `texts_in_all`
    (16 KB each on the driver), each has an equal part of that.
    Rows with a null label are left out; without any labelled text the model calls every text undetermined.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count()
    wanted = F.least(F.lit(texts_per_language), F.lit(texts_in_all) / F.count("*").over(Window.partitionBy()))
    counts = counts.select("lang", (wanted / F.col("count")).alias("share"))

    @pandas_udf("binary")
    def profiles(texts: pd.Series) -> pd.Series:
        found = texts.map(trigram_profile, na_action="ignore")
        return found.map(np.ndarray.tobytes, na_action="ignore")

    sample = (
        labelled.withColumn("draw", F.rand(8))
        .join(F.broadcast(counts), "lang")
        .where("draw < share")
        .select("lang", profiles("text").alias("profile"))
        .toPandas()
        .dropna()  # not in Spark, which would then profile every text before it draws the sample
    )
    if sample.empty:
        return LanguageModel(PairwiseVote([], np.zeros((0, FEATURES))), {})
    sample = sample.sort_values("lang", kind="stable")
    x, languages = np.stack([np.frombuffer(p, np.float32) for p in sample["profile"]]), sample["lang"].to_numpy()
    groups = np.array([family(lang) for lang in languages])
    return LanguageModel(
        PairwiseVote.fit(x, groups), {g: PairwiseVote.fit(x[groups == g], languages[groups == g]) for g in sorted(set(groups))}
    )


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", *, lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """Add the predicted language of each whole text and its score, in columns that replace any of the same name.

    Null texts and texts without a letter get `und` and score 0. Rows are
    judged one by one, so repeats agree and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score"])

    found = docs.select(F.struct(*docs.columns).alias("row"), predicted(text_col).alias("found"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in (lang_col.lower(), score_col.lower())]
    return found.select(*kept, F.col("found.language").alias(lang_col), F.col("found.score").alias(score_col))
