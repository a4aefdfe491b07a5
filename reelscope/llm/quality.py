"""Judge documents by simple rules that vote, each weighed by how reliable it proves to be.

A rule looks at one measure of a text, such as the share of words in capitals,
and votes good, votes poor, or abstains. No rule is right every time, so a text
need not pass them all. Nobody has to say which texts are good either: how often
each rule is right about good and about poor texts is what best explains the
votes that the rules cast together (expectation-maximisation). A text's verdict is the
probability that it is good, given its votes.

Only the number of texts with each combination of votes goes to the driver,
which is at most 3 ** len(RULES) rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

GOOD, ABSTAIN, POOR = 1, 0, -1
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
CHARS_AT_ONCE = 1_000_000
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_sentence_ends", "n_plain_words",
]


@dataclass(frozen=True)
class Rule:
    """Votes on `share` of `of`: good from `good[0]` to `good[1]`, poor below `poor[0]` and above `poor[1]`, if `of` is at least `least`."""

    share: str
    of: str
    good: tuple[float, float]
    poor: tuple[float, float]
    least: int = 1

    def vote(self) -> Column:
        value = F.try_divide(F.col(self.share), F.col(self.of))
        told = F.when((value < self.poor[0]) | (value > self.poor[1]), POOR).when(value.between(*self.good), GOOD)
        return F.when(F.col(self.of) >= self.least, told.otherwise(ABSTAIN)).otherwise(ABSTAIN)


RULES = (
    Rule("word_chars", "n_words", good=(3, 10), poor=(2, 15)),
    Rule("n_symbols", "n_words", good=(0, 0.02), poor=(0, 0.1)),
    Rule("n_repeat_words", "n_words", good=(0, 0.05), poor=(0, 0.15)),
    Rule("n_dup_lines", "n_lines", good=(0, 0.1), poor=(0, 0.3), least=3),
    Rule("n_capital_words", "n_words", good=(0, 0.1), poor=(0, 0.3)),
    Rule("n_sentence_ends", "n_words", good=(0.02, 0.35), poor=(0.005, 0.5), least=20),
    Rule("n_plain_words", "n_words", good=(0.8, 1), poor=(0.6, 1)),
)


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _in_repeated_windows(words: np.ndarray, owner: np.ndarray, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Which words lie in a run of `size` words that occurs twice or more in their text."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(len(words), bool)
    window = owner[:n]
    for k in range(size):
        window = _ranks(window * (words.max() + 1) + words[k : k + n])
    inside = owner[:n] == owner[size - 1 :]
    repeated = inside & (np.bincount(window[inside], minlength=n)[window] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += repeated
    covered[size : size + n] -= repeated
    return np.cumsum(covered)[:-1] > 0


def _split(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All values of a list column, and the row that each comes from."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def measure(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """The MEASURES of each text."""
    n = len(texts)

    def count(owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner, weights, n).astype(np.int64)

    words, owner = _split(pc.ascii_split_whitespace(texts))
    filled = pc.not_equal(words, "")
    owner, coded = owner[filled.to_numpy(zero_copy_only=False)], words.filter(filled).dictionary_encode()
    codes, different = coded.indices.to_numpy().astype(np.int64), coded.dictionary

    def told(found: pa.Array) -> np.ndarray:
        return count(owner, found.to_numpy(zero_copy_only=False).astype(np.int64)[codes])

    lines, line_owner = _split(pc.split_pattern(texts, "\n"))
    filled = pc.match_substring_regex(lines, r"[^ \t-\r]")
    line_owner, lines = line_owner[filled.to_numpy(zero_copy_only=False)], lines.filter(filled).dictionary_encode().indices.to_numpy()
    first = np.unique(lines.astype(np.int64) * n + line_owner, return_index=True)[1]
    return {
        "n_words": count(owner),
        "word_chars": told(pc.utf8_length(different)),
        "n_symbols": told(pc.count_substring_regex(different, f"[{SYMBOLS}]")),
        "n_lines": count(line_owner),
        "n_dup_lines": count(line_owner) - count(line_owner[first]),
        "n_repeat_words": count(owner[_in_repeated_windows(codes, owner)]),
        "n_capital_words": told(pc.match_substring_regex(different, r"^\P{L}*\p{Lu}{2,}\P{L}*$")),
        "n_sentence_ends": told(pc.match_substring_regex(different, "[.!?]$")),
        "n_plain_words": told(pc.match_substring_regex(different, r"^\p{L}+[,.;:!?]?$")),
    }


@arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.string()).fill_null("")
    block = np.cumsum(pc.utf8_length(texts).to_numpy()) // CHARS_AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    found = [measure(texts[start:end]) for start, end in zip(bounds, bounds[1:])]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([part[name] for part in found])) for name in MEASURES], MEASURES)


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, *MEASURES) of every whole text.

    Words are runs of anything but ASCII white space, and lines without a word
    don't count. n_dup_lines counts lines that equal an earlier one, and
    n_repeat_words the words in runs of five that a text holds twice or more.
    Null texts have no words.
    """
    return docs.select(F.col(id_col), _measures(text_col).alias("_measures")).select(id_col, "_measures.*")


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and how often each rule is right about good and about poor texts when it votes."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_poor: tuple[float, ...]

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Of being good, for rows of votes."""
        good, poor = np.array(self.right_on_good), np.array(self.right_on_poor)
        for_, against = np.log(good / (1 - poor)), np.log((1 - good) / poor)
        return np.log(self.good_share / (1 - self.good_share)) + (votes == GOOD) @ for_ + (votes == POOR) @ against


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200, prior: float = 10.0) -> VoteModel:
    """Expectation-maximisation over combinations of votes and the number of texts that have each.

    It starts from the belief that a text is good if no rule finds it poor.
    `prior` texts' worth of trust in each rule, nine in ten votes being right,
    keeps the result sound where a rule hardly ever votes.
    """
    good = np.where((votes == POOR).any(axis=1), 0.1, 0.9)
    model = VoteModel(0.5, (), ())
    for _ in range(rounds):
        on_good, on_poor = good * counts, (1 - good) * counts
        rates = [
            (0.9 * prior + weight @ (votes == right)) / (prior + weight @ (votes != ABSTAIN)) for weight, right in ((on_good, GOOD), (on_poor, POOR))
        ]
        last, model = model, VoteModel(float((on_good.sum() + prior / 2) / (counts.sum() + prior)), *(tuple(rate.tolist()) for rate in rates))
        good = 1 / (1 + np.exp(-model.log_odds(votes)))
        if abs(model.good_share - last.good_share) < 1e-9:
            break
    return model


def _votes() -> list[Column]:
    return [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(RULES)]


def learn_votes(measured: DataFrame) -> VoteModel:
    """Fit the rules' reliability to all texts of a result of `measure_texts`."""
    names = [f"vote_{i}" for i in range(len(RULES))]
    found = np.array([tuple(row) for row in measured.select(*_votes()).groupBy(*names).count().collect()], np.int64).reshape(-1, len(RULES) + 1)
    return fit_votes(found[:, :-1], found[:, -1])


def judge_texts(measured: DataFrame, model: VoteModel, quality_col: str = "quality") -> DataFrame:
    """Add the probability that each text is good. Texts on which all rules abstain get the share of good texts."""
    odds = F.lit(float(np.log(model.good_share / (1 - model.good_share))))
    for rule, good, poor in zip(RULES, model.right_on_good, model.right_on_poor):
        vote = rule.vote()
        odds = odds + F.when(vote == GOOD, float(np.log(good / (1 - poor)))).when(vote == POOR, float(np.log((1 - good) / poor))).otherwise(0.0)
    return measured.withColumn(quality_col, 1 / (1 + F.exp(-odds)))
