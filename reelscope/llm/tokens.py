"""Whole texts to token ids, for tokenizers that never join two words in a token."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Letters that stay single letters when the tokenizer normalizes them, and ASCII punctuation after them.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKED = f"^(?P<stem>{_LETTER}+)(?P<marks>[[:punct:]]*)$"
#: Words laid out at a time, some 50 MB.
_WORDS_AT_ONCE = 1_000_000
#: Words remembered at a time, some 100 MB.
_WORDS_KEPT = 500_000
#: Characters that Arrow takes for white space and tokenizers do not.
_SEPARATORS = "[\x1c-\x1f]"


def _strings(values: pa.StringArray) -> list[str | None]:
    """Like to_pylist(), several times as fast."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Encodes texts word by word and remembers words, which repeat far more often than texts.

    `definition` is the JSON text of a BPE tokenizer that drops white space and
    marks word ends, so that a text's ids are its words' ids in a row. A text
    that holds a separator control character is encoded in one go.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        suffix = parsed["model"].get("end_of_word_suffix")
        apart = self._encode("a ") + self._encode(" b")
        if not suffix or self._encode("a \n b") != apart or self._encode("a!?") != self._encode("a") + self._encode("!?"):
            raise ValueError("the tokenizer must drop white space, mark word ends and keep punctuation apart")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].split() != [t["content"]] for t in parsed["added_tokens"]):
            raise ValueError("special tokens must stand for themselves, without the white space around them")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        pieces = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        self.lower = Tokenizer.from_str(json.dumps(parsed | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": pieces}}))
        letters = [chr(c) for c in range(0x100) if re.fullmatch(_LETTER, chr(c))]
        if self._encode(" ".join(letters)) != self._encode_lower(letters):
            raise ValueError("the tokenizer must lower-case letters and leave them alone otherwise")

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_lower(self, words: list[str]) -> list[int]:
        """Ids of words of plain letters, which need no other normalizing than lower case."""
        return self.lower.encode_batch_fast([" ".join(words).lower()], add_special_tokens=False)[0].ids

    def _to_bytes(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember new words. Runs of letters are encoded together, punctuation after them once for all words."""
        known, parts = self.known, pc.extract_regex(pa.array(words, pa.string()), _MARKED)
        stems, marks = (_strings(pc.struct_field(parts, name)) for name in ("stem", "marks"))
        new = list({stem for stem in stems if stem}.difference(known))
        ids = np.array(self._encode_lower(new), "<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1 if len(ids) else np.zeros(0, int)
        if len(cuts) != len(new):
            raise ValueError("the tokenizer splits a run of letters")
        raw, start = ids.tobytes(), 0
        for stem, end in zip(new, (4 * cuts).tolist()):
            known[stem] = raw[start:end]
            start = end
        for mark in set(marks).difference(known, [None]):
            known[mark] = self._to_bytes(mark)
        for word, stem, mark in zip(words, stems, marks):
            if not stem:
                known[word] = self._to_bytes(word)
            elif mark:
                known[word] = known[stem] + known[mark]

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """Look up each different word once, then lay the ids of all words out in text order."""
        split = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        coded = split.flatten().dictionary_encode()
        words, codes = _strings(coded.dictionary), coded.indices.to_numpy()
        if len(self.known) > _WORDS_KEPT:
            self.known.clear()
        self._learn([word for word in words if word not in self.known])
        found = [self.known[word] for word in words]
        ids, lengths = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, blocks = np.cumsum(lengths) - lengths, []
        for at in range(0, len(codes), _WORDS_AT_ONCE):
            block = codes[at : at + _WORDS_AT_ONCE]
            each = lengths[block]
            ends = np.cumsum(each)
            blocks.append(ids[np.repeat(starts[block] - ends + each, each) + np.arange(ends[-1])].tobytes())
        raw, ends = b"".join(blocks), np.append(0, np.cumsum(lengths[codes]))
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [raw[start:end] for start, end in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = pc.match_substring_regex(pa.array(texts, pa.string()), _SEPARATORS).to_pylist()
        by_word = iter(self._encode_words([text for text, one in zip(texts, whole) if not one]))
        return [self._to_bytes(text) if one else next(by_word) for text, one in zip(texts, whole)]


@cache
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps its words from one task to the next."""
    return WordTokenizer(definition)
