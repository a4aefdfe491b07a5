"""Align the tokens that two tokenizers make of the same texts, to carry over what one knows about its ids.

Both tokenizers read each text whole. Where both have a token that starts with a
space at the same byte, the text is cut: almost every word becomes a window of
few ids, and the same windows come back all the time, so what a window's
alignment is gets worked out once and then looked up by its ids. Inside a window,
the tokens are grouped by the bytes at which both sides end a token.

How often two ids belong together is counted over all documents in Spark. Each
document sends every pair of ids once, with its number of occurrences.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from reelscope.llm.tables import stored

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken's pattern matcher gives up on much longer runs of white space.
_LONG_BLANK = re.compile(r"\s{1000}")
CHARS_AT_ONCE = 1_000_000
COMMON_PAIRS = 1_000_000
#: Size of the remembered windows.
_BYTES_KEPT = 100_000_000
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
_COUNTS = [(name, pa.int64()) for name in ("row", "n_a", "n_b", "n_groups")]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer given as JSON; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        parsed, letters = json.loads(definition), _byte_letters()
        vocabulary, special = parsed["model"]["vocab"], {token["content"] for token in parsed["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in parsed["model"]["merges"]]
        if [vocabulary[token] for token in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("ids must follow the order of the merges")
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.thorough = Tokenizer.from_str(definition)
        self.thorough.encode_special_tokens = True
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, text: str) -> list[int]:
        if _LONG_BLANK.search(text):
            return self.thorough.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.token_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Aligner:
    """Aligns texts and remembers the windows that it has seen."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteLevelTokenizer(byte_level), PieceTokenizer(pieces)
        self.n_a, self.n_b = len(self.a.token_bytes), len(self.b.token_bytes)
        both = self.a.token_bytes + self.b.token_bytes
        #: Ids of side b are counted on from those of side a.
        self.lengths, self.spaced = np.array(list(map(len, both))), np.array([token[:1] == b" " for token in both])
        ids = [*range(self.n_a), *range(self.n_b)]
        self.names = [f"{i}," for i in ids] + [f"{i}|" for i in ids[: self.n_a]] + [f"{i};" for i in ids[self.n_a :]]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.n_groups = self.n_links = np.zeros(0, np.int64)
        self.links = np.zeros(0, np.int64)
        self.bytes_kept = 0

    def _learn(self, windows: list[bytes]) -> None:
        """Align new windows, each given as its ids of side a and then those of side b.

        Both sides of a window are equally long, so the bytes of all windows can
        be counted in one go, and so can the ends that both sides share.
        """
        ids, sizes = np.frombuffer(b"".join(windows), np.int32), np.fromiter(map(len, windows), np.int64, len(windows)) // 4
        is_b, each = ids >= self.n_a, self.lengths[ids]
        ends = np.where(is_b, np.cumsum(each * is_b), np.cumsum(each * ~is_b))
        shared = np.intersect1d(ends[is_b], ends[~is_b], assume_unique=True)
        group = np.searchsorted(shared, ends)
        order = np.argsort(2 * group + is_b, kind="stable")
        ids, group, is_b = ids[order].astype(np.int64), group[order], is_b[order]
        last = np.append((group[1:] != group[:-1]) | (is_b[1:] != is_b[:-1]), True)
        names = list(map(self.names.__getitem__, (ids + last * len(self.lengths)).tolist()))
        bounds = np.cumsum([0, *sizes])
        self.groups += ["".join(names[i:j]) for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
        # Every token of side a meets all tokens of side b in its group, which follow each other.
        n_b, first_b = np.bincount(group[is_b]), np.flatnonzero(is_b & np.append(True, ~is_b[:-1]))
        repeats = n_b[group[~is_b]]
        within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        links = np.repeat(ids[~is_b], repeats) * self.n_b + ids[np.repeat(first_b[group[~is_b]], repeats) + within] - self.n_a
        window = np.repeat(np.arange(len(windows)), sizes)
        self.n_groups = np.append(self.n_groups, np.bincount(window[last & is_b], minlength=len(windows)))
        self.n_links = np.append(self.n_links, np.bincount(window[~is_b], repeats, len(windows)).astype(np.int64))
        self.links = np.append(self.links, links)
        self.bytes_kept += 10 * len(ids) + 8 * len(links) + 250 * len(windows)
        self.known.update(zip(windows, range(len(self.known), len(self.groups))))

    def _encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, or none where one of them does not keep all bytes."""
        if not text:
            return [], []
        spaced = " " + text
        ids = self.b.encode(text)
        if b"".join(map(self.b.token_bytes.__getitem__, ids)) != spaced.encode():
            return [], []
        return self.a.encode(spaced), ids

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """First token on side a, and number, of every window between two shared starts of spaced tokens."""
        starts, places = [], []
        for ids in (a, b):
            marked, each = np.flatnonzero(self.spaced[ids]), self.lengths[ids]
            starts.append((np.cumsum(each) - each)[marked])
            places.append(marked)
        _, in_a, in_b = np.intersect1d(*starts, assume_unique=True, return_indices=True)
        from_a, from_b = places[0][in_a], places[1][in_b]
        # Lay the ids of both sides out window by window, so that one slice is one window.
        laid = np.empty(len(a) + len(b), np.int32)
        laid[np.arange(len(a)) + np.repeat(from_b, np.diff(from_a, append=len(a)))] = a
        laid[np.arange(len(b)) + np.repeat(np.append(from_a, len(a))[1:], np.diff(from_b, append=len(b)))] = b
        raw, bounds = laid.tobytes(), (4 * np.append(from_a + from_b, len(laid))).tolist()
        windows = [raw[i:j] for i, j in zip(bounds, bounds[1:])]
        new = set(windows).difference(self.known)
        if new:
            self._learn(list(new))
        return from_a, list(map(self.known.__getitem__, windows))

    def align(self, texts: list[str | None]) -> tuple[list, list, np.ndarray, list[str], pa.ListArray]:
        """Per text: tokens of both sides, groups, all groups as text, and links with their number of occurrences."""
        if self.bytes_kept > _BYTES_KEPT:
            self._forget()
        encoded = [self._encode(text) for text in texts]
        n_a, n_b = ([len(ids[side]) for ids in encoded] for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(ids[side] for ids in encoded), np.int64, sum(n)) for side, n in enumerate((n_a, n_b)))
        # Every text with tokens starts with a space on both sides, so no window spans two texts.
        from_a, numbers = self._windows(a, b + self.n_a)
        bounds = np.searchsorted(from_a, np.cumsum([0, *n_a]))
        groups = ["".join([self.groups[n] for n in numbers[i:j]])[:-1] for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
        owner, windows = np.repeat(np.arange(len(texts)), np.diff(bounds)), np.array(numbers, np.int64)
        n_groups = np.bincount(owner, self.n_groups[windows], len(texts)).astype(np.int64)
        return n_a, n_b, n_groups, groups, self._links(owner, windows, len(texts))

    def _links(self, owner: np.ndarray, windows: np.ndarray, n_texts: int) -> pa.ListArray:
        """Each text's different pairs of ids with the number of times that it links them."""
        cells, repeats = np.unique(owner * max(1, len(self.known)) + windows, return_counts=True)
        text, window = np.divmod(cells, max(1, len(self.known)))
        each = self.n_links[window]
        at = np.arange(each.sum()) + np.repeat((np.cumsum(self.n_links) - self.n_links)[window] - (np.cumsum(each) - each), each)
        pairs, place = np.unique(np.repeat(text, each) * (self.n_a * self.n_b) + self.links[at], return_inverse=True)
        total = np.bincount(place, np.repeat(repeats, each), len(pairs)).astype(np.int32)
        text, code = np.divmod(pairs, self.n_a * self.n_b)
        a, b = (ids.astype(np.int32) for ids in np.divmod(code, self.n_b))
        values = pa.StructArray.from_arrays([pa.array(a), pa.array(b), pa.array(total)], fields=list(_LINK))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)), values)


@cache
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of this Python process, which keeps its windows from one task to the next."""
    return Aligner(byte_level, pieces)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens that a byte-level BPE (side a) and a sentencepiece model (side b) make of every whole text.

    Returns one row per document: id_col, row (a number of its own), n_a, n_b,
    n_groups, groups and links. groups lists the smallest groups of tokens that
    cover the same bytes, as `a1,a2|b1;a3|b2,b3`. links holds (a, b, times) for
    each pair of ids that share a group, with its number of occurrences. Null and
    empty texts, and texts whose bytes a tokenizer changes, have no tokens: their
    counts are 0, groups is '' and links is empty. Repeated rows are aligned like
    any others, and other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        files = context.broadcast((first.read(), second.read()))
    schema = pa.schema([("id", pa.int64()), *_COUNTS, ("groups", pa.string()), ("links", pa.list_(_LINK))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(*files.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts = batch.columns
            sizes = np.cumsum([len(text or "") for text in texts.to_pylist()]) // CHARS_AT_ONCE
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for start, end in zip(bounds, bounds[1:]):
                n_a, n_b, n_groups, groups, links = aligner.align(texts[start:end].to_pylist())
                rows = range(row, row + end - start)
                row += end - start
                columns = [pa.array(column, pa.int64()) for column in (rows, n_a, n_b, n_groups)]
                yield pa.RecordBatch.from_arrays([ids[start:end], *columns, pa.array(groups, pa.string()), links], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, from_arrow_schema(schema)).withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, n_docs, best) of every linked pair of ids: documents that link it, and whether no other b has more for this a."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    return pairs.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Put in the place of every aligned document's links how well they agree with the whole corpus.

    n_links counts its links, n_best those whose b is linked to their a in the
    most documents (ties count), and count_sum adds up the documents that hold
    each link. `aligned` is read several times, so pass a stored table.

    Few pairs make up most links. Those that hold at least one in COMMON_PAIRS
    links, which can't be more than that many, go to every task. Only links of
    the other pairs are shuffled, and none of these is common enough to burden a task.
    """
    counts = stored(count_links(aligned), "token-links")
    total = counts.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    is_common = F.col("n_docs") * COMMON_PAIRS >= total
    common = F.broadcast(counts.where(is_common))
    links = aligned.select("row", F.inline("links"))
    others = links.join(common, ["a", "b"], "left_anti").join(counts.where(~is_common), ["a", "b"])

    def sums(found: DataFrame) -> DataFrame:
        times = F.col("times").cast("long")
        return found.groupBy("row").agg(
            F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("n_docs")).alias("count_sum")
        )

    names = ["n_links", "n_best", "count_sum"]
    both = sums(links.join(common, ["a", "b"])).unionByName(sums(others)).groupBy("row").agg(*[F.sum(name).alias(name) for name in names])
    return aligned.drop("links").join(both, "row", "left").fillna(0, names)
