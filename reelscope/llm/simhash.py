"""Near duplicates by SimHash: 64-bit fingerprints linked within a few differing bits.

Distinct fingerprints are joined as a binary trie: pairs of trie nodes are
walked down together, differing bits add up along the way, and a pair is
dropped as soon as it exceeds the budget. To spread the walk over tasks, the
bits are cut into `max_bits + 2` blocks. Two fingerprints within the budget
agree on at least two whole blocks, so for every choice of two blocks one trie
is built that starts with their bits; a pair then meets inside a subtrie below
some equal start, and each task owns whole subtries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelscope.llm.components import connected_components
from reelscope.llm.tables import stored

SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, words_per_shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a whole text: a bit is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; a text without words (null included) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the blocks, from the highest bit down."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    return [(64 - b, b - a) for a, b in zip(edges, edges[1:])]


def _reordered(codes: np.ndarray, first: tuple[int, int], max_bits: int) -> np.ndarray:
    """The same bits with the two blocks `first` moved to the top."""
    blocks = _blocks(max_bits)
    out = np.zeros_like(codes)
    for k in [*first, *(k for k in range(len(blocks)) if k not in first)]:
        shift, width = blocks[k]
        out = (out << np.uint64(width)) | ((codes >> np.uint64(shift)) & np.uint64((1 << width) - 1))
    return out


class _Forest:
    """Components of the leaves seen so far; every leaf points to the smallest one."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def trie_components(codes: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Link sorted distinct codes that agree on their first `depth` bits and differ in at most `max_bits`.

    Returns for each code the index of the smallest code in its component.
    A trie node is the range of codes below it. Node pairs wait in chunks of
    bounded size; pairs whose leaves are all in one component already are
    dropped, so a dense group of near copies isn't spelled out pair by pair.
    """
    forest = _Forest(len(codes))
    if len(codes) < 2:
        return forest.root
    top = codes >> np.uint64(64 - depth) if depth else np.zeros(len(codes), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    ends = np.append(starts[1:], len(codes))
    full = ends - starts > 1
    starts, ends = starts[full], ends[full]
    waiting = [(depth, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        level, alo, ahi, blo, bhi, bits = waiting.pop()
        if len(alo) > PAIRS_AT_ONCE:
            half = len(alo) // 2
            waiting.append((level, *(x[half:] for x in (alo, ahi, blo, bhi, bits))))
            alo, ahi, blo, bhi, bits = (x[:half] for x in (alo, ahi, blo, bhi, bits))
            waiting.append((level, alo, ahi, blo, bhi, bits))
            continue
        breaks = np.cumsum(np.concatenate([[0], forest.root[1:] != forest.root[:-1]]))
        open_ = (breaks[alo] != breaks[ahi - 1]) | (breaks[blo] != breaks[bhi - 1]) | (forest.root[alo] != forest.root[blo])
        leaves = open_ & (ahi - alo == 1) & (bhi - blo == 1)
        a, b = alo[leaves], blo[leaves]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
        forest.link(a[near], b[near])
        alo, ahi, blo, bhi, bits = (x[open_ & ~leaves] for x in (alo, ahi, blo, bhi, bits))
        if not len(alo):
            continue
        if level not in ones:
            bit = (codes >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        amid = ahi - (ones[level][ahi] - ones[level][alo])
        bmid = bhi - (ones[level][bhi] - ones[level][blo])
        same = alo == blo
        steps = [
            (alo, amid, blo, bmid, bits, np.ones(len(alo), bool)),
            (amid, ahi, bmid, bhi, bits, np.ones(len(alo), bool)),
            (alo, amid, bmid, bhi, bits + 1, np.ones(len(alo), bool)),
            (amid, ahi, blo, bmid, bits + 1, ~same),
        ]
        parts = []
        for p, q, r, s, e, use in steps:
            use = use & (q > p) & (s > r) & (e <= max_bits) & ~((p == r) & (q - p == 1))
            parts.append([x[use] for x in (p, q, r, s, e)])
        waiting.append((level + 1, *(np.concatenate(x).astype(parts[0][i].dtype) for i, x in enumerate(zip(*parts)))))
    return forest.root


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (src, dst) that connect all fingerprints (`fp`: long) within `max_bits` of each other.

    A task returns a star for each component that it finds, never all pairs.
    """
    blocks = _blocks(max_bits)
    choices = list(combinations(range(len(blocks)), 2))

    def start(i: int, j: int):
        (si, wi), (sj, wj) = blocks[i], blocks[j]
        high = F.shiftrightunsigned("fp", si).bitwiseAND(F.lit((1 << wi) - 1))
        low = F.shiftrightunsigned("fp", sj).bitwiseAND(F.lit((1 << wj) - 1))
        return F.shiftleft(high, wj).bitwiseOR(low)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(b["choice"].to_numpy(np.int8), b["fp"].to_numpy(np.int64)) for b in batches]
        if not rows:
            return
        choice, fps = (np.concatenate(x) for x in zip(*rows))
        for k, pair in enumerate(choices):
            own = fps[choice == k]
            codes = _reordered(own.view(np.uint64), pair, max_bits)
            order = np.argsort(codes)
            root = trie_components(codes[order], blocks[pair[0]][1] + blocks[pair[1]][1], max_bits)
            moved = root != np.arange(len(root))
            yield pd.DataFrame({"src": own[order][moved], "dst": own[order][root[moved]]})

    return (
        distinct.select("fp", F.posexplode(F.array(*[start(i, j) for i, j in choices])).alias("choice", "start"))
        .repartition("choice", "start")
        .select("choice", "fp")
        .mapInPandas(join, "src long, dst long")
    )


def _labelled(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int, max_bits: int) -> DataFrame:
    """(id, digest of the text, fp, component_id) of every row."""

    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), fingerprints(text_col).alias("fp"))
    prints = stored(rows, "simhash")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    labels = distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    first = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labels.join(first, "component").select("fp", "component", "component_id"), "fp")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words_per_shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Fingerprint every document and group those linked by at most `max_bits` differing bits.

    Returns (id_col, fp: long, component_id), one row per input row; other
    columns are left out. component_id is the smallest id in the group. Null
    and empty texts have fingerprint 0 and link like any other; repeated rows
    share a group; a group in which all ids are null has a null component_id;
    an empty table gives an empty result.
    """
    found = _labelled(docs, id_col, text_col, words_per_shingle, max_bits)
    return found.select(F.col("id").alias(id_col), "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words_per_shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one row of each group that `simhash_components` finds: that with the smallest id.

    All columns stay. Rows without an id come last within their group, and of
    rows with equal id and text one stays.
    """
    found = _labelled(docs, id_col, text_col, words_per_shingle, max_bits)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first"))
    first = first.select(F.col("first.id").alias("id"), F.col("first.digest").alias("digest"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_digest"))
    kept = rows.join(first, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_digest") == F.col("digest")), "left_semi")
    return kept.dropDuplicates(["own_id", "own_digest"]).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
