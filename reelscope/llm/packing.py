"""Pack documents into fixed-length token sequences by solving a cutting-stock problem.

Documents are cut only where they exceed a sequence. The lengths of all pieces
make a histogram over at most some 200 sizes, and a linear program finds how
often to use which pattern of sizes. Its patterns are generated on demand: a
knapsack over the current prices proposes the next one, until none improves the
solution. Whole uses of a pattern are kept, the few pieces left over are packed
first-fit. Pieces are ranked within their size, and a piece's rank says which
use of which pattern it fills, so the assignment is a join and never gathers
the pieces in one place. The driver sees the histogram and the patterns only.

Patterns alone would bring all long pieces together, whatever their source. With
a position or source column the pieces of a size are therefore ranked in the order
of the (mixed) stream, and the sequences are numbered by the earliest piece they hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from reelscope.llm.mixing import mix_sources
from reelscope.llm.tables import stored
from reelscope.llm.tokens import word_tokenizer

CHARS_AT_ONCE = 4_000_000
UNITS = 512
POSITIONS_AT_ONCE = 100_000
_PIECES = "id long, source string, position long, doc long, start long, doc_tokens long, length int, size int, task int, place int, token_ids binary"


def piece_sizes(capacity: int) -> np.ndarray:
    """The sizes that lengths are rounded up to, in units of capacity / 512: about 1.6% apart."""
    sizes = [1]
    while sizes[-1] < UNITS:
        sizes.append(min(UNITS, max(sizes[-1] + 1, int(sizes[-1] * (1 + 1 / 64)))))
    return np.array(sizes)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Unbounded knapsack: how many of each size to take for the highest total price."""
    best, taken = np.zeros(UNITS + 1), np.full(UNITS + 1, -1)
    fits = np.searchsorted(sizes, np.arange(UNITS + 1), side="right")
    for room in range(1, UNITS + 1):
        best[room] = best[room - 1]
        if fits[room]:
            values = best[room - sizes[: fits[room]]] + prices[: fits[room]]
            k = int(values.argmax())
            if values[k] > best[room] + 1e-12:
                best[room], taken[room] = values[k], k
    pattern, room = np.zeros(len(sizes), int), UNITS
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def _greedy_patterns(sizes: np.ndarray, demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Patterns filled from the largest size down, each with the size that its uses exhaust."""
    left, is_open, patterns = demand.astype(float), np.ones(len(sizes), bool), []
    while is_open.any():
        room, pattern = UNITS, np.zeros(len(sizes), int)
        for k in np.flatnonzero(is_open)[::-1]:
            pattern[k] = min(room // sizes[k], max(1, ceil(left[k])))
            room -= pattern[k] * sizes[k]
        uses = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        k = int(uses.argmin())
        left = np.maximum(left - uses[k] * pattern, 0)
        is_open[k] = False
        patterns.append((k, pattern))
    return patterns


def _exchange(patterns: np.ndarray, inverse: np.ndarray, out: int, new: np.ndarray) -> None:
    """Put pattern `new` in the place of pattern `out` and bring the inverse up to date."""
    step = inverse @ new
    row = inverse[out] / step[out]
    inverse -= np.outer(step, row)
    inverse[out] = row
    patterns[:, out] = new


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, tolerance: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (count of each size) with whole numbers of uses that cover `demand` exactly.

    The linear program stops within `tolerance` of its lower bound, or after
    ten patterns per size; every step on the way is a full packing.
    """
    if not len(sizes):
        return []
    patterns, inverse = np.eye(len(sizes), dtype=int), np.eye(len(sizes))
    for out, new in reversed(_greedy_patterns(sizes, demand)):  # holds only sizes that are exhausted later
        _exchange(patterns, inverse, out, new)
    bound = sizes @ demand / UNITS
    for _ in range(10 * len(sizes)):
        uses, prices = inverse @ demand, inverse.sum(axis=0)
        new = _best_pattern(sizes, prices)
        worth = prices @ new
        bound = max(bound, prices @ demand / worth)
        if worth <= 1 + 1e-9 or uses.sum() <= (1 + tolerance) * bound:
            break
        step = inverse @ new
        usable = step > 1e-9
        ratios = np.where(usable, np.maximum(uses, 0) / np.where(usable, step, 1), np.inf)
        _exchange(patterns, inverse, int(ratios.argmin()), new)
    whole = np.floor(np.maximum(inverse @ demand, 0) + 1e-9).astype(np.int64)
    left = demand - patterns @ whole
    for k in np.flatnonzero(left < 0):  # rounding noise: give uses back until nothing is overfilled
        for p in np.flatnonzero(patterns[k] * whole):
            back = min(whole[p], ceil(max(0, -left[k]) / patterns[k, p]))
            whole[p] -= back
            left = left + back * patterns[:, p]
    packed = [(patterns[:, p], int(n)) for p, n in enumerate(whole) if n]
    return packed + _first_fit(sizes, left)


def _first_fit(sizes: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Fill one sequence after another with the largest pieces that still fit."""
    left, packed = left.copy(), Counter()
    while left.any():
        room, pattern = UNITS, np.zeros(len(sizes), int)
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        uses = int(min(left[k] // pattern[k] for k in np.flatnonzero(pattern)))
        packed[pattern.tobytes()] += uses
        left -= uses * pattern
    return [(np.frombuffer(p, int), n) for p, n in packed.items()]


def _slots(sizes: np.ndarray, packed: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(size, first rank, end rank, pieces per sequence, first sequence, first slot) of each size in each pattern."""
    ranked, sequence, rows = np.zeros(len(sizes), np.int64), 0, []
    for pattern, uses in packed:
        slot = 0
        for k in np.flatnonzero(pattern)[::-1]:
            each = int(pattern[k])
            rows.append((int(sizes[k]), int(ranked[k]), int(ranked[k]) + each * uses, each, sequence, slot))
            ranked[k] += each * uses
            slot += each
        sequence += uses
    return rows


def _with_mixed_positions(pieces: DataFrame) -> DataFrame:
    """Replace each piece's position by its document's place in a stream that mixes the sources."""
    mixed = mix_sources(pieces.where("start = 0").select("doc", "id", "source"), "id", position_col="position")
    return pieces.drop("position").join(mixed.select("doc", "position"), "doc")


def _in_order(pieces: DataFrame) -> DataFrame:
    """Pieces without their tokens, ranked within each size (run, turn) by their document's position."""
    order = Window.partitionBy("size", "run").orderBy("position", "start")
    return (
        pieces.select("position", "doc", "start", "size", "task", "place", "length")
        .withColumn("run", F.floor(F.col("position") / POSITIONS_AT_ONCE))
        .withColumn("turn", F.row_number().over(order) - 1)
        .drop("doc")
    )


def _number_by_first(placed: DataFrame) -> DataFrame:
    """Number the sequences anew, from 0 without gaps, by the earliest piece that each holds."""
    first = placed.groupBy("sequence_id").agg(F.min(F.struct("position", "start")).alias("first"))
    first = first.withColumn("run", F.floor(F.col("first.position") / POSITIONS_AT_ONCE))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = first.groupBy("run").count().select("run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("run").orderBy("first", "sequence_id")
    numbers = first.withColumn("turn", F.row_number().over(inside) - 1).join(runs, "run")
    numbers = numbers.select("sequence_id", (F.col("before") + F.col("turn")).alias("number"))
    return placed.join(numbers, "sequence_id").drop("sequence_id", "position", "start").withColumnRenamed("number", "sequence_id")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    source_col: str | None = None,
    position_col: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize whole documents and place every token in exactly one sequence of at most `capacity` tokens.

    Returns one row per piece: id_col, start (the document's tokens before the
    piece), length, doc_tokens (with the closing `end_id`), token_ids (binary,
    little-endian unsigned 32-bit), sequence_id and offset within the sequence,
    gapless from 0. Null and empty texts are documents of one token. Repeated
    rows and null ids are packed like any others, an empty table gives an empty
    result, and other columns are left out. `capacity` is a multiple of 512.
    With `position_col` (different whole numbers from 0), the sequences follow the
    documents in that order. With `source_col`, they mix the sources as
    `mix_sources` does. Otherwise the order of sequence_id means nothing.
    """
    if source_col and position_col:
        raise ValueError("sequences follow either positions or a mix of sources")
    if capacity % UNITS:
        raise ValueError(f"capacity must be a multiple of {UNITS}")
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    sizes, unit, end = piece_sizes(capacity), capacity // UNITS, np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task, places = word_tokenizer(definition.value), TaskContext.get().partitionId(), Counter()
        doc = task << 40
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // CHARS_AT_ONCE):
                rows = []
                for key, source, position, ids in zip(*(batch[c][part.index] for c in ("id", "source", "position")), tokenizer.encode(part.tolist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        size = int(sizes[np.searchsorted(sizes * unit, len(piece) // 4)])
                        rows.append((key, source, position, doc, start, total, len(piece) // 4, size, task, places[size], piece))
                        places[size] += 1
                    doc += 1
                out = pd.DataFrame(rows, columns=["id", "source", "position", "doc", "start", "doc_tokens", "length", "size", "task", "place", "token_ids"])
                yield out.astype({"id": "Int64"})

    source = F.lit(None) if source_col is None else F.col(source_col)
    position = F.lit(0) if position_col is None else F.col(position_col)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), source.cast("string").alias("source"), position.cast("long").alias("position"), F.col(text_col).alias("text")
    )
    pieces = stored(texts.mapInPandas(cut, _PIECES), "pieces")
    ordered = source_col is not None or position_col is not None
    if not ordered:
        ranked = pieces.select("size", "task", "place", "length", F.col("task").alias("run"), F.col("place").alias("turn"))
    else:
        ranked = stored(_in_order(pieces if source_col is None else _with_mixed_positions(pieces)), "ranked-pieces")
    ranks = stored(ranked.groupBy("size", "run").agg(F.count("*").alias("pieces")), "piece-sizes")
    histogram = {r["size"]: r["n"] for r in ranks.groupBy("size").agg(F.sum("pieces").alias("n")).collect()}
    used = np.array(sorted(histogram), int)
    packed = solve_patterns(used, np.array([histogram[s] for s in used], np.int64))
    slots = spark.createDataFrame(
        _slots(used, packed), "size int, first_rank long, end_rank long, each long, first_sequence long, first_slot int"
    )
    before = Window.partitionBy("size").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranks.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0)))
    uses = ranks.join(F.broadcast(slots), "size").where("before < end_rank and before + pieces > first_rank")
    uses = uses.drop("pieces")
    rank = F.col("before") + F.col("turn") - F.col("first_rank")
    order = ["position", "start"] if ordered else []
    placed = (
        ranked.join(uses, ["size", "run"])
        .where("before + turn >= first_rank and before + turn < end_rank")
        .select(
            "size", "task", "place", "length", *order,
            (F.col("first_sequence") + F.floor(rank / F.col("each"))).alias("sequence_id"),
            (F.col("first_slot") + rank % F.col("each")).alias("slot"),
        )
    )
    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).drop("length", "slot")
    if ordered:
        placed = _number_by_first(stored(placed, "placed-pieces"))
    return pieces.join(placed, ["size", "task", "place"]).select(
        F.col("id").alias(id_col), "start", F.col("length").cast("long").alias("length"), "doc_tokens", "token_ids", "sequence_id", "offset"
    )
