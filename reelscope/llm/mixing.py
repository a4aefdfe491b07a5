"""Interleave sources at target weights by proportionate-fair (Pfair) scheduling.

Each source's rows are cut into blocks. In an ideal stream every source flows at
its exact weight, and when one runs out, the others go on at their weights
relative to each other. A block may not start before the slot in which the ideal
stream reaches it, and is due when the ideal stream has passed it. Taking the
released block with the earliest deadline for every slot keeps each source
within one block of the ideal stream at all times.

The slots are worked out period by period in Spark tasks. What a period begins
and ends with is settled beforehand, without going through its slots one by one:
all blocks due by its end, and of those begun the most urgent that still fit.

Beyond 1,000 sources, the small ones share lanes. A lane is scheduled
like one source with their summed weight, and its turns go to its sources by the
same rule, each lane in a task. Sources that run out at about the same time share
a lane, so that none takes over much of another's weight. They stay within two
blocks of the ideal stream of their lane.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from reelscope.llm.tables import stored

ROWS_PER_BUCKET = 20_000
#: Up to so many sources, the largest weights first, have a lane of their own.
OWN_LANES = 1_000
BLOCKS_PER_LANE = 1_000_000
PERIOD = 1 << 14
#: Times this close to a whole slot are that slot.
_ROUNDING = 1e-6


class IdealStream:
    """How far each source is at every moment if all flow at their exact weights until they run out."""

    def __init__(self, blocks: np.ndarray, weights: np.ndarray):
        self.blocks, self.weights = blocks, weights / weights.sum()
        ends = self.blocks / self.weights
        order = np.argsort(ends, kind="stable")
        flowing = np.cumsum(self.weights[order][::-1])[::-1]
        self.ends = np.concatenate([[0.0], ends[order]])
        self.slots = np.concatenate([[0.0], np.cumsum(np.diff(self.ends) * flowing)])

    def progress(self, slot: int) -> np.ndarray:
        """Blocks of each source, with fractions, that have passed before a slot."""
        return np.minimum(self.blocks, self.weights * np.interp(slot, self.slots, self.ends))

    def reached(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The time, in slots, at which the stream reaches a block."""
        return np.interp(block / self.weights[source], self.ends, self.slots)

    def released(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        return np.floor(self.reached(source, block) + _ROUNDING).astype(np.int64)

    def due(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        return np.ceil(self.reached(source, block + 1) - _ROUNDING).astype(np.int64)


def _blocks_between(done: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(source, block) of all blocks from `done` up to `then`."""
    each = then - done
    source = np.repeat(np.arange(len(each)), each)
    return source, np.arange(len(source)) - np.repeat(np.cumsum(each) - each, each) + done[source]


def periods(ideal: IdealStream, period: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of each source placed before and after each period of slots."""
    done, total = np.zeros(len(ideal.blocks), np.int64), int(ideal.blocks.sum())
    while (start := int(done.sum())) < total:
        if start + period >= total:
            yield done, ideal.blocks
            return
        progress = ideal.progress(start + period)
        then = np.maximum(done, np.floor(progress + _ROUNDING).astype(np.int64))
        released = np.clip(ideal.released(*_blocks_between(done, then)) - start, 0, period - 1)
        # Slots from each one to the end of the period that blocks due by then leave free.
        free = np.arange(period, 0, -1) - np.cumsum(np.bincount(released, minlength=period)[::-1])[::-1]
        free = np.minimum.accumulate(free)
        begun = np.flatnonzero(progress - then > _ROUNDING)
        first = np.clip(ideal.released(begun, then[begun]) - start, 0, period - 1)
        due = ideal.due(begun, then[begun])
        taken: list[tuple[int, int]] = []
        for k in np.argsort(-first, kind="stable"):
            heapq.heappush(taken, (-int(due[k]), -int(begun[k])))
            if len(taken) > free[first[k]]:
                heapq.heappop(taken)
        then[[-s for _, s in taken]] += 1
        yield done, then
        done = then


def pfair_slots(ideal: IdealStream, done: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(source, block) in each slot of the period that begins with `done` and ends with `then`."""
    source, block = _blocks_between(done, then)
    released, due = ideal.released(source, block), ideal.due(source, block).tolist()
    waiting = np.argsort(released, kind="stable")
    released, waiting = released[waiting].tolist(), waiting.tolist()
    start, at, ready, order = int(done.sum()), 0, [], []
    for slot in range(start, start + len(source)):
        while at < len(waiting) and (released[at] <= slot or not ready):
            heapq.heappush(ready, (due[waiting[at]], waiting[at]))
            at += 1
        order.append(heapq.heappop(ready)[1])
    return source[order], block[order]


def _with_lanes(sources: DataFrame, blocks: int) -> DataFrame:
    """Add the number of each source's lane: up to OWN_LANES if it has one of its own."""
    order = Window.orderBy(F.desc("weight"), "source")
    largest = sources.orderBy(F.desc("weight"), "source").limit(OWN_LANES)
    largest = largest.select(F.col("source").alias("large"), F.row_number().over(order).alias("own_lane"))
    parts = 1 + blocks // BLOCKS_PER_LANE
    end = F.floor(4 * F.log2(F.col("blocks") / F.col("weight"))) + 2 * OWN_LANES + 4_000  # the same within a fifth
    shared = end * parts + F.pmod(F.xxhash64("source"), F.lit(parts))
    found = sources.join(F.broadcast(largest), F.col("source").eqNullSafe(F.col("large")), "left")
    return found.select("source", "blocks", "weight", F.coalesce("own_lane", shared).alias("lane"))


def _schedule(ideal: IdealStream, edges: Iterator[tuple[np.ndarray, np.ndarray]], names: np.ndarray, name: str) -> Iterator[pd.DataFrame]:
    for done, then in edges:
        owner, turn = pfair_slots(ideal, done, then)
        yield pd.DataFrame({name: names[owner], "turn": turn, "slot": np.arange(len(turn)) + done.sum()})


def _slots(sources: DataFrame) -> DataFrame:
    """(source, turn, slot) of every block of the sources, given with their blocks, weight and lane."""
    spark = sources.sparkSession
    lanes = sources.groupBy("lane").agg(F.sum("blocks").alias("blocks"), F.sum("weight").alias("weight")).orderBy("lane").toPandas()
    if lanes.empty:
        return spark.createDataFrame([], "source string, turn long, slot long")
    ideal = IdealStream(lanes["blocks"].to_numpy(np.int64), lanes["weight"].to_numpy(float))
    shared = spark.sparkContext.broadcast((ideal, lanes["lane"].to_numpy(np.int64)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ideal, numbers = shared.value
        for batch in batches:
            yield from _schedule(ideal, zip(batch["done"], batch["then"]), numbers, "lane")

    def share(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("source", ignore_index=True)
        ideal = IdealStream(own["blocks"].to_numpy(np.int64), own["weight"].to_numpy(float))
        found = pd.concat(_schedule(ideal, periods(ideal, max(PERIOD, 16 * len(own))), own["source"].to_numpy(object), "source"))
        return found.rename(columns={"slot": "lane_turn"}).assign(shared_lane=own["lane"][0])

    edges = [(done.tolist(), then.tolist()) for done, then in periods(ideal, max(PERIOD, 16 * len(lanes)))]
    slots = spark.createDataFrame(edges, "done array<long>, then array<long>").mapInPandas(place, "lane long, turn long, slot long")
    alone = sources.where(F.col("lane") <= OWN_LANES).select("source", "lane")
    found = slots.join(F.broadcast(alone), "lane").select("source", "turn", "slot")
    if lanes["lane"].max() <= OWN_LANES:
        return found
    turns = sources.where(F.col("lane") > OWN_LANES).groupBy("lane").applyInPandas(share, "source string, turn long, lane_turn long, shared_lane long")
    slots = slots.withColumnRenamed("turn", "of_lane")
    both = turns.join(slots, (F.col("shared_lane") == F.col("lane")) & (F.col("lane_turn") == F.col("of_lane")))
    return found.unionByName(both.select("source", "turn", "slot"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    *,
    weights: Mapping[str | None, float] | None = None,
    flatten: float = 0.7,
    rows_per_block: int = 16,
    position_col: str = "mix_position",
) -> DataFrame:
    """Give every row its place in a stream that mixes the sources at target weights.

    `weights` maps each source to its target; by default a source's weight is
    its number of rows to the power `flatten`, which lifts small sources. All
    columns are kept and `position_col` (long) is added or replaced; ordering
    by it gives the stream. Positions leave gaps after a source's last, partly
    filled block. Within a source the order is by a hash of the row's id, so
    delivery order doesn't show. No row is dropped or repeated. A null source
    is a source like any other; null ids and repeated rows keep their places;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(source_col).cast("string").alias("source"), F.xxhash64(F.col(id_col)).alias("draw")
    )
    sizes = rows.groupBy("source").agg(F.count("*").alias("rows"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("rows", F.lit(flatten)))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "of string, weight double")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left")
    sizes = stored(sizes.select("source", "rows", "weight", F.ceil(F.col("rows") / rows_per_block).alias("blocks")), "source-sizes")
    total = sizes.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("blocks"),
        F.count_if(~F.coalesce((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.lit(False))).alias("wrong"),
    ).first()
    if total["wrong"]:
        raise ValueError("every source needs a positive weight")
    slots = _slots(stored(_with_lanes(sizes, total["blocks"]), "source-lanes"))

    # Number the rows of a source bucket by bucket, so that a large source is many small windows.
    buckets = max(1, total["rows"] // ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("draw", F.lit(1)), F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").count().select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("draw")
    numbered = (
        rows.withColumn("rank", F.row_number().over(inside) - 1)
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("rank", F.col("before") + F.col("rank"))
        .withColumn("block", F.floor(F.col("rank") / rows_per_block))
        .select("row", F.col("source").alias("own"), "rank", "block")
    )
    placed = numbered.join(slots, F.col("own").eqNullSafe(F.col("source")) & (F.col("block") == F.col("turn"))).select(
        "row", (F.col("slot") * rows_per_block + F.col("rank") % rows_per_block).alias("place")
    )
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != position_col.lower()]
    return placed.select(*kept, F.col("place").alias(position_col))
