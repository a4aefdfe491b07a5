"""Near duplicates among embeddings, and nearest neighbours, over tables of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, sqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.tables import stored

DIMENSIONS = 4
BLOCK_ROWS = 2_000
LEAF_ROWS = 256


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, and finite throughout."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_directions(vectors: DataFrame, n: int = DIMENSIONS) -> np.ndarray:
    """The `n` leading principal directions of all unit vectors in `vectors` (vector), as columns.

    Tasks send up one small matrix of sums each.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            x = np.stack(batch["vector"].to_numpy()).astype(float)
            x = np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.ones(len(x))])
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pd.DataFrame({"at": range(total.size), "value": total.ravel()})

    sums = vectors.mapInPandas(moments, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    rows = sums.toPandas().sort_values("at")
    size = int(sqrt(len(rows)))
    if size < 2:
        return np.zeros((0, n))
    matrix = rows["value"].to_numpy().reshape(size, size)
    mean = matrix[:-1, -1] / matrix[-1, -1]
    spread = matrix[:-1, :-1] / matrix[-1, -1] - np.outer(mean, mean)
    found = np.zeros((size - 1, n))
    for k in range(min(n, size - 1)):  # power iteration, one direction after another
        v = np.random.default_rng(k).normal(size=size - 1)
        for _ in range(100):
            v = spread @ v
            v -= found @ (found.T @ v)
            v /= max(np.linalg.norm(v), 1e-300)
        found[:, k] = v
    return found


def _apart(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the boxes around two sets of points lie farther apart than `reach`."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return bool((gap * gap).sum() > reach * reach)


def join_intervals(a: dict, b: dict, threshold: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with cosine of at least `threshold` between two intervals of the grid order.

    Intervals are halved until they are small or provably distant. An interval
    joined with itself gives every pair once.
    """
    itself, found = a is b, []
    waiting = [(0, len(a["x"]), 0, len(b["x"]))]
    while waiting:
        p, q, r, s = waiting.pop()
        if p == q or r == s or itself and s <= p or _apart(a["at"][p:q], b["at"][r:s], reach):
            continue
        if max(q - p, s - r) <= LEAF_ROWS:
            cosine = (a["x"][p:q] @ b["x"][r:s].T) / np.outer(a["norm"][p:q], b["norm"][r:s])
            i, j = np.nonzero(cosine >= threshold)
            i, j = i + p, j + r
            found.append((i[i < j], j[i < j]) if itself else (i, j))
            continue
        m, n = (p + q) // 2, (r + s) // 2
        waiting += [(p, m, r, n), (m, q, n, s), (p, m, n, s), (m, q, r, n)]
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _stars(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` items the smallest one that the links (i, j) connect it to."""
    root = np.arange(size)
    while len(i):
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    return root


def similar_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *, threshold: float = 0.98
) -> DataFrame:
    """Link vectors of one label with a cosine of at least `threshold` and group them.

    Epsilon grid order join: vectors are sorted by the grid cells of their leading
    principal dimensions, with cells as wide as the largest distance of a linked
    pair. The sorted table is cut into blocks; only blocks whose boxes come within
    that distance are compared, by halving both further. Equal vectors are
    compared once and counted as often as they occur.

    Returns (id_col, n_links, component_id), one row per input row. n_links is
    the number of other rows linked directly, component_id the smallest id
    reachable. Rows with a null label or an unusable vector have no links and
    their own id. Vectors of different lengths are an error. Rows that repeat an
    id count like any others.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("linkable", F.col("label").isNotNull() & usable(F.col("vector")))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))  # minus zero is zero
    rows = rows.withColumn("node", F.xxhash64("label", "vector"))
    classes = rows.where("linkable").groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    classes = stored(classes.withColumn("node", F.xxhash64("label", "vector")), "vector-classes")
    reach, directions = sqrt(2 - 2 * threshold) + 1e-9, principal_directions(classes.select("vector"))
    cells = [f"cell{k}" for k in range(DIMENSIONS)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["vector"].to_numpy()).astype(float)
            at = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ directions
            yield batch.assign(at=list(at), **{c: np.floor(at[:, k] / reach).astype(int) for k, c in enumerate(cells)})

    fields = "label string, vector array<double>, copies long, node long"
    placed = classes.select(F.col("label").cast("string").alias("label"), "vector", "copies", "node").mapInPandas(
        place, f"{fields}, at array<double>, {', '.join(f'{c} int' for c in cells)}"
    )

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, label, block, n = TaskContext.get().partitionId(), None, -1, 0
        for batch in batches:
            blocks = []
            for own in batch["label"]:
                if own != label or n == BLOCK_ROWS:
                    label, block, n = own, block + 1, 0
                n += 1
                blocks.append(task << 32 | block)
            yield batch.assign(block=blocks)

    order = ["label", *cells]
    parts = max(1, ceil(classes.count() / (8 * BLOCK_ROWS)))
    sorted_ = placed.repartitionByRange(parts, *order, "node").sortWithinPartitions(*order, "node").drop(*cells)
    blocks = stored(sorted_.mapInPandas(number, f"{fields}, at array<double>, block long"), "vector-blocks")

    corner = [f(F.get("at", F.lit(k))).alias(f"{side}{k}") for side, f in (("low", F.min), ("high", F.max)) for k in range(DIMENSIONS)]
    boxes = blocks.groupBy("block", "label").agg(*corner)
    column = F.explode(F.sequence(F.floor((F.col("low0") - reach) / reach), F.floor((F.col("high0") + reach) / reach)))
    left = boxes.select("*", F.explode(F.sequence(F.floor(F.col("low0") / reach), F.floor(F.col("high0") / reach))).alias("cell")).alias("a")
    right = boxes.select("*", column.alias("cell")).alias("b")
    near = [(F.col(f"a.low{k}") <= F.col(f"b.high{k}") + reach) & (F.col(f"b.low{k}") <= F.col(f"a.high{k}") + reach) for k in range(DIMENSIONS)]
    pairs = left.join(right, ["label", "cell"]).where("a.block <= b.block")
    for condition in near:
        pairs = pairs.where(condition)
    pairs = pairs.select(F.col("a.block").alias("one"), F.col("b.block").alias("other")).distinct()
    members = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    tasks = members.join(blocks.select("block", "vector", "copies", "node", "at"), "block")

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sides = {}
        for block, own in rows.groupby("block"):
            x = np.stack(own["vector"].to_numpy()).astype(float)
            at = np.stack(own["at"].to_numpy())
            order = np.lexsort(np.floor(at / reach).T[::-1])
            sides[block] = {"x": x[order], "at": at[order], "norm": np.linalg.norm(x[order], axis=1), "copies": own["copies"].to_numpy()[order], "node": own["node"].to_numpy()[order]}
        a, b = sides[key[0]], sides[key[1]]
        i, j = join_intervals(a, b, threshold, reach)
        size, shift = len(a["x"]), 0 if a is b else len(a["x"])
        nodes = a["node"] if a is b else np.concatenate([a["node"], b["node"]])
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, i, b["copies"][j])
        np.add.at(links, j + shift, a["copies"][i])
        root = _stars(i, j + shift, len(nodes))
        out = pd.DataFrame({"node": nodes, "root": nodes[root], "links": links})
        return out[links > 0]

    links = stored(tasks.groupBy("one", "other").applyInPandas(join, "node long, root long, links long"), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    labels = (
        classes.select("node", "copies", "first")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labels.join(smallest, "component").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.select("id", F.when(F.col("linkable"), F.col("node")).alias("node")).join(labels, "node", "left")
    return linked.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


class CollisionIndex:
    """Vectors of one block under `projections` random lines, each a sorted array of positions.

    A query opens a window around its own position on every line. A vector that
    lies within distance r of the query falls into windows of half-width
    `width * r` on a known share of the lines, so vectors with enough collisions
    are verified and the windows widen until k verified ones lie within r. At the
    widest windows every vector is verified, so k are found wherever there are k.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, projections: int = 40, width: float = 0.75, certainty: float = 1.5):
        self.ids, self.vectors, self.width, self.longest = ids, vectors, width, longest
        # One more coordinate gives all vectors the same length: the largest product is then the smallest distance.
        rest = np.sqrt(np.maximum(0, longest**2 - (vectors * vectors).sum(1)))
        lines = np.random.default_rng(5).normal(size=(vectors.shape[1] + 1, projections))
        positions = (vectors @ lines[:-1] + np.outer(rest, lines[-1])).T
        # All lines in one sorted array, set apart by a step that no window reaches across.
        self.lines = lines[:-1]
        self.steps = np.arange(projections) * (4 * np.abs(positions).max() + 100 * longest)
        self.order = np.argsort(positions, axis=1).ravel().astype(np.int32)
        self.sorted = (np.sort(positions, axis=1) + self.steps[:, None]).ravel()
        share = erf(width / sqrt(2))
        self.enough = max(1, int(projections * share - certainty * sqrt(projections * share * (1 - share))))

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k rows nearest to `query`, best first, ties by smaller id; rows with the id `own` are left out."""
        size = sqrt(float(query @ query))
        at = (query * (self.longest / size)) @ self.lines + self.steps
        counts, products, open_ = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), -np.inf), self.ids != own
        low = high = np.searchsorted(self.sorted, at)
        radius, everything, n_near = 0.5 * self.longest, False, 0
        while n_near < k and not everything:
            everything = radius > 2 * self.longest
            if not everything:
                a = np.searchsorted(self.sorted, at - self.width * radius)
                b = np.searchsorted(self.sorted, at + self.width * radius)
                edges = zip([*a.tolist(), *high.tolist()], [*low.tolist(), *b.tolist()])
                counts += np.bincount(np.concatenate([self.order[p:q] for p, q in edges]), minlength=len(counts))
                low, high = a, b
            new = np.flatnonzero(open_ if everything else open_ & (counts >= self.enough))
            products[new] = self.vectors[new] @ query
            open_[new] = False
            n_near = np.count_nonzero(products >= size * (self.longest - radius**2 / (2 * self.longest)))
            radius *= 1.1
        found = np.flatnonzero(products > -np.inf)
        if len(found) > k:
            found = found[products[found] >= np.partition(products[found], -k)[-k]]
        best = found[np.lexsort((self.ids[found], -products[found]))[:k]]
        return self.ids[best], products[best]


def nearest_vectors(
    queries: DataFrame, table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 20,
    rows_per_block: int = 16_000, queries_per_block: int = 16_000,
) -> DataFrame:
    """The k rows of `table` with the largest inner product for each row of `queries`, by collision counting.

    Returns (query_id, rank from 1, id_col, score), the nearest first and ties by
    smaller id. Every row is indexed, and every block of queries meets every
    block of rows; each meeting returns k rows per query at most. Unusable
    vectors and null ids take no part. A query never finds rows with its own id.
    Repeated rows are candidates of their own; a repeated query is answered once.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    rows, asked = clean(table), clean(queries).dropDuplicates(["id", "vector"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n_rows, longest = rows.agg(F.count("*"), F.max(length)).first()
    n_blocks, n_chunks = max(1, ceil(n_rows / rows_per_block)), max(1, ceil(asked.count() / queries_per_block))
    blocks, chunks = F.sequence(F.lit(0), F.lit(n_blocks - 1)), F.sequence(F.lit(0), F.lit(n_chunks - 1))
    longest = float(longest or 1.0)

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            index = CollisionIndex(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()), longest)
            for own, vector, query in zip(asked["id"], asked["vector"], asked["query"]):
                ids, scores = index.search(own, np.asarray(vector, float), k)
                found.append(pd.DataFrame({"query_id": own, "query": query, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "query": [], "id": [], "score": []})

    spread = rows.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks)).cast("int").alias("block"), F.explode(chunks).alias("chunk"))
    sent = asked.select("id", "vector", F.xxhash64("vector").alias("query"), F.explode(blocks).alias("block"), F.pmod(F.xxhash64("id", "vector"), F.lit(n_chunks)).cast("int").alias("chunk"))
    found = (
        spread.groupBy("block", "chunk").cogroup(sent.groupBy("block", "chunk")).applyInPandas(search, "query_id long, query long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
