"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelscope.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (src, dst: long) with the smallest node it reaches.

    Returns (node, component), one row per node that has an edge to another
    node; an empty table gives an empty result. Edges are rewired in
    alternating steps: each node hands its smallest neighbour first to its
    larger neighbours, then to its smaller ones, until every component is a
    star around its smallest node. The smallest neighbours are a table of their
    own before they are joined, so that Spark can split a node with very many
    neighbours over several tasks; each step's edges lie in the shared folder.
    """
    stars = stored(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")).distinct(), "edges"
    )
    seen = _state(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        wired = (
            both.join(_lowest(both), "node")
            .where("low > node")
            .select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))
            .distinct()
        )
        wired = stored(wired, "edges")
        centre = F.struct("node", F.col("lowest").alias("low"))
        moved = F.struct(F.col("low").alias("node"), F.col("lowest").alias("low"))
        stars = (
            wired.join(_lowest(wired), "node")
            .select(F.explode(F.array(centre, moved)).alias("edge"))
            .select("edge.*")
            .where("node <> low")
            .distinct()
        )
        stars = stored(stars, "edges")
        last, seen = seen, _state(stars)
        if last == seen:
            break
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).unionByName(centres)


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node."""
    return stored(edges.groupBy("node").agg(F.min("low").alias("lowest")), "lowest-neighbours")


def _state(stars: DataFrame) -> tuple:
    """Two equal states mean that a step changed nothing."""
    row = stars.agg(
        F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")), F.sum(F.hash("low", "node").cast("long"))
    ).first()
    return tuple(row)
