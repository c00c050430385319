"""Connected components of an edge table, by alternating star contractions.

Every step is a join against the minimum neighbour of each node, so a node
with millions of edges is never gathered in one task, and nothing but two
numbers per step reaches the driver. Steps end in a checkpoint in the shared
folder: a lost executor costs a re-read, not a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.session import checkpoint_root


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``m``, the least of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its least neighbour."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    near = _nearest(edges)
    moved = near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(near.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges(a, b)``; the root is the least node reachable.

    Edges have no direction; loops and repeats are harmless, edges with a null
    end are ignored. Nodes that have no edge to another node are not returned.
    """
    checkpoint_root(edges.sparkSession)
    pair = (F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now = edges.where("a <> b").select(*pair).distinct().checkpoint()
    before, state = None, _state(now)
    while state != before:
        now = _small_star(_large_star(now)).checkpoint()
        before, state = state, _state(now)
    roots = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
