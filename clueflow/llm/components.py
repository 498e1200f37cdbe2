"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clueflow.sources.tables import reusable

ROWS_PER_PART = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for the edges ``a``-``b``.

    Alternates two steps until nothing changes: all larger neighbours of a node are linked to its smallest
    neighbour, then all smaller ones are. Every step is an aggregate and a join, so that a node with very
    many edges is never held by one task, and its result is checkpointed. An edge from a node to itself
    keeps a lone node; null ends are left out.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    nodes = reusable(edges.where("a is not null and b is not null").select(*ordered).distinct())
    loops = nodes.select(F.col("a").alias("node")).union(nodes.select(F.col("b").alias("node"))).distinct()
    links = nodes.where("a <> b")
    # Few links in many partitions would cost more files than data in every step.
    parts = 1 + links.count() // ROWS_PER_PART
    links = links.coalesce(parts)
    before = None
    while True:
        links = reusable(_small_star(_large_star(links)).coalesce(parts))
        state = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    found = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return loops.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
