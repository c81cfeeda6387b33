"""Connected components of a distributed edge table.

Each round hangs every vertex's larger neighbours, then its smaller ones, on the
smallest neighbour (the "large star, small star" scheme), which ends in stars around
the smallest vertex of every component after a number of rounds that grows with
the logarithm of the graph. Edges never leave the executors; only one digest of the
edge table comes back per round. Every round is written to the shared checkpoint
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) of bigints to (node, component): component is the smallest node reachable.

    Vertices without an edge to another vertex are absent; edges with a null end,
    loops and repeated edges count for nothing.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    edges, digest = materialize(edges.distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == digest or not state[0]:
            stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
            return stars.unionByName(roots.distinct())
        digest = state
        edges = materialize(_small_star(_large_star(edges)), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return hung.where("u <> v").unionByName(own).distinct()
