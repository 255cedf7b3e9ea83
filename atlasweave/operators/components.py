"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.sources.tables import stored


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them; equal when nothing changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among them and itself.

    With ``larger_only`` the neighbours larger than the node are moved, else the smaller
    ones and the node itself. Either step keeps the components as they are.
    """
    if larger_only:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = around.where("v > u") if larger_only else around
    out = moved.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger_only:
        out = out.union(smallest.select("u", F.col("m").alias("v")))
    return out.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction; self-loops, repeats
    and NULL ends are ignored. Returns ``node, component`` with the smallest node of the
    component as its name. Each round points all nodes closer to the smallest node of
    their neighbourhood, so the number of rounds grows with the logarithm of the longest
    path; every round is written to the shared workspace.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct())
    before = _state(edges)
    while before[0]:
        edges = stored(_toward_smallest(_toward_smallest(edges, larger_only=True), larger_only=False))
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
