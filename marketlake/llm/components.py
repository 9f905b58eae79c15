"""Connected components of a graph too large for any one machine, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells edge sets apart: their number and two sums over their hashes."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(F.pmod(hashed, F.lit(1_000_000_007))), F.bit_xor(hashed)).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an undirected graph; a component is named by its smallest node.

    `edges` may hold repeated edges and both directions; an edge from a node to itself or to null
    counts as none. Each round points the larger neighbours of every node at its smallest one, then the smaller
    ones too, until nothing changes: a logarithmic number of rounds in practice. Minima are combined
    before each shuffle, so a node with a third of all edges stays cheap. Each round is a checkpoint.
    """
    edges = (edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = _fingerprint(edges)
    while before[0]:
        # Large star: every node points its larger neighbours at its smallest neighbour, or itself.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pulled = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: every node points its smaller neighbours and itself at the smallest of them.
        least = pulled.groupBy("a").agg(F.min("b").alias("m"))
        moved = pulled.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
