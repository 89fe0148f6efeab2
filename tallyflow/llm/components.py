"""Connected components of a graph of any size, by joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import durable


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is its component's least node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its least neighbour, then each node points to the least of its smaller neighbours.
    Both keep components together and leave at most as many edges as before; the number of
    rounds grows with the logarithm of the longest path. A node with very many neighbours
    is only ever aggregated or joined, never gathered. Edges with a null end and loops are
    left out; without edges the result is empty.
    """
    edges = durable(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.where("a <> b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = durable(narrow.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
