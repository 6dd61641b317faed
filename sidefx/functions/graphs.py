"""Connected components of graphs that are as large as the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidefx.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst).

    A component is named after its smallest node. Edges from a node to itself
    make it a component of its own; null ends are ignored.

    Alternates two steps until no edge changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. This
    halves long chains, so the rounds grow with the logarithm of a component's
    diameter, and every step is an aggregate and a join that can split hot nodes.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    alone = known.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"), F.col("src").alias("component"))
    links = cut_lineage(
        known.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    )
    mark = _mark(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(moved.unionByName(least.withColumnRenamed("m", "v")).distinct())
        before, mark = mark, _mark(links)
        if mark == before:
            break
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _mark(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v", "u").cast("long"))).first())
