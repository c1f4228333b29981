"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookupforge.session import checkpointed


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another one.

    ``component`` is the smallest node that can be reached. Nodes may be of any
    type that has an order; links with a NULL end are ignored.

    Alternates two contractions until the links no longer change: each node
    hands its larger neighbours, then its smaller ones, to its smallest
    neighbour. Chains shrink by a factor each time, so rounds grow with the
    logarithm of the longest one. A node's neighbours are never gathered: each
    step is a minimum per node, combined before the shuffle, and a join.
    """
    u, v = F.col("u"), F.col("v")
    edges = checkpointed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (u != v)).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        upper = both.join(least, "u").where(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
        least = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = (upper.join(least, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = checkpointed(lower)
        before, state = state, edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return (edges.select(u.alias("node"), v.alias("component"))
            .unionByName(edges.select(v.alias("node"), v.alias("component")).distinct()))
