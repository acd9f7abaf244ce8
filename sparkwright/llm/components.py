"""Connected components of a link table, by alternating star contraction.

Every round links each node's neighbours to the smallest node it knows, first
the larger neighbours, then the smaller ones. Links never multiply, and the
table settles into one star per component after few rounds. Each round is
stored, so its lineage stays short and a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.layout import stored



def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected links ``a``, ``b`` between integer nodes.

    Returns ``node`` and ``component`` (its smallest node) for every linked
    node other than the smallest ones themselves. Links of a node to itself
    and repeated links have no effect."""
    ordered = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    stars, seen = stored(ordered.distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        stars = small_star(large_star(stars))


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")), "lowest")
    larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return stored(larger.distinct(), "links")


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return stored(moved.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
