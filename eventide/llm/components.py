"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node ``root`` it is connected to, for every node of ``links`` but the roots.

    ``links`` has two columns ``a`` and ``b`` of one ordered type, without
    nulls. Each round points all larger neighbours of a node at its smallest
    neighbour, then all smaller ones, until every component is a star around
    its smallest node; the number of rounds grows with the logarithm of the
    longest chain. Each round's links are checkpointed, so no plan grows.
    """
    links = links.where(F.col("a") != F.col("b"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _digest(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        small = _to_smallest(large, F.lit(True))
        links = small.distinct().checkpoint()
        after = _digest(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _to_smallest(links: DataFrame, moved) -> DataFrame:
    """Link each node, and its neighbours where ``moved`` holds, to the smallest node among them."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    neighbours = links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return neighbours.unionAll(smallest.select("a", F.col("root").alias("b"))).where(F.col("a") != F.col("b"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
