"""Connected components of a link table, without bringing a component together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.session import reliable_checkpoint

# A node's links are dealt to so many groups, which tasks work on apart from each other.
SLICES = 64


def _with_least(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``links(a, b)``, all of them among ``neighbours(a, b)``, with the smallest neighbour ``least`` of a.

    Each slice of a node's links first finds its own smallest, so that at most
    ``SLICES`` rows of a node ever meet.
    """
    of_slice = F.pmod(F.xxhash64("b"), F.lit(SLICES)).alias("slice")
    parts = neighbours.groupBy("a", of_slice).agg(F.min("b").alias("least"))
    least = parts.select("a", "slice", F.min("least").over(Window.partitionBy("a")).alias("least"))
    return links.select("a", "b", of_slice).join(least, ["a", "slice"])


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's smaller neighbours are linked to the smallest of them, and so is the node."""
    moved = F.when(F.col("b") != F.col("least"), F.col("b")).otherwise(F.col("a"))
    return _with_least(edges, edges).select(moved.alias("a"), F.col("least").alias("b")).distinct()


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest node around, itself included."""
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return (_with_least(larger, edges.unionByName(larger))
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)`` with the smallest node they reach.

    Returns ``(node, component)`` for every node that has a link; self-links and
    repeated links change nothing.  Links are rewired in turn to the smallest
    larger-side and smaller-side neighbour until each component is a star, which
    takes a number of rounds that grows with the logarithm of its size.  The links
    of a node are worked on in slices, so one with very many links is spread over
    tasks; every round is checkpointed.
    """
    current = (edges.where("a is not null and b is not null and a != b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    current, mark = reliable_checkpoint(current), None
    while True:
        current = reliable_checkpoint(_to_smallest(_larger_to_smallest(current)))
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
