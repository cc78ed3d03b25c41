"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import stored


def _star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, and the node itself, to the least of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    return least.join(links, "a")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being its component's least node.

    Alternates large-star and small-star steps, which need about as many rounds as
    the logarithm of the longest chain. Each round is one group-by and join on the
    node and is written to the shared folder, so no round depends on lost state.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_star(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "root").alias("b")))
        # Nodes without a larger neighbour keep the link to their least neighbour below.
        large = large.distinct()
        small = _star(large)
        small = (small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionAll(small.select("a", F.col("root").alias("b")))
                 .where("a <> b").distinct())
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
