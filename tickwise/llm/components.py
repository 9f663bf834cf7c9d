"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import land


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` can reach, from links ``a``, ``b``.

    Links are rewired round by round: large-star hangs a node's greater neighbours on its smallest
    neighbour, small-star does the same with the others, until only stars around the roots are
    left. Each round writes its links, so a lost executor never restarts the loop. Nodes without
    links are not returned.
    """
    edges = land(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != state:
        state = now
        both = edges.select("a", "b").union(edges.select("b", "a"))
        # Both sides of these joins grow with the links, so neither is ever broadcast.
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.join(lowest.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("merge"), "a").filter("b <> low").select("b", "low").union(lowest)
        edges = land(small.toDF("a", "b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
