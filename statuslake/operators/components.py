"""Connected components of a graph given as links between bigint nodes.

Works on links alone, by the alternating star method: every node hands its larger
neighbours to the smallest node it knows (large star), then does the same among its
smaller neighbours (small star).  Each pass flattens the trees, so the passes grow with
the logarithm of the graph and not with the length of a chain.  It runs until nothing
changes.  A node's smallest neighbour is an aggregate that is combined before the
shuffle.  It is stored before the links meet it: the join then has a shuffle of its own on
each side, and adaptive execution splits a hub's links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statuslake.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, bigint).

    ``component`` is the smallest node reachable.  Links with a null end and links from a
    node to itself say nothing about other nodes; nodes that only have such links are left
    out, as is every node of an empty table.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links run from the larger node ``a`` to the smaller ``b``, and so do those returned."""
    low = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    moved = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()
