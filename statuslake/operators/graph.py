"""The retweet graph and iterative algorithms over it.

An edge goes from the acting account to the author of the post it reshares,
weighted by the number of distinct retweeting statuses.  The algorithms run until
they are done, not for a set number of rounds.  Each round is a join of the edges
with the node values and an aggregation that is combined before its shuffle; its
result is written to the shared work folder, which cuts lineage.  The driver only
reads one row per round to see whether to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statuslake.functions.fields import RETWEETED
from statuslake.operators import components
from statuslake.operators.keys import id_number
from statuslake.session import stored


def retweet_edges(statuses: DataFrame) -> DataFrame:
    """Directed, weighted edges ``(src, dst, weight)`` of who retweets whom."""
    actor, author = F.col("user.id_str"), F.col(f"{RETWEETED}.user.id_str")
    return (statuses.where(actor.isNotNull() & author.isNotNull() & (actor != author))
            .groupBy(actor.alias("src"), author.alias("dst"))
            .agg(F.countDistinct("id_str").alias("weight")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float | None = None) -> DataFrame:
    """Weighted PageRank ``(node, rank)``; ranks sum to 1.

    Each node passes ``damping`` of its rank to its out-neighbours in
    proportion to edge weight; nodes without out-edges spread theirs evenly;
    every node also gets ``(1 - damping) / N``.  Iterates until the L1 change
    of a round is below ``tol`` (default ``1e-6 / N``, tight enough for a
    relative 1e-4 on every node, but no less than sums of doubles resolve).  The
    change shrinks by ``damping`` each round, so it always gets there.

    Each round joins the edge shares with the node state, and sums the
    contributions per target with map-side combining; neither side is partitioned
    beforehand, so adaptive execution can split a hub's edges.  The single
    aggregate read by the driver returns the rank sum of this round (the
    rank of dangling nodes is what is missing from it) and the L1 change of
    the previous round.
    """
    spark = edges.sparkSession
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct())
    nodes = stored(nodes, "nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    tol = tol if tol is not None else max(1e-6 / n, 1e-13)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    shares = stored(edges.join(out_weight, "src")
                    .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")), "shares")
    state = nodes.select("node", F.lit(1.0 / n).alias("rank"),
                                             F.lit(None).cast("double").alias("prev"))
    base = F.lit((1 - damping) / n)
    while True:
        contrib = (shares.join(state.select("node", "rank"), shares.src == state.node)
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("c")))
        nxt = state.join(contrib, "node", "left").select(
            "node", (base + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("raw"),
            F.col("rank").alias("prev"), F.col("prev").alias("prev2"))
        nxt = stored(nxt, "ranks")
        total, change = nxt.agg(F.sum("raw"), F.sum(F.abs(F.col("prev") - F.col("prev2")))).first()
        state = nxt.select("node", (F.col("raw") + F.lit((1.0 - total) / n)).alias("rank"), "prev")
        if change is not None and change < tol:
            return state.select("node", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node id of each component, as a number."""
    return components.connected_components(
        edges.select(id_number(F.col("src")).alias("a"), id_number(F.col("dst")).alias("b")))


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities ``(node, community)`` by weighted label propagation.

    Edges are undirected with their retweet weight.  Each round a node adopts
    the label with the largest total weight among its neighbours and itself
    (its own label counts with the weight of its heaviest edge, which damps
    the oscillation of synchronous updates), ties by the smallest label.
    Stops when the weight of edges inside communities no longer grows, and
    keeps the round before.
    """
    und = stored(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), "weight")
                 .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b"), "weight"))
                 .groupBy("a", "b").agg(F.sum("weight").alias("w")), "edges")
    own = und.groupBy(F.col("a").alias("node")).agg(F.max("w").alias("self_w"))
    labels = stored(own.select("node", "self_w", id_number(F.col("node")).alias("label")), "labels")
    best, inside = labels, -1
    while True:
        sent = und.join(labels, und.a == labels.node).select(F.col("b").alias("node"), "label", "w")
        now = sent.join(labels.select("node", F.col("label").alias("own")), "node").where("label = own").agg(F.sum("w")).first()[0] or 0
        if now <= inside:
            return best.select("node", F.col("label").alias("community"))
        best, inside = labels, now
        votes = sent.unionByName(labels.select("node", "label", F.col("self_w").alias("w"))).groupBy("node", "label").agg(F.sum("w").alias("score"))
        chosen = votes.groupBy("node").agg(
            F.max_by("label", F.struct(F.col("score"), (-F.col("label")).alias("neg"))).alias("label"))
        labels = stored(labels.select("node", "self_w").join(chosen, "node"), "labels")


def with_sizes(assignment: DataFrame, group: str, size_name: str) -> DataFrame:
    """Add the size of each group (aggregated, then joined back by group key)."""
    sizes = assignment.groupBy(group).agg(F.count(F.lit(1)).alias(size_name))
    return assignment.join(sizes, group)
