"""Reports over the retweet graph of the archive."""

from __future__ import annotations

from pyspark.sql import functions as F

from statuslake.operators import graph
from statuslake.queries.archive import statuses


def retweet_pagerank(spark, root):
    """Weighted PageRank of accounts over who-retweets-whom (damping 0.85)."""
    ranks = graph.pagerank(graph.retweet_edges(statuses(spark, root)))
    return ranks.select(F.col("node").alias("user_id"), "rank")


def retweet_components(spark, root):
    """Connected components of the (undirected) retweet graph, named by their
    smallest account id, with their sizes."""
    comps = graph.connected_components(graph.retweet_edges(statuses(spark, root)))
    out = graph.with_sizes(comps, "component", "component_size")
    return out.select(F.col("node").cast("string").alias("user_id"), F.col("component").cast("string").alias("component_id"),
                      "component_size")


def retweet_communities(spark, root):
    """Communities of accounts that retweet one another (weighted label propagation)."""
    comms = graph.label_propagation(graph.retweet_edges(statuses(spark, root)))
    out = graph.with_sizes(comms, "community", "community_size")
    return out.select(F.col("node").alias("user_id"), F.col("community").cast("string").alias("community_id"),
                      "community_size")
