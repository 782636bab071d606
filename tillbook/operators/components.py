"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves path lengths, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.groups import with_group_aggregates
from tillbook.sources.storage import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    checkpointer = IterationCheckpointer("edges")
    current_edges = checkpointer.store(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        large_star_edges = checkpointer.store(_large_star(current_edges))
        current_edges = checkpointer.store(_small_star(large_star_edges))
    return current_edges.withColumnRenamed("other", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], ["other"], lowest=(F.min, "other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbour(bidirectional_edges)
        .filter(F.col("other") > F.col("node"))
        .select("other", F.least("node", "lowest"))
        .toDF("node", "other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(new_src, "lowest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
