"""Connected components for graphs of any size and topology.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest path, the edge count
never grows, and a high-degree node's neighbours are only aggregated or joined, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import join_lookup
from trendlake.session import Steps


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("node"), F.col("parent").alias("neighbour"))
    backward = F.struct(F.col("parent").alias("node"), F.col("node").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, backward)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parent_df = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return join_lookup(edges, min_parent_df, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parent_df = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_lookup(edges, min_parent_df, ["node"]).select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that every node with a parent has exactly one edge."""
    has_parent = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (F.count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node.

    Minimum nodes and isolated nodes are omitted: each is its own component ID.
    """
    # Invariant: every edge points from a node to a smaller one, its parent.
    edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    iterations = Steps()
    edges = iterations.advance(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = iterations.advance(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "component")
