"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never exceeds that of the input, and each iteration shortens paths by a constant factor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples
from ledgerfold.operators.skew import hash_salt, with_group_aggregates
from ledgerfold.workspace import write_temp_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` linked to another in a two-column edge list with the smallest node of its `component`."""
    endpoint_columns = edge_list.columns
    edges = _stored(
        edge_list.select(
            F.greatest(*endpoint_columns).alias("high"),
            F.least(*endpoint_columns).alias("low"),
        )
    )
    while not _is_star_forest(edges):
        edges = _stored(_small_star(_large_star(edges)))
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.unionByName(
        leaves.select(F.col("component").alias("node"), "component").distinct()
    )


def _stored(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges and materialize them as a temporary table.

    A checkpoint would retain the plan's size estimate, which every join squares.
    """
    return write_temp_table(
        edges.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_tuples((high, low), (low, high)).alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        hash_salt("neighbour"),
        F.min("neighbour").alias("smallest"),
    )
    return edges_with_min.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), F.least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], hash_salt("low"), F.min("low").alias("smallest")
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_smaller"),
        )
    )
    return nodes.filter(F.col("has_smaller") & (F.col("degree") > 1)).isEmpty()
