"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than its diameter, and the edge count never
increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from barflow.operators.skew import salted_join
from barflow.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column, undirected edge list to its component's minimum node.

    The minimum node is returned as ``parent`` and has no row of its own.
    """
    src, dst = edge_list.columns
    directed_edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges = materialize(_small_star(directed_edges.where(col("node") != col("parent"))))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("parent", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("is_child"),
        )
    )
    return degrees.where(col("is_child") & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, salting to handle skew."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = salted_join(edges, grandparents, "parent", spread_by="node", how="left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    with_min_parent = edges.withColumn(
        "least", F.min("parent").over(Window.partitionBy("node"))
    )
    return with_min_parent.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()
