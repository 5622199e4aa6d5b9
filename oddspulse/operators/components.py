"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.operators.joins import lookup
from oddspulse.sources.scratch import materialize, staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node ID reachable from it.

    `edge_list` has columns `a` and `b`. The iteration count grows logarithmically with the longest
    path, the edge count never increases, and no adjacency list is collected into a single row.
    """
    edges = edge_list.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).filter("high > low")
    with ExitStack() as stack:
        edges = stack.enter_context(staged(edges))
        while not _is_star_forest(edges):
            # Release the previous iteration's staged data as soon as the next is written.
            with stack.pop_all():
                edges = stack.enter_context(staged(_small_star(_large_star(edges))))
        return materialize(
            edges.union(edges.select("low", "low").distinct()).toDF("node", "component")
        )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").isEmpty()
