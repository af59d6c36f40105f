"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, the number of edges never
grows, and a node's neighbours are only ever reduced to a minimum, never collected. The edges of a
high-degree node, such as the centre of a giant component, are distributed across tasks to mitigate skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.relations import join_skewed_groups
from tritally.session import materialize


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (`least`) and degree (`members`) of nodes with a lower neighbour and degree > 1."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    node_stats = endpoints.groupBy("node").agg(
        F.min("lower").alias("least"), F.count("*").alias("members")
    )
    return materialize(node_stats.where("least IS NOT NULL AND members > 1"))


def _large_star(edges: DataFrame, active_nodes: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if smaller."""
    joined = join_skewed_groups(
        edges,
        active_nodes.withColumnRenamed("node", "low"),
        "low",
        F.col("high"),
        "left",
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, active_nodes: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_skewed_groups(
        edges,
        min_neighbours,
        "high",
        F.col("low"),
        sizes=active_nodes.withColumnRenamed("node", "high"),
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node of its connected component.

    `edges` has two columns of non-null nodes, in either order; self-loops and duplicate edges are ignored.
    """
    canonical_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = materialize(canonical_edges.distinct())
    while not (active_nodes := _find_min_neighbours(current_edges)).isEmpty():
        current_edges = materialize(
            _small_star(_large_star(current_edges, active_nodes), active_nodes)
        )
    return current_edges.selectExpr("high AS node", "low AS root")
