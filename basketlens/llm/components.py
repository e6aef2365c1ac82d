"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014), which takes a
logarithmic number of iterations. Adjacency lists are never collected: each node's minimum
neighbour is computed with partial aggregation and joined back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.joins import prepare_for_skewed_join
from basketlens.sources.scratch import materialize, drop_scratch_tables


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, the minimum id reachable through ``pairs``.

    The node with the minimum id in each component is omitted from the result.
    """
    edges = materialize(_orient_edges(pairs.toDF("one", "other")))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        drop_scratch_tables(previous_edges)
    return edges.toDF("doc_id", "component_id")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    return ordered.where("high > low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skewed_join(
        edges.groupBy("high").agg(F.min("low")).toDF("node", "least"), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the higher endpoint of each edge to the minimum neighbour of its lower endpoint."""
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1").alias("unsettled")
    )
    return not nodes.where("unsettled").count()
