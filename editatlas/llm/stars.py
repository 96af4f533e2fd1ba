"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
minimum with map-side partial aggregation, followed by a join that adaptive query execution can
split. No task has to hold all neighbours of a high-degree node, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators.joins import skew_aware_join
from editatlas.runtime import materialize


def star_components(pairs: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for ``(a, b)`` edges, omitting each component's min id."""
    oriented = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(oriented.distinct())
    while True:
        for step in (_large_star, _small_star):
            if _has_converged(edges):
                return edges.selectExpr("high AS doc_id", "low AS component_id")
            edges = materialize(step(edges).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edge_exprs = ("if(low = smallest, high, low) AS high", "smallest AS low")
    return _with_min_neighbour(edges, "high").selectExpr(*edge_exprs)


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add a ``smallest`` column with the minimum of the given endpoint's smaller neighbours."""
    min_ids = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("smallest")
    )
    return skew_aware_join(edges, min_ids, [endpoint], "left")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
