"""Connected components of a graph represented as an edge list.

Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from salesmix.operators.skew import join_skewed
from salesmix.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    Every edge must point from `node` to a smaller `other`. Duplicate edges are allowed.
    """
    while True:
        large_star_metrics = Observation()
        small_star_metrics = Observation()
        edges = materialize(
            _small_star(
                materialize(_large_star(edges, large_star_metrics)), small_star_metrics
            )
        )
        if not large_star_metrics.get.get("moved") and not small_star_metrics.get.get(
            "moved"
        ):
            return edges.selectExpr("node", "other AS root")


def _large_star(edges: DataFrame, observation: Observation) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(expr("node AS other")).agg(
        expr("min(other) AS least")
    )
    return (
        join_skewed(edges, min_neighbours, ["other"], "left")
        .observe(observation, expr("count(least) AS moved"))
        .selectExpr("node", "coalesce(least, other) AS other")
    )


def _small_star(edges: DataFrame, observation: Observation) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(expr("min(other) AS least"))
    return (
        join_skewed(edges.distinct(), min_neighbours, ["node"])
        .observe(observation, expr("count_if(other <> least) AS moved"))
        .selectExpr("if(other = least, node, other) AS node", "least AS other")
    )
