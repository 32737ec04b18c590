"""Connected components for grouping records transitively linked by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations grows
with the logarithm of a component's size rather than with its diameter.
Edges are stored as ``high`` and ``low``, the larger and smaller node id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tillhouse.operators.joins import join_dimension
from tillhouse.runtime.scratch import materialize


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_dimension(edges, _min_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to its component's root, the minimum node (``low``)."""
    edges = materialize(edges.filter("high > low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def link_by_shared_value(rows: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Return one row per id with ``group_id``, the minimum id reachable through shared values.

    Null values create no links. Ids that share a value are linked only to the minimum id with that
    value, so the edge count is linear rather than quadratic, even for very common values.
    """
    id_values = materialize(rows.select(id_col, value_col).distinct())
    non_null = id_values.dropna(subset=[value_col])
    min_ids = non_null.groupBy(value_col).agg(F.min(id_col).alias("low"))
    edges = join_dimension(non_null, min_ids, value_col).select(
        col(id_col).alias("high"), "low"
    )
    components = connected_components(edges)

    nodes = id_values.select(id_col).distinct()
    return nodes.join(components, col(id_col) == col("high"), "left").select(
        id_col, coalesce("low", id_col).alias("group_id")
    )
