"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Every step is either an aggregation with map-side partial aggregation or a join that Spark can
split, so no single task collects all the neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.lookup import broadcast_if_small
from clickloom.workspace import checkpoint


def find_connected_components(
    links_df: DataFrame, max_partitions: int | None = None
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes are omitted from the result. Duplicate edges are allowed; self-loops and edges with
    a null endpoint are ignored. If the graph size is known, set ``max_partitions`` to coalesce
    intermediate results and reduce task overhead across the many short stages.
    """

    def materialize(df: DataFrame) -> DataFrame:
        return checkpoint(df.coalesce(max_partitions) if max_partitions else df)

    valid_df = links_df.toDF("a", "b").where("a <> b")
    edges_df = materialize(
        valid_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while True:
        nodes_df = materialize(_aggregate_neighbours(edges_df))
        if nodes_df.where("smaller > 1 OR smaller > 0 AND larger > 0").isEmpty():
            return edges_df
        edges_df = _large_star_step(edges_df, nodes_df)
        min_ids_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        edges_df = materialize(_small_star_step(edges_df, min_ids_df))


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Count each node's smaller and larger neighbours and find its neighbourhood's minimum id."""
    symmetric_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    return symmetric_df.groupBy("centre").agg(
        F.expr("count_if(other < centre) AS smaller"),
        F.expr("count_if(other > centre) AS larger"),
        F.expr("least(centre, min(other)) AS lowest"),
    )


def _large_star_step(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_ids_df = broadcast_if_small(
        nodes_df.where("larger > 0").selectExpr("centre AS root", "lowest")
    )
    return edges_df.join(min_ids_df, "root").selectExpr("node", "lowest AS root")


def _small_star_step(edges_df: DataFrame, min_ids_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    new_edges_df = edges_df.join(broadcast_if_small(min_ids_df), "node").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
    return new_edges_df.distinct()
