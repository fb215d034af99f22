"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardstar.llm.groups import with_group_totals
from wardstar.runtime.scratch import create_scratch_dir, stage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), "node", "other", lowest=F.min("other")
    )
    return neighbours.filter("other > node").selectExpr(
        "other AS high", "least(lowest, node) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_totals(edges, "high", "low", lowest=F.min("low"))
    return neighbours.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    return node_stats.filter("lowest < node AND degree > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's smallest node.

    `edge_list` has two node columns. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Long chains converge in a roughly logarithmic number of iterations,
    high-degree nodes are split across tasks, and every step is written to the shared checkpoint
    directory.
    """
    spark = edge_list.sparkSession
    normalized = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    scratch_dir = create_scratch_dir(spark, "components")
    edges = stage(normalized.filter("high > low").distinct(), scratch_dir)
    while not _is_star_forest(edges):
        previous_dir = scratch_dir
        scratch_dir = create_scratch_dir(spark, "components")
        edges = stage(_small_star(stage(_large_star(edges), scratch_dir)), scratch_dir)
        previous_dir.remove()
    return edges.toDF("node", "root")
