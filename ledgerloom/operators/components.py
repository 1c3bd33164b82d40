"""Connected components of a large undirected graph.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of edges never grows, and the number of passes is
polylogarithmic even for long chains.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from ledgerloom.operators.skew import HotKeys, hot_key_rows, salted_join
from ledgerloom.scratch import materialize, temporary_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges(node, other)`` to ``root``, its component's minimum node."""
    oriented_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    with ExitStack() as stack:

        def checkpoint_edges(df: DataFrame) -> DataFrame:
            """Write the edges to a new temporary table, then release the previous one."""
            with stack.pop_all():
                return stack.enter_context(temporary_table(df, "edges"))

        edges = checkpoint_edges(oriented_edges.distinct())
        while True:
            total_degree, num_unconverged = _get_convergence_stats(edges)
            if not num_unconverged:
                break
            may_be_skewed = total_degree > hot_key_rows(edges.sparkSession)
            edges = checkpoint_edges(_large_star(edges, may_be_skewed))
            edges = checkpoint_edges(_small_star(edges, may_be_skewed))
        roots = edges.selectExpr("other AS node", "other AS root").distinct()
        return materialize(
            edges.selectExpr("node", "other AS root").union(roots), "components"
        )


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the total degree and the number of nodes that are neither a star's root nor a leaf."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        count("*").alias("degree"), expr("bool_or(other < node) AS has_less")
    )
    return degrees.selectExpr(
        "sum(degree)", "count_if(has_less AND degree > 1)"
    ).first()


def _large_star(edges: DataFrame, may_be_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_min_neighbour(_symmetrize_edges(edges), may_be_skewed)
    return with_min.filter("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS other"
    )


def _small_star(edges: DataFrame, may_be_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = _with_min_neighbour(edges, may_be_skewed)
    new_edges = with_min.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
    return new_edges.distinct()


def _with_min_neighbour(edges: DataFrame, may_be_skewed: bool) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of each ``node``.

    Unlike a window, an aggregate and a join never need all edges of a high-degree node in one task.
    """
    hot_keys = HotKeys.find(edges, "node") if may_be_skewed else HotKeys("node")
    # Spark splits a skewed join only if both sides are shuffled. Grouping by a struct stops it from
    # reusing the aggregate's partitioning and skipping one of those shuffles.
    minimums = edges.groupBy(struct("node").alias("key")).agg(
        F.min("other").alias("lowest")
    )
    return salted_join(
        edges, minimums.select("key.node", "lowest"), ["node"], hot_keys, "inner"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
