"""Iterative graph algorithms on edge lists. Path shortcutting keeps the iteration count low."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize, materialize_narrow
from stockwright.operators.relational import skew_join, union_all


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` holds undirected edges (``a``, ``b``). Nodes that have only self-loops are excluded.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step adds edges, and both use a node's minimum neighbour
    rather than its adjacency list, so a high-degree node's edges are never collected in one task.
    """
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    stars = materialize_narrow(oriented.distinct())
    while not _has_converged(stars):
        stars = materialize_narrow(_small_star(_large_star(stars)))
    roots = stars.selectExpr("low AS node", "low AS root").distinct()
    return stars.selectExpr("high AS node", "low AS root").unionByName(roots)


def _get_min_neighbours(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_name)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = skew_join(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's lower neighbours to the smallest of them."""
    joined = skew_join(edges, _get_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    per_node = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return per_node.filter("unsettled").isEmpty()


def find_nodes_reaching_cycles(input_edges: DataFrame) -> DataFrame:
    """Return the ``parent`` nodes that can reach a cycle via the edges (``parent``, ``child``).

    Each iteration prunes the edges that point to a leaf. If that creates no new leaves, every node
    with an outgoing edge reaches a cycle; otherwise a node was removed, so the loop terminates.
    The remaining edges bypass any child with out-degree 1 or 2, which halves the length of a chain.
    Other children are not bypassed until their out-degree drops, so high-degree nodes and large
    cycles cannot blow up the edge count.
    """
    edges = input_edges.select("parent", "child")
    while True:
        # Prune before shortcutting, or a cycle would keep reintroducing its edge to a leaf.
        pruned = skew_join(edges, _get_inner_nodes(edges), "child", "left_semi")
        next_hops = pruned.groupBy("parent").agg(
            F.expr("IF(count(*) <= 2, array(min(child), max(child)), array(parent))")
        )
        joined = skew_join(pruned, next_hops.toDF("child", "stops"), "child", "left")
        shortcuts = materialize(
            joined.selectExpr("parent", "explode_outer(stops) AS child").distinct()
        )
        edges = shortcuts.filter("child IS NOT NULL")
        new_leaf_edges = shortcuts.filter("child IS NULL")
        if new_leaf_edges.isEmpty():
            return edges.select("parent").distinct()


def expand_to_leaves(edges: DataFrame) -> DataFrame:
    """Expand weighted edges (``parent``, ``child``, ``qty``) down to the leaf nodes.

    Returns one row per parent and reachable leaf ``child``: ``qty`` is the sum over all paths of
    the product of their weights, and ``depth`` is the length of the longest path. A parent that
    reaches a cycle is not expanded and gets a single row with ``has_cycle`` set instead.

    Each iteration self-joins the paths found so far, doubling the maximum path length.
    """
    cyclic_nodes = find_nodes_reaching_cycles(edges)
    acyclic_edges = skew_join(edges, cyclic_nodes, "parent", "left_anti").withColumn(
        "depth", F.lit(1)
    )
    inner_nodes = _get_inner_nodes(edges).withColumn("is_open", F.lit(True))
    initial_paths = skew_join(acyclic_edges, inner_nodes, "child", "left").fillna(
        False, "is_open"
    )
    paths = materialize(_aggregate_paths(initial_paths))
    while not paths.filter("is_open").isEmpty():
        paths = materialize(_double_paths(paths))
    leaves = paths.selectExpr("parent", "child", "qty", "depth", "false AS has_cycle")
    return union_all([leaves, cyclic_nodes.withColumn("has_cycle", F.lit(True))])


def _get_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have outgoing edges, aliased to the ``child`` join key."""
    return edges.selectExpr("parent AS child").distinct()


def _aggregate_paths(paths: DataFrame) -> DataFrame:
    """Aggregate to one row per endpoint pair, so the row count grows with pairs, not paths."""
    return paths.groupBy("parent", "child", "is_open").agg(
        F.sum("qty").alias("qty"), F.max("depth").alias("depth")
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    open_paths = paths.filter("is_open").selectExpr(
        "parent", "child AS via", "qty AS upper_qty", "depth AS upper_depth"
    )
    extended_paths = skew_join(
        open_paths, paths.withColumnRenamed("parent", "via"), "via"
    ).selectExpr(
        "parent",
        "child",
        "upper_qty * qty AS qty",
        "upper_depth + depth AS depth",
        "is_open",
    )
    return _aggregate_paths(extended_paths.unionByName(paths.filter("NOT is_open")))
