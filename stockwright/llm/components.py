"""Connected components of a similarity graph with too many edges to materialize."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize, materialize_narrow
from stockwright.functions.numbers import total
from stockwright.llm import tiles
from stockwright.operators.graph import connected_components
from stockwright.operators.relational import skew_join

# Takes a record batch and returns a vectorized predicate for which pairs of row indices match.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes members with their ``root`` and returns the ``group`` and ``id`` of an independent set
# (flagged ``is_aloof``): no two of its members match unless they already share a root.
CandidateFilter = Callable[[DataFrame], DataFrame]

# Up to this many blocks, comparing all pairs is cheaper than running the candidate filter.
_LARGE_GROUP_BLOCKS = 4


def cluster_within_groups(
    memberships: DataFrame,
    features: DataFrame,
    matcher: Matcher,
    block_load: int,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Find the connected components formed by matching all pairs of ids within each group.

    ``memberships`` has ``group``, ``id`` and an integer ``load``. ``features`` has the columns the
    matcher needs for each ``id``. Returns each ``id`` that has an edge, along with its ``root``.

    Pairs that are already connected are skipped, and each task returns a spanning forest. A group
    whose load exceeds ``block_load`` is first partitioned into blocks in two different ways, which
    connects large clusters of near-duplicates at linear cost. Members still outside the group's
    largest component are then compared with all others, block by block, so splitting loses no
    edges. If those members span many blocks, ``candidate_filter`` selects an independent set whose
    members need not be compared with each other.
    """
    members = materialize(
        tiles.with_block_counts(memberships, block_load).join(features, "id")
    )
    salt = F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2)))).alias("deal")
    salted = members.select("*", F.col("id").alias("root"), salt)
    components = _cluster_tiles(
        tiles.assign_diagonal_tiles(
            salted, tiles.assign_block(F.col("blocks"), "deal")
        ),
        matcher,
    )

    split_members = members.filter("blocks > 1")
    if split_members.isEmpty():
        return components
    merged = _cluster_tiles(
        _build_unresolved_tiles(
            with_roots(split_members, components), block_load, candidate_filter
        ),
        matcher,
    )
    return materialize_narrow(_remap_roots(components, merged).union(merged).distinct())


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in the edges (``a``, ``b``) with ``root``, its component's minimum id.

    Each id is first merged with its smallest neighbour, which resolves most duplicate clusters.
    Only the remaining edges between different roots go through the iterative star algorithm.
    """
    edges = materialize_narrow(edges.filter("a != b").distinct())
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("id"), F.least("a", "b").alias("root")
    )
    initial_roots = materialize_narrow(
        endpoints.groupBy("id").agg(F.min("root").alias("root"))
    )
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, initial_roots.toDF(endpoint, f"root_{endpoint}"), endpoint
        )
    merged = connected_components(edges.selectExpr("root_a AS a", "root_b AS b"))
    return materialize_narrow(_remap_roots(initial_roots, merged))


def with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's component ``root``, defaulting to its own ``id`` if it has no edges."""
    return rows.join(components, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node 0 to ``num_nodes - 1`` via edges (a, b)."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _remap_roots(components: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each ``root`` with its new root from ``root_mapping``, if it has one."""
    joined = skew_join(
        components, root_mapping.toDF("root", "new_root"), "root", "left"
    )
    return joined.selectExpr("id", "coalesce(new_root, root) AS root")


def _build_unresolved_tiles(
    members: DataFrame, block_load: int, candidate_filter: CandidateFilter | None
) -> DataFrame:
    """Tile each group's pairs, except within its largest component (core) or independent set."""
    loads = members.groupBy("group", "root").agg(F.sum("load").alias("load"))
    totals = (
        loads.groupBy("group")
        .agg(
            F.max(F.struct("load", "root")).alias("core"), F.sum("load").alias("total")
        )
        .filter("total > core.load")
    )
    is_core = F.col("root") == F.col("core.root")
    is_large_group = (
        F.col("total") - F.col("core.load") > _LARGE_GROUP_BLOCKS * block_load
    )

    if candidate_filter:
        totals = materialize_narrow(totals)
    annotated = skew_join(members, totals, "group")
    if candidate_filter and not totals.filter(is_large_group).isEmpty():
        independent = materialize(
            candidate_filter(annotated.filter(is_large_group & ~is_core))
        )
        annotated = annotated.join(
            independent.withColumn("is_aloof", F.lit(True)), ["group", "id"], "left"
        )
        independent_loads = annotated.groupBy("group").agg(
            total("load", F.col("is_aloof")).alias("aloof")
        )
        annotated = skew_join(annotated, independent_loads, "group")
    else:
        annotated = annotated.withColumns({"is_aloof": F.lit(False), "aloof": F.lit(0)})

    # Block order: remaining members first, then the core, then the independent set.
    core_start = F.ceil(F.expr("total - core.load - aloof") / block_load)
    independent_start = core_start + F.ceil(F.col("core.load") / block_load)
    num_blocks = independent_start + F.ceil(F.col("aloof") / block_load)
    start = (
        F.when(is_core, core_start)
        .when(F.col("is_aloof"), independent_start)
        .otherwise(0)
    )
    stop = (
        F.when(is_core, independent_start)
        .when(F.col("is_aloof"), num_blocks)
        .otherwise(core_start)
    )
    num_skipped = F.when(is_core | F.col("is_aloof"), stop - start).otherwise(0)
    partner_blocks = F.transform(
        F.sequence(F.lit(0), num_blocks - num_skipped - 1),
        lambda block: block + F.when(block >= start, num_skipped).otherwise(0),
    )
    return tiles.assign_partner_tiles(
        annotated, start + tiles.assign_block(stop - start), partner_blocks
    )


def _cluster_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    edges = tiles.map_tiles(
        tiled, lambda batch: _find_spanning_edges(batch, matcher), "a long, b long"
    )
    return label_components(edges)


def _find_spanning_edges(batch: tiles.TileBatch, matcher: Matcher) -> pa.RecordBatch:
    """Return an edge from each ``root`` to the smallest root reachable within its tile.

    Vectorized across tiles: step n compares each tile's n-th left row with its right rows.
    """
    is_match = matcher(batch.rows)
    roots = batch.column("root")
    rows = np.arange(len(roots))
    tile_ids = np.repeat(np.arange(len(batch.bounds) - 1), np.diff(batch.bounds))
    tile_starts = batch.bounds[tile_ids]
    is_right = rows >= (batch.bounds[1:] - batch.side_sizes("right"))[tile_ids]
    num_steps = is_right * np.minimum(
        rows - tile_starts, batch.side_sizes("left")[tile_ids]
    )

    root_indices = np.unique(roots, return_inverse=True)[1]
    labels = np.unique(tile_ids * len(rows) + root_indices, return_inverse=True)[1]
    active = rows
    for step in range(num_steps.max()):
        active = active[num_steps[active] > step]
        right = active[labels[tile_starts[active] + step] != labels[active]]
        matched = right[is_match(tile_starts[right] + step, right)]
        if len(matched):
            label_mapping = rows.copy()
            label_mapping[labels[matched]] = labels[tile_starts[matched] + step]
            labels = label_mapping[labels]

    min_roots = np.full(len(rows), roots.max())
    np.minimum.at(min_roots, labels, roots)
    root_changed = min_roots[labels] != roots
    return pa.record_batch(
        {"a": roots[root_changed], "b": min_roots[labels[root_changed]]}
    )
