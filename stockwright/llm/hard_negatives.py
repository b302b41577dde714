"""Hard negative mining: build (anchor, positive, negative) triplets for retrieval training.

Anchors are compared with candidate rows in blocks. Each task uses precomputed segment summaries
to prune pairs before scoring them, and emits only the top-k rows per anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.llm import segment_bounds as bounds
from stockwright.llm.batches import with_arrow_columns
from stockwright.operators.relational import first_per_key, skew_join, union_all

_TILE_KEYS = ("group", "anchor_block", "row_block")
_MATCH_SCHEMA = "anchor_id long, tag long, tag_score long, id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    segment_widths: Sequence[int] = (32, 8, 2),
    block_size: int = 4096,
) -> DataFrame:
    """Return the top ``negatives`` hard negatives for each of an anchor's top ``positives``.

    Each component x is quantised to ``floor(scale * x)``, and a row's score is its exact integer
    inner product with the anchor. Rows are ranked by descending score, then ascending key. A
    positive is another row with the anchor's label. A negative has a different label and a score
    within ``percent_range`` of the positive's; one that outscores the positive is likely to be
    mislabelled. The output columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    The search is exact for any ``segment_widths``, ordered from coarse to fine. A task holds about
    ``block_size`` anchors and ``block_size`` rows, regardless of label or vector skew.

    Rows with a null key, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by key, keeping the first by label and vector. Short or empty vectors are
    zero-padded. A positive with a score below 0 has no negatives. Other columns are used only to
    evaluate ``is_anchor``, and empty input returns no rows. Raises an error if a vector is large
    enough that a score could overflow 63 bits.
    """
    quantized_df = _quantize_embeddings(
        embeddings, is_anchor, key, vector, label, scale
    )
    summary_schema = ", ".join(
        f"{statistic}_{width} array<float>"
        for width in segment_widths
        for statistic in ("means", "deviations")
    )
    summarise = partial(bounds.summarise, widths=segment_widths)
    rows = materialize(
        with_arrow_columns(quantized_df, [F.col("vector")], summarise, summary_schema)
    )
    anchors = rows.filter("is_anchor")
    search = partial(
        _search_top_k, rows=rows, widths=segment_widths, block_size=block_size
    )

    unbounded_range = _score_range(
        F.lit(0), F.lit(0), F.lit(bounds.LOWEST), F.lit(bounds.HIGHEST)
    )
    positives_df = search(
        anchors.withColumn("ranges", F.array(unbounded_range)),
        positives,
        same_label=True,
    )
    min_score, max_score = (
        F.col("score").cast("decimal(20)") * pct * F.expr("0.01")
        for pct in percent_range
    )
    negative_range = _score_range(
        F.col("id"), F.col("score"), F.ceil(min_score), F.floor(max_score)
    )
    ranges_df = (
        positives_df.groupBy("anchor_id")
        .agg(F.collect_list(negative_range))
        .toDF("id", "ranges")
    )
    return search(
        anchors.join(ranges_df, "id"), negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "tag AS positive_id",
        "rank",
        "id AS negative_id",
        "tag_score AS positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    key: str,
    vector: str,
    label: str,
    scale: int,
) -> DataFrame:
    """Return one valid row per key: ``id``, ``label``, quantised ``vector`` and ``is_anchor``."""
    non_null_df = embeddings.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).alias("label"),
        F.col(vector).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    ).dropna()
    finite_df = non_null_df.filter(
        F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )
    deduplicated_df = first_per_key(
        finite_df, ["id"], ["label", "vector", F.desc("is_anchor")]
    )
    quantized_vector = F.transform(
        "vector", lambda x: F.floor(x.cast("double") * scale)
    )
    return deduplicated_df.withColumn("vector", quantized_vector)


def _score_range(
    tag: Column, tag_score: Column, floor: Column, ceiling: Column
) -> Column:
    """Build an inclusive score range to search; ``tag`` and ``tag_score`` are copied to matches."""
    fields = {"tag": tag, "tag_score": tag_score, "floor": floor, "ceiling": ceiling}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _search_top_k(
    anchors: DataFrame,
    size: int,
    same_label: bool,
    rows: DataFrame,
    widths: Sequence[int],
    block_size: int,
) -> DataFrame:
    """Return the top ``size`` rows in each of an anchor's ``ranges``, with their ``rank``."""
    group_key = (F.col("label") if same_label else F.lit(0)).alias("group")
    block_counts_df = materialize(
        rows.groupBy(group_key).agg(
            F.ceil(F.count_if("is_anchor") / block_size).alias("anchor_blocks"),
            F.ceil(F.count("*") / block_size).alias("row_blocks"),
        )
    ).filter("anchor_blocks > 0")
    summary_df = block_counts_df.selectExpr(
        "sum(anchor_blocks * row_blocks)", "max(struct(*))"
    )
    num_tiles, global_counts = summary_df.first()
    # Tiles are small but CPU-heavy, so Spark's size-based coalescing would put many in one task.
    num_partitions = min(
        num_tiles or 1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def with_block_counts(df: DataFrame) -> DataFrame:
        if same_label:
            return skew_join(df.select("*", group_key), block_counts_df, "group")
        return df.withColumns(
            dict(zip(block_counts_df.columns, map(F.lit, global_counts or (0, 1, 1))))
        )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return with_block_counts(df).select(
            "*",
            F.pmod(F.xxhash64("id"), f"{side}_blocks").alias(f"{side}_block"),
            F.explode(F.expr(f"sequence(0L, {other_side}_blocks - 1)")).alias(
                f"{other_side}_block"
            ),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_candidate = pc.field("ranges").is_null()
        sides = tile.filter(~is_candidate), tile.filter(is_candidate).sort_by("id")
        return _search_tile(*sides, size, same_label, widths)

    tiled_df = union_all(
        [assign_tiles(anchors, "anchor", "row"), assign_tiles(rows, "row", "anchor")]
    )
    matches_df = (
        tiled_df.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )
    rank_window = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
    return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= size
    )


def _search_tile(
    anchors: pa.Table,
    rows: pa.Table,
    size: int,
    same_label: bool,
    widths: Sequence[int],
) -> pa.Table:
    """Find the top matches for a block of anchors in a block of rows, which must be sorted by id."""
    column_names = [field.split()[0] for field in _MATCH_SCHEMA.split(",")]
    if not (len(anchors) and len(rows)):
        return pa.table([pa.array([], pa.int64())] * len(column_names), column_names)
    dimensions = min(_longest(side["vector"]) for side in (anchors, rows))
    queries, candidates = (
        bounds.SegmentedVectors.of(side, widths, dimensions) for side in (anchors, rows)
    )
    # A positive must differ from its anchor by id, and a negative by label.
    exclusion_col = "id" if same_label else "label"
    distinct_values = pc.unique(
        pa.chunked_array(anchors[exclusion_col].chunks + rows[exclusion_col].chunks)
    )
    anchor_codes, row_codes = (
        pc.index_in(side[exclusion_col], distinct_values).to_numpy()
        for side in (anchors, rows)
    )

    floors = _range_field_matrix(anchors, "floor", bounds.HIGHEST)
    top_k = bounds.TopKTracker(
        floors, _range_field_matrix(anchors, "ceiling", bounds.LOWEST), size
    )
    for chunk in bounds.growing_slices(len(rows), len(anchors)):
        is_eligible, (min_scores, max_scores) = (
            anchor_codes[:, None] != row_codes[chunk],
            top_k.open_range(),
        )
        query_idx, candidate_idx = bounds.find_candidate_pairs(
            queries, candidates[chunk], is_eligible, min_scores, max_scores
        )
        scores = bounds.exact_scores(
            queries, candidates[chunk], query_idx, candidate_idx
        )
        in_range = (min_scores[query_idx] <= scores) & (scores <= max_scores[query_idx])
        top_k.offer(
            query_idx[in_range], candidate_idx[in_range] + chunk.start, scores[in_range]
        )

    match_idx = anchor_idx, range_idx, _ = np.nonzero(top_k.rows >= 0)
    tags = [
        _range_field_matrix(anchors, name)[anchor_idx, range_idx]
        for name in ("tag", "tag_score")
    ]
    matched_ids = rows["id"].take(top_k.rows[match_idx])
    return pa.table(
        [anchors["id"].take(anchor_idx), *tags, matched_ids, top_k.scores[match_idx]],
        column_names,
    )


def _range_field_matrix(
    anchors: pa.Table, field: str, fill_value: int = 0
) -> np.ndarray:
    ranges = anchors["ranges"].combine_chunks()
    lists = pa.ListArray.from_arrays(ranges.offsets, ranges.values.field(field))
    return bounds.as_matrix(pa.chunked_array([lists]), _longest(lists), fill_value)


def _longest(lists: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py()
