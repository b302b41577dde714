"""Pairwise comparison within groups, with bounded task size regardless of group size.

Each group is partitioned into blocks. A tile is a single block or a pair of blocks whose rows are
compared. Comparisons run inside a task, so candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators.relational import skew_join

_TILE_KEYS = ["group", "left_block", "right_block"]


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete, contiguous tiles. Within each tile, the left block's rows come first."""

    rows: pa.RecordBatch
    # Start offset of each tile, followed by the end offset of the last tile.
    bounds: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows[name].to_numpy()

    def side_sizes(self, side: str) -> np.ndarray:
        """Count each tile's ``left`` or ``right`` rows. In a diagonal tile, rows count as both."""
        is_on_side = self.column("block") == self.column(f"{side}_block")
        return np.add.reduceat(is_on_side, self.bounds[:-1], dtype=np.int64)


def with_block_counts(
    df: DataFrame, block_load: int, keep_loners: bool = False
) -> DataFrame:
    """Add the number of ``blocks`` that each row's ``group`` needs, based on its total ``load``.

    Dropping singleton groups requires a shuffle. With ``keep_loners`` they are kept and only
    multi-block groups are joined, so Spark can avoid the shuffle if that side is small enough.
    """
    group_sizes = df.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load") / block_load).alias("blocks")
    )
    if not keep_loners:
        return skew_join(df, group_sizes.filter("size > 1").drop("size"), "group")
    large_groups = materialize(group_sizes.filter("blocks > 1").drop("size"))
    return skew_join(df, large_groups, "group", "left").fillna(1, "blocks")


def assign_block(num_blocks: Column, *salt: str) -> Column:
    """Return a zero-based block index from the hash of ``group``, ``id`` and the salt columns."""
    return F.pmod(F.xxhash64("group", "id", *salt), num_blocks)


def assign_diagonal_tiles(df: DataFrame, block: Column) -> DataFrame:
    """Assign each row only to the tile that pairs its block with itself."""
    return df.withColumns(dict.fromkeys(["block", "left_block", "right_block"], block))


def assign_cross_tiles(df: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its block with blocks 0 to ``partners - 1``."""
    return assign_partner_tiles(df, block, F.sequence(F.lit(0), partners - 1))


def assign_partner_tiles(df: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its block with those in the ``partners`` array."""
    exploded = df.select(
        "*", block.alias("block"), F.explode(partners).alias("partner")
    )
    return exploded.withColumns(
        {
            "left_block": F.least("block", "partner"),
            "right_block": F.greatest("block", "partner"),
        }
    ).drop("partner")


def map_tiles(
    tiled: DataFrame, function: Callable[[TileBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to all tiles, passing them in batches because most tiles are small."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            rows = pa.concat_batches([*remainder, batch])
            starts = _tile_starts(rows)
            if len(starts) > 1:
                yield function(TileBatch(rows[: starts[-1]], starts))
            remainder = [rows[starts[-1] :]]
        for rows in remainder:
            yield function(TileBatch(rows, np.array([0, len(rows)])))

    sorted_df = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "id"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = pa.table(rows.select(_TILE_KEYS)).flatten().columns
    key_changed = np.any(
        [pc.not_equal(key[1:], key[:-1]).to_numpy() for key in keys], axis=0
    )
    return np.append(0, np.flatnonzero(key_changed) + 1)
