"""Row numbers and running totals that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions.columns import ColumnOrName
from stockwright.functions.numbers import null_to_zero


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
) -> DataFrame:
    """Add a 1-based ``position``, exclusive running ``total_before`` and ``grand_total`` per key.

    A plain window would sort all rows of a key in one task, or the whole table if there are no
    keys. Instead, rows are range-partitioned evenly on the keys and ``order_by``, which must have no
    ties within a key. Each partition is summed independently and then offset by the preceding
    partitions, so the only window that spans a key processes one row per partition.
    """
    # Range boundaries are sampled, so materialize to give both passes the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_key": F.struct(*keys) if keys else F.lit(0),
                "_range": F.spark_partition_id(),
            }
        )
    )
    preceding_frame = Window.unboundedPreceding, -1
    key_window = Window.partitionBy("_key")
    preceding_ranges = key_window.orderBy("_range").rowsBetween(*preceding_frame)
    offsets = (
        partitioned.groupBy("_key", "_range")
        .agg(F.count("*").alias("size"), F.sum(amount).alias("subtotal"))
        .select(
            "_key",
            "_range",
            null_to_zero(F.sum("size").over(preceding_ranges)).alias("position"),
            null_to_zero(F.sum("subtotal").over(preceding_ranges)).alias(
                "total_before"
            ),
            F.sum("subtotal").over(key_window).alias("grand_total"),
        )
    )
    range_window = Window.partitionBy("_key", "_range").orderBy(*order_by)
    local_total_before = null_to_zero(
        F.sum(amount).over(range_window.rowsBetween(*preceding_frame))
    )
    return (
        partitioned.join(offsets, ["_key", "_range"])
        .withColumns(
            {
                "position": F.col("position") + F.row_number().over(range_window),
                "total_before": F.col("total_before") + local_total_before,
            }
        )
        .drop("_key", "_range")
    )
