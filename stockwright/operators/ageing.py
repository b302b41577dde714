"""Stock ageing, and open purchases that would create surplus stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions.dates import elapsed_days, moment
from stockwright.functions.numbers import clamp, null_to_zero, total
from stockwright.operators import assortment, inventory
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.relational import explode_children, skew_join
from stockwright.settings import Settings

# Age range, in days, covered by each column of the ageing report.
AGE_BANDS = {
    "units_30": "age <= 30",
    "units_90": "age BETWEEN 31 AND 90",
    "units_180": "age BETWEEN 91 AND 180",
    "units_older": "age > 180",
}


def compute_stock_ageing(
    products: DataFrame, po_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Break down each product's stock on hand by receipt age.

    Assumes FIFO, so remaining stock is attributed to the newest receipts. Stock in excess of all
    receipts is reported as ``units_untraced`` and counts as aged. Receipts are pre-aggregated by
    age in days, so each window partition is bounded by the history length, not the line count.
    """
    receipts = po_lines.filter(
        (F.col("qty") > 0) & (F.col("received_at") <= moment(settings.as_of))
    )
    daily_receipts = receipts.groupBy(
        F.col("item_code").alias("code"),
        elapsed_days("received_at", settings.as_of).alias("age"),
    ).agg(F.sum("qty").alias("qty"))
    newer_receipts_window = (
        Window.partitionBy("code")
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_units = clamp(
        F.col("soh") - null_to_zero(F.sum("qty").over(newer_receipts_window)),
        null_to_zero("qty"),
    )
    return (
        products.filter("soh > 0")
        .join(daily_receipts, "code", "left")
        .withColumn("units", remaining_units)
        .groupBy("code", "soh", "cost_price")
        .agg(
            *(
                total("units", F.expr(condition)).alias(name)
                for name, condition in AGE_BANDS.items()
            ),
            F.greatest(F.col("soh") - total("qty"), F.lit(0)).alias("units_untraced"),
            F.expr("try_divide(sum(units * age), sum(units)) AS mean_age"),
        )
        .withColumn(
            "aged_value",
            null_to_zero("cost_price") * F.expr("units_older + units_untraced"),
        )
        .drop("cost_price")
    )


def find_surplus_purchases(
    open_pos: DataFrame,
    products: DataFrame,
    velocity: DataFrame,
    lookups: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the open purchase order lines that would take stock above the target cover.

    Lines consume a product's headroom in ETA order. Products with no sales have a target of 0.
    Products that have sales but whose brand has no stock turn are excluded.
    """
    reorder_lines = inventory.compute_reorder_lines(
        products, velocity, lookups, settings
    )
    headroom = (
        assortment.filter_orderable(products, settings)
        .join(
            reorder_lines.selectExpr("code", "turn_qty", "true AS sells"),
            "code",
            "left",
        )
        .filter("sells IS NULL OR turn_qty IS NOT NULL")
        .withColumn("target", F.expr("greatest(turn_qty, 0)"))
        .withColumn("room", F.expr("greatest(target - coalesce(stock_avail, 0), 0)"))
        .select("code", "cost_price", "target", "room")
    )
    lines = explode_children(
        open_pos, "line_items", "line_no", ["po_id", "arrival_eta"]
    )
    lines_with_headroom = materialize(
        skew_join(lines.filter("qty > 0").drop("item_name"), headroom, "code")
    )
    eta_order = [F.asc_nulls_last("arrival_eta"), "po_id", "line_no"]
    surplus = F.col("qty") - clamp(F.expr("room - total_before"), "qty")
    return (
        with_running_totals(lines_with_headroom, ["code"], eta_order, "qty")
        .filter(surplus > 0)
        .select(
            "po_id",
            "line_no",
            "code",
            "qty",
            "target",
            surplus.alias("surplus_qty"),
            (surplus * null_to_zero("cost_price")).alias("surplus_value"),
        )
    )
