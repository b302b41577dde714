"""Daily sales totals per item, used to derive sales rates without rescanning the order lines.

A sales day ends at the daily run time, so a total has the same age in days as all of its lines.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import total
from stockwright.operators import demand
from stockwright.settings import Settings

ITEM_DAY_KEY = ["item_code", "sales_day"]
# Units are decimal so that adding and retracting a value cancels exactly, unlike with doubles.
TOTALS_SCHEMA = "item_code string, sales_day date, lines bigint, units decimal(38, 12)"


def sales_day(settings: Settings) -> Column:
    """Return the date of the first daily run at or after a line's ``created_at``."""
    time_to_midnight = datetime.combine(settings.today, time.max) - settings.as_of
    return (F.col("created_at") + time_to_midnight).cast("date")


def union_signed_lines(added: DataFrame, retracted: DataFrame) -> DataFrame:
    """Union added and retracted lines, with a ``sign`` of 1 and -1 respectively."""
    return added.withColumn("sign", F.lit(1)).unionByName(
        retracted.withColumn("sign", F.lit(-1))
    )


def aggregate_daily_totals(lines: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate lines by item and sales day into ``TOTALS_SCHEMA``.

    Lines without an item code or timestamp are ignored. A ``sign`` of -1 retracts a line.
    """
    sign = F.col("sign") if "sign" in lines.columns else F.lit(1)
    qty = F.col("qty").cast("decimal(28, 12)")
    signed_qty = F.when(sign > 0, qty).otherwise(-qty)
    return (
        lines.filter("item_code IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("item_code", sales_day(settings).alias("sales_day"))
        .agg(F.sum(sign).alias("lines"), total(signed_qty).alias("units"))
    )


def combined(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the deltas to the totals, dropping any total with no remaining lines."""
    per_day = totals.unionByName(deltas).groupBy(ITEM_DAY_KEY)
    return per_day.agg(
        *(F.sum(name).alias(name) for name in ("lines", "units"))
    ).filter("lines > 0")


def compare_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return old and new totals side by side, with 0 where a key is missing from one side."""
    aggs = [
        total(name, F.col("sign") == sign).cast(data_type).alias(f"{side}_{name}")
        for side, sign in (("old", -1), ("new", 1))
        for name, data_type in (("lines", "bigint"), ("units", "double"))
    ]
    return union_signed_lines(new, old).groupBy(ITEM_DAY_KEY).agg(*aggs)


def sales_velocity(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compute the same result as ``demand.sales_velocity`` from daily totals."""
    age = F.datediff(F.lit(settings.today), "sales_day")
    period_aggs = demand.period_quantity_aggs(
        lambda days: age <= days, F.col("units").cast("double")
    )
    per_item = totals.filter(age <= demand.HISTORY_DAYS).groupBy("item_code")
    return demand.with_sales_rates(
        per_item.agg(*period_aggs, F.min(age).alias("days_since_sale")), settings
    )
