"""Demand models that replace the fixed weights in the monthly sales rate with learned ones.

Each model is computed as of a cutoff: the run time for forecasting, or ``HORIZON_DAYS`` earlier for
backtesting. Ages are measured in days before the cutoff, and product returns are excluded.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.dates import is_within_days, elapsed_days
from stockwright.functions.numbers import null_to_zero, round_even, total
from stockwright.operators.assortment import filter_orderable
from stockwright.operators.demand import (
    HISTORY_DAYS,
    PERIODS,
    rename_item_code,
    period_quantity_aggs,
)
from stockwright.operators.sales import join_brand
from stockwright.settings import Settings

HORIZON_DAYS = 30
# Each forecast feature is the number of units sold in one of these inclusive age ranges.
FEATURE_AGE_RANGES = ((0, 14), (15, 30), (31, 60), (61, 90), (91, HISTORY_DAYS))


def fit_forecast(
    so_lines: DataFrame, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Fit a linear model of the next 30 days' sales and return its ``weights`` as a single row.

    Only lines up to the cutoff are read. Variance grows roughly in proportion to sales, so the
    least squares fit is weighted by inverse item volume, which stops best sellers from dominating.
    The normal equations are aggregated on the cluster; only that small system is solved on the
    driver.
    """
    shifts = [HORIZON_DAYS * (step + 1) for step in range(settings.forecast_replays)]
    features = [f"x[{index}]" for index in range(len(FEATURE_AGE_RANGES))]
    examples = (
        _get_sales_in_window(so_lines, cutoff, 0, HISTORY_DAYS + shifts[-1])
        .groupBy("item_code")
        .agg(
            F.array(
                *(F.struct(*_feature_and_label_aggs(shift)) for shift in shifts)
            ).alias("examples")
        )
        .select(F.inline("examples"))
        .withColumn("volume", F.expr(" + ".join(features)))
        .filter("volume > 0")
    )
    sum_exprs = [
        f"coalesce(sum({a} * {b} / volume), 0)"
        for a in features
        for b in (*features, "y")
    ]
    sums = np.reshape(examples.selectExpr(*sum_exprs).first(), (len(features), -1))
    # Light regularisation towards constant demand keeps the solution unique with little history.
    prior_weight = HORIZON_DAYS / (HISTORY_DAYS + 1)
    weights = np.linalg.solve(
        sums[:, :-1] + np.eye(len(features)), sums[:, -1] + prior_weight
    )
    single_row_df = so_lines.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(F.lit(weights.tolist()).alias("weights"))


def forecast(
    so_lines: DataFrame, model: DataFrame, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Return actual, rule-based and forecast 30-day units for each item sold before the cutoff."""
    baseline = sum(
        F.col(name) * weight for name, weight in zip(PERIODS, settings.demand_weights)
    )
    prediction = sum(
        F.col("x")[index] * weight for index, weight in enumerate(model.first().weights)
    )
    return _build_item_histories(so_lines, cutoff).select(
        "item_code",
        F.col("y").alias("actual_units"),
        baseline.alias("rule_units"),
        F.greatest(prediction, F.lit(0.0)).alias("forecast_units"),
    )


def compute_reorder_quantities(
    products: DataFrame, forecasts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the order quantities needed to cover the ``forecast`` and the rule-based baseline.

    A product is included if either quantity is positive. Quantities are rounded to the nearest
    unit, since rounding up would stock every item that has ever sold.
    """
    supply = null_to_zero("stock_avail") + null_to_zero("incoming")

    def compute_order_qty(demand_col: str) -> Column:
        return F.greatest(round_even(F.col(demand_col) - supply), F.lit(0)).cast("long")

    return (
        filter_orderable(products, settings)
        .join(rename_item_code(forecasts), "code")
        .select(
            "code",
            "supplier",
            "forecast_units",
            "rule_units",
            supply.alias("supply"),
            compute_order_qty("forecast_units").alias("order_qty"),
            compute_order_qty("rule_units").alias("rule_order_qty"),
        )
        .filter("order_qty > 0 OR rule_order_qty > 0")
    )


def fit_brand_weights(
    so_lines: DataFrame, products: DataFrame, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Fit the three period weights per brand against sales in the 30 days after the cutoff.

    Ridge regression shrinks towards the configured weights, so low-volume brands stay near them.
    Each brand's normal equations are aggregated into one row and solved with column expressions.
    """
    sums = {
        f"{a}_{b}": F.expr(f"sum({a} * {b})")
        for a in PERIODS
        for b in (*PERIODS, "y")
        if a <= b
    }
    for name, prior_weight in zip(PERIODS, settings.demand_weights):
        sums[f"{name}_{name}"] += 1
        sums[f"{name}_y"] += prior_weight
    equations = (
        join_brand(_build_item_histories(so_lines, cutoff), products)
        .groupBy("brand_key")
        .agg(
            F.count("*").alias("item_count"),
            *(expr.alias(name) for name, expr in sums.items()),
        )
    )
    # Gaussian elimination. The matrix is symmetric and positive definite, so no pivot is zero.
    return (
        equations.selectExpr(
            "*",
            "b2_b2 - b1_b2 / b1_b1 * b1_b2 AS m22",
            "b2_b3 - b1_b2 / b1_b1 * b1_b3 AS m23",
            "b3_b3 - b1_b3 / b1_b1 * b1_b3 AS m33",
            "b2_y - b1_b2 / b1_b1 * b1_y AS y2",
            "b3_y - b1_b3 / b1_b1 * b1_y AS y3",
        )
        .selectExpr("*", "(y3 - m23 / m22 * y2) / (m33 - m23 / m22 * m23) AS w3")
        .selectExpr("*", "(y2 - m23 * w3) / m22 AS w2")
        .selectExpr("*", "(b1_y - b1_b2 * w2 - b1_b3 * w3) / b1_b1 AS w1")
        .select("brand_key", "item_count", "w1", "w2", "w3")
    )


def _get_sales_in_window(
    so_lines: DataFrame, cutoff: datetime, min_age: int, max_age: int
) -> DataFrame:
    in_range = is_within_days("created_at", max_age, cutoff) & ~is_within_days(
        "created_at", min_age - 1, cutoff
    )
    sales = so_lines.filter(in_range).filter("qty > 0 AND item_code IS NOT NULL")
    return sales.select(
        "item_code", elapsed_days("created_at", cutoff).alias("age"), "qty"
    )


def _build_item_histories(so_lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return period totals, features ``x`` and label ``y`` for each item sold before the cutoff."""
    period_aggs = period_quantity_aggs(
        lambda days: F.col("age").between(0, days), F.col("qty")
    )
    return (
        _get_sales_in_window(so_lines, cutoff, -HORIZON_DAYS, HISTORY_DAYS)
        .groupBy("item_code")
        .agg(*period_aggs, *_feature_and_label_aggs(0))
        .filter("b1 + b2 + b3 > 0")
    )


def _feature_and_label_aggs(shift: int) -> tuple[Column, Column]:
    """Build aggregates for features ``x`` and label ``y`` as of ``shift`` days before the cutoff."""

    def sum_units(min_age: int, max_age: int) -> Column:
        return total(
            "qty", F.expr(f"age BETWEEN {min_age + shift} AND {max_age + shift}")
        )

    features = F.array(*(sum_units(*age_range) for age_range in FEATURE_AGE_RANGES))
    return features.alias("x"), sum_units(-HORIZON_DAYS, -1).alias("y")
