"""Predict the lead time of purchase order lines, in days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions.dates import days_between, moment
from stockwright.functions.numbers import null_to_zero
from stockwright.functions.text import REFERENCE_STRIP_CHARS, match_key
from stockwright.operators.backorders import customer_eta
from stockwright.operators.lookups import with_supplier_type
from stockwright.operators.relational import skew_join
from stockwright.settings import Settings

# Rollup hierarchy, coarsest first. A model row's ``level`` is its number of grouping columns.
LEVELS = ("supplier_type", "supplier")
# Smoothing weight of the parent level's estimate, as a pseudo-count of deliveries.
PRIOR_DELIVERIES = 1


def fit(
    po_lines: DataFrame, products: DataFrame, lookups: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the median lead time of receipts before the cutoff, overall and for each level.

    ``spread`` holds percentiles 0 to 100. Lead times are rounded to a tenth of a day, so the
    aggregation state is bounded by the time span of the history rather than the number of lines.
    """
    history = _with_lead_days(po_lines.filter(F.col("received_at") < moment(cutoff)))
    counts = (
        _with_supplier(history.filter("lead_days >= 0"), products, lookups)
        .groupBy(*LEVELS, F.round("lead_days", 1).alias("days"))
        .count()
    )
    return counts.rollup(*LEVELS).agg(
        (len(LEVELS) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("count").alias("deliveries"),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        F.percentile("days", [pct / 100 for pct in range(101)], F.col("count")).alias(
            "spread"
        ),
    )


def predict(
    po_lines: DataFrame, products: DataFrame, lookups: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the predicted lead time per purchase order and item, and the actual one if received.

    An order goes to one supplier, which may not be each item's default supplier. If a majority of
    an order's items share an estimate, it is therefore applied to all of them. An item without a
    supplier always takes the order's most common estimate. Items whose lead times are all
    negative (received before being ordered) are excluded.
    """
    items = (
        _with_lead_days(po_lines.filter(F.isnotnull("item_code")))
        .groupBy("po_ref", "item_code")
        .agg(
            F.expr("max(lead_days) FILTER (WHERE lead_days >= 0)").alias("actual_days"),
            F.expr("bool_or(coalesce(lead_days, 0) >= 0)").alias("is_possible"),
        )
    )
    items = materialize(_with_lead_time_estimate(items, products, lookups, model))
    estimate_counts = (
        items.filter(F.isnotnull("supplier")).groupBy("po_ref", "estimate").count()
    )
    order_modes = estimate_counts.groupBy("po_ref").agg(
        F.max_by("estimate", F.struct("count", "estimate")).alias("commonest"),
        (2 * F.max("count") > F.sum("count")).alias("is_agreed"),
    )
    order_estimate = F.when(
        F.col("is_agreed") | F.isnull("supplier"), F.col("commonest")
    )
    predicted = F.coalesce(order_estimate, "estimate").alias("predicted_days")
    joined = skew_join(items.filter("is_possible"), order_modes, "po_ref", "left")
    return joined.select("po_ref", "item_code", "actual_days", predicted)


def predict_arrival_dates(
    lines: DataFrame,
    po_lines: DataFrame,
    products: DataFrame,
    lookups: DataFrame,
    model: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Predict an arrival date for each back-order line from its supplier's estimated lead time.

    The lead time counts from when the item was added to the line's purchase order, or from today
    if there is no matching open purchase line. Once it has elapsed, the line is flagged ``overdue``
    and uses the median of the historical lead times longer than its wait so far. If there are
    none, it is flagged ``beyond_history`` and gets no date, so it needs a manual follow-up with
    the supplier.
    """
    open_po_items = (
        po_lines.filter(F.isnull("received_at"))
        .groupBy(
            match_key("po_ref", REFERENCE_STRIP_CHARS).alias("po_key"), "item_code"
        )
        .agg(F.min("created_at").cast("date").alias("ordered_on"))
    )
    df = skew_join(
        lines.withColumn("item_code", lines.code),
        open_po_items,
        open_po_items.columns[:2],
        "left",
    )
    ordered_on = F.coalesce("ordered_on", F.lit(settings.today))
    df = _with_lead_time_estimate(df, products, lookups, model)
    df = _with_overdue_estimate(
        df, F.datediff(F.lit(settings.today), ordered_on), model
    )
    is_overdue = F.col("days_waited") > F.ceil("estimate")
    estimated_days = F.when(is_overdue, F.col("late_estimate")).otherwise(
        F.col("estimate")
    )
    lead_days = F.ceil(estimated_days).cast("int")
    return df.select(
        "order_id",
        "line_no",
        "code",
        "bo_qty",
        "supplier",
        "promised_date",
        "ordered_on",
        lead_days.alias("lead_days"),
        customer_eta(F.date_add(ordered_on, lead_days), settings).alias("customer_eta"),
        is_overdue.alias("overdue"),
        lead_days.isNull().alias("beyond_history"),
    )


def _with_overdue_estimate(
    lines: DataFrame, days_waited: Column, model: DataFrame
) -> DataFrame:
    """Add the median of lead times above ``days_waited``, from the finest level that has any."""
    global_percentiles = model.filter("level = 0").select("spread").scalar()
    lines = lines.withColumns(
        {"days_waited": days_waited, "spread_0": global_percentiles}
    )
    for level, key in enumerate(LEVELS, start=1):
        level_stats = model.filter(F.col("level") == level).selectExpr(
            key, f"spread AS spread_{level}"
        )
        lines = skew_join(lines, level_stats, key, "left")

    def get_tail_median(level: int) -> Column:
        tail = F.filter(f"spread_{level}", lambda days: days > F.col("days_waited"))
        return F.get(tail, (F.array_size(tail) / 2).cast("int"))

    fallback_levels = range(len(LEVELS), -1, -1)
    return lines.withColumn(
        "late_estimate", F.coalesce(*map(get_tail_median, fallback_levels))
    )


def _with_lead_time_estimate(
    lines: DataFrame, products: DataFrame, lookups: DataFrame, model: DataFrame
) -> DataFrame:
    """Add the supplier's median lead time, shrunk towards the parent level for small samples."""
    global_median = model.filter("level = 0").select("median_days").scalar()
    lines = _with_supplier(lines, products, lookups).withColumn(
        "estimate", null_to_zero(global_median)
    )
    for level, key in enumerate(LEVELS, start=1):
        level_stats = model.filter(F.col("level") == level).select(
            key, "deliveries", "median_days"
        )
        lines = skew_join(lines, level_stats, key, "left")
        lines = lines.withColumn("estimate", _smoothed_estimate()).drop(
            "deliveries", "median_days"
        )
    return lines


def _smoothed_estimate() -> Column:
    weighted_sum = (
        F.expr("median_days * deliveries") + F.col("estimate") * PRIOR_DELIVERIES
    )
    return F.coalesce(
        weighted_sum / (F.col("deliveries") + PRIOR_DELIVERIES), "estimate"
    )


def _with_lead_days(po_lines: DataFrame) -> DataFrame:
    return po_lines.withColumn("lead_days", days_between("created_at", "received_at"))


def _with_supplier(
    lines: DataFrame, products: DataFrame, lookups: DataFrame
) -> DataFrame:
    suppliers = with_supplier_type(
        products.selectExpr("code AS item_code", "supplier"), lookups
    )
    return skew_join(lines, suppliers, "item_code", "left")
