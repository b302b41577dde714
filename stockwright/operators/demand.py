"""Sales and purchase velocity per item.

Each result is a single aggregation whose date filter is pushed down to the scan. Partial
aggregation reduces even a best seller to one row per task before the shuffle. A line's age is in
whole 24-hour periods; lines dated after the run have negative ages and count as the most recent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.dates import is_within_days, elapsed_days
from stockwright.functions.numbers import null_to_zero, round_even, total
from stockwright.settings import Settings

# Maximum age, in days, of each of the three sales periods.
PERIOD_ENDS = (30, 90, 180)
HISTORY_DAYS = PERIOD_ENDS[-1]
PERIODS = ("b1", "b2", "b3")
SALES_TOTALS = tuple(f"sales_{days}" for days in PERIOD_ENDS)
PURCHASE_TOTALS = tuple(f"ordered_{days}" for days in PERIOD_ENDS)

TREND_STEP_DAYS = 30
# Trend column names, oldest first, mapped to their lookback in days from the latest sale.
TREND = {f"t{days}": days for days in range(HISTORY_DAYS, 0, -TREND_STEP_DAYS)}


def filter_recent_lines(
    lines: DataFrame, settings: Settings, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the order lines that have an item code and are at most ``days`` days old."""
    is_recent = is_within_days("created_at", days, settings.as_of)
    return lines.filter(is_recent & F.col("item_code").isNotNull())


def period_quantity_aggs(
    is_within_age: Callable[[int], Column], qty: Column
) -> list[Column]:
    """Build aggregates that sum the quantity in each of the three non-overlapping periods."""
    within_first, within_second, within_third = map(is_within_age, PERIOD_ENDS)
    period_filters = (
        within_first,
        within_second & ~within_first,
        within_third & ~within_second,
    )
    return [
        total(qty, condition).alias(name)
        for name, condition in zip(PERIODS, period_filters)
    ]


def signed_discount() -> Column:
    """Return a line's discount, negated for returns, where it is refunded but stored as positive."""
    return F.expr("IF(qty < 0, -discount, discount)")


def sales_velocity(
    so_lines: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Compute per-item period quantities, running totals, monthly rates and days since last sale.

    ``extra_aggs`` are additional aggregates over the same lines, computed in the same pass.
    """
    period_aggs = period_quantity_aggs(
        lambda days: is_within_days("created_at", days, settings.as_of), F.col("qty")
    )
    per_item = (
        filter_recent_lines(so_lines, settings)
        .groupBy("item_code")
        .agg(
            *period_aggs, _min_age_days(settings).alias("days_since_sale"), *extra_aggs
        )
    )
    return with_sales_rates(per_item, settings)


def compute_sales_trend(so_lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute per-item quantities for six 30-day periods ending on the latest sale date."""
    lines = filter_recent_lines(
        _with_trend_day(so_lines, settings), settings, settings.trend_days
    )
    return lines.groupBy("item_code").agg(*_trend_quantity_aggs())


def discount_rate(so_lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute each item's discounts as a fraction of its gross sales."""
    lines = filter_recent_lines(so_lines, settings, settings.trend_days)
    return _with_discount_rate(
        lines.groupBy("item_code").agg(*_discount_aggs(settings))
    )


def compute_sales_profile(so_lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute sales velocity, trend and discount rate with a single shuffle of the lines."""
    lines = _with_trend_day(so_lines, settings)
    extra_aggs = *_trend_quantity_aggs(), *_discount_aggs(settings)
    return _with_discount_rate(sales_velocity(lines, settings, *extra_aggs))


def compute_sales_velocity_history(
    so_lines: DataFrame, report_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Compute point-in-time sales rates per item, as of each report date's run.

    Lines are pre-aggregated by item and age, so they are scanned once regardless of the number of
    report dates. Sales made after a date's run are excluded from that date.
    """
    days_back = [(settings.today - day).days for day in report_dates]
    per_age = (
        filter_recent_lines(so_lines, settings, HISTORY_DAYS + max(days_back))
        .withColumn("age", elapsed_days("created_at", settings.as_of))
        .groupBy("item_code", _bucket_ages(F.col("age"), days_back).alias("age_today"))
        .agg(F.sum("qty").alias("qty"))
    )
    age = F.col("age_today") - F.col("days_back")
    per_date = (
        per_age.withColumn("days_back", F.explode(F.lit(days_back)))
        .filter(age.between(0, HISTORY_DAYS))
        .groupBy(
            F.date_sub(F.lit(settings.today), "days_back").alias("report_date"),
            "item_code",
        )
        .agg(*period_quantity_aggs(lambda days: age <= days, F.col("qty")))
    )
    return with_sales_rates(per_date, settings)


def compute_purchase_velocity(po_lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute the quantity ordered per item over 30, 90 and 180 days, whether received or not."""
    ordered_aggs = [
        total("qty", is_within_days("created_at", days, settings.as_of)).alias(name)
        for name, days in zip(PURCHASE_TOTALS, PERIOD_ENDS)
    ]
    per_item = filter_recent_lines(po_lines, settings).groupBy("item_code")
    return per_item.agg(
        *ordered_aggs, _min_age_days(settings).alias("days_since_order")
    )


def compute_last_purchase_age(po_lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute the age of each item's latest purchase line, ignoring lines with ``qty_moved`` 0."""
    delivered = po_lines.filter(
        "item_code IS NOT NULL AND created_at IS NOT NULL AND qty_moved IS DISTINCT FROM 0"
    )
    return delivered.groupBy("item_code").agg(
        _min_age_days(settings).alias("days_since_purchase")
    )


def rename_item_code(per_item: DataFrame) -> DataFrame:
    """Rename ``item_code`` to ``code``, the catalogue's join key."""
    return per_item.withColumnRenamed("item_code", "code")


def _min_age_days(settings: Settings) -> Column:
    return elapsed_days(F.max("created_at"), settings.as_of)


def _bucket_ages(age: Column, days_back: Sequence[int]) -> Column:
    """Map ages that fall in the same period on every report date to one representative age."""
    bounds = pairwise((-1, *PERIOD_ENDS))
    buckets = [
        (prev_end + 1 + max(days_back), end + min(days_back))
        for prev_end, end in bounds
    ]
    return F.coalesce(
        *(F.when(age.between(*bucket), bucket[0]) for bucket in buckets), age
    )


def with_sales_rates(per_item: DataFrame, settings: Settings) -> DataFrame:
    """Add running totals and monthly rates derived from the ``period_quantity_aggs`` columns."""
    b1, b2, b3 = map(F.col, PERIODS)
    w1, w2, w3 = settings.demand_weights
    totals = dict(zip(SALES_TOTALS, (b1, b1 + b2, b1 + b2 + b3)))
    weighted_rate = b1 * w1 + b2 * w2 + b3 * w3
    simple_rate = totals["sales_180"] / 6
    return per_item.withColumns(
        {
            **totals,
            "weighted_rate": weighted_rate,
            "simple_rate": simple_rate,
            "monthly_sales": round_even(weighted_rate, 2),
            "monthly_simple": round_even(simple_rate, 2),
        }
    )


def _with_trend_day(so_lines: DataFrame, settings: Settings) -> DataFrame:
    """Add the calendar days from each line in the trend window to the latest sale of any item."""
    in_trend = is_within_days("created_at", settings.trend_days, settings.as_of)
    latest_sale_date = (
        so_lines.filter(in_trend).select(F.max("created_at").cast("date")).scalar()
    )
    days = F.datediff(latest_sale_date, F.col("created_at").cast("date"))
    return so_lines.withColumn("trend_day", F.when(in_trend, days))


def _trend_quantity_aggs() -> list[Column]:
    day = F.col("trend_day")
    return [
        total("qty", day.between(lookback - TREND_STEP_DAYS, lookback - 1)).alias(name)
        for name, lookback in TREND.items()
    ]


def _discount_aggs(settings: Settings) -> list[Column]:
    in_trend = is_within_days("created_at", settings.trend_days, settings.as_of)
    return [
        round_even(total(F.expr("unit_price * qty"), in_trend), 2).alias("gross"),
        round_even(total(signed_discount(), in_trend), 2).alias("discount_total"),
    ]


def _with_discount_rate(per_item: DataFrame) -> DataFrame:
    rate = null_to_zero(round_even(F.try_divide("discount_total", "gross"), 2))
    return per_item.withColumn("discount_rate", rate)
