"""Sales and purchase velocity per item."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators import demand
from stockwright.operators.relational import union_all
from stockwright.session import run_concurrently
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table

BACKFILL_DAYS = 7


def sales_velocity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's sales velocity over 30-, 90- and 180-day windows."""
    return demand.sales_velocity(
        read_table(spark, input_dir, "so_lines"), settings
    ).select(
        "item_code",
        *demand.SALES_TOTALS,
        "monthly_sales",
        "monthly_simple",
        "days_since_sale",
    )


def purchase_velocity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's quantity ordered from suppliers over 30-, 90- and 180-day windows."""
    return demand.compute_purchase_velocity(
        read_table(spark, input_dir, "po_lines"), settings
    )


def sales_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each item's sales into six 30-day periods ending at the latest sale."""
    return demand.compute_sales_trend(
        read_table(spark, input_dir, "so_lines"), settings
    )


def discount_rate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's discounts as a share of its sales value."""
    return demand.discount_rate(read_table(spark, input_dir, "so_lines"), settings)


def sales_report_backfill(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    first: date | None = None,
    last: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill point-in-time sales velocity for a date range, by default the last seven days.

    Published dates are skipped, so restarting an interrupted run fills in only the missing ones.
    With ``redo``, all dates from ``first`` to ``last`` are overwritten.
    """
    last = last or settings.today
    first = first or last - timedelta(days=BACKFILL_DAYS - 1)
    if first > last:
        raise ValueError(f"the first date, {first}, is after the last, {last}")
    days = [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
    reports = Reports.of(spark, settings)
    pending_days = [
        day
        for day in days
        if redo or not reports.dated(day).is_published("sales_rates")
    ]

    so_lines = read_table(spark, input_dir, "so_lines")
    rates = demand.compute_sales_velocity_history(
        so_lines, pending_days or days, settings
    ).select("report_date", "item_code", *demand.SALES_TOTALS, "monthly_sales")
    if len(pending_days) > 1:
        rates = materialize(rates.sortWithinPartitions("report_date"))

    def publish_day(day: date) -> None:
        reports.dated(day).publish(
            "sales_rates", rates.filter(F.col("report_date") == day)
        )

    run_concurrently(spark, publish_day, pending_days)
    return union_all(
        reports.dated(day).read("sales_rates", rates.schema) for day in days
    )
