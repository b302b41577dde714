"""Margin and price list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import assortment, pricing
from stockwright.operators.relational import sort_report
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table


def margin_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish every product's promotions, replacement cost and margin at the advertised price."""
    report = pricing.margin_check(read_table(spark, input_dir, "products"), settings)
    return (
        Reports.of(spark, settings)
        .publish("margin_check", report)
        .select(
            "code",
            "special_end",
            "special_ends_in",
            "special_status",
            "scan_ends_in",
            "scan_status",
            "rrc",
            "advertised_margin",
        )
    )


def effective_pricing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's selling price, replacement cost, margins and stock value, rounded."""
    return pricing.with_rounded_prices(
        read_table(spark, input_dir, "products"), settings
    ).select(
        "code",
        "on_special",
        "current_price",
        "rrc",
        "rrp_margin",
        "special_margin",
        "current_margin",
        "stock_value",
    )


def wholesale_price_list(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the wholesale price list, sorted by brand."""
    prices = pricing.build_wholesale_price_list(
        read_table(spark, input_dir, "products")
    )
    report = sort_report(prices, "brand", "code")
    return Reports.of(spark, settings).publish("wholesale_price_list", report)


def clearance_prices(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute three progressively lower clearance prices per product in the overstock report."""
    clearable = assortment.filter_clearable(
        read_table(spark, input_dir, "products"), settings
    )
    priced = pricing.with_clearance_prices(clearable, settings)
    return priced.select("code", "tier1", "tier2", "tier3")
