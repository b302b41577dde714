"""Jobs for supplier stock, deliveries and the vendor stock report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators import orders, suppliers
from stockwright.operators.relational import sort_report
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_tables


def supplier_feed_messages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize feeds of all layouts and dates to one schema of keys, quantities and messages."""
    feeds = suppliers.normalize_feeds(
        *read_tables(spark, input_dir, "supplier_feeds", "lookups")
    )
    message = suppliers.stock_message(settings)
    return feeds.select(
        "supplier", "feed_date", "stock_code", "match_key", "units", message
    )


def supplier_availability(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each product's stock message derived from today's feeds, and a report of changes."""
    tables = read_tables(spark, input_dir, "products", "supplier_feeds", "lookups")
    reports = Reports.of(spark, settings)
    published = reports.publish(
        "supplier_availability", suppliers.get_supplier_availability(*tables, settings)
    )
    reports.publish("stock_message_changes", published.filter("changed"))
    return published.select("code", "supplier", "old_message", "message", "changed")


def pending_lines_at_supplier(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the lines awaiting a buyer's decision that the product's supplier has in stock today."""
    sales_orders, *supply_tables = read_tables(
        spark, input_dir, "sales_orders", "products", "supplier_feeds", "lookups"
    )
    pending_lines = orders.pending_action_lines(sales_orders)
    return suppliers.find_lines_in_stock_at_supplier(
        pending_lines, *supply_tables, settings
    )


def feed_name_matches(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest supplier codes for products missing from today's feed, using fuzzy name matching."""
    products, feeds = read_tables(spark, input_dir, "products", "supplier_feeds")
    return suppliers.match_feed_names(products, feeds, settings)


def vendor_stock_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the vendor's form populated with our stock, and a report of its ambiguous SKUs."""
    downloads, products = read_tables(spark, input_dir, "downloads", "products")
    form = materialize(suppliers.fill_vendor_stock(downloads, products, settings))
    published = Reports.of(spark, settings).publish_all(
        {
            "vendor_stock_report": sort_report(form, "download_id", "record_no"),
            "vendor_ambiguous_skus": form.filter("match_count > 1"),
        }
    )
    return published["vendor_stock_report"]


def recent_receipts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the goods received in the past week, newest styles first.

    Non-numeric style codes sort last and are also published in a separate report for correction.
    """
    po_lines, products = read_tables(spark, input_dir, "po_lines", "products")
    receipts = suppliers.recent_receipts(po_lines, products, settings)
    reports = Reports.of(spark, settings)
    sort_keys = F.desc_nulls_last("style_number"), "item_code", "received_at"
    published = reports.publish("recent_receipts", sort_report(receipts, *sort_keys))
    invalid_styles = published.filter("style_code IS NOT NULL AND style_number IS NULL")
    reports.publish(
        "bad_style_codes", invalid_styles.select("item_code", "style_code").distinct()
    )
    return published.drop("style_code")


def supplier_lead_times(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lead time statistics per supplier and count open lines past the usual lead time."""
    return suppliers.compute_lead_time_stats(
        *read_tables(spark, input_dir, "po_lines", "products"), settings
    )
