"""Streaming jobs that incrementally update live tables from files added since the last run.

Each job reads its tables as file streams and stops once all available input is processed, so it can
be scheduled at any frequency. To run continuously, call ``start`` on the table from ``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.folders import resolve_output_folder
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_stream, read_table
from stockwright.streaming import backorders, rivals, sales, suppliers


def stream_daily_branch_sales(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update daily sales and returns for both branches from the order line stream."""
    so_lines = read_stream(spark, input_dir, "so_lines", settings.files_per_batch)
    folder = f"{resolve_output_folder(spark, settings)}/daily_branch_sales"
    return sales.daily_branch_sales(so_lines, folder, settings).catch_up()


def stream_reorder_alerts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update today's reorder alerts for products whose stock does not cover their sales rate."""
    so_lines = read_stream(spark, input_dir, "so_lines", settings.files_per_batch)
    products = read_table(spark, input_dir, "products")
    folder = Reports.of(spark, settings).folder("reorder_alerts")
    return sales.reorder_alerts(so_lines, products, folder, settings).catch_up()


def stream_supplier_stock_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log out-of-stock and back-in-stock events from the supplier feed stream."""
    feeds = read_stream(spark, input_dir, "supplier_feeds", settings.files_per_batch)
    lookups = read_table(spark, input_dir, "lookups")
    folder = f"{resolve_output_folder(spark, settings)}/supplier_stock_changes"
    return suppliers.stock_changes(feeds, lookups, folder).catch_up()


def stream_rival_prices(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each competitor page's latest, previous and lowest price from the download stream."""
    downloads = read_stream(spark, input_dir, "downloads", settings.files_per_batch)
    folder = f"{resolve_output_folder(spark, settings)}/rival_prices"
    return rivals.competitor_prices(downloads, folder).catch_up()


def stream_backorder_etas(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the ETA of each backorder from the sales order and purchase order streams."""
    sales_orders = read_stream(
        spark, input_dir, "sales_orders", settings.files_per_batch
    )
    purchase_orders = read_stream(
        spark, input_dir, "purchase_orders", settings.files_per_batch
    )
    folder = f"{resolve_output_folder(spark, settings)}/backorder_etas"
    return backorders.backorder_etas(
        sales_orders, purchase_orders, folder, settings
    ).catch_up()
