"""Catalogue jobs: web listings, price changes and data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import assortment, audits, catalogue, inventory
from stockwright.operators.relational import sort_report
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table, read_tables


def listing_backlog(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish products missing a description, and overwrite the ``listed_products`` export."""
    products, lookups = read_tables(spark, input_dir, "products", "lookups")
    reports = Reports.of(spark, settings)
    _publish_listed_products(products, reports)
    backlog = assortment.listing_backlog(products, lookups, settings)
    report = sort_report(backlog, "listing_priority", "brand", "code")
    return reports.publish("listing_backlog", report)


def listed_products(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the undated export of all products that have a description."""
    return _publish_listed_products(
        read_table(spark, input_dir, "products"), Reports.of(spark, settings)
    )


def catalogue_price_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the products repriced or removed since yesterday's catalogue export."""
    downloads, products = read_tables(spark, input_dir, "downloads", "products")
    previous_exports = catalogue.select_export_files(
        downloads, settings.days_ago(1).date()
    )
    changes = catalogue.find_price_changes(
        catalogue.get_daily_prices(previous_exports), products
    )
    return Reports.of(spark, settings).publish("catalogue_price_changes", changes)


def join_key_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate join keys that would cause fan-out or ambiguous matches in a report."""
    table_names = (
        "lookups",
        "purchase_orders",
        "product_options",
        "supplier_feeds",
        "products",
    )
    return audits.find_duplicate_keys(
        *read_tables(spark, input_dir, *table_names), settings
    )


def unknown_code_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find order, stock and kit item codes missing from the catalogue, and suggest corrections."""
    products, *referencing_tables = read_tables(
        spark, input_dir, "products", *audits.CODE_REFERENCES
    )
    return audits.find_unknown_codes(
        products, dict(zip(audits.CODE_REFERENCES, referencing_tables))
    )


def duplicate_product_groups(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group catalogue entries that are likely duplicates of the same product."""
    return audits.find_duplicate_groups(read_table(spark, input_dir, "products"))


def stock_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find SKUs whose stock differs between the catalogue, the product service and the branches."""
    tables = read_tables(
        spark, input_dir, "products", "product_options", "branch_stock"
    )
    return inventory.find_stock_differences(*tables)


def _publish_listed_products(products: DataFrame, reports: Reports) -> DataFrame:
    return reports.dated(None).publish(
        "listed_products", assortment.listed_products(products)
    )


def hot_key_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find skewed join keys, such as placeholders, that account for over 1% of a table's rows."""
    tables = read_tables(spark, input_dir, *audits.JOIN_COLUMNS)
    return audits.find_hot_keys(dict(zip(audits.JOIN_COLUMNS, tables)))
