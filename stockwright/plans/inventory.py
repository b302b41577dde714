"""Overstock, replenishment and transfers between branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators import (
    ageing,
    backtest,
    demand,
    inventory,
    orders,
    suppliers,
    transfers,
)
from stockwright.operators.relational import sort_report, union_all
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table, read_tables


def overstock_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish stock exceeding each brand's target months of cover, with the quantity to clear.

    Also stores the cover for all stocked products as the ``stock_cover`` table.
    """
    products, so_lines, po_lines, lookups = read_tables(
        spark, input_dir, "products", "so_lines", "po_lines", "lookups"
    )
    reports = Reports.of(spark, settings)
    cover = inventory.stock_cover(products, so_lines, po_lines, settings)
    overstock = inventory.build_overstock_report(
        reports.store("stock_cover", cover), lookups, settings
    )
    report = sort_report(overstock, "brand", "cover", "code")
    return reports.publish("overstock_report", report).select(
        "code",
        "brand",
        "monthly_sales",
        "cover",
        "turn_months",
        "qty_to_clear",
        "qty_to_clear_simple",
    )


def reorder_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish today's reorder lines, sorted by supplier to match the buyers' workflow."""
    tables = read_tables(
        spark, input_dir, "products", "so_lines", "po_lines", "lookups"
    )
    report = sort_report(
        inventory.reorder_report(*tables, settings),
        "supplier_type",
        "supplier",
        "brand",
        "code",
    )
    return (
        Reports.of(spark, settings)
        .publish("reorder_report", report)
        .select(
            "code",
            "supplier",
            "supplier_type",
            *demand.SALES_TOTALS,
            *inventory.NEED_COLUMNS,
            "monthly_sales",
            "turn_qty",
        )
    )


def reorder_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the reorder rule over past weeks, reporting fulfilled demand and stock levels."""
    products, so_lines, po_lines, lookups = read_tables(
        spark, input_dir, "products", "so_lines", "po_lines", "lookups"
    )
    lead_times = suppliers.compute_lead_time_stats(po_lines, products, settings)
    return backtest.backtest_reorder_rule(
        products, so_lines, lead_times, lookups, settings
    )


def draft_purchase_orders(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish today's reorder lines as numbered draft purchase orders, one per supplier."""
    products, so_lines, lookups = read_tables(
        spark, input_dir, "products", "so_lines", "lookups"
    )
    velocity = demand.sales_velocity(so_lines, settings)
    reorder_lines = inventory.compute_reorder_lines(
        products, velocity, lookups, settings
    ).select(
        "code",
        "product_name",
        "brand",
        "supplier",
        "supplier_type",
        "cost_price",
        "turn_qty",
        *inventory.NEED_COLUMNS,
    )
    drafts = inventory.draft_purchase_orders(materialize(reorder_lines), settings)
    report = sort_report(drafts, "po_number", "brand", "code")
    return (
        Reports.of(spark, settings)
        .publish("draft_purchase_orders", report)
        .select("code", "supplier", "supplier_type", "po_number", "po_ref", "short_ref")
    )


def stock_cover(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's months of stock cover and days since its last sale and purchase."""
    tables = read_tables(spark, input_dir, "products", "so_lines", "po_lines")
    return inventory.stock_cover(*tables, settings).select(
        "code", "cover", "cover_simple", "days_since_sale", "days_since_purchase"
    )


def brand_stock_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate total stock value and dead stock value by supplier and brand."""
    return inventory.summarise_stock(
        *read_tables(spark, input_dir, "products", "so_lines"), settings
    )


def branch_transfers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish stock transfers between the main and satellite branches, one report per direction."""
    products, branch_stock, so_lines, downloads = read_tables(
        spark, input_dir, "products", "branch_stock", "so_lines", "downloads"
    )
    transfer_lines = materialize(
        transfers.compute_transfers(
            products,
            transfers.compute_branch_availability(branch_stock, settings),
            transfers.compute_branch_sales(so_lines, settings),
            transfers.parse_transfer_exclusions(downloads, settings.expand_spans),
            settings,
        )
    )
    outputs = {
        f"transfers_{direction}": sort_report(
            transfer_lines.filter(F.col("direction") == direction),
            "brand",
            "product_name",
            "code",
        )
        for direction in transfers.DIRECTIONS
    }
    return union_all(Reports.of(spark, settings).publish_all(outputs).values()).select(
        "code", "direction", "qty", "sat_stock", "main_stock", "sat_sales", "main_sales"
    )


def branch_sales(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's recent sales at the satellite and main branches."""
    return transfers.compute_branch_sales(
        read_table(spark, input_dir, "so_lines"), settings
    )


def branch_availability(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each item's stock into satellite and main branch columns."""
    return transfers.compute_branch_availability(
        read_table(spark, input_dir, "branch_stock"), settings
    )


def transfer_exclusions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the item codes that staff spreadsheets exclude from transfers out of the main branch."""
    return transfers.parse_transfer_exclusions(
        read_table(spark, input_dir, "downloads"), settings.expand_spans
    )


def stock_ageing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's stock age and the cost of its aged stock."""
    return ageing.compute_stock_ageing(
        *read_tables(spark, input_dir, "products", "po_lines"), settings
    )


def surplus_purchase_lines(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find open purchase order lines that would raise stock above its target cover."""
    purchase_orders, products, so_lines, lookups = read_tables(
        spark, input_dir, "purchase_orders", "products", "so_lines", "lookups"
    )
    open_pos = orders.open_purchase_orders(purchase_orders)
    velocity = demand.sales_velocity(so_lines, settings)
    return ageing.find_surplus_purchases(
        open_pos, products, velocity, lookups, settings
    )
