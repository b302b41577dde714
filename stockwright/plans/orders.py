"""Jobs for open orders, stock on hold and receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators import orders, receivables
from stockwright.operators.relational import sort_report, union_all
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table, read_tables


def open_order_lines(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unfulfilled sales order lines, and publish those on backorder."""
    sales_orders = read_table(spark, input_dir, "sales_orders")
    Reports.of(spark, settings).publish(
        "backorder_lines", orders.get_backorder_lines(sales_orders)
    )
    return orders.get_open_order_lines(sales_orders).select(
        "order_id",
        "line_no",
        "order_ref",
        "company",
        "stage",
        "delivery_eta",
        "code",
        "item_name",
        "bo_qty",
        "po_key",
        "is_backorder",
    )


def open_purchase_orders(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the approved purchase orders not yet fully received, with their lines as JSON."""
    open_pos = orders.open_purchase_orders(
        read_table(spark, input_dir, "purchase_orders")
    )
    return (
        Reports.of(spark, settings)
        .publish("open_purchase_orders", open_pos)
        .drop("line_items")
    )


def incoming_stock(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum open purchase order quantities per item, including items that are not for sale."""
    purchase_orders = read_table(spark, input_dir, "purchase_orders")
    return orders.compute_incoming_stock(orders.open_purchase_orders(purchase_orders))


def sku_stock_position(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute on-hand, available and incoming stock for each public SKU."""
    options, purchase_orders = read_tables(
        spark, input_dir, "product_options", "purchase_orders"
    )
    open_pos = orders.open_purchase_orders(purchase_orders)
    return orders.compute_stock_position(orders.sku_stock(options), open_pos)


def on_hold_by_branch(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the stock on hold for undispatched orders, sorted by branch."""
    held_lines = orders.get_held_lines(
        *read_tables(spark, input_dir, "sales_orders", "lookups")
    )
    report = sort_report(
        held_lines, "branch_name", "order_ref", "first_name", "order_id", "line_no"
    )
    return Reports.of(spark, settings).publish("on_hold_by_branch", report)


def pending_action_lines(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lines of approved orders that are awaiting a buyer's decision."""
    return orders.pending_action_lines(read_table(spark, input_dir, "sales_orders"))


def unpaid_orders(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish unpaid orders for follow-up, in separate wholesale and non-wholesale reports."""
    tables = read_tables(spark, input_dir, "order_list", "so_lines", "lookups")
    unpaid = materialize(receivables.find_unpaid_orders(*tables))
    segment_reports = {
        f"unpaid_orders_{segment}": unpaid.filter(F.col("segment") == segment)
        for segment in receivables.SEGMENTS
    }
    return union_all(
        Reports.of(spark, settings).publish_all(segment_reports).values()
    ).select(
        "order_ref",
        "segment",
        "company",
        "stage",
        "status",
        "total_incl",
        "paid_pct",
        "qty_moved",
    )


def receivables_ageing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each company's outstanding balance by order age."""
    return receivables.compute_receivables_ageing(
        read_table(spark, input_dir, "order_list"), settings
    )
