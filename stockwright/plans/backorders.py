"""Backorder exception reports.

``backorder_exceptions`` is the daily summary, with one row per order line. The remaining jobs are
detail reports, with one row per affected purchase order or SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.folders import materialize
from stockwright.operators import backorders, orders
from stockwright.operators.relational import sort_report
from stockwright.session import run_concurrently
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table, read_tables

_LINE_COLUMNS = ("order_id", "line_no", "order_ref", "code", "bo_qty")
_PO_DATE_COLUMNS = ("po_id", "promised_date", "arrival_date")
_OVERDUE_FLAGS = ("past_promise", "overdue_po", "late_po")
_PROMISED_DATE_ORDER = ("promised_date", "order_id", "line_no")


def backorder_exceptions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all backorder lines with their exception flags, plus one filtered report per flag.

    Also publishes the open purchase orders and the stock per SKU. Each input is read only once,
    so all ten outputs stay consistent even if an input is overwritten while the job runs.
    """
    sales_orders, purchase_orders, options = read_tables(
        spark, input_dir, "sales_orders", "purchase_orders", "product_options"
    )
    snapshots = orders.open_purchase_orders(purchase_orders), orders.sku_stock(options)
    open_pos, sku_stock = run_concurrently(spark, materialize, snapshots)
    position = orders.compute_stock_position(sku_stock, open_pos)
    flagged = materialize(
        backorders.flag_exceptions(
            orders.get_backorder_lines(sales_orders), open_pos, position, settings
        )
    )
    published = Reports.of(spark, settings).publish_all(
        {
            "backorder_exceptions": flagged,
            "open_purchase_orders": open_pos,
            "sku_stock": sku_stock,
            **{
                f"backorder_exceptions_{flag}": _filter_by_flag(flagged, flag)
                for flag in backorders.FLAGS
            },
        }
    )
    return published["backorder_exceptions"].select(
        "order_id", "line_no", "code", "bo_qty", *backorders.FLAGS
    )


def backorders_with_eta(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish customer ETAs for backorder lines awaiting a supplier delivery."""
    report = backorders.find_lines_with_eta(
        *_load_lines_and_open_pos(spark, input_dir), settings
    )
    published = Reports.of(spark, settings).publish("backorders_with_eta", report)
    return published.select(
        *_LINE_COLUMNS, "po_id", "po_stage", "arrival_eta", "customer_eta"
    )


def backorders_without_eta(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish backorder lines with no known arrival date."""
    report = backorders.find_lines_without_eta(
        *_load_lines_and_open_pos(spark, input_dir)
    )
    published = Reports.of(spark, settings).publish("backorders_without_eta", report)
    return published.select(*_LINE_COLUMNS, "stage", "typed_ref", "po_id")


def backorders_not_on_po(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find backorder lines that reference a purchase order that does not contain their item.

    The other reports still use that order's date as the ETA, although the item will not be on it.
    """
    unmatched = backorders.find_lines_not_on_po(
        *_load_lines_and_open_pos(spark, input_dir), settings
    )
    return unmatched.select(*_LINE_COLUMNS, "typed_ref", "promised_date")


def backorders_past_promise(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish backorder lines past their promised date, oldest first."""
    lines = orders.get_backorder_lines(read_table(spark, input_dir, "sales_orders"))
    report = sort_report(
        backorders.past_promise(lines, settings), *_PROMISED_DATE_ORDER
    )
    published = Reports.of(spark, settings).publish("backorders_past_promise", report)
    return published.select(*_LINE_COLUMNS, "promised_date", "overdue_days")


def backorders_overdue_po(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish backorder lines whose purchase order is overdue."""
    overdue = backorders.overdue_po(
        *_load_lines_and_open_pos(spark, input_dir), settings
    )
    report = sort_report(overdue, *_PROMISED_DATE_ORDER, "po_id")
    published = Reports.of(spark, settings).publish("backorders_overdue_po", report)
    return published.select(*_LINE_COLUMNS, *_PO_DATE_COLUMNS, "overdue_days")


def backorders_late_po(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish backorder lines whose purchase order is due after the promised date."""
    late = backorders.late_po(*_load_lines_and_open_pos(spark, input_dir))
    report = sort_report(late, *_PROMISED_DATE_ORDER, "po_id")
    published = Reports.of(spark, settings).publish("backorders_late_po", report)
    return published.select(*_LINE_COLUMNS, *_PO_DATE_COLUMNS, "days_late")


def backorders_with_stock(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish backorder lines whose SKU has stock on hand."""
    sales_orders, options = read_tables(
        spark, input_dir, "sales_orders", "product_options"
    )
    lines = orders.get_backorder_lines(sales_orders)
    report = backorders.find_in_stock_lines(lines, orders.sku_stock(options), settings)
    published = Reports.of(spark, settings).publish("backorders_with_stock", report)
    return published.select(
        *_LINE_COLUMNS, "product_id", "option_no", "stock_on_hand", "stock_available"
    )


def backorder_shortfall(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish backorder lines whose SKU is oversold by more than the quantity on order."""
    sales_orders, purchase_orders, options = read_tables(
        spark, input_dir, "sales_orders", "purchase_orders", "product_options"
    )
    open_pos = orders.open_purchase_orders(purchase_orders)
    position = orders.compute_stock_position(orders.sku_stock(options), open_pos)
    report = backorders.find_shortfall_lines(
        orders.get_backorder_lines(sales_orders), position, settings
    )
    published = Reports.of(spark, settings).publish("backorder_shortfall", report)
    return published.select(
        *_LINE_COLUMNS, "product_id", "option_no", "incoming", "qty_to_order"
    )


def backorder_allocation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate on-hand stock, then incoming stock, to backorders in FIFO order."""
    sales_orders, products = read_tables(spark, input_dir, "sales_orders", "products")
    return backorders.allocate_stock(
        orders.get_backorder_lines(sales_orders), products, settings
    )


def _filter_by_flag(flagged: DataFrame, flag: str) -> DataFrame:
    """Return lines with ``flag`` set. Overdue lines are sorted oldest promise first for triage."""
    lines = flagged.filter(flag)
    return (
        sort_report(lines, *_PROMISED_DATE_ORDER) if flag in _OVERDUE_FLAGS else lines
    )


def _load_lines_and_open_pos(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales_orders, purchase_orders = read_tables(
        spark, input_dir, "sales_orders", "purchase_orders"
    )
    return orders.get_backorder_lines(sales_orders), orders.open_purchase_orders(
        purchase_orders
    )
