"""Flatten nested records into open sales orders, open purchase orders and SKU stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import is_true
from stockwright.functions.numbers import array_total, null_to_zero
from stockwright.functions.text import REFERENCE_STRIP_CHARS, match_key
from stockwright.operators.lookups import with_branch_name
from stockwright.operators.relational import explode_children, skew_join

# Status and stage values, exactly as returned by the order and product services.
APPROVED = "APPROVED"
PUBLIC = "Public"
PO_PENDING = "Awaiting Supplier (PO Pending)"
PO_PLACED = "Awaiting Supplier (Existing PO)"
BACKORDER = "Backorder"
PENDING_ACTION = "BO - Pending Action"
BACKORDER_STAGES = (PO_PENDING, PO_PLACED, BACKORDER)


def explode_order_lines(sales_orders: DataFrame, childless: bool = False) -> DataFrame:
    """Return one row per line, with its order's columns and ``bo_qty``, the outstanding quantity."""
    header_columns = [name for name in sales_orders.columns if name != "line_items"]
    lines = explode_children(
        sales_orders, "line_items", "line_no", header_columns, childless
    )
    return lines.withColumn("bo_qty", F.expr("qty - qty_shipped - holding_qty"))


def filter_undispatched(sales_orders: DataFrame) -> DataFrame:
    """Keep orders that have not been dispatched, regardless of status."""
    return sales_orders.filter(F.isnull("dispatched_at"))


def with_order_totals(sales_orders: DataFrame) -> DataFrame:
    """Add each order's line count and total ordered and held quantities."""
    return sales_orders.withColumns(
        {
            "line_count": null_to_zero(F.array_size("line_items")),
            "ordered_qty": array_total("line_items.qty"),
            "held_qty": array_total("line_items.holding_qty"),
        }
    )


def get_open_order_lines(sales_orders: DataFrame) -> DataFrame:
    """Return the outstanding lines of approved orders, with their purchase order join key."""
    lines = explode_order_lines(
        filter_undispatched(sales_orders).filter(F.col("status") == APPROVED)
    )
    return lines.filter(F.col("bo_qty") > 0).select(
        "order_id",
        "line_no",
        "order_ref",
        "first_name",
        "last_name",
        "company",
        "stage",
        "created_at",
        "delivery_eta",
        "code",
        "item_name",
        "qty",
        "qty_shipped",
        "holding_qty",
        "bo_qty",
        "internal_comments",
        "line_comments",
        F.col("option2").alias("typed_ref"),
        match_key("option2", REFERENCE_STRIP_CHARS).alias("po_key"),
        is_true(F.col("stage").isin(*BACKORDER_STAGES)).alias("is_backorder"),
    )


def get_backorder_lines(sales_orders: DataFrame) -> DataFrame:
    """Return the open lines of orders in a backorder stage, with the promised delivery date."""
    lines = get_open_order_lines(
        sales_orders.filter(F.col("stage").isin(*BACKORDER_STAGES))
    )
    return lines.drop("is_backorder").withColumn(
        "promised_date", lines.delivery_eta.cast("date")
    )


def pending_action_lines(sales_orders: DataFrame) -> DataFrame:
    """Return all lines of approved orders awaiting buyer action, keeping orders with no lines."""
    is_pending = (F.col("stage") == PENDING_ACTION) & (
        F.lower("status") == APPROVED.lower()
    )
    return explode_order_lines(sales_orders.filter(is_pending), childless=True).select(
        "order_id",
        "line_no",
        "order_ref",
        "delivery_eta",
        "internal_comments",
        "code",
        "item_name",
        "qty",
        "option1",
        "option2",
        "bo_qty",
    )


def get_held_lines(sales_orders: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return lines with stock on hold, at the distribution branch or else the order's branch."""
    holding_branch_id = F.expr(
        "IF(distribution_branch_id = 0, branch_id, distribution_branch_id)"
    )
    lines = explode_order_lines(
        filter_undispatched(sales_orders).withColumn("branch_id", holding_branch_id)
    )
    return with_branch_name(lines.filter(F.col("holding_qty") > 0), lookups).select(
        "order_id",
        "line_no",
        "branch_id",
        "branch_name",
        "order_ref",
        "first_name",
        "last_name",
        "company",
        "code",
        "item_name",
        "holding_qty",
        "line_comments",
    )


def open_purchase_orders(purchase_orders: DataFrame) -> DataFrame:
    """Return approved purchase orders not yet fully received. Split orders share a ``po_key``."""
    is_open = (F.col("status") == APPROVED) & F.isnull("received_at")
    return purchase_orders.filter(is_open).select(
        "po_id",
        "po_ref",
        match_key("po_ref", REFERENCE_STRIP_CHARS).alias("po_key"),
        "stage",
        "arrival_eta",
        null_to_zero(F.array_size("line_items")).alias("line_count"),
        array_total(F.filter("line_items.qty", lambda qty: qty > 0)).alias(
            "ordered_qty"
        ),
        "line_items",
    )


def compute_incoming_stock(open_pos: DataFrame) -> DataFrame:
    """Sum open purchase order quantities by code. Partial deliveries are not deducted."""
    lines = open_pos.select(F.inline("line_items")).filter(
        "qty > 0 AND code IS NOT NULL"
    )
    return lines.groupBy("code").agg(F.sum("qty").alias("incoming"))


def sku_stock(product_options: DataFrame) -> DataFrame:
    """Return one row per SKU of each public product, keeping products with no SKUs."""
    public_products = product_options.filter(F.col("status") == PUBLIC)
    options = explode_children(
        public_products,
        "sku_options",
        "option_no",
        ["product_id", "product_name"],
        childless=True,
    )
    return options.select(
        "product_id",
        "option_no",
        "product_name",
        "code",
        "stock_on_hand",
        "stock_available",
    )


def compute_stock_position(skus: DataFrame, open_pos: DataFrame) -> DataFrame:
    """Add the incoming quantity for each SKU's code to the output of ``sku_stock``."""
    joined = skew_join(skus, compute_incoming_stock(open_pos), "code", "left")
    return joined.select(*skus.columns, null_to_zero("incoming").alias("incoming"))
