"""Check back-order lines against purchase orders, promised dates and stock.

``lines`` comes from ``orders.get_backorder_lines``, ``open_pos`` from
``orders.open_purchase_orders`` and ``position`` from ``orders.compute_stock_position``. Lines
join to purchase orders only on the manually entered reference; only ``find_lines_not_on_po``
inspects an order's line items. Many lines may share one order or item, so every join lets Spark
split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, is_true
from stockwright.functions.numbers import clamp, null_to_zero
from stockwright.operators.orders import BACKORDER, PO_PENDING
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.relational import skew_join, union_all
from stockwright.settings import Settings

FLAGS = (
    "has_eta",
    "no_eta",
    "past_promise",
    "overdue_po",
    "late_po",
    "in_stock",
    "uncovered",
)


def customer_eta(arrival_date: ColumnOrName, settings: Settings) -> Column:
    """Return the customer-facing ETA: the arrival date plus handling days."""
    return F.date_add(arrival_date, settings.handling_days)


def find_lines_with_eta(
    lines: DataFrame, open_pos: DataFrame, settings: Settings
) -> DataFrame:
    """Return lines awaiting a supplier, one row per matching purchase order that has an ETA."""
    awaiting_supplier = lines.filter(F.col("stage") != BACKORDER)
    lines_with_eta = _join_purchase_orders(
        awaiting_supplier, open_pos.filter(F.isnotnull("arrival_eta"))
    )
    formatted_eta = F.date_format(customer_eta("arrival_date", settings), "dd/MM/yyyy")
    return lines_with_eta.withColumn("customer_eta", formatted_eta)


def find_lines_without_eta(lines: DataFrame, open_pos: DataFrame) -> DataFrame:
    """Return lines with no purchase order, plus one row per line and matching order with no ETA."""
    # Join only the orders without an ETA; those with one need just an existence check.
    matched = _join_purchase_orders(lines, open_pos.filter(F.isnull("arrival_eta")))
    unmatched = skew_join(
        lines, open_pos.select("po_key").distinct(), "po_key", "left_anti"
    )
    return union_all([matched, unmatched])


def find_lines_not_on_po(
    lines: DataFrame, open_pos: DataFrame, settings: Settings
) -> DataFrame:
    """Return lines that reference an open purchase order with none of their item in any part."""
    item_lines = lines.filter(_is_not_catch_all(settings))
    lines_with_po = skew_join(
        item_lines, open_pos.select("po_key").distinct(), "po_key", "left_semi"
    )
    po_lines = open_pos.select("po_key", F.inline("line_items")).filter("qty > 0")
    po_items = po_lines.select("po_key", "code").distinct()
    return skew_join(lines_with_po, po_items, po_items.columns, "left_anti").select(
        *lines.columns
    )


def find_undated_lines(lines: DataFrame, open_pos: DataFrame) -> DataFrame:
    """Return one row per line for which no purchase order has an ETA."""
    po_keys_with_eta = (
        open_pos.filter(F.isnotnull("arrival_eta")).select("po_key").distinct()
    )
    return skew_join(lines, po_keys_with_eta, "po_key", "left_anti")


def past_promise(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return lines whose promised date is before today, with the number of days overdue."""
    overdue_lines = lines.filter(F.col("promised_date") < settings.today)
    return overdue_lines.withColumn(
        "overdue_days", F.datediff(F.lit(settings.today), "promised_date")
    )


def overdue_po(lines: DataFrame, open_pos: DataFrame, settings: Settings) -> DataFrame:
    """Return lines with a promised date whose purchase order was due before today.

    ``overdue_days`` is the order's due date minus the promised date, so it may be negative.
    """
    return (
        _join_purchase_orders(lines.filter(F.isnotnull("promised_date")), open_pos)
        .filter(F.col("arrival_date") < settings.today)
        .withColumn("overdue_days", F.datediff("arrival_date", "promised_date"))
    )


def late_po(lines: DataFrame, open_pos: DataFrame) -> DataFrame:
    """Return lines whose purchase order is due after the date promised to the customer."""
    return (
        _join_purchase_orders(lines, open_pos)
        .filter("arrival_date > promised_date")
        .withColumn("days_late", F.datediff("arrival_date", "promised_date"))
    )


def find_in_stock_lines(
    lines: DataFrame, skus: DataFrame, settings: Settings
) -> DataFrame:
    """Return lines whose SKU has stock on hand, even if not enough to fulfil them."""
    in_stock_skus = skus.filter(
        (F.col("stock_on_hand") > 0) & _is_not_catch_all(settings)
    )
    return skew_join(lines, in_stock_skus, "code")


def find_shortfall_lines(
    lines: DataFrame, position: DataFrame, settings: Settings
) -> DataFrame:
    """Return lines assumed to be on order whose SKU is oversold by more than its incoming stock.

    ``qty_to_order`` is a SKU-level value repeated on each of the SKU's lines, so do not sum it.
    """
    oversold = position.withColumn("qty_to_order", _qty_to_order()).filter(
        (F.col("qty_to_order") > 0) & _is_not_catch_all(settings)
    )
    return skew_join(lines.filter(F.col("stage") != PO_PENDING), oversold, "code")


def flag_exceptions(
    lines: DataFrame, open_pos: DataFrame, position: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per line with all seven ``FLAGS`` and their supporting dates and quantities.

    Any one qualifying purchase order or SKU sets a flag, so both are pre-aggregated to min/max
    values per join key. This avoids join fan-out and keeps the cost linear when keys repeat.
    """
    arrivals = open_pos.groupBy("po_key").agg(
        F.bool_and(F.isnotnull("arrival_eta")).alias("all_dated"),
        F.min("arrival_eta").cast("date").alias("first_arrival"),
        F.max("arrival_eta").cast("date").alias("last_arrival"),
        F.max_by("stage", F.struct("arrival_eta", "po_id")).alias("po_stage"),
    )
    supply = (
        position.filter(_is_not_catch_all(settings))
        .groupBy("code")
        .agg(
            F.max("stock_on_hand").alias("stock_on_hand"),
            F.greatest(F.max(_qty_to_order()), F.lit(0)).alias("qty_to_order"),
        )
    )
    stage = F.col("stage")
    promised_date = F.col("promised_date")
    flags = {
        "has_eta": F.isnotnull("last_arrival") & (stage != BACKORDER),
        "no_eta": ~is_true(F.col("all_dated")),
        "past_promise": promised_date < settings.today,
        "overdue_po": (F.col("first_arrival") < settings.today)
        & promised_date.isNotNull(),
        "late_po": F.col("last_arrival") > promised_date,
        "in_stock": F.col("stock_on_hand") > 0,
        "uncovered": (F.col("qty_to_order") > 0) & (stage != PO_PENDING),
    }
    return skew_join(
        skew_join(lines, arrivals, "po_key", "left"), supply, "code", "left"
    ).select(
        *lines.columns,
        "po_stage",
        "first_arrival",
        "last_arrival",
        customer_eta("last_arrival", settings).alias("customer_eta"),
        F.datediff(F.lit(settings.today), promised_date).alias("days_past_promise"),
        F.datediff("last_arrival", promised_date).alias("days_late"),
        "stock_on_hand",
        "qty_to_order",
        *(is_true(flags[name]).alias(name) for name in FLAGS),
    )


def allocate_stock(
    lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Allocate each product's stock on hand, then its incoming stock, to its lines in FIFO order.

    Allocations are derived from a running total of earlier demand, so no product's queue has to be
    processed sequentially in a single task.
    """
    supply = products.filter(_is_not_catch_all(settings)).selectExpr(
        "code", "greatest(soh, 0) AS on_hand", "greatest(incoming, 0) AS on_order"
    )
    demand_lines = lines.select("order_id", "line_no", "code", "created_at", "bo_qty")
    fifo_order = [F.asc_nulls_last("created_at"), "order_id", "line_no"]
    queued_lines = with_running_totals(
        skew_join(demand_lines, supply, "code"), ["code"], fifo_order, "bo_qty"
    )
    from_stock = clamp(F.expr("on_hand - total_before"), "bo_qty")
    allocated_qty = clamp(F.expr("on_hand + on_order - total_before"), "bo_qty")
    return queued_lines.select(
        "order_id",
        "line_no",
        "code",
        F.col("position").alias("queue_no"),
        "bo_qty",
        from_stock.alias("from_stock"),
        (allocated_qty - from_stock).alias("from_incoming"),
        (F.col("bo_qty") - allocated_qty).alias("unfilled"),
    )


def _join_purchase_orders(lines: DataFrame, open_pos: DataFrame) -> DataFrame:
    po_headers = open_pos.selectExpr(
        "po_key",
        "po_id",
        "stage AS po_stage",
        "arrival_eta",
        "date(arrival_eta) AS arrival_date",
    )
    return skew_join(lines, po_headers, "po_key").select(
        *lines.columns, *po_headers.columns[1:]
    )


def _is_not_catch_all(settings: Settings) -> Column:
    return F.col("code") != settings.catch_all_code


def _qty_to_order() -> Column:
    return 0 - (null_to_zero("stock_available") + F.col("incoming"))
