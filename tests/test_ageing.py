"""Tests for stock ageing and surplus purchase order lines."""

import pytest

from stockwright.plans import inventory
from tests.support import (
    days_ago,
    collect_by_key,
    line,
    make_purchase_order,
    collect_tuples,
    make_sales_line,
)

UNIT_COLUMNS = "units_30", "units_90", "units_180", "units_older", "units_untraced"


def make_received_line(code, qty, age):
    return {
        "po_ref": "P",
        "item_code": code,
        "qty": qty,
        "received_at": age and days_ago(age),
    }


def test_stock_is_allocated_to_latest_receipts_first(spark, inputs):
    products = [
        {"code": "a", "soh": 10, "cost_price": 2},
        {"code": "short", "soh": 5, "cost_price": 3},
        {"code": "untraced", "soh": 1},
        {"code": "none", "soh": 0},
    ]
    allocated_receipts = [
        make_received_line("a", *args)
        for args in [(1, 30.9), (2, 31), (2, 31), (3, 180.9), (9, 181)]
    ]
    ignored_receipts = [
        make_received_line("a", *args)
        for args in [(5, None), (5, -1), (-5, 1), (5, 400)]
    ]
    folder = inputs(
        products=products,
        po_lines=[
            *allocated_receipts,
            *ignored_receipts,
            make_received_line("short", 2, 91),
        ],
    )
    ageing_df = inventory.stock_ageing(spark, folder)
    assert collect_by_key(
        ageing_df, "code", *UNIT_COLUMNS, "mean_age", "aged_value"
    ) == {
        "a": (1, 4, 3, 2, 0, (30 + 4 * 31 + 3 * 180 + 2 * 181) / 10, 4),
        "short": (0, 0, 2, 0, 3, 91, 9),
        "untraced": (0, 0, 0, 0, 1, None, 0),
    }


def test_age_buckets_sum_to_stock_on_hand(spark, disturbed):
    for soh, *units in collect_tuples(
        inventory.stock_ageing(spark, disturbed), "soh", *UNIT_COLUMNS
    ):
        assert sum(units) == pytest.approx(soh) and min(units) >= 0


def test_open_purchase_lines_cover_shortfall_in_arrival_order(spark, inputs):
    products = [
        {"code": "a", "brand": "Kamo", "stock_avail": -2, "cost_price": 10},
        {"code": "unsold"},
        {"code": "no turn", "brand": "Other"},
    ]
    orders = [
        make_purchase_order(
            1, "undated", None, line_items=[line("a", 1), line("no turn", 9)]
        ),
        make_purchase_order(
            2, "second", days_ago(-9), line_items=[line("unsold", 3), line("a", 4)]
        ),
        make_purchase_order(
            3, "first", days_ago(-1), line_items=[line("a", 5), line("a", -5)]
        ),
        make_purchase_order(
            4, "void", days_ago(0), line_items=[line("a", 50)], status="VOID"
        ),
    ]
    # Selling 6 units sets the target stock to 6; the 2 oversold units raise the shortfall to 8.
    folder = inputs(
        products=products,
        purchase_orders=orders,
        so_lines=[make_sales_line("a", 6), make_sales_line("no turn", 1)],
        lookups=[{"list_name": "stock_turn", "entry": "Kamo", "turn_months": 2}],
    )
    assert collect_tuples(inventory.surplus_purchase_lines(spark, folder)) == [
        (1, 1, "a", 1, 6, 1, 10),
        (2, 1, "unsold", 3, 0, 3, 0),
        (2, 2, "a", 4, 6, 1, 10),
    ]
