"""Test open orders, backorders and receivables against hand-calculated results."""

from datetime import date, datetime

import pytest

from stockwright.operators.backorders import FLAGS
from stockwright.operators.orders import BACKORDER, PENDING_ACTION, PO_PENDING
from stockwright.plans import backorders, orders
from tests.support import (
    days_ago,
    collect_by_key,
    line,
    make_purchase_order,
    read_report_rows,
    collect_tuples,
    make_sales_order,
)


def make_public_product(product_id, *options, status="Public"):
    field_names = "code", "stock_on_hand", "stock_available"
    skus = [dict(zip(field_names, option)) for option in options]
    return {"product_id": product_id, "status": status, "sku_options": skus}


@pytest.fixture
def folder(inputs):
    """Write inputs where order 1 references a PO split into overdue, late and undated parts."""
    return inputs(
        sales_orders=[
            make_sales_order(
                1,
                line("a", 5, "po 1", qty_shipped=1, holding_qty=1),
                delivery_eta=days_ago(2),
            ),
            make_sales_order(
                2,
                line("a", 0),
                line("a", 1, " - "),
                stage=PO_PENDING,
                delivery_eta=days_ago(0.4),
            ),
            make_sales_order(
                3, line("miscitem", 1, "PO-2"), line("b", None), stage=BACKORDER
            ),
            make_sales_order(4, line("a", 1), status="approved"),
            make_sales_order(5, line("a", 1), dispatched_at=days_ago(1)),
        ],
        purchase_orders=[
            make_purchase_order(
                11, "PO-1", days_ago(3), line_items=[line("a", 4), line("a", -9)]
            ),
            make_purchase_order(12, "(po1)", days_ago(-5)),
            make_purchase_order(13, "PO\t1", None),
            make_purchase_order(20, "PO-2", days_ago(9)),
            make_purchase_order(30, "", days_ago(-1)),
            make_purchase_order(
                40,
                "PO-1",
                days_ago(-50),
                received_at=days_ago(1),
                line_items=[line("a", 99)],
            ),
        ],
        product_options=[
            make_public_product(
                1, ("a", 2, -7), ("a", None, None), ("miscitem", 5, -5)
            ),
            make_public_product(2, ("a", 9, -99), status="Inactive"),
        ],
    )


def test_backorder_exceptions_sets_flags_and_writes_reports(spark, folder, settings):
    result = backorders.backorder_exceptions(spark, folder, settings)
    flags_by_order = {
        row.order_id: {flag for flag in FLAGS if row[flag]} for row in result.collect()
    }
    assert flags_by_order == {1: set(FLAGS), 2: {"no_eta", "in_stock"}, 3: set()}
    for flag in FLAGS:
        report_rows = read_report_rows(
            settings.output_dir, f"backorder_exceptions_{flag}"
        )
        assert {int(row["order_id"]) for row in report_rows} == {
            order_id for order_id in flags_by_order if flag in flags_by_order[order_id]
        }
    assert len(read_report_rows(settings.output_dir, "open_purchase_orders")) == 5
    assert len(read_report_rows(settings.output_dir, "sku_stock")) == 3


def test_line_appears_once_per_matching_purchase_order(spark, folder):
    with_eta_df = backorders.backorders_with_eta(spark, folder)
    assert collect_by_key(with_eta_df, "po_id", "customer_eta") == {
        11: "01/07/2024",
        12: "09/07/2024",
    }
    without_eta_df = backorders.backorders_without_eta(spark, folder)
    assert collect_tuples(
        without_eta_df, "order_id", "line_no", "typed_ref", "po_id"
    ) == [
        (1, 1, "po 1", 13),
        (2, 2, " - ", None),
    ]


def test_finds_items_missing_from_referenced_purchase_order(spark, inputs):
    lines = [
        line(code, 1, "PO-1")
        for code in ("first part", "second part", "cancelled", "miscitem")
    ]
    folder = inputs(
        sales_orders=[make_sales_order(1, *lines, line("no such order", 1, "PO-9"))],
        purchase_orders=[
            make_purchase_order(
                1,
                "PO-1",
                None,
                line_items=[line("first part", 1), line("cancelled", 0)],
            ),
            make_purchase_order(2, "po 1", None, line_items=[line("second part", 1)]),
        ],
    )
    assert collect_tuples(backorders.backorders_not_on_po(spark, folder), "code") == [
        ("cancelled",)
    ]


def test_lateness_is_measured_in_calendar_days(spark, folder):
    past_promise_df = backorders.backorders_past_promise(spark, folder)
    assert collect_tuples(
        past_promise_df, "order_id", "promised_date", "overdue_days"
    ) == [(1, date(2024, 6, 29), 2)]
    overdue_df = backorders.backorders_overdue_po(spark, folder)
    assert collect_by_key(overdue_df, "po_id", "overdue_days") == {11: -1}
    assert collect_by_key(
        backorders.backorders_late_po(spark, folder), "po_id", "days_late"
    ) == {12: 7}


def test_shortfall_and_stock_on_hand(spark, folder):
    shortfall_df = backorders.backorder_shortfall(spark, folder)
    assert collect_tuples(
        shortfall_df, "order_id", "bo_qty", "option_no", "incoming", "qty_to_order"
    ) == [(1, 3, 1, 4, 3)]
    on_hand_df = backorders.backorders_with_stock(spark, folder)
    assert collect_by_key(on_hand_df, "order_id", "stock_on_hand") == {1: 2, 2: 2}


def test_purchase_order_snapshot_serializes_lines_as_json(spark, folder, settings):
    result = orders.open_purchase_orders(spark, folder, settings)
    assert collect_by_key(result, "po_id", "po_key", "line_count", "ordered_qty")[
        11
    ] == ("po1", 2, 4)
    rows_by_po_id = {
        row["po_id"]: row
        for row in read_report_rows(settings.output_dir, "open_purchase_orders")
    }
    assert (
        rows_by_po_id["11"]["line_items"]
        == '[{"code":"a","qty":4.0},{"code":"a","qty":-9.0}]'
    )


def test_stock_is_allocated_in_fifo_order(spark, inputs):
    folder = inputs(
        products=[
            {"code": "a", "soh": 3, "incoming": 4},
            {"code": "b", "soh": -5, "incoming": 1},
        ],
        sales_orders=[
            make_sales_order(1, line("a", 1)),
            make_sales_order(
                2, line("a", 4), line("unknown", 1), created_at=days_ago(1)
            ),
            make_sales_order(
                3, line("a", 2), line("a", 2), line("b", 2), created_at=days_ago(2)
            ),
        ],
    )
    assert collect_tuples(backorders.backorder_allocation(spark, folder)) == [
        (1, 1, "a", 4, 1, 0, 0, 1),
        (2, 1, "a", 3, 4, 0, 3, 1),
        (3, 1, "a", 1, 2, 2, 0, 0),
        (3, 2, "a", 2, 2, 1, 1, 0),
        (3, 3, "b", 1, 2, 0, 1, 1),
    ]


def test_held_stock_is_attributed_to_distribution_branch(spark, inputs, settings):
    held_line = line("a", 1, holding_qty=1)
    branches_by_order = {1: (5, 0), 2: (5, 3), 3: (5, None), 4: (77, 0)}
    branch_names = [(5, "Main"), (5, "Old name"), (3, "Hill")]
    folder = inputs(
        sales_orders=[
            make_sales_order(
                order_id,
                held_line,
                line("b", 1),
                status="VOID",
                branch_id=branch_id,
                distribution_branch_id=distribution_branch_id,
            )
            for order_id, (
                branch_id,
                distribution_branch_id,
            ) in branches_by_order.items()
        ],
        lookups=[
            {"list_name": "branch", "branch_id": branch_id, "entry": name}
            for branch_id, name in branch_names
        ],
    )
    result = orders.on_hold_by_branch(spark, folder, settings)
    assert collect_by_key(result, "order_id", "branch_id", "branch_name") == {
        1: (5, "Main"),
        2: (3, "Hill"),
        3: (None, None),
        4: (77, None),
    }
    report_rows = read_report_rows(settings.output_dir, "on_hold_by_branch")
    assert [row["order_id"] for row in report_rows] == ["2", "1", "3", "4"]


def test_pending_orders_without_lines_are_included(spark, inputs):
    pending_orders = [
        make_sales_order(
            1,
            line("a", 0, qty_shipped=1),
            stage=PENDING_ACTION,
            dispatched_at=days_ago(1),
        ),
        make_sales_order(2, stage=PENDING_ACTION, status="Approved"),
        make_sales_order(3, line("a", 1), stage=PENDING_ACTION.lower()),
    ]
    result = orders.pending_action_lines(spark, inputs(sales_orders=pending_orders))
    assert collect_tuples(result, "order_id", "line_no", "bo_qty") == [
        (1, 1, -1),
        (2, 0, None),
    ]


def test_unpaid_orders_by_segment(spark, inputs, settings):
    overrides_by_ref = {
        "blank": {},
        "trade": {
            "company": "Trade Co",
            "stage": "New",
            "paid_html": "<b>PAID: 99.5%</b>",
        },
        "new": {"company": "trade co", "stage": "New"},
        "paid": {"paid_html": "PAID: 100%"},
        "booked": {"invoice": "Imported"},
        "free": {"total_incl": 0},
    }
    folder = inputs(
        order_list=[
            {"order_ref": ref, "total_incl": 10, **overrides}
            for ref, overrides in overrides_by_ref.items()
        ],
        so_lines=[{"order_ref": "trade"}],
        lookups=[
            {"list_name": "wholesaler", "entry": company}
            for company in ("Trade Co", "Trade Co", None)
        ],
    )
    result = orders.unpaid_orders(spark, folder, settings)
    assert collect_by_key(result, "order_ref", "segment", "paid_pct", "qty_moved") == {
        "blank": ("other", 0, None),
        "trade": ("wholesaler", 99.5, 0),
    }
    (wholesaler_row,) = read_report_rows(
        settings.output_dir, "unpaid_orders_wholesaler"
    )
    assert wholesaler_row["order_ref"] == "trade" and "sales_creator" in wholesaler_row


def test_ageing_buckets_sum_to_total(spark, inputs):
    dates = {10**power: days_ago(days) for power, days in enumerate([30, 31, 180, 181])}
    date_strings = {
        total: datetime.strftime(created_at, " %d/%m/%Y 23:59")
        for total, created_at in dates.items()
    }
    order_rows = [
        {
            "order_ref": "o",
            "total_incl": 2 * total,
            "paid_html": "PAID: 50%",
            "created_text": text,
        }
        for total, text in {**date_strings, 10000: "last week"}.items()
    ]
    result = orders.receivables_ageing(spark, inputs(order_list=order_rows))
    assert collect_tuples(result) == [("", 5, 11111, 1, 10, 100, 1000, 10000)]


def test_overdue_reports_are_sorted_by_earliest_promised_date(spark, inputs, settings):
    ages = [9, 30, 3, 14, 5]
    overdue_orders = [
        make_sales_order(age, line("a", 1, "PO-1"), delivery_eta=days_ago(age))
        for age in ages
    ]
    folder = inputs(
        sales_orders=overdue_orders,
        purchase_orders=[make_purchase_order(1, "PO-1", days_ago(1))],
    )
    backorders.backorder_exceptions(spark, folder, settings)
    for flag in ("past_promise", "overdue_po", "late_po"):
        report_rows = read_report_rows(
            settings.output_dir, f"backorder_exceptions_{flag}"
        )
        assert [int(row["order_id"]) for row in report_rows] == sorted(
            ages, reverse=True
        )
