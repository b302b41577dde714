"""Tests for demand, overstock, replenishment and transfers, with hand-calculated expectations."""

from dataclasses import replace
from datetime import date

from stockwright.plans import demand, inventory
from stockwright.settings import DeliveryAddress
from tests.support import (
    days_ago,
    collect_by_key,
    make_download,
    get_file_mtimes,
    read_report_rows,
    collect_tuples,
    make_sales_line,
)


def make_steady_sales(code):
    """Build sales of 10, 20 and 30 units in the three buckets, plus a sale outside the window."""
    return [
        make_sales_line(code, qty, age)
        for qty, age in [(10, 30), (12, 31), (8, 90), (30, 180), (99, 181)]
    ]


def make_stock_turn_entry(brand, months):
    return {"list_name": "stock_turn", "entry": brand, "turn_months": months}


def test_sales_velocity(spark, inputs):
    lines = [
        *make_steady_sales("a"),
        make_sales_line("b", 2, -1),
        make_sales_line("b", -3, 5),
        make_sales_line("c", None, 7),
    ]
    lines += [
        make_sales_line(None, 1, 1),
        {"order_ref": "undated", "item_code": "d", "qty": 1},
    ]
    assert collect_tuples(demand.sales_velocity(spark, inputs(so_lines=lines))) == [
        ("a", 10.0, 30.0, 60.0, 17.0, 10.0, 30),
        ("b", -1.0, -1.0, -1.0, -0.5, -0.17, -1),
        ("c", 0.0, 0.0, 0.0, 0.0, 0.0, 7),
    ]


def test_sales_trend_window_ends_at_latest_sale_across_all_lines(spark, inputs):
    lines = [
        make_sales_line(None, 1, 10),
        make_sales_line("a", 1, 39),
        make_sales_line("a", 2, 40),
        make_sales_line("a", 4, 178),
        make_sales_line("b", 1, 179),
    ]
    assert collect_tuples(demand.sales_trend(spark, inputs(so_lines=lines))) == [
        ("a", 4, 0, 0, 0, 2, 1)
    ]


def test_discount_rate_subtracts_discounts_on_returns(spark, inputs):
    lines = [
        make_sales_line("a", 3, unit_price=100, discount=30),
        make_sales_line("a", -1, unit_price=100, discount=10),
        make_sales_line("free", 1, unit_price=0, discount=5),
    ]
    result = demand.discount_rate(spark, inputs(so_lines=lines))
    assert collect_tuples(result) == [("a", 200.0, 20.0, 0.1), ("free", 0.0, 5.0, 0.0)]


def test_backfill_writes_point_in_time_snapshots_for_missing_dates(
    spark, inputs, settings
):
    first = date(2024, 6, 29)
    second = date(2024, 6, 30)
    third = date(2024, 7, 1)
    folder = inputs(
        so_lines=[
            make_sales_line("a", 1, 0.5),
            make_sales_line("a", 10, 31),
            make_sales_line("a", 100, 182),
        ]
    )
    demand.sales_report_backfill(spark, folder, settings, second, second)
    initial_mtimes = get_file_mtimes(settings.output_dir)

    result = demand.sales_report_backfill(spark, folder, settings, first, third)
    assert initial_mtimes.items() < get_file_mtimes(settings.output_dir).items()
    assert collect_by_key(result, "report_date", "sales_30", "sales_180") == {
        first: (10, 110),
        second: (10, 10),
        third: (1, 11),
    }

    corrected_folder = inputs(so_lines=[make_sales_line("a", 7, 5)])
    demand.sales_report_backfill(
        spark, corrected_folder, settings, second, second, redo=True
    )
    result = demand.sales_report_backfill(
        spark, corrected_folder, settings, first, third
    )
    assert collect_by_key(result, "report_date", "sales_180") == {
        first: 110,
        second: 7,
        third: 11,
    }


def test_overstock_report(spark, inputs, settings):
    stock = {"excess": 100, "on target": 51, "short": 17, "dead": 7}
    products = [
        {"code": code, "brand": "Ka-Mo", "stock_avail": n, "soh": n}
        for code, n in stock.items()
    ]
    products += [
        {"code": "no turn", "brand": " ", "stock_avail": 34},
        {"code": "sold out"},
    ]
    folder = inputs(
        products=products,
        so_lines=[
            sale
            for code in ("excess", "on target", "short", "no turn")
            for sale in make_steady_sales(code)
        ],
        po_lines=[{"po_ref": "p", "item_code": "dead", "created_at": days_ago(400)}],
        lookups=[
            make_stock_turn_entry("KA MO", 3),
            make_stock_turn_entry("kamo", 5),
            make_stock_turn_entry("ka_mo", 1),
            make_stock_turn_entry("-", 9),
        ],
    )
    result = inventory.overstock_report(spark, folder, settings)
    assert collect_by_key(
        result, "code", "cover", "turn_months", "qty_to_clear", "qty_to_clear_simple"
    ) == {
        "excess": (5.88, 3, 49, 70),
        "on target": (3, 3, 51, 21),
        "short": (1, 3, -34, -13),
        "dead": (0, 3, 7, 7),
        "no turn": (2, 0, 34, 34),
    }
    rows = read_report_rows(settings.output_dir, "overstock_report")
    assert [row["code"] for row in rows] == [
        "no turn",
        "dead",
        "short",
        "on target",
        "excess",
    ]
    assert [row["days_since_purchase"] for row in rows[:2]] == ["180", "400"]
    assert {"rrp_margin", "tier1", "tier3", "days_since_sale"} <= set(rows[0])
    assert spark.read.parquet(f"{settings.output_dir}/stock_cover").count() == len(
        products
    )


def test_stock_cover_is_null_when_returns_exactly_offset_weighted_sales(spark, inputs):
    folder = inputs(
        products=[{"code": "a", "stock_avail": 5}],
        so_lines=[make_sales_line("a", -2, 40), make_sales_line("a", 3, 100)],
        po_lines=[
            {"po_ref": "p", "item_code": "a", "created_at": days_ago(3), "qty_moved": 0}
        ],
    )
    assert collect_tuples(inventory.stock_cover(spark, folder)) == [
        ("a", None, 30.0, 40, None)
    ]


def test_reorder_report(spark, inputs, settings):
    folder = inputs(
        products=[
            {
                "code": "a",
                "brand": "Kamo",
                "supplier": "Zed",
                "stock_avail": 5,
                "incoming": 10,
            },
            {"code": "box", "brand": "Packaging", "supplier": "Abe"},
            {"code": "returned"},
            {"code": "miscitem"},
        ],
        so_lines=[
            *make_steady_sales("a"),
            make_sales_line("box", 1),
            make_sales_line("returned", -1),
            make_sales_line("miscitem", 1),
        ],
        po_lines=[
            {"po_ref": "p", "item_code": "a", "created_at": days_ago(50), "qty": 4}
        ],
        lookups=[
            make_stock_turn_entry("kamo", 3),
            {"list_name": "supplier_type", "entry": "Zed", "detail": "Local"},
        ],
    )
    assert collect_tuples(inventory.reorder_report(spark, folder, settings)) == [
        ("a", "Zed", "Local", 10, 30, 60, -5, 15, 45, 17, 51),
        ("box", "Abe", None, 1, 1, 1, 1, 1, 1, 0.5, None),
    ]
    first_row, _ = read_report_rows(settings.output_dir, "reorder_report")
    expected = {
        "code": "a",
        "ordered_30": "0.0",
        "ordered_90": "4.0",
        "t60": "22.0",
        "cover": "0.29",
    }
    assert expected.items() <= first_row.items()
    assert {"discount_rate", "special_status", "rrc", "rrp_margin"} <= set(first_row)


def test_draft_purchase_orders_are_numbered_by_supplier_type_then_name(
    spark, inputs, settings
):
    suppliers = {
        "1": "Zed",
        "2": None,
        "3": "abe",
        "4": "Zed",
        "5": "Bo",
        "6": None,
        "7": "",
    }
    folder = inputs(
        products=[{"code": code, "supplier": name} for code, name in suppliers.items()],
        so_lines=[make_sales_line(code, 1) for code in suppliers],
        lookups=[{"list_name": "supplier_type", "entry": "Zed", "detail": "Overseas"}],
    )
    settings = replace(settings, delivery=DeliveryAddress(city="Harbourtown"))
    result = inventory.draft_purchase_orders(spark, folder, settings)
    assert collect_by_key(result.drop("code").distinct(), "po_ref", "supplier") == {
        "PO-100000": "Zed",
        "PO-100001": "",
        "PO-100002": "Bo",
        "PO-100003": "abe",
        "PO-100004": None,
    }
    rows = read_report_rows(settings.output_dir, "draft_purchase_orders")
    assert "".join(row["code"] for row in rows) == "1475326"
    assert (rows[0]["delivery_city"], rows[0]["need_1m"]) == ("Harbourtown", "1.0")


def test_branch_transfers(spark, inputs, settings):
    stock = {
        "2": (2, 0),
        "6": (6, -4),
        "10": (10, 0),
        "out": (0, 6),
        "kept": (0, 6),
        "both": (2, 1),
    }
    sheet = "<table><tr><th>A<tr><td>Code<tr><td> kept <tr><td>10<tr><td></table>"
    folder = inputs(
        products=[
            {"code": code, "product_name": code, "stock_avail": 2} for code in stock
        ],
        branch_stock=[
            {"code": code, "branch_id": branch, "available": available}
            for code, quantities in stock.items()
            for branch, available in zip((3, 5), quantities)
        ],
        so_lines=[
            make_sales_line("out", 1, branch="Hillside Branch"),
            make_sales_line(
                "out", 2, branch="Harbour Branch", freight="Click & Collect - Hillside"
            ),
            make_sales_line("out", 4, 89.9),
            make_sales_line("out", 8, 90),
        ],
        downloads=[make_download(1, "sheet", sheet), make_download(2, "sheet", None)],
    )
    result = inventory.branch_transfers(spark, folder, settings)
    assert collect_by_key(
        result, "code", "direction", "qty", "sat_sales", "main_sales"
    ) == {
        "2": ("to_main", 1, 0, 0),
        "6": ("to_main", 4, 0, 0),
        "10": ("to_main", 7, 0, 0),
        "out": ("to_satellite", 2, 3, 4),
    }
    to_main_rows = read_report_rows(settings.output_dir, "transfers_to_main")
    assert [row["code"] for row in to_main_rows] == ["10", "2", "6"]


def test_stock_summary_rolls_up_at_every_grain(spark, inputs):
    products = [
        {"code": "a", "supplier": "S", "brand": "Ka-Mo", "soh": 2, "cost_price": 10},
        {"code": "b", "supplier": "S", "brand": "KAMO", "soh": 1, "cost_price": 5},
        {"code": "c", "soh": 4},
        {"code": "d", "soh": 0, "cost_price": 99},
    ]
    folder = inputs(
        products=products, so_lines=[make_sales_line("a", 1), make_sales_line("b", -1)]
    )
    assert collect_tuples(inventory.brand_stock_summary(spark, folder)) == [
        ("all", None, None, 3, 7, 25, 2, 5),
        ("brand", "", "", 1, 4, 0, 1, 0),
        ("brand", "S", "kamo", 2, 3, 25, 1, 5),
        ("supplier", "", None, 1, 4, 0, 1, 0),
        ("supplier", "S", None, 2, 3, 25, 1, 5),
    ]
