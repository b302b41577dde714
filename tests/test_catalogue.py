"""Tests for web listings, audits and sales analyses, with hand-calculated expected results."""

from stockwright.plans import catalogue, sales
from tests.support import (
    days_ago,
    collect_by_key,
    make_kit,
    read_report_rows,
    collect_tuples,
    make_sales_line,
)


def test_listing_backlog_and_listed_products_reports(spark, inputs, settings):
    products = [
        {"code": "unknown stock", "incoming": 5},
        {"code": "on the way", "soh": 0, "incoming": 5, "description": ""},
        {"code": "in stock", "soh": 0.5},
        {"code": "described", "description": " ", "product_name": "Demo"},
        {"code": "skipped"},
    ]
    exclusions = [
        {"list_name": "listing_exclusion", "entry": entry}
        for entry in ("skipped", None)
    ]
    catalogue.listing_backlog(
        spark, inputs(products=products, lookups=exclusions), settings
    )
    backlog = read_report_rows(settings.output_dir, "listing_backlog")
    assert [(row["listing_priority"], row["code"]) for row in backlog] == [
        ("1", "in stock"),
        ("2", "on the way"),
        ("3", "unknown stock"),
    ]
    (listed_row,) = read_report_rows(settings.output_dir, "listed_products", day=None)
    assert (listed_row["code"], listed_row["description"]) == ("described", " ")
    catalogue.listed_products(spark, inputs(), settings)
    assert read_report_rows(settings.output_dir, "listed_products", day=None) == []


def test_duplicates_are_grouped_transitively_across_match_keys(spark, inputs):
    products = [
        {"code": "d", "comparison_name": "Lens", "soh": 1},
        {"code": "c", "comparison_name": "Lens", "competitor_url": "page"},
        {
            "code": "b",
            "competitor_url": "page",
            "supplier": "S",
            "supplier_code": "A-1",
            "soh": 2,
        },
        {"code": "e", "supplier": "S", "supplier_code": "a 1"},
        {
            "code": "apart",
            "supplier": "T",
            "supplier_code": "A-1",
            "comparison_name": "page",
        },
        {"code": "blank 1", "supplier_code": "A-1", "comparison_name": ""},
        {"code": "blank 2", "supplier_code": "A-1", "comparison_name": ""},
    ]
    result_df = catalogue.duplicate_product_groups(spark, inputs(products=products))
    assert collect_tuples(result_df) == [(code, "b", 4, 3) for code in "bcde"]


def test_unknown_code_audit_suggests_likely_product(spark, inputs):
    folder = inputs(
        products=[{"code": "AB-1"}, {"code": "ab-1 "}],
        so_lines=[
            make_sales_line(code, 1) for code in ("AB-1", " ab-1", " ab-1", None)
        ],
        kits=[make_kit(1, "k", ("AB1", 1))],
    )
    assert collect_tuples(catalogue.unknown_code_audit(spark, folder)) == [
        ("kits", "AB1", 1, None),
        ("so_lines", " ab-1", 2, "AB-1"),
    ]


def test_reconciliation_distinguishes_missing_code_from_zero_stock(spark, inputs):
    folder = inputs(
        products=[{"code": "agreed"}, {"code": "oversold"}],
        branch_stock=2 * [{"code": "oversold", "branch_id": 9, "available": -1}],
    )
    assert collect_tuples(catalogue.stock_reconciliation(spark, folder)) == [
        ("oversold", 0, None, -2, 2)
    ]


def test_item_on_abc_class_boundary_gets_lower_class(spark, inputs):
    prices = {
        "a": 0.7,
        "b": 0.1,
        "c": 0.1,
        "d": 0.05,
        "e": 0.05,
        "miscitem": 9,
        "free": 0,
    }
    sales_lines = [
        make_sales_line(code, 1, unit_price=price) for code, price in prices.items()
    ]
    assert collect_by_key(
        sales.abc_classes(spark, inputs(so_lines=sales_lines)),
        "item_code",
        "sales_rank",
        "abc_class",
    ) == {
        "a": (1, "A"),
        "b": (2, "A"),
        "c": (3, "B"),
        "d": (4, "B"),
        "e": (5, "C"),
    }


def test_active_promotion_uses_baseline_period_of_equal_length(spark, inputs):
    promotion_days = {"running": 30, "unsold": 2, "clearance": 999}
    folder = inputs(
        products=[
            {"code": code, "special_start": days_ago(5), "special_days": days}
            for code, days in promotion_days.items()
        ],
        so_lines=[
            make_sales_line("running", qty, age, unit_price=2)
            for qty, age in [(100, 0), (6, 5), (1, 5.1), (3, 10), (100, 10.1)]
        ],
    )
    assert collect_tuples(sales.promotion_uplift(spark, folder)) == [
        ("running", 5, 6, 4, 12, 8, 0.5),
        ("unsold", 2, 0, 0, 0, 0, None),
    ]


def test_basket_pairs_count_distinct_orders(spark, inputs):
    baskets = ["abc", "abcc", "cba", "ad", "ad", "e"]
    folder = inputs(
        so_lines=[
            make_sales_line(code, 1, order_ref=str(n))
            for n, items in enumerate(baskets)
            for code in items
        ],
        kits=[make_kit(1, "k", ("a", 1), ("b", 0)), make_kit(2, "k", ("c", 1))],
    )
    assert collect_tuples(sales.basket_pairs(spark, folder)) == [
        ("a", "b", 3, 5, 3, 1.2, True),
        ("a", "c", 3, 5, 3, 1.2, False),
        ("b", "c", 3, 3, 3, 2.0, False),
    ]
