"""Test promotions, costs, margins and price lists against hand-calculated results."""

import pytest

from stockwright.plans import pricing
from tests.support import days_ago, collect_by_key, read_report_rows, collect_tuples


def test_unexpired_special_is_current_even_before_start_date(spark, inputs):
    start_times = {
        "over": days_ago(10, seconds=1),
        "last moment": days_ago(10),
        "future": days_ago(-8.5),
        "none": None,
    }
    products = [
        {"code": code, "special_start": start, "special_days": 10}
        for code, start in start_times.items()
    ]
    result = pricing.margin_check(spark, inputs(products=products))
    assert collect_by_key(result, "code", "special_ends_in", "special_status") == {
        "over": (0, "No Special"),
        "last moment": (1, "Current Special"),
        "future": (19, "Current Special"),
        "none": (None, "No Special"),
    }


def test_replacement_cost_and_margins(spark, inputs):
    base_product = {
        "cost_price": 100,
        "retail_price": 230,
        "special_price": 184,
        "scan_value": 10,
        "soh": 3,
    }
    products = [
        {
            **base_product,
            "code": "promoted",
            "rebate": 0.9,
            "scan_end": days_ago(0),
            "special_start": days_ago(0),
        },
        {**base_product, "code": "plain", "rebate": 0, "scan_end": days_ago(seconds=1)},
        {"code": "blank"},
    ]
    assert collect_tuples(
        pricing.effective_pricing(spark, inputs(products=products))
    ) == [
        ("blank", False, 0.0, 0.0, None, None, None, 0.0),
        ("plain", False, 230.0, 100.0, 0.5, 0.38, 0.5, 300.0),
        ("promoted", True, 184.0, 80.0, 0.6, 0.5, 0.5, 300.0),
    ]


@pytest.mark.parametrize("column", ["rebate", "scan_value"])
def test_margin_check_raises_on_nan_cost_adjustment(spark, inputs, column):
    with pytest.raises(Exception, match=f"{column} is not a number"):
        pricing.margin_check(
            spark, inputs(products=[{"code": "a", column: float("nan")}])
        )


def test_margin_report_includes_costs_stock_and_badges(spark, inputs, settings):
    product = {"code": "a", "cost_usd": 7, "custom_badge": "New"}
    pricing.margin_check(spark, inputs(products=[product]), settings)
    (row,) = read_report_rows(settings.output_dir, "margin_check")
    assert (row["cost_usd"], row["soh"], row["custom_badge"]) == ("7.0", "0.0", "New")


def test_clearance_prices_cover_available_stock_and_clearance_products(spark, inputs):
    base_product = {
        "retail_price": 230,
        "landed_cost": 100,
        "cost_price": 100,
        "stock_avail": 1,
    }
    products = [
        {**base_product, "code": "stocked"},
        {"code": "on clearance", "special_days": 999},
        {**base_product, "code": "sold out", "stock_avail": 0},
        {**base_product, "code": "box", "brand": "Packaging"},
        {**base_product, "code": "hired", "product_name": "Lens RENTL"},
        {**base_product, "code": "miscitem"},
    ]
    assert collect_tuples(
        pricing.clearance_prices(spark, inputs(products=products))
    ) == [
        ("on clearance", 0.0, 0.0, 0.0),
        ("stocked", 190.9, 152.95, 117.3),
    ]


def test_wholesale_price_list_is_sorted_by_brand_and_excludes_costs(
    spark, inputs, settings
):
    products = [
        {"code": "1", "wholesale_price": 5},
        {
            "code": "2",
            "wholesale_price": 5,
            "brand": "Zed",
            "product_name": 'Arm, 7"\nboxed',
        },
        {"code": "003", "wholesale_price": 5, "brand": "alpha"},
        {"code": "4", "wholesale_price": 0, "brand": "alpha"},
    ]
    pricing.wholesale_price_list(spark, inputs(products=products), settings)
    report_rows = read_report_rows(settings.output_dir, "wholesale_price_list")
    brand_code_pairs = [(row["brand"], row["code"]) for row in report_rows]
    assert brand_code_pairs == [("alpha", "003"), ("zed", "2"), ("", "1")]
    assert report_rows[1]["product_name"] == 'Arm, 7"\nboxed'
    assert not [
        column for column in report_rows[0] if "cost" in column or "soh" in column
    ]
