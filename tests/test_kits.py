"""Tests for the kit jobs, with hand-calculated expectations."""

import pytest

from stockwright.plans import kits
from tests.support import (
    days_ago,
    collect_by_key,
    make_kit,
    read_report_rows,
    collect_tuples,
    make_sales_line,
)


@pytest.fixture
def folder(inputs):
    special = {"special_price": 80, "special_start": days_ago(5.5), "special_days": 10}
    on_sale = {**special, "name_promo": "Sale"}
    return inputs(
        products=[
            {"code": "body", "retail_price": 100, "cost_price": 50, **on_sale},
            {"code": "bag", "retail_price": 50, "cost_price": 20, "name_promo": ""},
            {"code": "duo", "retail_price": 250},
            {"code": "bags", "retail_price": 140, **special},
            {"code": "by hand"},
        ],
        kits=[
            make_kit(1, "duo", ("body", 1), ("body", 1), ("bag", 1)),
            make_kit(2, "bags", ("retired", 1), ("bag", 3), ("bag", None), (None, 1)),
            make_kit(3, "by hand", ("body", 1), ("retired", 2)),
            make_kit(4, "not for sale", ("retired", 1)),
            {"kit_id": 5},
        ],
        lookups=[
            {"list_name": "kit_exclusion", "entry": "by hand"},
            {"list_name": "kit_exclusion"},
        ],
    )


def test_kit_repricing(spark, folder, settings):
    assert collect_tuples(kits.kit_repricing(spark, folder, settings)) == [
        (1, "duo", 250, 210, 120, 248, -2, 0.44, 208, 0.34, 5),
        (2, "bags", 150, 150, 60, 148, 8, 0.53, None, None, None),
    ]
    (due_row,) = read_report_rows(settings.output_dir, "kits_due_special")
    assert (due_row["kit_code"], due_row["new_start"]) == ("duo", "2024-07-01")
    assert due_row["is_on_special"] == "false"
    (regular_row,) = read_report_rows(settings.output_dir, "kits_regular")
    assert (regular_row["kit_code"], regular_row["kit_special_price"]) == (
        "bags",
        "80.0",
    )
    (promo_row,) = read_report_rows(settings.output_dir, "kit_promo_check")
    assert (promo_row["kit_code"], promo_row["component_promo"]) == ("duo", "Sale")
    inactive_rows = read_report_rows(settings.output_dir, "kits_inactive_components")
    assert [(row["kit_code"], row["component_no"]) for row in inactive_rows] == [
        ("bags", "1"),
        ("bags", "4"),
        ("by hand", "2"),
    ]


def test_kit_special_status_recommends_start_or_stop(spark, folder):
    result = kits.kit_special_status(spark, folder)
    assert collect_by_key(
        result, "kit_code", "active_count", "special_count", "advice"
    ) == {
        "duo": (3, 2, "start"),
        "bags": (2, 0, "stop"),
    }


def test_component_without_special_gets_sentinel_days_left(spark, folder):
    result = kits.kit_components(spark, folder).filter("kit_id = 2")
    assert collect_by_key(
        result, "component_no", "total_retail", "days_left", "on_special"
    ) == {
        1: (None, None, None),
        2: (150, 1500, False),
        3: (None, 1500, False),
        4: (None, None, None),
    }


def test_buildable_stock(spark, inputs):
    stock = [("a", 5, 4), ("a", 5, 3), ("a", 5, -9), ("b", 5, 2), ("b", 4, 50)]
    folder = inputs(
        kits=[
            make_kit(1, None, ("b", 1), ("a", 1), ("a", 2), ("c", 0)),
            make_kit(2, "empty"),
        ],
        branch_stock=[
            dict(zip(("code", "branch_id", "available"), row)) for row in stock
        ],
    )
    result = kits.kit_buildable_stock(spark, folder)
    assert collect_tuples(result) == [(1, 3, None, 0, "a"), (1, 5, None, 2, "a")]


def test_component_demand_uses_latest_bom_per_kit_code(spark, inputs):
    folder = inputs(
        kits=[
            make_kit(1, "k", ("old", 1)),
            make_kit(2, "k", ("a", 1), ("a", 2)),
            make_kit(3, "unsold", ("a", 1)),
        ],
        so_lines=[
            make_sales_line("k", 3),
            make_sales_line("k", -1),
            make_sales_line("k", 50, 181),
            make_sales_line("a", 5),
        ],
    )
    assert collect_tuples(kits.kit_component_demand(spark, folder)) == [
        ("a", 2, 5, 6, 11)
    ]


def test_kit_explosion_merges_boms_and_flags_cycles(spark, inputs):
    boms = [
        make_kit(1, "outer", ("inner", 2), ("screw", 1)),
        make_kit(2, "inner", ("screw", 3)),
        make_kit(3, "inner", ("plate", 1), ("outer", 0)),
        make_kit(4, "loop", ("loop", 1), ("screw", 1)),
    ]
    assert collect_tuples(kits.kit_explosion(spark, inputs(kits=boms))) == [
        ("inner", "plate", 1, 1, False),
        ("inner", "screw", 3, 1, False),
        ("loop", None, None, None, True),
        ("outer", "plate", 2, 2, False),
        ("outer", "screw", 7, 2, False),
    ]
