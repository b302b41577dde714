"""Test supplier feeds, the vendor stock report and receipts against hand-computed results."""

from datetime import date

import pytest

from stockwright.plans import loads, suppliers
from stockwright.settings import DEFAULTS
from stockwright.sources import merges
from stockwright.sources.tables import read_table
from tests.support import (
    days_ago,
    collect_by_key,
    make_download,
    make_feed_row,
    read_report_rows,
    collect_tuples,
)

IN_STOCK = DEFAULTS.in_stock_message
ENQUIRE = DEFAULTS.enquire_message


@pytest.fixture
def folder(inputs):
    catalogue = [
        ("same", "S", "A-1", IN_STOCK),
        ("mixed", "S", "B-1", None),
        ("gone", "S", "C-1", IN_STOCK),
        ("blank", "S", " ", None),
        ("silent", "T", "A-1", ENQUIRE),
    ]
    columns = "code", "supplier", "supplier_code", "stock_status_out"
    return inputs(
        products=[
            {**dict(zip(columns, row)), "description": row[0]} for row in catalogue
        ],
        supplier_feeds=[
            make_feed_row("a1", "3", brand="Kamo"),
            make_feed_row("b 1", "0", brand="Kamo"),
            make_feed_row("B/1", "1", brand="Kamo"),
            make_feed_row("C-1", "3", brand="kamo"),
            make_feed_row("-", "3", brand="Kamo"),
            make_feed_row("A-1", "3", supplier="T", feed_date=date(2024, 6, 30)),
        ],
        lookups=2 * [{"list_name": "feed_brand", "entry": "S", "detail": "Kamo"}],
    )


def test_in_stock_rule_depends_on_feed_layout(spark, inputs):
    cases = {
        (1, " 2.5 "): (2.5, IN_STOCK),
        (4, "-3"): (-3, ENQUIRE),
        (5, "10+"): (None, ENQUIRE),
        (2, "10+"): (10, IN_STOCK),
        (6, "-3"): (3, IN_STOCK),
        (6, None): (None, ENQUIRE),
        (3, "AVAILABLE"): (None, IN_STOCK),
        (3, "Available"): (None, ENQUIRE),
        (3, "7"): (None, ENQUIRE),
    }
    rows = [make_feed_row(str(case), case[1], layout=case[0]) for case in cases]
    result_df = suppliers.supplier_feed_messages(spark, inputs(supplier_feeds=rows))
    assert collect_by_key(result_df, "stock_code", "units", "message") == {
        str(k): v for k, v in cases.items()
    }


def test_availability_returns_one_row_per_match(spark, folder, settings):
    result_df = suppliers.supplier_availability(spark, folder, settings)
    assert collect_tuples(result_df, "code", "message", "changed") == [
        ("blank", "", False),
        ("gone", "", True),
        ("mixed", IN_STOCK, True),
        ("mixed", ENQUIRE, True),
        ("same", IN_STOCK, False),
    ]
    assert len(read_report_rows(settings.output_dir, "stock_message_changes")) == 3


def test_stock_message_merge_is_idempotent_and_preserves_other_columns(
    spark, folder, settings
):
    output_dir = settings.output_dir
    catalogue_table = merges.catalogue_table(
        spark, f"{output_dir}/catalogue/report_date={settings.today}"
    )
    log_table = merges.message_log_table(spark, f"{output_dir}/stock_message_log")
    for _ in range(2):
        assert collect_tuples(loads.stock_message_merge(spark, folder, settings)) == [
            ("blank", None, False),
            ("gone", "", True),
            ("mixed", IN_STOCK, True),
            ("same", IN_STOCK, False),
            ("silent", ENQUIRE, False),
        ]
        assert collect_tuples(log_table.read().drop("changed_at")) == [
            ("gone", IN_STOCK, ""),
            ("mixed", "", IN_STOCK),
        ]
        products_df = read_table(spark, folder, "products").drop("stock_status_out")
        assert collect_tuples(
            catalogue_table.read().drop("stock_status_out")
        ) == collect_tuples(products_df)


def test_vendor_report_preserves_row_order_and_does_not_sum_ambiguous_skus(
    spark, inputs, settings
):
    catalogue = [
        ("Skavo-Rin\n", "one", 4),
        ("SKAVORIN", "two", 1),
        ("skavorin", "two", 2),
    ]
    catalogue.append(("Other", "one", 9))
    input_dir = inputs(
        products=[
            {"code": str(n), "brand": brand, "supplier_code": sku, "soh": soh}
            for n, (brand, sku, soh) in enumerate(catalogue)
        ],
        downloads=[
            make_download(
                1, "template", 'Product name,SKU\nx,two\n\n"y, z",one\nw,ONE\nv,\n'
            )
        ],
    )
    assert collect_tuples(
        suppliers.vendor_stock_report(spark, input_dir, settings).drop("download_id")
    ) == [
        (1, "two", "x", 2, None, None),
        (2, "one", "y, z", 1, 0, 4),
        (3, "ONE", "w", 0, None, None),
        (4, None, "v", 0, None, None),
    ]
    report_rows = read_report_rows(settings.output_dir, "vendor_stock_report")
    assert [row["record_no"] for row in report_rows] == ["1", "2", "3", "4"]
    assert [
        row["sku"]
        for row in read_report_rows(settings.output_dir, "vendor_ambiguous_skus")
    ] == ["two"]


def test_receipts_are_sorted_numerically_by_style_code(spark, inputs, settings):
    styles = {"nine": "9", "ten": " 10 ", "word": "NEW"}
    days_since_receipt = {"unknown": 0, "word": 1, "nine": 7.9, "ten": -1, "too old": 8}
    input_dir = inputs(
        products=[
            {"code": code, "style_code": style} for code, style in styles.items()
        ],
        po_lines=[
            {
                "po_ref": "p",
                "item_code": code,
                "qty": 1,
                "received_at": days_ago(age_days),
            }
            for code, age_days in days_since_receipt.items()
        ],
    )
    suppliers.recent_receipts(spark, input_dir, settings)
    report_rows = read_report_rows(settings.output_dir, "recent_receipts")
    assert [row["item_code"] for row in report_rows] == [
        "ten",
        "nine",
        "unknown",
        "word",
    ]
    bad_styles = read_report_rows(settings.output_dir, "bad_style_codes")
    assert bad_styles == [{"item_code": "word", "style_code": "NEW"}]


def test_lead_time_percentiles_are_not_interpolated(spark, inputs):
    def make_po_line(code, age_days, lead_days):
        timestamps = {
            "created_at": days_ago(age_days),
            "received_at": (
                None if lead_days is None else days_ago(age_days - lead_days)
            ),
        }
        return {"po_ref": "p", "item_code": code, "qty": 1, **timestamps}

    lines = [
        make_po_line("a", 100, lead_days)
        for lead_days in (1, 1, 1, 2, 2.5, 4, 4, 4, 10, 70.5, -1)
    ]
    lines += [make_po_line("a", age_days, None) for age_days in (-3, 10, 10.5)] + [
        make_po_line("b", 5, None)
    ]
    input_dir = inputs(
        po_lines=lines,
        products=[{"code": code, "supplier": code.upper()} for code in "ab"],
    )
    assert collect_tuples(suppliers.supplier_lead_times(spark, input_dir)) == [
        ("A", 10, 10, 2.5, 10, 3, 1)
    ]
