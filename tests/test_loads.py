"""Test raw file loads and order-independent merges. All files are synthetic."""

import itertools
import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from stockwright.operators import catalogue
from stockwright.plans import loads
from stockwright.plans.ingest import ingest
from stockwright.sources import exports, merges
from stockwright.sources.reports import CSV_DIALECT
from stockwright.sources.tables import SchemaError, read_table
from tests.support import (
    days_ago,
    collect_by_key,
    configured,
    make_download,
    create_input_df,
    plan_of,
    collect_tuples,
    sample,
)

SALES_HEADER = ",".join(exports.EXPORT_HEADERS["so_lines"].values())


def june_date(day):
    return date(2024, 6, day)


def make_catalogue_download(download_id, day, *records):
    body = "\n".join(["Code,Retail,Cost,Special Start", *records])
    return make_download(
        download_id, "catalogue", body, url=f"exports/catalogue-{day}-06-2024.csv"
    )


def make_stock_download(download_id, age_days, *records):
    body = json.dumps(
        [{"code": code, "branchId": 3, "available": qty} for code, qty in records]
    )
    return make_download(download_id, "stock", body, fetched_at=days_ago(age_days))


def read_ingested_table(spark, settings, name):
    return read_table(spark, f"{settings.output_dir}/tables/{settings.today}", name)


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_export_records_report_first_validation_error(spark, inputs):
    records = [
        "007,1.5,,29/02/2024",
        "a,nan",
        ",nan,1,",
        "b,nan,1,soon",
        "c,1,1,30/02/2024",
    ]
    result = loads.catalogue_export_load(
        spark, inputs(downloads=[make_catalogue_download(1, 31, *records)])
    )
    assert collect_tuples(
        result, "record_no", "export_date", "code", "special_start", "problem"
    ) == [
        (1, None, "007", date(2024, 2, 29), None),
        (2, None, "a", None, "field_count"),
        (3, None, None, None, "no_code"),
        (4, None, "b", None, "bad_number"),
        (5, None, "c", None, "bad_date"),
    ]


def test_reloading_export_date_overwrites_its_table_and_quarantine_rows(
    spark, inputs, settings
):
    initial_files = [
        make_catalogue_download(1, 27, "a,1,1,", "bad,x,1,"),
        make_catalogue_download(2, 28, "b,1,1,", "worse,x,1,"),
    ]
    for files in (initial_files, [make_catalogue_download(3, 28, "mended,1,1,")]):
        loads.catalogue_export_load(spark, inputs(downloads=files), settings)
    exports_df = spark.read.parquet(f"{settings.output_dir}/catalogue_exports")
    assert collect_by_key(exports_df, "code", "export_date") == {
        "a": june_date(27),
        "mended": june_date(28),
    }
    quarantine_df = spark.read.parquet(f"{settings.output_dir}/catalogue_quarantine")
    assert collect_tuples(quarantine_df, "url", "record_no", "problem") == [
        (initial_files[0]["url"], 2, "bad_number")
    ]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_price_history_is_independent_of_arrival_order(spark, tmp_path, order):
    batches = [
        [
            make_catalogue_download(1, 27, "a,10,5,", "b,1,1,"),
            make_catalogue_download(2, 30, "a,10.0,5,", "b,9,9,"),
        ],
        [make_catalogue_download(3, 28, "a,99,5,", "a,12,5,", "a,TBC,5,")],
        [make_catalogue_download(4, 30, "b,1,1,")],
    ]
    table = merges.price_history_table(spark, str(tmp_path))
    for index in (*order, order[0]):
        files_df = catalogue.select_export_files(
            create_input_df(spark, "downloads", batches[index])
        )
        merges.merge_catalogue_exports(table, files_df)
    assert collect_tuples(catalogue.build_price_versions(table.read())) == [
        ("a", june_date(27), june_date(28), 10, 5),
        ("a", june_date(28), june_date(30), 12, 5),
        ("a", june_date(30), None, 10, 5),
        ("b", june_date(27), None, 1, 1),
    ]


def test_reloading_stock_pages_adds_no_duplicates(spark, inputs, settings):
    pages = [
        make_stock_download(1, 0, ("a", 1), ("a", 1), (None, 1)),
        make_download(2, "stock", "[{"),
    ]
    loads.stock_pages_load(spark, inputs(downloads=pages), settings)
    result = loads.stock_pages_load(
        spark, inputs(downloads=[*pages, make_stock_download(3, 0, ("b", 0))]), settings
    )
    assert collect_tuples(result, "download_id", "record_no", "problem") == [
        (1, 1, None),
        (1, 2, None),
        (1, 3, "bad_record"),
        (2, 0, "bad_page"),
        (3, 1, None),
    ]
    quarantine = merges.stock_record_table(
        spark, f"{settings.output_dir}/stock_quarantine"
    )
    assert collect_tuples(quarantine.read(), "url") == [
        (page["url"],) for page in pages
    ]


def test_each_download_is_merged_once_even_without_output_rows(spark, inputs, tmp_path):
    table = merges.stock_record_table(spark, str(tmp_path))
    merged_batches = []
    for ids in ([1, 3], [1, 2, 3, 4], [4, 1]):
        downloads_df = read_table(
            spark,
            inputs(downloads=[make_stock_download(n, 0) for n in ids]),
            "downloads",
        )
        merges.merge_new_downloads(
            table, downloads_df, lambda _, batch_df: merged_batches.append(batch_df)
        )
    assert [collect_tuples(batch_df, "download_id") for batch_df in merged_batches] == [
        [(1,), (3,)],
        [(2,), (4,)],
    ]
    plan = plan_of(merged_batches[1])
    assert "GreaterThanOrEqual(download_id,2)" in plan
    assert "Exchange hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]


def test_stock_upsert_never_overwrites_newer_rows_with_stale_data(
    spark, inputs, settings
):
    initial_stock = [
        {"code": code, "branch_id": 3, "available": 1}
        for code in ("kept", "kept", "old", None)
    ]
    newer = make_stock_download(1, 1, ("old", 9), ("old", 0), ("new", -2))
    older = make_stock_download(2, 2, ("old", 5), ("new", 5), ("newest", 5))
    for page in (newer, older, make_stock_download(3, 0, ("newest", 6)), newer):
        folder = inputs(branch_stock=initial_stock, downloads=[page])
        result = loads.branch_stock_upsert(spark, folder, settings)
    assert collect_by_key(result, "code", "available", "outcome", "updated_at") == {
        "kept": (2, "kept", None),
        "old": (0, "updated", days_ago(1)),
        "new": (-2, "inserted", days_ago(1)),
        "newest": (6, "inserted", days_ago(0)),
    }


def test_orders_with_invalid_dates_are_quarantined_until_corrected(
    spark, inputs, settings
):
    def load_order(dispatched_text):
        order_rows = [
            {"order_ref": "a", "created_text": " ", "dispatched_text": dispatched_text}
        ]
        result = loads.order_list_load(spark, inputs(order_list=order_rows), settings)
        quarantine_df = spark.read.parquet(
            f"{settings.output_dir}/order_list_quarantine"
        )
        typed_df = spark.read.parquet(f"{settings.output_dir}/order_list_typed")
        assert collect_tuples(typed_df, *result.columns) == collect_tuples(result)
        return collect_tuples(result, "dispatched_at", "bad_date"), collect_tuples(
            quarantine_df, "dispatched_text"
        )

    assert load_order("06/13/2024 09:00") == ([(None, True)], [("06/13/2024 09:00",)])
    assert load_order("13/06/2024 09:00") == ([(datetime(2024, 6, 13, 9), False)], [])


@pytest.mark.parametrize("days", [(29, 30), (30, 29)])
def test_sales_merge_keeps_lines_from_latest_export_per_order(
    spark, tmp_path, settings, days
):
    lines_by_day = {
        29: [("old", 1), ("old", 1), ("both", 5), ("both", 5)],
        30: [("both", 7), ("new", 3)],
    }
    for day in (*days, days[0]):
        records = [f"{ref},15/06/2024,,,a,,{qty},,," for ref, qty in lines_by_day[day]]
        files = {f"so_lines-{day}-06-2024.csv": "\r\n".join([SALES_HEADER, *records])}
        result = loads.sales_export_merge(spark, write_files(tmp_path, files), settings)
    expected = [
        (june_date(29), june_date(1), 2, 1, 2),
        (june_date(30), june_date(1), 2, 2, 10),
    ]
    assert collect_tuples(result) == expected
    assert (
        collect_tuples(
            loads.sales_export_merge(spark, str(tmp_path), settings, redo=True)
        )
        == expected
    )


def test_undispatched_orders_are_loaded_across_page_boundaries(
    spark, tmp_path, settings
):
    lines = [{"qty": 3, "holdingQty": 1}, {"qty": -1}]
    open_order = {
        "id": 1,
        "reference": "",
        "createdDate": "2024-06-01T10:00:00.000001Z",
        "lineItems": lines,
    }
    dispatched_order = {"id": 2, "dispatchedDate": "2024-06-02T00:00:00"}
    pages = "\n".join(
        map(json.dumps, [[open_order, dispatched_order], [], [{"id": 3}]])
    )
    result = loads.order_pages_load(
        spark, write_files(tmp_path / "in", {"1.json": pages}), settings
    )
    assert collect_tuples(result.drop("status", "stage", "delivery_eta")) == [
        (1, "", datetime(2024, 6, 1, 10, 0, 0, 1), 2, 2, 1),
        (3, None, None, 0, 0, 0),
    ]


def test_sample_tables_round_trip_through_csv_exports(spark, tmp_path, settings):
    tables = {
        name: read_table(spark, sample("sf0.001"), name)
        for name in exports.EXPORT_HEADERS
    }
    for name, df in tables.items():
        export_df = df.select(df.columns[::-1]).withColumnsRenamed(
            exports.EXPORT_HEADERS[name]
        )
        export_df.write.options(**CSV_DIALECT).csv(
            exports.get_export_path(tmp_path, name, settings.today)
        )
    ingest(spark, str(tmp_path), settings)
    for name, df in tables.items():
        assert collect_tuples(
            read_ingested_table(spark, settings, name)
        ) == collect_tuples(df)


def test_ingest_reads_pages_feeds_and_lists(spark, tmp_path, settings):
    kit = {
        "id": 7,
        "product": {"id": 8, "name": "Duo", "components": [{"id": 9, "productId": 8}]},
    }
    order = {"id": 1, "estimatedArrivalDate": "2024-06-30T15:00:00Z"}
    files = {
        "pages/kits/1.json": json.dumps([kit], indent=2),
        "pages/kits/2.json": "[]",
        "pages/purchase_orders/1.json": json.dumps([order]),
        "feeds/2/Jes & Co., Ltd-01-07-2024.csv": "ONHAND,NAME,BRAND,STOCKCODE\n10+,Lens,Kamo,007\n",
        "feeds/2/Jes & Co., Ltd-30-06-2024.csv": "yesterday's file",
        "feeds/4/Urv-01-07-2024.csv": "Part,Name,Brand,StockRemaining\nB1,Bag,Kamo,2\n",
        "lists/stock_turn.csv": "\ufeffBrand,Stock turn Month\r\nKamo,3\r\n",
        "lists/branch.csv": ',id,company\n0,64,"Annex, Upper\nFloor"\n',
    }
    settings = replace(
        settings, zone="Asia/Tokyo", headers={"feed4": {"stock_code": "Part"}}
    )
    counts_df = ingest(spark, write_files(tmp_path / "raw", files), settings)
    assert collect_tuples(counts_df) == [
        ("kits", 1),
        ("lookups", 2),
        ("purchase_orders", 1),
        ("supplier_feeds", 2),
    ]

    def read_output(name):
        return read_ingested_table(spark, settings, name)

    assert collect_tuples(read_output("kits")) == [
        (7, (8, None, "Duo", [(9, 8, None, None, None)]))
    ]
    assert read_output("purchase_orders").first().arrival_eta == datetime(2024, 7, 1)
    assert collect_tuples(
        read_output("supplier_feeds"), "supplier", "layout", "stock_code", "quantity"
    ) == [
        ("Jes & Co., Ltd", 2, "007", "10+"),
        ("Urv", 4, "B1", "2"),
    ]
    assert collect_tuples(read_output("lookups")) == [
        ("branch", "Annex, Upper\nFloor", None, None, 64),
        ("stock_turn", "Kamo", None, 3, None),
    ]


def test_large_export_is_read_in_multiple_partitions(spark, tmp_path):
    files = {"1.csv": "\ufeffSupplier,Type\r\n" + '"Urv, ""Ltd""",7" wide\r\n' * 5000}
    headers = exports.LIST_HEADERS["supplier_type"]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = exports.read_csv(spark, write_files(tmp_path, files), "lookups", headers)
        assert df.rdd.getNumPartitions() > 5
        assert (
            collect_tuples(df, "entry", "detail") == [('Urv, "Ltd"', '7" wide')] * 5000
        )


def test_read_csv_rejects_mismatched_headers_across_files(spark, tmp_path):
    files = {
        "1.csv": "Supplier,Type\nUrv,Local\n",
        "2.csv": "Type,Supplier\nLocal,Jes\n",
    }
    headers = exports.LIST_HEADERS["supplier_type"]
    with pytest.raises(Exception, match="header does not conform"):
        exports.read_csv(
            spark, write_files(tmp_path, files), "lookups", headers
        ).collect()


@pytest.mark.parametrize(
    ("name", "text", "error", "message"),
    [
        ("lists/stock_turn.csv", "Brand\nKamo\n", SchemaError, "Stock turn Month"),
        (
            "lists/stock_turn.csv",
            "Brand,Stock turn Month\nKamo,six\n",
            Exception,
            "type int: six",
        ),
        ("pages/kits/1.json", '[{"id": 1}, {"id"', Exception, "MALFORMED_RECORD"),
        ("notes.txt", "", FileNotFoundError, "no raw files"),
    ],
)
def test_ingest_raises_on_invalid_file(
    spark, tmp_path, settings, name, text, error, message
):
    with pytest.raises(error, match=message):
        ingest(spark, write_files(tmp_path / "raw", {name: text}), settings)
