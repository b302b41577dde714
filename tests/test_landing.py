"""Test landed file ingestion against Python's CSV and JSON readers. Invalid files are synthetic."""

import csv
import io
import json
import os
import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from stockwright.operators import landed
from stockwright.plans import daily, landing
from stockwright.sources import exports, pages
from stockwright.sources.reports import Reports
from stockwright.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, UNIQUE_KEY_TABLES
from stockwright.sources.tables import read_table
from tests.support import (
    NOW,
    days_ago,
    collect_by_key,
    make_landed_file,
    read_report_rows,
    collect_tuples,
    sample,
    fail_on_write,
)

TEXT_PATTERNS = {
    "double": r"-?\d+(\.\d+)?",
    "integer": r"-?\d+",
    "long": r"-?\d+",
    "string": "(?s).*",
}
JSON_TYPES = {
    "double": (int, float),
    "long": (int,),
    "string": (str,),
    "timestamp_ntz": (str,),
    "array": (list,),
    "struct": (dict,),
}


def parse_timestamp_strict(text, *formats):
    for fmt in formats:
        if re.fullmatch(re.sub("%.", r"\\d\\d", fmt.replace("%Y", "%Y%Y")), text):
            return datetime.strptime(text, fmt)
    raise ValueError(text)


def convert_value(value, type_name):
    limit = {"integer": 2**31, "long": 2**63}.get(type_name)
    if limit and not -limit <= int(value) < limit:
        raise ValueError(value)
    return int(value) if limit else float(value) if type_name == "double" else value


def parse_text_value(text, data_type):
    type_name = data_type.typeName()
    if not isinstance(text, str) or not text:
        return text or None
    if type_name == "timestamp_ntz":
        return parse_timestamp_strict(
            text, "%d/%m/%Y %H:%M", "%Y-%m-%d %H:%M:%S", "%d-%m-%Y"
        )
    if not re.fullmatch(TEXT_PATTERNS[type_name], text, re.ASCII):
        raise ValueError(text)
    return convert_value(text, type_name)


def from_json(value, data_type):
    type_name = data_type.typeName()
    if value is None:
        return None
    if type(value) not in JSON_TYPES[type_name]:
        raise ValueError(value)
    if type_name == "struct":
        return tuple(
            from_json(value.get(field.name), field.dataType) for field in data_type
        )
    if type_name == "array":
        return [from_json(element, data_type.elementType) for element in value]
    if type_name == "timestamp_ntz":
        return parse_timestamp_strict(value, "%Y-%m-%dT%H:%M:%SZ")
    return convert_value(value, type_name)


def parse_raw_records(table, file_name, body, run_date):
    """Return a file's raw records and a record parser. Both steps may raise ValueError."""
    if table in pages.SERVICE_FIELD_NAMES:
        if not isinstance(records := json.loads(body or ""), list):
            raise ValueError(file_name)
        schema = pages.build_service_schema(table)
        return records, lambda record: from_json(
            {} if record is None else record, schema
        )
    reader = csv.reader(io.StringIO((body or "").removeprefix("\ufeff"), newline=""))
    header, *records = filter(None, reader)
    if table == "supplier_feeds":
        layout = min(
            n
            for n, required in exports.FEED_HEADERS.items()
            if set(required) <= set(header)
        )
        column_headers = dict(zip(exports.FEED_COLUMNS, exports.FEED_HEADERS[layout]))
        metadata = {
            "supplier": file_name[: -len("-dd-mm-yyyy.csv")],
            "feed_date": run_date,
            "layout": layout,
        }
    elif table == "lookups":
        column_headers, metadata = exports.LIST_HEADERS[file_name[:-4]], {
            "list_name": file_name[:-4]
        }
    else:
        column_headers, metadata = exports.EXPORT_HEADERS[table], {}
    column_indexes = {
        column: header.index(title) for column, title in column_headers.items()
    }
    schema = StructType.fromDDL(SCHEMAS[table])

    def parse_record(record):
        if len(record) != len(header):
            raise ValueError(record)
        values = metadata | {
            column: record[index] for column, index in column_indexes.items()
        }
        return tuple(
            parse_text_value(values.get(field.name), field.dataType) for field in schema
        )

    return records, parse_record


def reference_read_table(files, table, run_date):
    """Return a table's expected rows, invalid file count and invalid record count."""
    columns = StructType.fromDDL(SCHEMAS[table]).names
    key_index = columns.index(REQUIRED_COLUMNS.get(table, columns[0]))
    lookup_pattern = f"({'|'.join(exports.LIST_HEADERS)}).csv"
    file_pattern = (
        lookup_pattern if table == "lookups" else f".*-{run_date:%d-%m-%Y}.(csv|json)"
    )
    table_files = sorted(
        (file["landed_at"], file["file_id"], file)
        for file in files
        if file["dataset"] == table
    )
    latest_id_by_path = {file["path"]: file_id for _, file_id, file in table_files}
    rows, error_counts = [], Counter()
    for _, file_id, file in table_files:
        file_name = file["path"].rpartition("/")[2]
        if latest_id_by_path[file["path"]] != file_id or not re.fullmatch(
            file_pattern, file_name
        ):
            continue
        try:
            records, parse_record = parse_raw_records(
                table, file_name, file["body"], run_date
            )
        except ValueError:
            error_counts["files"] += 1
            continue
        for record in records:
            try:
                rows.append(parse_record(record))
            except ValueError:
                error_counts["records"] += 1
    valid_rows = [row for row in rows if row[key_index] is not None]
    expected_rows = (
        list({row[key_index]: row for row in valid_rows}.values())
        if table in UNIQUE_KEY_TABLES
        else valid_rows
    )
    return (
        expected_rows,
        error_counts["files"],
        error_counts["records"] + len(rows) - len(valid_rows),
    )


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize(
    "scale", ["sf0.01", pytest.param("sf0.1", marks=pytest.mark.thorough)]
)
def test_sample_ingest_matches_python_reference_and_feeds_daily_run(
    spark, tmp_path, scale
):
    folder = sample(scale)
    settings = replace(landing.NEXT_DAY_SETTINGS, output_dir=str(tmp_path))
    totals = landing.daily_ingest(spark, folder, settings).collect()
    counts = {row.table_name: row[2:5] for row in totals}
    files = pq.read_table(f"{folder}/landed_files.parquet")
    tables_dir = f"{tmp_path}/tables/2024-07-02"
    csv.field_size_limit(2**30)
    for table in landed.LANDED_TABLES:
        expected_rows, *error_counts = reference_read_table(
            files.to_pylist(), table, settings.today
        )
        assert Counter(
            plain(read_table(spark, tables_dir, table).collect())
        ) == Counter(plain(expected_rows))
        assert counts[table] == (len(expected_rows), *error_counts) and expected_rows

    landing.landed_pages_load(spark, folder, settings)
    assert all(
        row.row_count for row in daily.daily_run(spark, tables_dir, settings).collect()
    )


def test_invalid_data_is_quarantined_and_failed_rerun_preserves_tables(
    spark, inputs, settings, monkeypatch
):
    components = [{"name": "é😀", "qty": 2}, None, {"qty": 0.5, "note": 1}]
    kits = [
        {"id": 1},
        {"id": 1, "product": {"components": components}},
        {"id": "2"},
        {},
        7,
        {"id": 3, "product": {"components": [{"qty": "1"}]}},
        {"id": 4, "product": "{}"},
    ]
    header = ",".join(exports.EXPORT_HEADERS["po_lines"].values())
    lines = [
        header,
        "p,02-01-1970,,,,,",
        "p,30-02-2024,,,,,",
        "p,,,,,1e3,",
        ",,,,,,",
        "p",
    ]
    folder = inputs(
        landed_files=[
            make_landed_file(1, "kits", "a/kits-01-07-2024.json", json.dumps(kits)),
            make_landed_file(3, "kits", "b/kits-01-07-2024.json", '[{"id": 8}]', age=1),
            make_landed_file(
                2, "kits", "b/kits-01-07-2024.json", '[{"id": 8}],"next":2'
            ),
            make_landed_file(4, "kits", "kits-30-06-2024.json", '[{"id": 9}]'),
            make_landed_file(5, "po_lines", "po-01-07-2024.csv", "\n".join(lines)),
            make_landed_file(6, "so_lines", "so-01-07-2024.csv", None),
            make_landed_file(7, "lookups", "branch.csv", "company;id\nA;1"),
            make_landed_file(8, "lookups", "notes.csv", None),
        ]
    )
    totals = {
        row[:2]: row[2:]
        for row in landing.daily_ingest(spark, folder, settings).collect()
    }
    assert totals["kits", "product.components.qty"] == (1, 1, 5, 2, 2.5)
    assert totals["kits", "product.components.item_name"][3:] == (1, 2)
    assert totals["po_lines", "created_at"] == (1, 0, 4, 1, 86400)
    assert totals["products", "soh"] == (0, 0, 0, 0, 0)
    quarantine_df = Reports.of(spark, settings).input_tables().read(landed.QUARANTINE)
    assert collect_tuples(
        quarantine_df.filter("file_id > 1"), "file_id", "record_no", "problem"
    ) == [
        (2, 0, "bad_json"),
        (5, 2, "bad_value"),
        (5, 3, "bad_value"),
        (5, 4, "missing_key"),
        (5, 5, "field_count"),
        (6, 0, "no_body"),
        (7, 0, "missing_header"),
    ]

    monkeypatch.setattr(landed, "LANDED_TABLES", ["kits"])
    monkeypatch.setattr(
        landed, "table_rows", lambda records_df, _: fail_on_write(records_df)
    )
    with pytest.raises(Exception, match="stopped"):
        landing.daily_ingest(spark, folder, settings)
    assert (
        read_table(spark, f"{settings.output_dir}/tables/2024-07-01", "kits").count()
        == 1
    )


def test_reloading_feed_overwrites_only_its_own_rows(spark, inputs, settings):
    def load_feeds(*files):
        rows = [
            make_landed_file(file_id, "supplier_feeds", *file)
            for file_id, file in enumerate(files)
        ]
        return landing.supplier_feed_load(spark, inputs(landed_files=rows), settings)

    def read_output_rows(name, *columns):
        return collect_tuples(
            spark.read.parquet(f"{settings.output_dir}/{name}"), *columns
        )

    header = "\ufeffBrand,,Sku,StockRemaining,Name\r\n"
    feed_date = date(2024, 6, 30)
    assert collect_tuples(
        load_feeds(
            ("in/A-1-30-06-2024.csv", header + ' K,,007,"1,0",\nshort'),
            (
                "B-30-06-2024.csv",
                "Sku,Name,StockRemaining,Item Code,Description,Brand,Qty\n,,,b,,,2",
            ),
            ("C-31-06-2024.csv", header + ",,c,,"),
            ("D-29-06-2024.csv", None),
            ("E-30-06-2024.csv", header.lower()),
            ("F-30-06-2024.csv", header),
        )
    ) == [
        (0, 1, "A-1", feed_date, 4, "007", None, " K", "1,0", None),
        (0, 2, "A-1", feed_date, 4, None, None, None, None, "field_count"),
        (1, 1, "B", feed_date, 1, "b", None, None, "2", None),
        (2, 0, None, None, 4, None, None, None, None, "bad_name"),
        (3, 0, "D", date(2024, 6, 29), None, None, None, None, None, "no_body"),
        (4, 0, "E", feed_date, None, None, None, None, None, "no_layout"),
    ]
    load_feeds(
        ("in/A-1-30-06-2024.csv", header), ("D-29-06-2024.csv", header + ",,d,,")
    )
    assert read_output_rows("supplier_feeds", "supplier", "stock_code") == [
        ("B", "b"),
        ("D", "d"),
    ]
    assert read_output_rows("supplier_feed_quarantine", "problem") == [
        ("bad_name",),
        ("no_layout",),
    ]


def test_list_and_product_urls_are_joined_to_landed_pages(spark, inputs, settings):
    files = [
        ("watch_list", "w.csv", "URL,code\nu1,a\nu1,a\n u1,\n,b\nu1"),
        ("campaign_list", "c.csv", "link-href\nu2"),
        ("campaign_list", "d.csv", "link\nu1"),
        ("rival_page", "u1", "one"),
        ("rival_page", "u2", "older"),
        ("rival_page", "u2", None),
        ("rival_page", "unlisted", "x"),
        ("sheet_page", "s", "sheet"),
        ("listing_page", "h/shop/own/section/a?s=0100", "table"),
        ("listing_page", "h/shop/own/section/a/b?s=1", "x"),
    ]
    folder = inputs(
        landed_files=[
            make_landed_file(file_id, *file, age=1)
            for file_id, file in enumerate(files)
        ],
        products=[
            {"code": str(i), "competitor_url": url}
            for i, url in enumerate(["u1", "u1", ""])
        ],
    )
    for _ in range(2):
        assert collect_tuples(landing.landed_pages_load(spark, folder, settings)) == [
            ("campaign", "u2", None, None, None, 5, days_ago(1), None),
            (
                "listing",
                "h/shop/own/section/a",
                "own",
                100,
                None,
                8,
                days_ago(1),
                "table",
            ),
            ("product", "u1", None, None, None, 3, days_ago(1), "one"),
            ("sheet", "s", None, None, None, 7, days_ago(1), "sheet"),
            ("watch", " u1", None, None, None, None, None, None),
            *[("watch", "u1", None, None, "a", 3, days_ago(1), "one")] * 2,
        ]
    downloads_df = read_table(
        spark, f"{settings.output_dir}/tables/{settings.today}", "downloads"
    )
    assert collect_by_key(downloads_df, "download_id", "url", "fetched_at", "body")[
        7
    ] == (" u1", NOW, None)
    assert [
        row["url"] for row in read_report_rows(settings.output_dir, "missing_pages")
    ] == [" u1"]
    skip_reasons = {
        row["problem"]
        for row in read_report_rows(settings.output_dir, "skipped_list_records")
    }
    assert skip_reasons == {"no_address", "field_count", "missing_header"}


def test_raw_directory_is_loaded_into_landed_files_table(spark, tmp_path, settings):
    url = "https://shop.example/a+b?c=%20é"
    folder = tmp_path / "raw files"
    for name in (
        f"rival_page/{quote(url, safe='')}",
        "lookups/new/5% off+.csv",
        "stray.txt",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"caf\xc3\xa9\xff")
        os.utime(folder / name, (3600, 3600))
    landing.collect_landed_files(
        spark, str(folder), replace(settings, zone="Asia/Tokyo")
    )
    files_df = read_table(spark, settings.output_dir, "landed_files")
    assert collect_tuples(files_df.drop("file_id")) == [
        ("lookups", "new/5% off+.csv", datetime(1970, 1, 1, 10), "café\ufffd"),
        ("rival_page", url, datetime(1970, 1, 1, 10), "café\ufffd"),
    ]
    (folder / "lookups/later.csv").write_text("Code")
    summary_df = landing.collect_landed_files(
        spark, str(folder), replace(settings, zone="Asia/Tokyo")
    )
    assert collect_tuples(summary_df, "dataset", "file_count") == [
        ("lookups", 1)
    ] * 2 + [("rival_page", 1)]
