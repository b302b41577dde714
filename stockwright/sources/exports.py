"""Read CSV files produced by the inventory system, suppliers and staff."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from stockwright.folders import list_names
from stockwright.functions import csv_text
from stockwright.functions.dates import parse_timestamp
from stockwright.settings import Settings
from stockwright.sources.quoted_csv import QuotedCsvReader
from stockwright.sources.reports import CSV_READ_OPTIONS
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.tables import SchemaError

# Column-to-header mappings for the inventory system's exports.
EXPORT_HEADERS = {
    "products": {
        "code": "Code",
        "product_name": "Product Name",
        "brand": "Brand",
        "stock_control": "Stock Control",
        "style_code": "Style Code",
        "supplier": "Supplier",
        "supplier_code": "Supplier Code",
        "supplier_stock": "Supplier Stock1",
        "retail_price": "Retail NZD Incl",
        "wholesale_price": "Wholesale NZD Excl",
        "cost_price": "Cost NZD Excl",
        "landed_cost": "Average Landed Cost",
        "cost_usd": "CostUSD USD Exempt",
        "cost_cny": "CostRMB CNY Exempt",
        "cost_aud": "CostAUD AUD Exempt",
        "cost_eur": "CostEUR EUR Exempt",
        "special_price": "Special Price",
        "special_start": "Special Start Date",
        "special_days": "Special Days",
        "rebate": "Rebate Calc",
        "scan_value": "Scan value",
        "scan_end": "Scan End Date1",
        "soh": "SOH",
        "stock_avail": "Stock Avail",
        "incoming": "Incoming Stock",
        "name_promo": "Name Promo",
        "description_promo": "Description Promo",
        "stock_status_out": "Stock Status Out",
        "stock_status_custom": "Stock Status Custom",
        "custom_badge": "Custom Badge",
        "option1": "Option 1",
        "description": "Description",
        "comparison_name": "Comparison Name",
        "competitor_url": "Competitor URL",
    },
    "so_lines": {
        "order_ref": "Order Ref",
        "created_at": "Created Date",
        "branch": "Branch",
        "freight": "Freight Description",
        "item_code": "Item Code",
        "item_name": "Item Name",
        "qty": "Item Qty",
        "qty_moved": "Item Qty Moved",
        "unit_price": "Item Price",
        "discount": "Item Total Discount",
    },
    "po_lines": {
        "po_ref": "Order Ref",
        "created_at": "Created Date",
        "received_at": "Fully Received",
        "item_code": "Item Code",
        "item_name": "Item Name",
        "qty": "Item Qty",
        "qty_moved": "Item Qty Moved",
    },
    "order_list": {
        "order_ref": "Ref",
        "status_html": "Status",
        "created_text": "Created",
        "stage": "Stage",
        "total_incl": "Total Incl",
        "invoice_no": "Inv No",
        "invoice": "Invoice",
        "paid_html": "Paid",
        "company": "Company",
        "customer_name": "Customer",
        "dispatched_text": "Dispatched",
        "item_count": "Items",
        "sales_creator": "Sales Creator",
        "internal_comments": "Internal Comments",
    },
}

# Headers for the code, name, brand and quantity columns in each supplier feed layout.
FEED_COLUMNS = ("stock_code", "item_name", "brand", "quantity")
FEED_HEADERS = {
    1: ("Item Code", "Description", "Brand", "Qty"),
    2: ("STOCKCODE", "NAME", "BRAND", "ONHAND"),
    3: ("STOCK CODE", "STOCK DESCRIPTION 1", "DESCRIPTION", "AVAILABILITY"),
    4: ("Sku", "Name", "Brand", "StockRemaining"),
    5: ("VendorStockCode", "StockDescription", "Vendor", "StockAvailable"),
    6: ("StockCode", "StockDescription", "Brand", "InStock"),
}

# Column-to-header mappings for the manually maintained lookup lists.
LIST_HEADERS = {
    "stock_turn": {"entry": "Brand", "turn_months": "Stock turn Month"},
    "supplier_type": {"entry": "Supplier", "detail": "Type"},
    "branch": {"entry": "company", "branch_id": "id"},
    "wholesaler": {"entry": "Company"},
    "feed_brand": {"entry": "Supplier", "detail": "Brand"},
    "kit_exclusion": {"entry": "Code"},
    "listing_exclusion": {"entry": "Code"},
}

# Timestamp formats accepted in exports in addition to ISO 8601. All are day-first.
TIME_FORMATS = ("dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm", "dd/MM/yyyy", "dd-MM-yyyy")
NULL_TOKENS = ("", "nan", "NaN")
FILE_DATE_FORMAT = "%d-%m-%Y"
_DATED_FILENAME_PATTERN = re.compile(r"(.+)-(\d\d-\d\d-\d{4})\.csv")


def get_export_path(folder: str, prefix: str, export_date: date) -> str:
    """Where that day's export lies: ``<prefix>-dd-mm-yyyy.csv``, a file or a folder of them."""
    return f"{folder}/{prefix}-{export_date:{FILE_DATE_FORMAT}}.csv"


def list_dated_exports(spark: SparkSession, folder: str) -> list[tuple[str, date]]:
    """Return sorted ``(prefix, date)`` pairs for the dated exports in the folder."""
    matches = filter(
        None, map(_DATED_FILENAME_PATTERN.fullmatch, list_names(spark, folder))
    )
    return sorted(
        (match[1], datetime.strptime(match[2], FILE_DATE_FORMAT).date())
        for match in matches
    )


def list_export_dates(spark: SparkSession, folder: str, prefix: str) -> list[date]:
    """Return the dates of the folder's exports with the given prefix, oldest first."""
    return [
        day
        for export_prefix, day in list_dated_exports(spark, folder)
        if export_prefix == prefix
    ]


def headers(source: str, settings: Settings) -> dict[str, str]:
    """Return the column-to-header mapping for an export, a list, or a feed layout such as 'feed2'."""
    feeds = {
        f"feed{layout}": dict(zip(FEED_COLUMNS, row))
        for layout, row in FEED_HEADERS.items()
    }
    defaults = {**EXPORT_HEADERS, **LIST_HEADERS, **feeds}[source]
    return {**defaults, **settings.headers.get(source, {})}


def read_csv(
    spark: SparkSession,
    path: str,
    table: str,
    column_headers: Mapping[str, str],
    constants: Mapping[str, object] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read a CSV export into the named table's schema, matching columns by header.

    Unmapped columns take their value from ``constants``, or are null. A missing header or a value
    of the wrong type fails the job. If ``numbered``, each row starts with its ``record_no`` and
    ``first_line`` within its file. Large files are read in parallel, by Spark's CSV reader or by
    ``QuotedCsvReader`` if quoted fields contain line breaks.
    """
    lines = spark.read.text(path)
    if numbered or not lines.filter(csv_text.ends_inside_quotes("value")).isEmpty():
        raw = _select_raw_columns(
            QuotedCsvReader(spark, path), set(column_headers.values())
        )
    else:
        reader = spark.read.options(**{**CSV_READ_OPTIONS, "multiLine": False})
        raw = reader.csv(path)
        if len(raw.inputFiles()) > 1:
            # Spark uses only the first file's header unless told to validate the others too.
            raw = reader.csv(path, raw.schema, enforceSchema=False)
    if missing := [
        header for header in column_headers.values() if header not in raw.columns
    ]:
        raise SchemaError(f"{path} has no column {', '.join(missing)}")
    columns = {
        field.name: (
            _parse_column(column_headers[field.name], field.dataType)
            if field.name in column_headers
            else F.lit((constants or {}).get(field.name)).cast(field.dataType)
        )
        for field in StructType.fromDDL(SCHEMAS[table])
    }
    position_columns = ["_place.*"] if numbered else []
    return raw.select(
        *position_columns, *(value.alias(name) for name, value in columns.items())
    )


def _select_raw_columns(
    reader: QuotedCsvReader, required_headers: set[str]
) -> DataFrame:
    """Select the given headers as string columns, plus each record's position as ``_place``.

    A quoted empty field ("") becomes an empty string; an unquoted one becomes null.
    """

    def unquote(field: Column) -> Column:
        return F.when(field == '""', "").otherwise(csv_text.value(field))

    # Unquoting each column of a wide export separately generates more code than Spark can compile.
    records = reader.records().select(
        F.struct("record_no", "first_line").alias("_place"),
        F.explode(F.array(F.transform("fields", unquote))).alias("texts"),
    )
    header = reader.header()
    columns = (
        F.get("texts", header.index(name)).alias(name)
        for name in required_headers & set(header)
    )
    return records.select("_place", *columns)


def _parse_column(header: str, data_type: DataType) -> Column:
    """Cast the column to ``data_type``. Unparseable values raise, unless in ``NULL_TOKENS``."""
    text = F.col(f"`{header}`")
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, TimestampNTZType):
        value = F.coalesce(value, parse_timestamp(F.trim(text), TIME_FORMATS))
    error_message = F.concat(
        F.lit(f"{header} is not of type {data_type.simpleString()}: "), text
    )
    return F.when(
        ~F.trim(text).isin(*NULL_TOKENS),
        F.coalesce(value, F.raise_error(error_message)),
    )
