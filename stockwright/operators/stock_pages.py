"""Parse the stock service's JSON pages into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import any_of
from stockwright.functions.json_text import extract_object_fields, scalar
from stockwright.operators.relational import last_per_key
from stockwright.operators.tabular import parse_json_records

# Maps each output column to its source JSON field and that field's required type.
STOCK_FIELDS = {
    "code": ("code", "string"),
    "branch_id": ("branchId", "bigint"),
    "available": ("available", "double"),
}
STOCK_KEY = ("code", "branch_id")
PULL_ORDER = ("fetched_at", "download_id", "record_no")


def filter_stock_pages(downloads: DataFrame) -> DataFrame:
    """Return the downloads that came from the stock service."""
    return downloads.filter(F.col("kind") == "stock")


def parse_stock_records(downloads: DataFrame) -> DataFrame:
    """Parse stock pages into one row per record; a malformed page gives one with ``record_no`` 0.

    ``problem`` is 'bad_page', 'bad_record' or null. No records are recovered from a truncated page.
    """
    pages = filter_stock_pages(downloads).select(
        "download_id", "url", "fetched_at", "body"
    )
    fields = extract_object_fields(
        "element", (field for field, _ in STOCK_FIELDS.values())
    )
    typed_cols = {
        name: scalar(F.col("fields")[field], dtype)
        for name, (field, dtype) in STOCK_FIELDS.items()
    }
    records = (
        parse_json_records(pages).withColumn("fields", fields).withColumns(typed_cols)
    )
    is_incomplete = any_of(map(F.isnull, STOCK_FIELDS))
    problem = F.when(F.col("record_no") == 0, "bad_page").when(
        is_incomplete, "bad_record"
    )
    return records.select(
        "download_id",
        "url",
        "fetched_at",
        "record_no",
        *STOCK_FIELDS,
        problem.alias("problem"),
    )


def get_latest_stock(records: DataFrame) -> DataFrame:
    """Return the latest valid record per code and branch from ``parse_stock_records`` output."""
    valid_records = records.filter(F.isnull("problem")).select(
        *STOCK_FIELDS, *PULL_ORDER
    )
    return last_per_key(valid_records, STOCK_KEY, PULL_ORDER)
