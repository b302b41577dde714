"""Parse dated catalogue exports and derive price changes from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import any_of
from stockwright.functions.dates import parse_timestamp
from stockwright.functions.text import plain_decimal
from stockwright.operators.relational import last_per_key
from stockwright.operators.tabular import CSV_FILE, parse_table_records

EXPORT_HEADERS = {
    "code": "Code",
    "product_name": "Product Name",
    "retail_price": "Retail",
    "cost_price": "Cost",
    "soh": "SOH",
    "special_start": "Special Start",
}
START_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
# Sort order for deduplicating records with the same code and date; the last one is kept.
ARRIVAL_ORDER = ("fetched_at", "download_id", "record_no")


def select_export_files(downloads: DataFrame, day: date | None = None) -> DataFrame:
    """Return catalogue files, optionally for one day, with ``export_date`` from the file name."""
    files = downloads.filter(F.col("kind") == "catalogue")
    if day:
        files = files.filter(F.col("url").endswith(f"catalogue-{day:%d-%m-%Y}.csv"))
    date_str = F.regexp_extract("url", r"catalogue-([0-9-]{10})\.csv\z", 1)
    export_date = (
        parse_timestamp(date_str, ["dd-MM-yyyy"]).cast("date").alias("export_date")
    )
    return files.select("download_id", "url", "fetched_at", export_date, "body")


def parse_export_records(files: DataFrame) -> DataFrame:
    """Parse catalogue files into typed records.

    Invalid records have an error code in ``problem`` and keep any fields that could be parsed.
    """
    numeric_cols = {
        name: plain_decimal(name) for name in ("retail_price", "cost_price", "soh")
    }
    date_cols = {
        "special_start": parse_timestamp("special_start", START_FORMATS).cast("date")
    }
    error_code = (
        F.when(~F.col("is_whole"), "field_count")
        .when(F.isnull("code"), "no_code")
        .when(_any_parse_failed(numeric_cols), "bad_number")
        .when(_any_parse_failed(date_cols), "bad_date")
    )
    records = parse_table_records(files, CSV_FILE, EXPORT_HEADERS)
    return records.withColumns(
        {**numeric_cols, **date_cols, "problem": error_code}
    ).drop("is_whole")


def _any_parse_failed(parsed_cols: dict[str, Column]) -> Column:
    return any_of(
        F.isnotnull(name) & value.isNull() for name, value in parsed_cols.items()
    )


def get_daily_prices(files: DataFrame) -> DataFrame:
    """Return the latest well-formed record with both prices for each code and export date."""
    price_cols = "retail_price", "cost_price"
    headers = {name: EXPORT_HEADERS[name] for name in ("code", *price_cols)}
    records = (
        parse_table_records(files.filter(F.isnotnull("export_date")), CSV_FILE, headers)
        .withColumns({name: plain_decimal(name) for name in price_cols})
        .filter("is_whole")
        .dropna(subset=list(headers))
        .select("code", "export_date", *price_cols, *ARRIVAL_ORDER)
    )
    return last_per_key(records, ["code", "export_date"], ARRIVAL_ORDER)


def find_price_changes(old_prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return the codes repriced or withdrawn since a one-day snapshot from ``get_daily_prices``."""
    previous = old_prices.selectExpr(
        "code", "retail_price AS old_retail", "cost_price AS old_cost"
    )
    current = products.selectExpr(
        "code",
        "retail_price AS new_retail",
        "cost_price AS new_cost",
        "'repriced' AS change_kind",
    )
    return (
        previous.join(current, "code", "left")
        .filter("NOT (old_retail <=> new_retail AND old_cost <=> new_cost)")
        .fillna("withdrawn", "change_kind")
        .select(
            "code", "change_kind", "old_retail", "new_retail", "old_cost", "new_cost"
        )
    )


def mark_version_starts(prices: DataFrame) -> DataFrame:
    """Add ``starts_version`` and ``valid_to`` to the output of ``get_daily_prices``.

    On rows that start a version, ``valid_to`` is the next version's start date. Each code has one
    row per export date, so the window partitions stay small regardless of file size.
    """
    date_window = Window.partitionBy("code").orderBy("export_date")
    price_struct = F.struct("retail_price", "cost_price")
    flagged = prices.withColumn(
        "starts_version",
        ~price_struct.eqNullSafe(F.lag(price_struct).over(date_window)),
    )
    is_start = F.col("starts_version")
    version_window = Window.partitionBy("code", is_start).orderBy("export_date")
    return flagged.withColumn(
        "valid_to", F.when(is_start, F.lead("export_date").over(version_window))
    )


def build_price_versions(flagged_prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from the output of ``mark_version_starts``.

    Each run of unchanged prices becomes one row. The latest version has a null ``valid_to``.
    """
    return flagged_prices.filter("starts_version").selectExpr(
        "code", "export_date AS valid_from", "valid_to", "retail_price", "cost_price"
    )
