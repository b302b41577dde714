"""Ingest a day's raw files into the input tables.

The raw directory may contain any of the following:

    <table>-dd-mm-yyyy.csv                   products, so_lines, po_lines and order_list
    pages/<table>/*.json                     sales_orders, purchase_orders, product_options,
                                             branch_stock and kits, one page per file
    feeds/<layout>/<supplier>-dd-mm-yyyy.csv supplier stock feeds
    lists/<list name>.csv                    manually maintained lookup lists

Files may be of any size, and a malformed file fails the job. By contrast, the jobs in ``landing``
require each file to fit in a single row, quarantine bad data and also build ``downloads``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import list_names
from stockwright.operators.relational import union_all
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources import exports, pages
from stockwright.sources.reports import Reports

# (target table name, DataFrame) pairs read from the raw files.
NamedTables = Iterator[tuple[str, DataFrame]]


def ingest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each table that has raw files and return the row count per table.

    The tables are committed together to ``tables/<date>`` in the output directory, which is the
    input for downstream jobs.
    """
    dfs_by_table: dict[str, list[DataFrame]] = {}
    for reader in (_read_exports, _read_service_pages, _read_feeds, _read_lookup_lists):
        for table, df in reader(spark, input_dir, settings):
            dfs_by_table.setdefault(table, []).append(df)
    if not dfs_by_table:
        raise FileNotFoundError(f"{input_dir} holds no raw files for {settings.today}")
    tables = {name: union_all(dfs) for name, dfs in dfs_by_table.items()}
    table_set = Reports.of(spark, settings).input_tables().publish(tables)
    return union_all(
        table_set.read(name).select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in tables
    )


def _read_exports(spark: SparkSession, folder: str, settings: Settings) -> NamedTables:
    for table in exports.EXPORT_HEADERS:
        if settings.today in exports.list_export_dates(spark, folder, table):
            path = exports.get_export_path(folder, table, settings.today)
            yield table, exports.read_csv(
                spark, path, table, exports.headers(table, settings)
            )


def _read_service_pages(
    spark: SparkSession, folder: str, settings: Settings
) -> NamedTables:
    for table in list_names(spark, f"{folder}/pages"):
        if table in pages.SERVICE_FIELD_NAMES:
            yield table, pages.read_pages(
                spark, f"{folder}/pages/{table}", table, settings.zone
            )


def _read_feeds(spark: SparkSession, folder: str, settings: Settings) -> NamedTables:
    for layout in exports.FEED_HEADERS:
        layout_folder = f"{folder}/feeds/{layout}"
        headers = exports.headers(f"feed{layout}", settings)
        for supplier, day in exports.list_dated_exports(spark, layout_folder):
            if day == settings.today:
                path = exports.get_export_path(layout_folder, supplier, day)
                feed_metadata = {
                    "supplier": supplier,
                    "feed_date": day,
                    "layout": layout,
                }
                df = exports.read_csv(
                    spark, path, "supplier_feeds", headers, feed_metadata
                )
                yield "supplier_feeds", df


def _read_lookup_lists(
    spark: SparkSession, folder: str, settings: Settings
) -> NamedTables:
    filenames = list_names(spark, f"{folder}/lists")
    for name in exports.LIST_HEADERS:
        if f"{name}.csv" in filenames:
            path = f"{folder}/lists/{name}.csv"
            headers = exports.headers(name, settings)
            yield "lookups", exports.read_csv(
                spark, path, "lookups", headers, {"list_name": name}
            )
