"""Jobs that parse raw documents into typed tables or merge them into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize, resolve_output_folder
from stockwright.operators import catalogue, orders, receivables, stock_pages
from stockwright.session import run_concurrently
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources import exports, merges
from stockwright.sources.pages import read_pages
from stockwright.sources.reports import (
    Reports,
    collect_distinct_dates,
    overwrite_date_partitions,
)
from stockwright.sources.stored import StoredTable
from stockwright.sources.tables import read_table, read_tables


def catalogue_export_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load catalogue exports into a table partitioned by export date; quarantine invalid records.

    In both outputs, the partitions for the loaded dates are overwritten and the rest are unchanged.
    """
    files = catalogue.select_export_files(read_table(spark, input_dir, "downloads"))
    records = materialize(catalogue.parse_export_records(files))
    root = resolve_output_folder(spark, settings)
    export_dates = collect_distinct_dates(files, "export_date")
    outputs = {
        "catalogue_exports": records.filter(F.isnull("problem")).drop("url", "problem"),
        "catalogue_quarantine": records.filter(F.isnotnull("problem")),
    }

    def write_output(name: str) -> None:
        overwrite_date_partitions(
            outputs[name], f"{root}/{name}", "export_date", export_dates
        )

    run_concurrently(spark, write_output, outputs)
    return records.select(
        "download_id", "record_no", "export_date", *catalogue.EXPORT_HEADERS, "problem"
    )


def catalogue_price_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new catalogue exports into the retail and cost price history."""
    history = merges.price_history_table(
        spark, f"{resolve_output_folder(spark, settings)}/price_history"
    )
    files = catalogue.select_export_files(read_table(spark, input_dir, "downloads"))
    merges.merge_new_downloads(history, files, merges.merge_catalogue_exports)
    return catalogue.build_price_versions(history.read())


def stock_pages_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new stock API pages into a table, and quarantine malformed pages and records."""
    root = resolve_output_folder(spark, settings)
    valid_table = merges.stock_record_table(spark, f"{root}/stock_records")
    quarantine_table = merges.stock_record_table(spark, f"{root}/stock_quarantine")

    def upsert_pages(table: StoredTable, pages: DataFrame) -> None:
        records = materialize(stock_pages.parse_stock_records(pages))
        quarantine_table.upsert(records.filter(F.isnotnull("problem")))
        table.upsert(records.filter(F.isnull("problem")))

    downloads = read_table(spark, input_dir, "downloads")
    merges.merge_new_downloads(
        valid_table, stock_pages.filter_stock_pages(downloads), upsert_pages
    )
    return (
        valid_table.read()
        .unionByName(quarantine_table.read())
        .drop("url", "fetched_at")
    )


def branch_stock_upsert(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Initialize the day's branch stock table if needed, then upsert subsequent stock pulls."""
    branch_stock, downloads = read_tables(spark, input_dir, "branch_stock", "downloads")
    table = merges.branch_stock_table(
        spark, Reports.of(spark, settings).folder("branch_stock")
    )
    if not table.exists():
        merges.initialize_branch_stock(table, branch_stock)
    merges.merge_new_downloads(
        table, stock_pages.filter_stock_pages(downloads), merges.merge_stock_pulls
    )
    return table.read().selectExpr(
        "code", "branch_id", "available", "outcome", "fetched_at AS updated_at"
    )


def stock_message_merge(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge today's supplier messages into a stored copy of the day's catalogue, and log them."""
    products, feeds, lookups = read_tables(
        spark, input_dir, "products", "supplier_feeds", "lookups"
    )
    reports = Reports.of(spark, settings)
    table = merges.catalogue_table(spark, reports.folder("catalogue"))
    log_table = merges.message_log_table(spark, f"{reports.root}/stock_message_log")
    if not table.exists():
        table.replace(products)
    logged_messages = merges.merge_stock_messages(
        table, log_table, feeds, lookups, settings
    )
    merged = table.read().join(logged_messages, "code", "left")
    return merged.select(
        "code", "stock_status_out", F.isnotnull("message").alias("updated")
    )


def order_list_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the order list as a typed table, and quarantine the raw text of unparseable dates."""
    cleaned = receivables.clean_order_list(read_table(spark, input_dir, "order_list"))
    tables = Reports.of(spark, settings).dated(None)
    stored = tables.store("order_list_typed", cleaned.drop("status_html", "paid_html"))
    tables.store("order_list_quarantine", stored.filter("bad_date"))
    return stored.select(
        "order_ref",
        "stage",
        "total_incl",
        "status",
        "paid_pct",
        "created_at",
        "dispatched_at",
        "bad_date",
    )


def sales_export_merge(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    redo: bool = False,
) -> DataFrame:
    """Merge a folder of overlapping daily sales exports into one table, and summarise it by month.

    ``input_dir`` contains the exports, named ``so_lines-dd-mm-yyyy.csv``. Previously merged exports
    are skipped; set ``redo`` to reprocess them after one has been corrected.
    """
    table = merges.sales_lines_table(
        spark, f"{resolve_output_folder(spark, settings)}/sales_lines"
    )
    headers = exports.headers("so_lines", settings)
    for export_date in exports.list_export_dates(spark, input_dir, "so_lines"):
        if redo or not table.has(str(export_date)):
            path = exports.get_export_path(input_dir, "so_lines", export_date)
            export = exports.read_csv(spark, path, "so_lines", headers)
            merges.merge_sales_export(table, export, export_date)
    month = F.expr("trunc(date(created_at), 'month') AS sale_month")
    return (
        table.read()
        .groupBy("export_date", month)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_ref").alias("order_count"),
            F.expr("coalesce(sum(qty), 0) AS units"),
        )
    )


def order_pages_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store a snapshot of undispatched orders and their line items from the order API pages.

    ``input_dir`` contains the page files, with one JSON array per line.
    """
    sales_orders = read_pages(
        spark, input_dir, "sales_orders", settings.zone, one_per_line=True
    )
    columns = (
        "order_id",
        "order_ref",
        "status",
        "stage",
        "created_at",
        "delivery_eta",
        "line_items",
    )
    open_orders = orders.filter_undispatched(sales_orders).select(*columns)
    snapshot = Reports.of(spark, settings).store("open_orders", open_orders)
    return orders.with_order_totals(snapshot).drop("line_items")


def large_export_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the catalogue from one large CSV file, preserving each record's position in the file.

    Reads ``products-dd-mm-yyyy.csv`` from ``input_dir`` in parallel, even though descriptions can
    be multiline. All columns are stored in the day's ``products`` table.
    """
    path = exports.get_export_path(input_dir, "products", settings.today)
    headers = exports.headers("products", settings)
    products = exports.read_csv(
        spark, path, "products", headers, numbered=True
    ).replace("", None)
    stored = Reports.of(spark, settings).input_tables().publish({"products": products})
    return stored.read("products").select(
        "record_no",
        "first_line",
        "code",
        "product_name",
        "brand",
        "supplier_code",
        "retail_price",
        "soh",
        "description",
        "competitor_url",
    )
