"""Stored tables that batch jobs merge into, and the conflict resolution rule for each.

Every merge is idempotent and produces the same table regardless of input order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions.dates import moment
from stockwright.functions.numbers import total
from stockwright.operators import catalogue, stock_pages, suppliers
from stockwright.operators.relational import filter_by_keys, last_per_key, skew_join
from stockwright.operators.stock_pages import PULL_ORDER, STOCK_KEY
from stockwright.settings import Settings
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.stored import StoredTable

_LINEAGE_SCHEMA = "fetched_at timestamp_ntz, download_id bigint, record_no int"


def sales_lines_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of sales order lines, each with the date of its source export."""
    schema = SCHEMAS["so_lines"] + ", export_date date"
    # Exports overlap heavily, so compact often. Every export touches every bucket and the table is
    # always read in full, so more buckets would only add a shuffle of all lines.
    return StoredTable(
        spark, folder, schema, ("order_ref",), compact_after=3, max_buckets=1
    )


def merge_sales_export(
    table: StoredTable, export: DataFrame, export_date: date
) -> None:
    """Upsert whole orders, since lines have no key, skipping orders loaded from a later export."""
    # Exports nearly always arrive in order, in which case the table does not need to be read.
    if any(label > str(export_date) for label in table.labels()):
        newer_orders = (
            table.read().filter(F.col("export_date") > export_date).select("order_ref")
        )
        export = skew_join(export, newer_orders.distinct(), "order_ref", "left_anti")
    table.upsert(export.withColumn("export_date", F.lit(export_date)), str(export_date))


def branch_stock_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of stock per code and branch, with the lineage of each row's last update."""
    schema = f"code string, branch_id bigint, available double, outcome string, {_LINEAGE_SCHEMA}"
    return StoredTable(spark, folder, schema, STOCK_KEY)


def initialize_branch_stock(table: StoredTable, branch_stock: DataFrame) -> None:
    """Seed the table with a snapshot that is treated as older than any pull."""
    grouped = branch_stock.filter(F.isnotnull("code")).groupBy(*STOCK_KEY)
    snapshot = grouped.agg(total("available").alias("available"))
    table.replace(snapshot.withColumn("outcome", F.lit("kept")))


def merge_stock_pulls(table: StoredTable, downloads: DataFrame) -> None:
    """Upsert the latest pulled quantity per code and branch, unless the stored one is newer."""
    latest = materialize(
        stock_pages.get_latest_stock(stock_pages.parse_stock_records(downloads))
    )
    existing = table.read(matching=latest.select(*STOCK_KEY)).select(
        *STOCK_KEY,
        F.col("outcome").alias("so_far"),
        F.struct(*PULL_ORDER).alias("set_by"),
    )
    updates = latest.join(existing, list(STOCK_KEY), "left").filter(
        F.isnull("set_by") | (F.struct(*PULL_ORDER) > F.col("set_by"))
    )
    outcome = F.expr("IF(so_far IN ('kept', 'updated'), 'updated', 'inserted')")
    table.upsert(updates.withColumn("outcome", outcome))


def price_history_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of prices per code and export date, with version starts flagged.

    Dates within a version are stored too: if a late-arriving export splits the version, they show
    when the previous price resumed.
    """
    schema = f"""
        code string, export_date date, retail_price double, cost_price double, {_LINEAGE_SCHEMA},
        starts_version boolean, valid_to date"""
    return StoredTable(
        spark, folder, schema, ("code", "export_date"), bucket_by=("code",)
    )


def merge_catalogue_exports(table: StoredTable, files: DataFrame) -> None:
    """Recompute price versions for the codes in these files and upsert the changed rows."""
    incoming = materialize(catalogue.get_daily_prices(files))
    existing = table.read(matching=incoming.select("code").distinct())
    candidates = incoming.unionByName(existing.select(*incoming.columns))
    versioned = catalogue.mark_version_starts(
        last_per_key(candidates, table.key, catalogue.ARRIVAL_ORDER)
    )
    table.upsert(versioned.select(*existing.columns).subtract(existing))


def catalogue_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the stored copy of the product catalogue."""
    return StoredTable(spark, folder, SCHEMAS["products"], ("code",))


def message_log_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the change log of product stock messages."""
    schema = "changed_at timestamp_ntz, code string, old_message string, message string"
    return StoredTable(spark, folder, schema, ("changed_at", "code"))


def merge_stock_messages(
    table: StoredTable,
    log: StoredTable,
    feeds: DataFrame,
    lookups: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Apply today's stock messages to the stored catalogue and return this run's log entries.

    The log is written first and the catalogue is updated from it, so a failure between the two
    writes loses no entries.
    """
    products = table.read()
    run_timestamp = moment(settings.as_of)
    changes = suppliers.find_message_changes(products, feeds, lookups, settings)
    log.upsert(changes.withColumn("changed_at", run_timestamp))
    log_entries = log.read().filter(F.col("changed_at") == run_timestamp)
    outdated = products.join(log_entries, "code").filter(
        "NOT stock_status_out <=> message"
    )
    table.upsert(outdated.withColumn("stock_status_out", F.col("message")))
    return log_entries


def stock_record_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of stock page records, which is upserted a whole page at a time."""
    schema = f"""
        url string, {_LINEAGE_SCHEMA}, code string, branch_id bigint, available double, problem string"""
    return StoredTable(spark, folder, schema, ("download_id",))


def merge_new_downloads(
    table: StoredTable,
    downloads: DataFrame,
    merge_fn: Callable[[StoredTable, DataFrame], None],
) -> None:
    """Merge downloads that have not been loaded yet, then record their ids in a tracking table.

    New downloads are identified by id only. Ids increase with arrival, so filtering on the range of
    new ids lets the scan skip old documents. A failure before the ids are recorded only causes the
    merge to be repeated.
    """
    key = "download_id"
    loaded_ids = StoredTable(
        table.spark, f"{table.folder}/loaded", f"{key} bigint", (key,)
    )
    new_ids = materialize(
        downloads.select(key).join(loaded_ids.read(), key, "left_anti")
    )
    min_id, max_id = new_ids.agg(F.min(key), F.max(key)).first()
    if min_id is not None:
        in_range = downloads.filter(F.col(key).between(min_id, max_id))
        merge_fn(table, filter_by_keys(in_range, new_ids))
        loaded_ids.upsert(new_ids)
