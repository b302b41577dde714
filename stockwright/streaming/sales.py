"""Live tables over the stream of sales order lines.

Running totals are kept in Spark's streaming state. Each micro-batch upserts the new totals of the
keys it touched, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import null_to_zero, total
from stockwright.operators import assortment, demand
from stockwright.operators.transfers import is_satellite_sale
from stockwright.settings import Settings
from stockwright.sources.stored import StoredTable
from stockwright.streaming.live import LiveTable, build_merge_writer

DAILY_SALES_SCHEMA = """
    sale_date date, side string, line_count bigint, units_sold double, units_returned double,
    gross double"""
ALERT_SCHEMA = "code string, supplier string, sales_30 double, need double, last_sold_at timestamp_ntz"


def daily_branch_sales(
    so_lines: DataFrame, folder: str, settings: Settings
) -> LiveTable:
    """Aggregate sales and returns by day and side. Undated lines go to ``<folder>/quarantine``."""
    table = StoredTable(
        so_lines.sparkSession,
        f"{folder}/days",
        DAILY_SALES_SCHEMA,
        ("sale_date", "side"),
    )
    qty = F.col("qty")
    # Use decimals because, unlike doubles, their sum does not depend on row order.
    line_amount = F.expr("CAST(unit_price * qty AS decimal(24, 6))")
    daily_totals = (
        so_lines.filter(F.isnotnull("created_at"))
        .groupBy(
            F.col("created_at").cast("date").alias("sale_date"),
            F.when(is_satellite_sale(settings), "satellite")
            .otherwise("main")
            .alias("side"),
        )
        .agg(
            F.count("*").alias("line_count"),
            total(qty, qty > 0).alias("units_sold"),
            total(-qty, qty < 0).alias("units_returned"),
            F.bround(total(line_amount), 2).cast("double").alias("gross"),
        )
    )
    quarantine_writer = (
        so_lines.filter(F.isnull("created_at"))
        .writeStream.format("parquet")
        .options(
            path=f"{folder}/quarantine",
            checkpointLocation=f"{folder}/quarantine/_checkpoint",
        )
    )
    return LiveTable(
        table.read,
        [build_merge_writer(table, daily_totals, table.upsert), quarantine_writer],
    )


def reorder_alerts(
    so_lines: DataFrame, products: DataFrame, folder: str, settings: Settings
) -> LiveTable:
    """Flag products whose sales in the last 30 days exceed their available plus incoming stock.

    An alert is deleted when returns cancel it. The 30-day window and the stock levels are fixed
    for the run, so each day's alerts need a separate folder.
    """
    table = StoredTable(so_lines.sparkSession, folder, ALERT_SCHEMA, ("code",))
    recent_sales = (
        demand.rename_item_code(demand.filter_recent_lines(so_lines, settings, days=30))
        .groupBy("code")
        .agg(total("qty").alias("sales_30"), F.max("created_at").alias("last_sold_at"))
    )
    orderable = assortment.filter_orderable(products, settings)
    shortfall = (
        F.col("sales_30") - null_to_zero("stock_avail") - null_to_zero("incoming")
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        candidates = batch_df.join(orderable, "code").withColumn("need", shortfall)
        table.upsert(candidates, label, delete=F.expr("sales_30 <= 0 OR need <= 0"))

    return LiveTable(
        table.read, [build_merge_writer(table, recent_sales, upsert_batch)]
    )
