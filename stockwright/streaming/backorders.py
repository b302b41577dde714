"""A live table of the ETA of each back-ordered customer order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.folders import make_folder
from stockwright.operators import orders
from stockwright.operators.backorders import customer_eta
from stockwright.operators.relational import union_all
from stockwright.settings import Settings
from stockwright.sources.stored import StoredTable
from stockwright.streaming.live import LiveTable, build_merge_writer

ETA_SCHEMA = (
    "order_id bigint, line_count bigint, undated_lines bigint, customer_eta date"
)
# Salt the join key so the lines waiting on one purchase order span this many state store keys.
NUM_SHARDS = 32


def backorder_etas(
    sales_orders: DataFrame, purchase_orders: DataFrame, folder: str, settings: Settings
) -> LiveTable:
    """Derive each order's ETA from its last purchase order arrival; null while any line is undated.

    The first query runs a stream-stream join with unbounded state and logs each line and each date
    matched to it. The second aggregates that log per order, because Spark does not support
    update-mode aggregation directly after such a join. Both read only new rows and their state.

    Each order is expected once: a later version does not retract the rows of an earlier one.
    """
    spark = sales_orders.sparkSession
    log_path = f"{folder}/line_dates"
    events = _join_arrival_dates(sales_orders, purchase_orders)
    log_writer = events.writeStream.format("parquet").options(
        path=log_path, checkpointLocation=f"{log_path}/_checkpoint"
    )
    make_folder(spark, log_path)

    line_count = F.size(F.collect_set("line_no"))
    undated_count = line_count - F.size(
        F.collect_set(F.expr("nvl2(arrival_date, line_no, NULL)"))
    )
    order_etas = (
        spark.readStream.schema(events.schema)
        .parquet(log_path)
        .groupBy("order_id")
        .agg(
            line_count.alias("line_count"),
            undated_count.alias("undated_lines"),
            F.when(
                undated_count == 0, customer_eta(F.max("arrival_date"), settings)
            ).alias("customer_eta"),
        )
    )
    table = StoredTable(spark, f"{folder}/etas", ETA_SCHEMA, ("order_id",))
    return LiveTable(
        table.read,
        [log_writer, build_merge_writer(table, order_etas, table.upsert)],
        is_chain=True,
    )


def _join_arrival_dates(
    sales_orders: DataFrame, purchase_orders: DataFrame
) -> DataFrame:
    """Emit each back-order line once with a null ``arrival_date`` and once per matching date."""
    salt = F.pmod(F.hash("order_id"), F.lit(NUM_SHARDS)).alias("share")
    lines = orders.get_backorder_lines(sales_orders).select(
        "order_id", "line_no", "po_key", salt
    )
    arrival_dates = (
        orders.open_purchase_orders(purchase_orders)
        .selectExpr("po_key", "date(arrival_eta) AS arrival_date")
        .dropna()
        .dropDuplicates()
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(NUM_SHARDS - 1))))
    )
    return union_all([lines.join(arrival_dates, ["po_key", "share"]), lines]).drop(
        "po_key", "share"
    )
