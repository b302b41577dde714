"""Clean the order list export and compute outstanding receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import null_safe_not_equal, is_true
from stockwright.functions.dates import parse_timestamp
from stockwright.functions.numbers import total
from stockwright.functions.text import null_to_empty, parse_paid_percent, strip_markup
from stockwright.operators.lookups import get_distinct_entries
from stockwright.operators.relational import skew_join
from stockwright.settings import Settings

DATE_FORMATS = ("dd/MM/yyyy HH:mm", "yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy")
SEGMENTS = WHOLESALER, OTHER = "wholesaler", "other"

# The invoice status of an order booked in the accounts, and the stage of an unprocessed order.
BOOKED = "Imported"
NEW = "New"


def clean_order_list(order_list: DataFrame) -> DataFrame:
    """Parse ``status``, ``paid_pct`` and both timestamps; ``bad_date`` flags unparseable dates."""
    parsed = order_list.withColumns(
        {
            "status": strip_markup("status_html"),
            "paid_pct": parse_paid_percent("paid_html"),
            "created_at": parse_timestamp(F.trim("created_text"), DATE_FORMATS),
            "dispatched_at": parse_timestamp(F.trim("dispatched_text"), DATE_FORMATS),
        }
    )
    invalid_created = F.expr("trim(created_text) != '' AND created_at IS NULL")
    invalid_dispatched = F.expr("trim(dispatched_text) != '' AND dispatched_at IS NULL")
    return parsed.withColumn("bad_date", is_true(invalid_created | invalid_dispatched))


def filter_outstanding_orders(order_list: DataFrame) -> DataFrame:
    """Return cleaned orders with a positive total that are neither booked nor paid in full."""
    unbooked = order_list.filter(
        null_safe_not_equal("invoice", BOOKED) & (F.col("total_incl") > 0)
    )
    return clean_order_list(unbooked).filter(F.col("paid_pct") < 100)


def find_unpaid_orders(
    order_list: DataFrame, so_lines: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return orders needing payment follow-up, with their ``segment`` and shipped quantity.

    Wholesaler orders are included at any stage, other orders only once they leave the ``NEW`` stage.
    """
    unpaid = filter_outstanding_orders(order_list)
    wholesalers = get_distinct_entries(lookups, "wholesaler", "company").withColumn(
        "segment", F.lit(WHOLESALER)
    )
    follow_up_orders = (
        skew_join(unpaid, wholesalers, "company", "left")
        .filter(F.isnotnull("segment") | null_safe_not_equal("stage", NEW))
        .fillna(OTHER, "segment")
    )
    # Few orders are unpaid, so semi-join here to drop all other totals before the main join.
    shipped_totals = (
        so_lines.groupBy("order_ref")
        .agg(total("qty_moved").alias("qty_moved"))
        .join(unpaid.select("order_ref").distinct(), "order_ref", "left_semi")
    )
    return skew_join(follow_up_orders, shipped_totals, "order_ref", "left").select(
        "order_ref",
        "segment",
        "company",
        "stage",
        "status",
        "total_incl",
        "paid_pct",
        "qty_moved",
        "created_text",
        "invoice_no",
        "invoice",
        "customer_name",
        "dispatched_text",
        "item_count",
        "sales_creator",
        "internal_comments",
    )


def compute_receivables_ageing(order_list: DataFrame, settings: Settings) -> DataFrame:
    """Sum each company's outstanding balance, in total and by order age in calendar days."""
    balances = filter_outstanding_orders(order_list).select(
        null_to_empty("company").alias("company"),
        F.expr("total_incl * (100 - paid_pct) / 100").alias("debt"),
        F.datediff(F.lit(settings.today), F.col("created_at").cast("date")).alias(
            "age"
        ),
    )
    age = F.col("age")
    age_buckets = {
        "owed_30": age <= 30,
        "owed_90": age.between(31, 90),
        "owed_180": age.between(91, 180),
        "owed_older": age > 180,
        "owed_undated": age.isNull(),
    }
    return balances.groupBy("company").agg(
        F.count("*").alias("order_count"),
        total("debt").alias("owed"),
        *(
            total("debt", in_bucket).alias(name)
            for name, in_bucket in age_buckets.items()
        ),
    )
