"""Supplier stock availability, receipts and lead times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import is_true
from stockwright.functions.dates import days_between, moment
from stockwright.functions.numbers import null_to_zero, total
from stockwright.functions.text import (
    SKU_STRIP_CHARS,
    match_key,
    null_to_empty,
    parse_quantity,
    plain_decimal,
    word_set_key,
    word_set,
)
from stockwright.operators.lookups import get_lookup_list
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.relational import repeat_rows, skew_join
from stockwright.operators.similarity import similarity_join
from stockwright.operators.tabular import CSV_FILE, parse_table_records
from stockwright.settings import Settings

# Feed layouts that report stock as text such as '10+', or as a status. All others are numeric.
APPROX_COUNT_LAYOUTS = (2, 6)
TEXT_STATUS_LAYOUT = 3
IN_STOCK_STATUS = "AVAILABLE"

FEED_ITEM_KEY = ("supplier", "match_key")
VENDOR_FORM_HEADERS = {"sku": "SKU", "product_name": "Product name"}


def filter_todays_feeds(feeds: DataFrame, settings: Settings) -> DataFrame:
    """Return the feed rows for the run date."""
    return feeds.filter(F.col("feed_date") == settings.today)


def normalize_feeds(feeds: DataFrame, lookups: DataFrame) -> DataFrame:
    """Normalize all feed layouts to one schema with ``match_key``, ``units`` and ``in_stock``.

    Suppliers with a brand allowlist keep only those brands. Unparseable quantities are treated as
    out of stock.
    """
    brands_by_supplier = get_lookup_list(lookups, "feed_brand").groupBy(
        F.col("entry").alias("supplier")
    )
    layout = F.col("layout")
    units = F.when(layout.isin(*APPROX_COUNT_LAYOUTS), parse_quantity("quantity")).when(
        layout != TEXT_STATUS_LAYOUT, plain_decimal(F.trim("quantity"))
    )
    has_in_stock_status = (layout == TEXT_STATUS_LAYOUT) & (
        F.col("quantity") == IN_STOCK_STATUS
    )
    return (
        skew_join(
            feeds,
            brands_by_supplier.agg(F.collect_set("detail").alias("brands")),
            "supplier",
            "left",
        )
        .filter("brands IS NULL OR array_contains(brands, brand)")
        .withColumns({"match_key": match_key("stock_code"), "units": units})
        .withColumn("in_stock", is_true(has_in_stock_status | (F.col("units") > 0)))
        .select("supplier", "feed_date", "stock_code", "match_key", "units", "in_stock")
    )


def stock_message(settings: Settings) -> Column:
    """Build the shop's sold-out message from ``in_stock``; empty if no feed lists the product."""
    in_stock = F.col("in_stock")
    message = F.when(in_stock, settings.in_stock_message).when(
        ~in_stock, settings.enquire_message
    )
    return message.otherwise("").alias("message")


def get_supplier_availability(
    products: DataFrame, feeds: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Return products whose supplier sent a feed today, once per matching feed row (at least once)."""
    todays_feeds = filter_todays_feeds(feeds, settings)
    # An item's rows differ only in status, so aggregate to counts for the join and expand afterwards.
    status_counts = (
        normalize_feeds(todays_feeds, lookups)
        .groupBy(*FEED_ITEM_KEY, "in_stock")
        .count()
    )
    availability = _with_message(
        products, todays_feeds, status_counts, settings
    ).select(
        "code",
        "product_name",
        "brand",
        "supplier",
        "supplier_code",
        "supplier_stock",
        "old_message",
        "message",
        "changed",
        "count",
    )
    return repeat_rows(availability.fillna(1, "count"), "count")


def find_message_changes(
    products: DataFrame, feeds: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per product whose ``message`` changes today.

    A product counts as in stock if any of its feed rows is.
    """
    todays_feeds = filter_todays_feeds(feeds, settings)
    feeds_by_item = normalize_feeds(todays_feeds, lookups).groupBy(*FEED_ITEM_KEY)
    statuses = feeds_by_item.agg(F.bool_or("in_stock").alias("in_stock"))
    return _with_message(products, todays_feeds, statuses, settings).filter("changed")


def _with_message(
    products: DataFrame,
    todays_feeds: DataFrame,
    statuses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add the old and new stock messages and a ``changed`` flag.

    Products whose supplier sent no feed are excluded, so their messages are not cleared.
    """
    products_with_feed = skew_join(
        products, todays_feeds.select("supplier").distinct(), "supplier", "left_semi"
    )
    return (
        skew_join(_with_match_key(products_with_feed), statuses, FEED_ITEM_KEY, "left")
        .select(
            "*",
            null_to_empty("stock_status_out").alias("old_message"),
            stock_message(settings),
        )
        .withColumn("changed", F.expr("message != old_message"))
    )


def _with_match_key(products: DataFrame) -> DataFrame:
    return products.withColumn("match_key", match_key("supplier_code"))


def find_lines_in_stock_at_supplier(
    lines: DataFrame,
    products: DataFrame,
    feeds: DataFrame,
    lookups: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the backordered lines whose product is in stock at its own supplier today."""
    in_stock_items = normalize_feeds(
        filter_todays_feeds(feeds, settings), lookups
    ).filter("in_stock")
    available_products = skew_join(
        _with_match_key(products),
        in_stock_items.select(*FEED_ITEM_KEY).distinct(),
        FEED_ITEM_KEY,
        "left_semi",
    ).select("code", "supplier", "supplier_code")
    return skew_join(
        lines.filter(F.col("bo_qty") > 0), available_products, "code"
    ).select("order_id", "line_no", "code", "supplier", "supplier_code", "bo_qty")


def match_feed_names(
    products: DataFrame, feeds: DataFrame, settings: Settings, threshold: float = 0.8
) -> DataFrame:
    """Fuzzy match products whose code is not in today's feed to their supplier's items by name."""
    feed_rows = filter_todays_feeds(feeds, settings).filter(F.isnotnull("stock_code"))
    feed_keys = feed_rows.select(
        "supplier", match_key("stock_code").alias("match_key")
    ).distinct()
    products_with_feed = skew_join(
        products, feed_rows.select("supplier").distinct(), "supplier", "left_semi"
    )
    unmatched = skew_join(
        _with_match_key(products_with_feed), feed_keys, FEED_ITEM_KEY, "left_anti"
    ).select("code", "supplier", word_set_key(word_set("product_name")).alias("words"))
    items = feed_rows.select("supplier", "stock_code", "item_name").distinct()
    tokenized_items = items.withColumn("words", word_set_key(word_set("item_name")))
    pairs = similarity_join(unmatched, tokenized_items, "supplier", threshold)
    return pairs.select("code", "supplier", "stock_code", "item_name", "similarity")


def fill_vendor_stock(
    downloads: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Fill in our stock on the vendor's SKU forms where a SKU matches exactly one product."""
    forms = downloads.filter(F.col("kind") == "template").select("download_id", "body")
    is_unique_match = F.count("*") == 1
    stock = (
        products.filter(
            match_key("brand", SKU_STRIP_CHARS)
            == match_key(F.lit(settings.vendor_brand), SKU_STRIP_CHARS)
        )
        .groupBy(F.col("supplier_code").alias("sku"))
        .agg(
            F.count("*").alias("match_count"),
            F.when(is_unique_match, total("incoming")).alias("incoming_qty"),
            F.when(is_unique_match, total("soh")).alias("stock_qty"),
        )
    )
    form_records = parse_table_records(forms, CSV_FILE, VENDOR_FORM_HEADERS)
    return skew_join(form_records, stock, "sku", "left").select(
        "download_id",
        "record_no",
        "sku",
        "product_name",
        null_to_zero("match_count").alias("match_count"),
        "incoming_qty",
        "stock_qty",
    )


def recent_receipts(
    po_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Return purchase lines fully received in the last ``receipt_days``, with brand and style."""
    is_recent = F.col("received_at") > moment(settings.days_ago(settings.receipt_days))
    styles = products.selectExpr("code AS item_code", "brand", "style_code")
    receipts = po_lines.filter(is_recent & (F.col("qty") > 0))
    return skew_join(receipts, styles, "item_code", "left").select(
        plain_decimal(F.trim("style_code")).alias("style_number"),
        "style_code",
        "brand",
        "item_code",
        "item_name",
        "qty",
        "received_at",
    )


def compute_lead_time_stats(
    po_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each supplier's mean, median and 90th percentile lead time and overdue line count.

    The percentiles are exact. Spark's built-in ``percentile`` would hold all of a supplier's values
    in one task, so they are derived from a cumulative line count instead.
    """
    suppliers = products.filter(F.isnotnull("supplier")).selectExpr(
        "code AS item_code", "supplier"
    )
    lines = po_lines.filter(
        "qty > 0 AND created_at <= coalesce(received_at, created_at)"
    ).select(
        "item_code",
        F.isnull("received_at").alias("is_open"),
        days_between(
            "created_at", F.coalesce("received_at", moment(settings.as_of))
        ).alias("days"),
    )
    grouped_lines = skew_join(lines, suppliers, "item_code").groupBy(
        "supplier", "is_open", "days"
    )
    histogram = with_running_totals(
        grouped_lines.agg(F.count("*").alias("lines")),
        ["supplier", "is_open"],
        ["days"],
        "lines",
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (
            F.expr("100 * (total_before + lines)") >= F.col("grand_total") * percent
        )
        return F.min(F.when(reaches_percentile, F.col("days")))

    delivered_stats = (
        histogram.filter("NOT is_open")
        .groupBy("supplier")
        .agg(
            F.sum("lines").alias("delivered_lines"),
            F.expr("sum(days * lines) / sum(lines)").alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )
    open_stats = (
        skew_join(histogram.filter("is_open"), delivered_stats, "supplier")
        .groupBy("supplier")
        .agg(
            F.sum("lines").alias("open_lines"),
            total("lines", F.expr("days > p90_days")).alias("overdue_lines"),
        )
    )
    return delivered_stats.join(open_stats, "supplier", "left").fillna(
        0, ("open_lines", "overdue_lines")
    )
