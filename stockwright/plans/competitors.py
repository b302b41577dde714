"""Competitor price extraction from downloaded web pages, and comparison with our prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.folders import materialize
from stockwright.operators import (
    competitors,
    demand,
    inventory,
    offers,
    price_lists,
    pricing,
)
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table, read_tables

_COMPARISON_COLUMNS = (
    "current_price",
    "rrc",
    "rival_price",
    "gap",
    "verdict",
    "margin",
    "rival_margin",
)


def market_position(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each product's price against every shop's comparison-site price and the minimum."""
    products, downloads = read_tables(spark, input_dir, "products", "downloads")
    listings = offers.parse_listing_rows(downloads, settings.expand_spans)
    shops = sorted(row.shop for row in listings.select("shop").distinct().collect())
    report = competitors.market_position(
        products, offers.deduplicate_offers(listings), settings, shops
    )
    return (
        Reports.of(spark, settings)
        .publish("market_position", report)
        .select("code", "current_price", "own_price", "min_price", "gap", "verdict")
    )


def competitor_by_url(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each product's price against the competitor's, matched on the stored page URL.

    Also publishes the extracted offers and the page extraction errors.
    """
    products, downloads = read_tables(spark, input_dir, "products", "downloads")
    pages = materialize(offers.parse_product_pages(downloads, "product"))
    published = Reports.of(spark, settings).publish_all(
        {
            "competitor_by_url": competitors.compare_by_url(products, pages, settings),
            "product_offers": offers.filter_page_offers(pages),
            "product_page_errors": offers.filter_page_errors(pages),
        }
    )
    return published["competitor_by_url"].select("code", *_COMPARISON_COLUMNS)


def competitor_by_sku(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each product's price against competitor campaign offers, matched on supplier code.

    Also publishes the extracted offers and the page extraction errors.
    """
    products, downloads = read_tables(spark, input_dir, "products", "downloads")
    pages = materialize(offers.parse_product_pages(downloads, "campaign"))
    campaign_offers = offers.filter_page_offers(pages)
    published = Reports.of(spark, settings).publish_all(
        {
            "competitor_by_sku": competitors.compare_by_sku(
                products, campaign_offers, settings
            ),
            "campaign_offers": campaign_offers,
            "campaign_page_errors": offers.filter_page_errors(pages),
        }
    )
    return published["competitor_by_sku"].select(
        "code", "download_id", *_COMPARISON_COLUMNS
    )


def watchlist_price_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the price gap to each watchlist offer, and our margin if we matched it."""
    products, downloads = read_tables(spark, input_dir, "products", "downloads")
    report = competitors.compare_watched_offers(
        products, offers.extract_watched_offers(downloads), settings
    )
    return (
        Reports.of(spark, settings)
        .publish("watchlist_price_check", report)
        .select(
            "download_id",
            "block_no",
            "code",
            "rival_name",
            "rival_price",
            "current_price",
            "rrc",
            "cheaper_by",
            "rival_margin",
        )
    )


def shop_listing_offers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each shop's offers from the comparison site, keeping the first seen per product."""
    return offers.extract_listing_offers(
        read_table(spark, input_dir, "downloads"), settings.expand_spans
    )


def product_page_offers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract name, price, product number, SKU and stock text from competitor product pages."""
    downloads = read_table(spark, input_dir, "downloads")
    return offers.filter_page_offers(
        offers.parse_product_pages(downloads, "product", "campaign")
    )


def page_extraction_errors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the competitor pages where offer extraction failed, with the failure reason."""
    downloads = read_table(spark, input_dir, "downloads")
    errors = offers.filter_page_errors(
        offers.parse_product_pages(downloads, "product", "campaign")
    )
    return Reports.of(spark, settings).store("page_extraction_errors", errors)


def overstock_price_matches(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find overstock that a competitor undercuts, and flag whether a price match is profitable."""
    products, so_lines, lookups, downloads = read_tables(
        spark, input_dir, "products", "so_lines", "lookups", "downloads"
    )
    priced_products = pricing.with_prices(products, settings)
    velocity = demand.sales_velocity(so_lines, settings)
    excess_stock = inventory.find_excess_stock(
        priced_products, velocity, lookups, settings
    )
    listing_offers = offers.extract_listing_offers(downloads, settings.expand_spans)
    position = competitors.market_position(products, listing_offers, settings)
    return competitors.find_price_matches(excess_stock, position, settings)


def spanned_table_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse HTML price lists with rowspan or colspan cells into one row per product."""
    return price_lists.parse_price_lists(read_table(spark, input_dir, "downloads"))
