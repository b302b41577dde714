"""Extract competitor offers from stored web pages.

Each page is parsed once, before any grouping, so only the extracted fields are shuffled. Malformed
pages yield nulls or a ``problem`` code and never raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions import html
from stockwright.functions.numbers import null_to_zero
from stockwright.functions.text import LISTING_PRICE_STRIP_CHARS, parse_money
from stockwright.operators.relational import first_per_key, skew_join
from stockwright.operators.tabular import get_html_table_format, parse_table_records

# CSS selectors for the offer fields on competitor pages.
NAME_SELECTORS = {"product": "h1", "campaign": "div.h1"}
PRICE_SELECTOR = "span.price-with-cents"
LABEL_SELECTOR = "span.text-nowrap"
SHIPPING_SELECTOR = "div.mt-3.shipping-indent"
BLOCK_SELECTOR = "div.main-body"
BLOCK_NAME_SELECTOR = ".mb-2"
BLOCK_PRICE_SELECTOR = ".price-with-cents"

# Layout of a shop's offer table on the comparison site. Fewer columns mark the end of the listing.
LISTING_HEADERS = {"listed_name": "Product", "price": "Shop price"}
LISTING_MIN_COLUMNS = 5


def parse_listing_rows(downloads: DataFrame, expand_spans: bool = False) -> DataFrame:
    """Parse and materialize the table rows of comparison-site pages that have a shop and offset.

    A page with no table rows yields a single row of nulls.
    """
    pages = downloads.filter(
        "kind = 'listing' AND shop IS NOT NULL AND page_offset IS NOT NULL"
    )
    pages = pages.select("shop", "url", "page_offset", "download_id", "body")
    rows = parse_table_records(
        pages, get_html_table_format(expand_spans), LISTING_HEADERS, keep_empty=True
    )
    return materialize(rows)


def extract_listing_offers(
    downloads: DataFrame, expand_spans: bool = False
) -> DataFrame:
    """Extract deduplicated offers from comparison-site pages. See ``deduplicate_offers``."""
    return deduplicate_offers(parse_listing_rows(downloads, expand_spans))


def deduplicate_offers(rows: DataFrame) -> DataFrame:
    """Keep the first offer per shop and listed name, even if a later one is cheaper.

    Expects the output of ``parse_listing_rows``. Pages at or after the end of a listing are stale
    and are ignored.
    """
    end_offsets = (
        rows.filter(null_to_zero("width") < LISTING_MIN_COLUMNS)
        .groupBy("shop", "url")
        .agg(F.min("page_offset").alias("end_offset"))
    )
    offers = (
        skew_join(
            rows.filter(F.col("listed_name") != ""),
            end_offsets,
            ["shop", "url"],
            "left",
        )
        .filter("end_offset IS NULL OR page_offset < end_offset")
        .select(
            "shop",
            "listed_name",
            parse_money("price", LISTING_PRICE_STRIP_CHARS).alias("price"),
            "page_offset",
            "download_id",
            F.col("record_no").alias("row_no"),
        )
    )
    return first_per_key(
        offers, ["shop", "listed_name"], ["page_offset", "download_id", "row_no"]
    )


def extract_page_price(body: str) -> Column:
    """Extract the price from a competitor product page; null if missing or non-numeric."""
    return parse_money(
        html.raw_text(html.element(html.strip_non_content(body), PRICE_SELECTOR))
    )


def parse_product_pages(downloads: DataFrame, *kinds: str) -> DataFrame:
    """Parse each product or campaign page into one row with its offer or a ``problem`` code."""
    name_elements = {kind: html.element("page", NAME_SELECTORS[kind]) for kind in kinds}
    fields = {
        "name": F.coalesce(
            *(F.when(F.col("kind") == kind, name_elements[kind]) for kind in kinds)
        ),
        "price": html.element("page", PRICE_SELECTOR),
        "number": html.element("page", LABEL_SELECTOR),
        "sku": html.element(html.after("page", LABEL_SELECTOR), LABEL_SELECTOR),
        "stock": html.element(html.element("page", SHIPPING_SELECTOR), "span"),
    }
    field_texts = F.transform(
        F.array(*fields.values()), lambda markup: html.raw_text(markup)
    )
    # Use a generator so the optimizer cannot inline the parsing into later filters and repeat it.
    parsed_pages = (
        downloads.filter(F.col("kind").isin(*kinds))
        .withColumn("page", html.strip_non_content("body"))
        .withColumn("found", F.explode_outer(F.array(field_texts)))
        .withColumns(
            {field: F.col("found")[index] for index, field in enumerate(fields)}
        )
    )
    required_fields = "body", "name", "price", "sku", "stock"
    return parsed_pages.select(
        "download_id",
        "kind",
        "url",
        "fetched_at",
        html.trim("name").alias("offer_name"),
        parse_money("price").alias("price"),
        html.trim(F.regexp_replace("number", r"Product #|\|", "")).alias("product_no"),
        html.trim(F.regexp_replace("sku", "SKU ", "")).alias("sku"),
        html.trim("stock").alias("stock_text"),
        F.coalesce(
            *(F.when(F.isnull(field), f"no_{field}") for field in required_fields)
        ).alias("problem"),
    )


def filter_page_offers(pages: DataFrame) -> DataFrame:
    """Return the rows from ``parse_product_pages`` that contain an offer."""
    return pages.filter(F.isnull("problem")).drop("fetched_at", "problem")


def filter_page_errors(pages: DataFrame) -> DataFrame:
    """Return the rows from ``parse_product_pages`` that failed to parse, with the reason."""
    return pages.filter(F.isnotnull("problem")).select(
        "download_id", "kind", "url", "problem"
    )


def extract_watched_offers(downloads: DataFrame) -> DataFrame:
    """Return one row per offer block on each watch-list page; block 0 marks a page with none."""
    blocks = html.select_first_per_container(
        html.strip_non_content("body"),
        BLOCK_SELECTOR,
        name=BLOCK_NAME_SELECTOR,
        price=BLOCK_PRICE_SELECTOR,
    )
    rows = downloads.filter("kind = 'watch' AND watch_code IS NOT NULL").select(
        "download_id",
        "url",
        "watch_code",
        F.posexplode_outer(blocks).alias("index", "block"),
    )
    return rows.select(
        "download_id",
        null_to_zero(F.col("index") + 1).alias("block_no"),
        F.col("watch_code").alias("code"),
        "url",
        html.text("block.name").alias("rival_name"),
        parse_money(html.raw_text("block.price")).alias("rival_price"),
    )
