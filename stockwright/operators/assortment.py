"""Catalogue filters for saleable stock and for products that still need a web listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import null_safe_not_equal
from stockwright.functions.text import contains_any, null_to_empty
from stockwright.operators.lookups import get_distinct_entries
from stockwright.settings import Settings

_LISTING_FIELDS = ("code", "style_code", "brand", "product_name")


def filter_stocked(products: DataFrame, settings: Settings) -> DataFrame:
    """Exclude products whose name marks them as demo, rental, sundry or shipping entries."""
    return products.filter(~contains_any("product_name", settings.non_stock_words))


def filter_merchandise(products: DataFrame, settings: Settings) -> DataFrame:
    """Return the stocked products offered to customers, which excludes packaging."""
    return filter_stocked(products, settings).filter(
        null_safe_not_equal("brand", settings.packaging_brand)
    )


def filter_orderable(products: DataFrame, settings: Settings) -> DataFrame:
    """Return purchasable stocked products, including packaging but not the catch-all code."""
    return filter_stocked(products, settings).filter(
        null_safe_not_equal("code", settings.catch_all_code)
    )


def filter_clearable(products: DataFrame, settings: Settings) -> DataFrame:
    """Return the merchandise that has available stock or is already on clearance."""
    has_stock = F.col("stock_avail") > 0
    on_clearance = F.col("special_days") == settings.clearance_days
    return filter_merchandise(products, settings).filter(
        null_safe_not_equal("code", settings.catch_all_code)
        & (has_stock | on_clearance)
    )


def listed_products(products: DataFrame) -> DataFrame:
    """Return the products that have a description, including its full text."""
    with_description = products.filter(F.col("description") != "")
    return with_description.select(*_LISTING_FIELDS, "description", "soh", "incoming")


def listing_backlog(
    products: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """List merchandise without a description: priority 1 if in stock, 2 if incoming, else 3."""
    priority = F.expr(
        "CASE WHEN soh > 0 THEN 1 WHEN soh < 1 AND incoming > 0 THEN 2 ELSE 3 END"
    )
    placeholder = F.lit("Please confirm")
    return (
        filter_merchandise(products, settings)
        .filter(null_to_empty("description") == "")
        .join(
            get_distinct_entries(lookups, "listing_exclusion", "code"),
            "code",
            "left_anti",
        )
        .select(*_LISTING_FIELDS, "soh", "incoming", priority.alias("listing_priority"))
        .withColumns({"category_loaded": placeholder, "ref_url": placeholder})
    )
