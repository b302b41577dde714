"""Compare our prices with competitor prices, using offers from the ``offers`` module."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import null_safe_not_equal
from stockwright.functions.numbers import round_even
from stockwright.functions.text import SKU_STRIP_CHARS, match_key
from stockwright.operators import pricing
from stockwright.operators.relational import fan_out_join, last_per_key, skew_join
from stockwright.settings import Settings

TOO_HIGH = "Too High"
TOO_LOW = "Too Low"


def market_position(
    products: DataFrame,
    listing_offers: DataFrame,
    settings: Settings,
    shops: Sequence[str] = (),
) -> DataFrame:
    """Compare each product on the comparison site with the lowest competitor price.

    Our own listing is reported but excluded from the minimum. Each of ``shops`` gets its own
    price column.
    """
    shop, price = F.col("shop"), F.col("price")
    shop_filters = {
        **{
            name: shop == shop_name
            for name, shop_name in _build_price_column_names(shops).items()
        },
        "own_price": shop == settings.own_shop,
        "min_price": shop != settings.own_shop,
    }
    listing_prices = listing_offers.groupBy(
        F.col("listed_name").alias("comparison_name")
    ).agg(
        *(
            F.min(F.when(condition, price)).alias(name)
            for name, condition in shop_filters.items()
        )
    )
    priced = pricing.with_prices(
        products.filter(F.col("comparison_name") != ""), settings
    )
    default_price = F.lit(settings.missing_listing_price)
    joined = skew_join(
        _select_product_columns(priced, "comparison_name"),
        listing_prices,
        "comparison_name",
        "left",
    )
    filled = joined.withColumns(
        {name: F.coalesce(name, default_price) for name in shop_filters}
    )
    return _with_verdict(filled, "min_price", settings)


def compare_by_url(
    products: DataFrame, pages: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each product with the latest fetch of its competitor page.

    If the latest fetch failed, earlier fetches are not used as a fallback.
    """
    prices = pages.selectExpr(
        "url AS competitor_url",
        "fetched_at",
        "download_id",
        "IF(problem IS NULL, price, NULL) AS rival_price",
        "IF(problem IS NULL, stock_text, NULL) AS rival_stock",
    )
    latest = last_per_key(prices, ["competitor_url"], ["fetched_at", "download_id"])
    own_products = _select_product_columns(
        pricing.with_rounded_prices(products, settings), "competitor_url"
    )
    return _with_page_verdict(
        skew_join(own_products, latest, "competitor_url", "left"), settings
    )


def compare_by_sku(
    products: DataFrame, page_offers: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each product with every offer whose SKU matches its supplier code."""
    offers = page_offers.select(
        match_key("sku", SKU_STRIP_CHARS + ",").alias("sku_key"),
        "download_id",
        "url",
        F.col("price").alias("rival_price"),
        F.col("stock_text").alias("rival_stock"),
    )
    sku_key = match_key("supplier_code", SKU_STRIP_CHARS).alias("sku_key")
    own_products = _select_product_columns(
        pricing.with_rounded_prices(products, settings), "supplier_code", sku_key
    )
    return _with_page_verdict(
        fan_out_join(own_products, offers, ["sku_key"]).drop("sku_key"), settings
    )


def compare_watched_offers(
    products: DataFrame, watched_offers: DataFrame, settings: Settings
) -> DataFrame:
    """Return each watched offer with its price difference and our margin if we matched it."""
    own_products = pricing.with_rounded_prices(products, settings).select(
        "code", "product_name", "soh", "current_price", "rrc", "current_margin"
    )
    return skew_join(watched_offers, own_products, "code").withColumns(
        {
            "cheaper_by": round_even(F.expr("current_price - rival_price"), 2),
            "rival_margin": round_even(
                pricing.margin("rrc", "rival_price", settings), 2
            ),
        }
    )


def find_price_matches(
    excess_stock: DataFrame, market_position: DataFrame, settings: Settings
) -> DataFrame:
    """Find excess stock that a competitor undercuts, with the cost and margin of a price match.

    ``excess_stock`` must have ``code``, ``qty_to_clear`` and ``rrc``. ``market_position`` is the
    output of ``market_position``.
    """
    has_competitor = (F.col("min_price") > 0) & null_safe_not_equal(
        "min_price", settings.missing_listing_price
    )
    undercut = market_position.filter(has_competitor & (F.col("verdict") == TOO_HIGH))
    matched_margin = pricing.taxed_margin("rrc", "min_price", settings)
    return (
        excess_stock.select("code", "qty_to_clear", "rrc")
        .join(undercut.select("code", "current_price", "min_price"), "code")
        .select(
            "code",
            "qty_to_clear",
            "current_price",
            "min_price",
            "rrc",
            F.expr("qty_to_clear * (current_price - min_price)").alias("markdown_cost"),
            matched_margin.alias("matched_margin"),
            (matched_margin > 0).alias("still_pays"),
        )
    )


def _select_product_columns(priced: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the product columns for comparisons. Expired specials show price 0 and 0 days left."""
    display_cols = {
        "special_price": F.expr("IF(on_special, special_price, 0)"),
        "special_ends_in": F.expr("greatest(special_ends_in, 0)"),
        "rrc": round_even("rrc", 2),
    }
    return priced.withColumns(display_cols).select(
        "code",
        "product_name",
        "brand",
        "soh",
        *extra_cols,
        "retail_price",
        *pricing.SPECIAL_FIELDS,
        "current_price",
        "rrc",
    )


def _with_page_verdict(rows: DataFrame, settings: Settings) -> DataFrame:
    competitor_price = F.coalesce("rival_price", F.lit(settings.missing_page_price))
    return _with_verdict(
        rows.withColumn("rival_price", competitor_price), "rival_price", settings
    )


def _with_verdict(
    rows: DataFrame, competitor_price_col: str, settings: Settings
) -> DataFrame:
    gap = F.col("current_price") - F.col(competitor_price_col)
    return rows.withColumns(
        {
            "gap": gap,
            "verdict": F.when(gap > 0, TOO_HIGH)
            .when(gap < 0, TOO_LOW)
            .when(gap == 0, ""),
            "margin": round_even(
                pricing.taxed_margin("rrc", "current_price", settings), 3
            ),
            "rival_margin": round_even(
                pricing.taxed_margin("rrc", competitor_price_col, settings), 3
            ),
        }
    )


def _build_price_column_names(shops: Sequence[str]) -> dict[str, str]:
    """Return a mapping from a unique, sanitised price column name to each shop."""
    shop_by_column: dict[str, str] = {}
    for shop in shops:
        name = "price_" + re.sub("[^a-z0-9]+", "_", shop.lower())
        while name in shop_by_column:
            name += "_"
        shop_by_column[name] = shop
    return shop_by_column
