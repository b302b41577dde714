"""Sales history analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import baskets, sales
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.tables import read_table, read_tables


def realised_margin_by_month(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the realised margin per brand and month, net of discounts and returns."""
    return sales.compute_realised_margins(
        *read_tables(spark, input_dir, "so_lines", "products"), settings
    )


def sales_line_margins(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each sales line with brand, supplier and margin to identify below-cost sales."""
    return sales.compute_line_margins(
        *read_tables(spark, input_dir, "so_lines", "products"), settings
    )


def abc_classes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all items by recent sales value and assign ABC classes."""
    return sales.assign_abc_classes(read_table(spark, input_dir, "so_lines"), settings)


def promotion_uplift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's sales during its special with the preceding baseline period."""
    return sales.compute_promotion_uplift(
        *read_tables(spark, input_dir, "products", "so_lines"), settings
    )


def basket_pairs(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find item pairs frequently bought together, as candidates for new kits."""
    return baskets.find_kit_candidates(
        *read_tables(spark, input_dir, "so_lines", "kits"), settings
    )


def approx_brand_orders(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate distinct counts of orders and items sold per brand."""
    return sales.estimate_brand_reach(
        *read_tables(spark, input_dir, "so_lines", "products")
    )


def approx_price_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of the ratio of price paid to retail price, per brand."""
    return sales.estimate_price_quantiles(
        *read_tables(spark, input_dir, "so_lines", "products")
    )


def approx_best_sellers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the top items by order line count at each branch."""
    return sales.find_best_sellers(read_table(spark, input_dir, "so_lines"))
