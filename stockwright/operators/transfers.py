"""Rebalancing stock between the main branch and its satellite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import is_true
from stockwright.functions.dates import moment
from stockwright.functions.numbers import round_even, total
from stockwright.operators import assortment
from stockwright.operators.tabular import get_html_table_format, parse_table_records
from stockwright.settings import Settings

DIRECTIONS = ("to_main", "to_satellite")


def is_satellite_sale(settings: Settings) -> Column:
    """Check whether a line was sold or collected at the satellite; all others are main branch sales."""
    sold_at_satellite = F.col("branch") == settings.satellite_branch
    return is_true(sold_at_satellite | (F.col("freight") == settings.satellite_freight))


def compute_branch_sales(so_lines: DataFrame, settings: Settings) -> DataFrame:
    """Sum recent units sold per code at the satellite and at the main branch."""
    is_recent = F.col("created_at") > moment(
        settings.days_ago(settings.transfer_sales_days)
    )
    is_satellite = is_satellite_sale(settings)
    return (
        so_lines.filter(is_recent & F.col("item_code").isNotNull())
        .groupBy(F.col("item_code").alias("code"))
        .agg(
            total("qty", is_satellite).alias("sat_sales"),
            total("qty", ~is_satellite).alias("main_sales"),
        )
    )


def compute_branch_availability(
    branch_stock: DataFrame, settings: Settings
) -> DataFrame:
    """Sum each branch's available stock per code stocked at either one, ignoring oversold rows."""
    branch = F.col("branch_id")
    branch_ids = {
        "sat_stock": settings.satellite_branch_id,
        "main_stock": settings.main_branch_id,
    }
    return (
        branch_stock.filter("available > 0 AND code IS NOT NULL")
        .filter(branch.isin(*branch_ids.values()))
        .groupBy("code")
        .agg(
            *(
                total("available", branch == id_).alias(name)
                for name, id_ in branch_ids.items()
            )
        )
    )


def parse_transfer_exclusions(
    downloads: DataFrame, expand_spans: bool = False
) -> DataFrame:
    """Parse the stored sheets for codes that staff have excluded from transfer to the satellite."""
    sheets = downloads.filter(F.col("kind") == "sheet").select("body")
    codes = parse_table_records(
        sheets, get_html_table_format(expand_spans), {"code": "Code"}, header_row=2
    )
    return codes.select("code").filter(F.col("code") != "").distinct()


def compute_transfers(
    products: DataFrame,
    availability: DataFrame,
    sales: DataFrame,
    exclusions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute transfers for products with more than one unit at one branch and none at the other.

    In either direction, the satellite ends up with its target share of the stock. Sales are
    included for the packer's reference and do not affect the quantities.
    """
    satellite_stock = F.col("sat_stock")
    main_stock = F.col("main_stock")
    to_main = (satellite_stock > 1) & (main_stock == 0)
    to_satellite = (satellite_stock == 0) & (main_stock > 1)
    satellite_target = round_even(
        (satellite_stock + main_stock) * settings.satellite_share
        + settings.satellite_nudge
    )
    return (
        assortment.filter_merchandise(products, settings)
        .filter(F.col("stock_avail") > 1)
        .join(availability.filter(to_main | to_satellite), "code")
        .join(exclusions.withColumn("stays", F.lit(True)), "code", "left")
        .filter(to_main | F.isnull("stays"))
        .join(sales, "code", "left")
        .fillna(0, ("sat_sales", "main_sales"))
        .select(
            "code",
            "product_name",
            "brand",
            F.when(to_main, DIRECTIONS[0]).otherwise(DIRECTIONS[1]).alias("direction"),
            F.when(to_main, satellite_stock - satellite_target)
            .otherwise(satellite_target)
            .alias("qty"),
            satellite_target.alias("sat_target"),
            "stock_avail",
            "sat_stock",
            "main_stock",
            "sat_sales",
            "main_sales",
        )
    )
