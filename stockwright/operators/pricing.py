"""Promotion, replacement cost and margin calculations shared by all reports.

A *special* is a time-limited selling price, a *scan* is a time-limited credit on the unit cost,
and a *rebate* is a multiplier on that cost. ``rrc``, the real replacement cost, is the unit cost
net of rebate and scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, as_column, is_true
from stockwright.functions.dates import add_days, elapsed_days
from stockwright.functions.numbers import null_to_zero, round_even, fail_on_nan
from stockwright.settings import Settings

FOREIGN_COST_FIELDS = ("cost_usd", "cost_cny", "cost_aud", "cost_eur")
STOCK_QTY_FIELDS = ("stock_avail", "soh", "incoming")
SPECIAL_FIELDS = (
    "special_price",
    "special_start",
    "special_days",
    "special_end",
    "special_ends_in",
    "special_status",
)
SCAN_FIELDS = ("rebate", "scan_value", "scan_end", "scan_ends_in", "scan_status")

_NUMERIC_FIELDS = (
    "retail_price",
    "wholesale_price",
    "cost_price",
    "landed_cost",
    *FOREIGN_COST_FIELDS,
    "special_price",
    "special_days",
    "rebate",
    "scan_value",
    *STOCK_QTY_FIELDS,
)
_DERIVED_FIELDS = (
    "current_price",
    "rrc",
    "rrp_margin",
    "special_margin",
    "current_margin",
    "stock_value",
)


def margin(cost: ColumnOrName, price: ColumnOrName, settings: Settings) -> Column:
    """Compute the margin as a fraction of the tax-exclusive price; null if the price is 0."""
    return 1 - F.try_divide(cost, as_column(price) / settings.tax_factor)


def taxed_margin(cost: ColumnOrName, price: ColumnOrName, settings: Settings) -> Column:
    """Compute ``margin`` by adding tax to the cost instead of removing it from the price.

    The results can differ in the last floating-point bit, which affects rounding ties, so each
    report uses one of the two consistently.
    """
    return 1 - F.try_divide(as_column(cost) * settings.tax_factor, price)


def with_promotions(products: DataFrame, settings: Settings) -> DataFrame:
    """Add the expiry and status of each special and scan, and fill null numeric fields with 0.

    Only the end date is checked, so a scheduled special that has not started counts as current.
    """
    days_until_start = elapsed_days(settings.as_of, "special_start") + 1
    return (
        products.fillna(0, _NUMERIC_FIELDS)
        .withColumns(
            {
                "special_end": add_days("special_start", "special_days"),
                "special_ends_in": F.try_add(days_until_start, "special_days"),
                "scan_ends_in": elapsed_days(settings.as_of, "scan_end") + 1,
            }
        )
        .withColumns(
            {
                "on_special": is_true(F.col("special_ends_in") > 0),
                "on_scan": is_true(F.col("scan_ends_in") > 0),
            }
        )
        .withColumns(
            {
                "special_status": F.expr(
                    "IF(on_special, 'Current Special', 'No Special')"
                ),
                "scan_status": F.expr("IF(on_scan, 'Current Scan', 'No Scan')"),
            }
        )
    )


def with_prices(products: DataFrame, settings: Settings) -> DataFrame:
    """Add the promotion columns, ``current_price``, ``rrc``, ``stock_value`` and three margins."""
    return (
        with_promotions(products, settings)
        .selectExpr(
            "*",
            "IF(on_special, special_price, retail_price) AS current_price",
            "cost_price * IF(rebate = 0, 1, rebate) - IF(on_scan, scan_value, 0) AS rrc",
            "cost_price * soh AS stock_value",
        )
        .withColumns(
            {
                "rrp_margin": margin("rrc", "retail_price", settings),
                "special_margin": margin("rrc", "special_price", settings),
                "current_margin": margin("rrc", "current_price", settings),
            }
        )
    )


def with_rounded_prices(products: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``with_prices``, then round the derived columns to two decimal places."""
    rounded_columns = {name: round_even(name, 2) for name in _DERIVED_FIELDS}
    return with_prices(products, settings).withColumns(rounded_columns)


def margin_check(products: DataFrame, settings: Settings) -> DataFrame:
    """Report each product's costs, promotions, badges and margin at the advertised price."""
    validated = products.withColumns(
        {name: fail_on_nan(name) for name in ("rebate", "scan_value")}
    )
    return with_prices(validated, settings).select(
        "code",
        "product_name",
        "style_code",
        "brand",
        "stock_control",
        "retail_price",
        "wholesale_price",
        "cost_price",
        *FOREIGN_COST_FIELDS,
        "landed_cost",
        *SPECIAL_FIELDS,
        *SCAN_FIELDS,
        *STOCK_QTY_FIELDS,
        "option1",
        "name_promo",
        "stock_status_out",
        "stock_status_custom",
        "custom_badge",
        "rrc",
        F.col("current_margin").alias("advertised_margin"),
    )


def build_wholesale_price_list(products: DataFrame) -> DataFrame:
    """List products with a wholesale price. Costs are omitted as the list is customer-facing."""
    return products.filter(F.col("wholesale_price") > 0).select(
        F.lower("brand").alias("brand"),
        "code",
        "product_name",
        "style_code",
        null_to_zero("retail_price").alias("retail_price"),
        "wholesale_price",
    )


def with_clearance_prices(products: DataFrame, settings: Settings) -> DataFrame:
    """Add clearance prices: ``tier1`` and ``tier2`` at reduced markups, and ``tier3`` near cost."""
    markup = (
        null_to_zero("retail_price") - null_to_zero("landed_cost") * settings.tax_factor
    )
    break_even = null_to_zero("cost_price") * settings.tax_factor
    tier1_factor, tier2_factor = settings.clearance_markups
    return products.withColumns(
        {
            "tier1": round_even(markup * tier1_factor + break_even, 2),
            "tier2": round_even(markup * tier2_factor + break_even, 2),
            "tier3": round_even(break_even * settings.clearance_floor, 2),
        }
    )
