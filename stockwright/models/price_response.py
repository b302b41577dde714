"""Estimate price elasticity of demand and use it to choose clearance prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import round_even, total
from stockwright.functions.text import brand_key
from stockwright.operators import demand, inventory, pricing
from stockwright.operators.relational import skew_join
from stockwright.operators.sales import join_brand
from stockwright.settings import Settings

# Below this much variation in log price, a brand's slope would be rounding noise.
MIN_VARIATION = 1e-6
# For planning, each slope is shrunk towards a prior weighted as this much variation. The top-level
# prior is unit elasticity: a price cut raises sales proportionally.
PRIOR_VARIATION = 1.0
PRIOR_ELASTICITY = -1.0
# Pseudocount added to each product's recent sales: no sales in six months does not imply no demand.
PRIOR_UNITS = 0.5


def fit_elasticity(
    so_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Regress log weekly units on log weekly price per brand, with product fixed effects.

    The slope is the ratio of two sums of deviations from each product's own means, so it needs only
    aggregations. Both sums are returned, as ``covariation`` and ``variation``, for pooling.
    """
    weekly_sales = (
        so_lines.filter("qty > 0 AND unit_price > 0 AND created_at IS NOT NULL")
        .filter(F.col("item_code") != settings.catch_all_code)
        .groupBy("item_code", F.expr("trunc(date(created_at), 'week')"))
        .agg(
            F.expr("ln(sum(qty)) AS y"),
            F.expr("ln(sum(unit_price * qty) / sum(qty)) AS x"),
        )
    )
    item_stats = weekly_sales.groupBy("item_code").agg(
        F.count("*").alias("weeks"),
        F.regr_sxy("y", "x").alias("covariation"),
        F.regr_sxx("y", "x").alias("variation"),
    )
    slope = F.when(
        F.col("variation") >= MIN_VARIATION, F.try_divide("covariation", "variation")
    )
    return (
        join_brand(item_stats, products)
        .groupBy("brand_key")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("weeks").alias("observations"),
            F.sum("covariation").alias("covariation"),
            F.sum("variation").alias("variation"),
        )
        .withColumn("elasticity", slope)
    )


def build_clearance_plan(
    products: DataFrame,
    so_lines: DataFrame,
    lookups: DataFrame,
    model: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Choose the highest clearance price expected to sell each product's excess stock in time.

    Recent daily sales are scaled by (tier price / price recently paid) ^ elasticity. If no tier is
    fast enough, the fastest is chosen and ``clears_in_time`` is false. A tier is skipped if it is
    not below the current price (including any active special), or is 0 because the cost is missing.
    If no tier is eligible, the plan's columns are null.
    """
    is_sale = F.expr("qty > 0 AND unit_price > 0")
    avg_paid_price = F.try_divide(
        total(F.expr("unit_price * qty"), is_sale), total("qty", is_sale)
    )
    velocity = demand.sales_velocity(
        so_lines, settings, avg_paid_price.alias("paid_price")
    )
    priced_products = pricing.with_rounded_prices(products, settings)
    excess_stock = inventory.find_excess_stock(
        priced_products, velocity, lookups, settings
    )
    with_best_tier = (
        _with_elasticity(pricing.with_clearance_prices(excess_stock, settings), model)
        .withColumn("choice", F.array_min(_tier_options(settings)))
        .select("*", "choice.*")
    )
    return with_best_tier.select(
        "code",
        "brand_key",
        "qty_to_clear",
        "current_price",
        "rrc",
        "elasticity",
        "tier",
        F.col("price").alias("clearance_price"),
        "days_to_clear",
        (F.col("days_to_clear") <= settings.clear_within_days).alias("clears_in_time"),
        round_even(F.expr("qty_to_clear * (current_price - price)"), 2).alias(
            "markdown_cost"
        ),
        round_even(pricing.margin("rrc", "price", settings), 3).alias(
            "clearance_margin"
        ),
    )


def _with_elasticity(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add the brand's elasticity, shrunk towards the pooled estimate across all brands.

    The value is capped at 0, so a price cut never reduces predicted sales.
    """
    pooled_slope = _shrink_slope(
        total("covariation"), total("variation"), F.lit(PRIOR_ELASTICITY)
    )
    brand_slope = _shrink_slope(
        F.col("covariation"), F.col("variation"), F.col("pooled")
    )
    return (
        skew_join(products.select("*", brand_key()), model, "brand_key", "left")
        .withColumn("pooled", model.select(pooled_slope).scalar())
        .withColumn(
            "elasticity", F.least(F.coalesce(brand_slope, "pooled"), F.lit(0.0))
        )
    )


def _shrink_slope(covariation: Column, variation: Column, prior: Column) -> Column:
    return (covariation + prior * PRIOR_VARIATION) / (variation + PRIOR_VARIATION)


def _tier_options(settings: Settings) -> Column:
    """Return the eligible tiers as structs that sort by lowest overrun, then highest price."""
    recent_units = F.greatest("sales_180", F.lit(0)) + PRIOR_UNITS
    baseline_price = F.coalesce("paid_price", "current_price")

    def build_option(price: Column, index: Column) -> Column:
        lift = F.pow(F.try_divide(price, baseline_price), "elasticity")
        days = F.try_divide(
            F.col("qty_to_clear") * demand.HISTORY_DAYS, recent_units * lift
        )
        return F.struct(
            F.greatest(days - settings.clear_within_days, F.lit(0)).alias("overrun"),
            (F.col("current_price") - price).alias("cut"),
            (index + 1).alias("tier"),
            price.alias("price"),
            days.alias("days_to_clear"),
        )

    options = F.transform(F.array("tier1", "tier2", "tier3"), build_option)
    return F.filter(options, lambda option: (option["price"] > 0) & (option["cut"] > 0))
