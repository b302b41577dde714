"""Pricing, promotions, stock and demand for kits (bills of materials).

One component can appear in many kits, so components are joined to per-code tables with
``skew_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import null_to_zero, round_even, total
from stockwright.operators import demand, pricing
from stockwright.operators.graph import expand_to_leaves
from stockwright.operators.lookups import get_distinct_entries
from stockwright.operators.relational import explode_children, last_per_key, skew_join
from stockwright.settings import Settings

# Columns of the kit's own product record, mapped to their names in the reports.
_KIT_FIELDS = {
    "retail_price": "kit_retail",
    "name_promo": "kit_promo",
    "on_special": "is_on_special",
    "special_price": "kit_special_price",
    "special_start": "kit_special_start",
    "special_days": "kit_special_days",
    "special_end": "kit_special_end",
}
_KIT_COLUMNS = ("kit_id", "kit_code", "kit_name", *_KIT_FIELDS.values())


def components(kits: DataFrame) -> DataFrame:
    """Explode each kit into one row per direct component entry."""
    header_cols = [
        "kit_id",
        F.col("product.code").alias("kit_code"),
        "product.kit_name",
    ]
    return explode_children(
        kits, "product.components", "component_no", header_cols
    ).selectExpr(
        "kit_id",
        "component_no",
        "kit_code",
        "kit_name",
        "code AS component_code",
        "item_name AS component_name",
        "qty",
    )


def get_required_components(kits: DataFrame) -> DataFrame:
    """Return the component entries that have a component code and a positive quantity."""
    return components(kits).filter("component_code IS NOT NULL AND qty > 0")


def price_components(
    kits: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Join kit and component prices to the components of named kits that are in the catalogue.

    ``is_active`` is true if the component is still in the catalogue; otherwise its prices are null.
    """
    priced = pricing.with_prices(products, settings)
    kit_prices = priced.select("code", *_KIT_FIELDS).toDF(
        "kit_code", *_KIT_FIELDS.values()
    )
    days_left = F.when(F.col("on_special"), F.col("special_ends_in"))
    component_prices = priced.select(
        F.col("code").alias("component_code"),
        "retail_price",
        "current_price",
        round_even("rrc", 2).alias("rrc"),
        "on_special",
        days_left.otherwise(settings.open_ended_days).alias("days_left"),
        F.col("name_promo").alias("component_promo"),
        F.col("description_promo").alias("promo_description"),
    )
    kit_components = skew_join(
        components(kits).filter(F.isnotnull("kit_name")), kit_prices, "kit_code"
    )
    joined = skew_join(kit_components, component_prices, "component_code", "left")
    return joined.withColumn("is_active", F.isnotnull("on_special"))


def compute_component_totals(priced_components: DataFrame) -> DataFrame:
    """Compute each component entry's line totals at retail price, current price and cost."""
    qty = F.col("qty")
    return priced_components.select(
        "kit_id",
        "component_no",
        "kit_code",
        "component_code",
        "qty",
        (qty * round_even("retail_price", 2)).alias("total_retail"),
        (qty * round_even("current_price", 2)).alias("total_price"),
        (qty * F.col("rrc")).alias("total_rrc"),
        "days_left",
        "on_special",
    )


def filter_inactive_components(priced_components: DataFrame) -> DataFrame:
    """Return the component entries that are no longer in the catalogue."""
    return priced_components.filter("NOT is_active").select(
        "kit_id",
        "component_no",
        "kit_code",
        "kit_name",
        "component_code",
        "component_name",
        "qty",
    )


def filter_active_components(
    priced_components: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the active components used for kit pricing, excluding manually priced kits."""
    excluded_kits = get_distinct_entries(lookups, "kit_exclusion", "kit_code")
    return skew_join(
        priced_components.filter("is_active"), excluded_kits, "kit_code", "left_anti"
    )


def compare_promotions(active_components: DataFrame) -> DataFrame:
    """Return each kit's distinct component promotions alongside the kit's own promotion."""
    promoted = active_components.filter(F.col("component_promo") != "")
    return promoted.select(
        "kit_code", "kit_name", "component_promo", "promo_description", "kit_promo"
    ).distinct()


def special_status(active_components: DataFrame) -> DataFrame:
    """Recommend whether to start, stop or keep each kit's special status.

    A kit should be on special when any of its components is.
    """
    counts = active_components.groupBy("kit_id", "kit_code", "is_on_special").agg(
        F.count("*").alias("active_count"),
        F.count_if("on_special").alias("special_count"),
    )
    should_be_on_special = F.col("special_count") > 0
    advice = F.when(should_be_on_special == F.col("is_on_special"), "keep").when(
        should_be_on_special, "start"
    )
    return counts.select(
        "kit_id",
        "kit_code",
        "active_count",
        "special_count",
        "is_on_special",
        should_be_on_special.alias("should_be_on_special"),
        advice.otherwise("stop").alias("advice"),
    )


def reprice_kits(active_components: DataFrame, settings: Settings) -> DataFrame:
    """Compute each kit's retail price from its components, plus a special if any is on special.

    The kit's special ends with the first component special to expire. The new special columns are
    null for kits with no component on special.
    """

    def sum_line_totals(price_col: str) -> Column:
        return round_even(total(F.col("qty") * F.col(price_col)), 2)

    def compute_kit_price(total_col: str) -> Column:
        return round_even(F.col(total_col) * settings.kit_price_factor)

    def compute_margin(price: Column) -> Column:
        return round_even(pricing.taxed_margin("total_rrc", price, settings), 2)

    per_kit = active_components.groupBy(*_KIT_COLUMNS).agg(
        sum_line_totals("retail_price").alias("total_retail"),
        sum_line_totals("current_price").alias("total_price"),
        sum_line_totals("rrc").alias("total_rrc"),
        F.bool_or("on_special").alias("due_special"),
        F.min("days_left").alias("days_left"),
    )
    needs_special = F.col("due_special")
    new_rrp = compute_kit_price("total_retail")
    new_special = F.when(needs_special, compute_kit_price("total_price"))
    return per_kit.withColumns(
        {
            "new_rrp": new_rrp,
            "rrp_change": new_rrp - F.col("kit_retail"),
            "rrp_margin": compute_margin(new_rrp),
            "new_special": new_special,
            "special_margin": compute_margin(new_special),
            "new_start": F.when(needs_special, settings.today),
            "new_days": F.when(needs_special, F.col("days_left")),
        }
    ).drop("days_left")


def compute_buildable_stock(
    kits: DataFrame, availability: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the buildable quantity and the limiting component for each kit and branch.

    Kits are evaluated independently: they do not compete for stock, and nested kits are not
    expanded.
    """
    requirements = get_required_components(kits).groupBy(
        "kit_id", "kit_code", F.col("component_code").alias("code")
    )
    stock_by_branch = F.create_map(
        F.lit(settings.satellite_branch_id).cast("long"),
        null_to_zero("sat_stock"),
        F.lit(settings.main_branch_id).cast("long"),
        null_to_zero("main_stock"),
    )
    limiting_component = F.expr(
        "min(struct(floor(stock / need) AS buildable, code AS limiting_code))"
    )
    return (
        skew_join(
            requirements.agg(F.sum("qty").alias("need")), availability, "code", "left"
        )
        .select("*", F.explode(stock_by_branch).alias("branch_id", "stock"))
        .groupBy("kit_id", "branch_id", "kit_code")
        .agg(limiting_component.alias("scarcest"))
        .select("kit_id", "branch_id", "kit_code", "scarcest.*")
    )


def compute_component_demand(
    kits: DataFrame, so_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each component's units sold directly and as part of kits over the last 180 days.

    If several bills of materials share a kit code, the latest one is used.
    """
    sales = (
        demand.filter_recent_lines(so_lines, settings)
        .groupBy("item_code")
        .agg(total("qty"))
    )
    kits_with_code = kits.withColumn("code", F.col("product.code")).filter(
        F.isnotnull("code")
    )
    bom_lines = get_required_components(
        last_per_key(kits_with_code, ["code"], ["kit_id"])
    )
    return (
        skew_join(bom_lines, sales.toDF("kit_code", "kit_sales"), "kit_code", "left")
        .groupBy("component_code")
        .agg(
            F.count_distinct("kit_id").alias("kit_count"),
            total(F.expr("qty * kit_sales")).alias("kit_units"),
        )
        .join(sales.toDF("component_code", "direct_units"), "component_code", "left")
        .fillna(0, "direct_units")
        .select("component_code", "kit_count", "direct_units", "kit_units")
        .withColumn("total_units", F.expr("direct_units + kit_units"))
    )


def explode_kits(kits: DataFrame) -> DataFrame:
    """Expand each kit code to its leaf components, or to one flagged row if it reaches a cycle."""
    bom_lines = get_required_components(kits).filter(F.isnotnull("kit_code"))
    edges = bom_lines.selectExpr("kit_code AS parent", "component_code AS child", "qty")
    return expand_to_leaves(edges).withColumnsRenamed(
        {"parent": "kit_code", "child": "leaf_code"}
    )
