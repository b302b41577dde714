"""Sales analytics: volumes, prices and margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName
from stockwright.functions.dates import add_days, days_between, moment
from stockwright.functions.numbers import null_to_zero, round_even, total
from stockwright.functions.text import brand_key, null_to_empty
from stockwright.operators import demand, pricing
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.relational import skew_join
from stockwright.operators.salting import salted_join
from stockwright.settings import Settings

_UNIT_COST_EXPR = "cost_price * coalesce(nullifzero(rebate), 1) AS unit_cost"

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def join_brand(
    rows: DataFrame, products: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Inner join to products on ``item_code``, adding ``brand_key`` and any ``extra_cols``."""
    brands = products.select(F.col("code").alias("item_code"), brand_key(), *extra_cols)
    return skew_join(rows, brands, "item_code")


def compute_realised_margins(
    so_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Compute margin per brand and month, net of discounts and returns, at current rebated cost."""
    monthly_item_sales = (
        so_lines.dropna(subset=["created_at", "qty", "unit_price"])
        .groupBy(
            "item_code", F.expr("trunc(date(created_at), 'month')").alias("sale_month")
        )
        .agg(F.sum("qty").alias("units"), F.sum(_net_value()).alias("revenue"))
    )
    margin = F.when(
        F.col("revenue") > 0, pricing.margin("goods_cost", "revenue", settings)
    )
    return (
        join_brand(monthly_item_sales, products, F.expr(_UNIT_COST_EXPR))
        .groupBy("brand_key", "sale_month")
        .agg(
            F.sum("units").alias("units"),
            round_even(F.sum("revenue"), 2).alias("revenue"),
            round_even(total(F.expr("units * unit_cost")), 5).alias("goods_cost"),
        )
        .withColumn("margin", margin)
    )


def compute_line_margins(
    so_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Return every sales line with its brand, supplier, revenue, cost and margin, where known.

    Lines are not aggregated before the join, so best sellers are hot keys and need salting.
    """
    product_attrs = products.selectExpr(
        "code AS item_code", "brand", "supplier", _UNIT_COST_EXPR
    )
    priced_lines = salted_join(so_lines, product_attrs, "item_code", "left").select(
        "order_ref",
        "created_at",
        "item_code",
        "brand",
        "supplier",
        "qty",
        _net_value().alias("revenue"),
        F.expr("qty * unit_cost AS goods_cost"),
    )
    margin = F.when(
        F.col("revenue") > 0, pricing.margin("goods_cost", "revenue", settings)
    )
    return priced_lines.withColumn("margin", margin)


def _net_value() -> Column:
    return F.expr("unit_price * qty") - null_to_zero(demand.signed_discount())


def assign_abc_classes(
    so_lines: DataFrame, settings: Settings, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items by 180-day revenue and classify each by the cumulative share ranked above it.

    Running totals use integer cents, so items on a class boundary are classified deterministically.
    """
    revenues = (
        demand.filter_recent_lines(so_lines, settings)
        .filter(F.col("item_code") != settings.catch_all_code)
        .groupBy("item_code")
        .agg(F.expr("bigint(rint(sum(unit_price * qty) * 100))").alias("cents"))
        .filter("cents > 0")
    )
    percent_before = F.expr("CAST(total_before AS decimal(20)) * 100 DIV grand_total")
    abc_class = F.when(percent_before < a_percent, "A").when(
        percent_before < b_percent, "B"
    )
    return with_running_totals(
        revenues, [], [F.desc("cents"), "item_code"], "cents"
    ).select(
        "item_code",
        (F.col("cents") / 100).alias("revenue"),
        F.col("position").alias("sales_rank"),
        F.expr("(total_before + cents) / grand_total").alias("running_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_promotion_uplift(
    products: DataFrame, so_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each started promotion's sales to date with the preceding period of equal length.

    Clearances are excluded because they have no end date.
    """
    now = moment(settings.as_of)
    start = F.col("special_start")
    end = F.least(now, add_days(start, "special_days"))
    has_end = F.col("special_days").between(1, settings.clearance_days - 1)
    promotions = products.filter((start < now) & has_end).select(
        "code",
        start,
        end.alias("promo_end"),
        (start - (end - start)).alias("base_start"),
    )
    min_base_start = promotions.select(F.min("base_start")).scalar()
    lines = demand.rename_item_code(so_lines).filter(
        F.col("created_at").between(min_base_start, now)
    )
    in_promo = F.col("created_at") >= start
    line_value = F.expr("unit_price * qty")
    metrics = {
        "promo_units": total("qty", in_promo),
        "base_units": total("qty", ~in_promo),
        "promo_revenue": round_even(total(line_value, in_promo), 2),
        "base_revenue": round_even(total(line_value, ~in_promo), 2),
    }
    period_sales = (
        skew_join(lines, promotions, "code")
        .filter("created_at >= base_start AND created_at < promo_end")
        .groupBy("code")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        promotions.select("code", days_between(start, "promo_end").alias("promo_days"))
        .join(period_sales, "code", "left")
        .fillna(0, list(metrics))
        .withColumn(
            "uplift", F.expr("IF(base_units > 0, promo_units / base_units - 1, NULL)")
        )
    )


def estimate_brand_reach(so_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count lines and approximate distinct orders and items per brand, monthly and for 'all' time.

    The monthly HLL sketches are merged into the overall one, so order references are read once and
    never shuffled for counting. They are hashed first because sketches ignore empty strings.
    """
    lines = so_lines.filter("qty > 0 AND created_at IS NOT NULL").selectExpr(
        "item_code",
        "xxhash64(order_ref) AS order_hash",
        "trunc(date(created_at), 'month') AS month",
    )
    monthly_sketches = (
        join_brand(lines, products)
        .groupBy("brand_key", "month")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("order_hash", SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg(F.xxhash64("item_code"), SKETCH_BITS).alias("items"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "sale_period", F.expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("brand_key", "sale_period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("item_count"),
        )
    )


def estimate_price_quantiles(so_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the paid-to-retail price ratio per brand."""
    lines = so_lines.filter("qty > 0 AND unit_price > 0").selectExpr(
        "item_code", "unit_price - coalesce(discount, 0) / qty AS paid"
    )
    price_ratio = F.try_divide("paid", "retail_price")
    return (
        join_brand(lines, products.filter("retail_price > 0"), "retail_price")
        .groupBy("brand_key")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(price_ratio, [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "brand_key", "line_count", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
        )
    )


def find_best_sellers(
    so_lines: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the items that appear on at least ``1 / support_denominator`` of a branch's lines.

    Map-side aggregation reduces the shuffle to the distinct items of each task. That is cheap
    enough not to need a sketch, so ``line_estimate`` is an exact count.
    """
    lines = so_lines.filter("qty > 0 AND item_code IS NOT NULL")
    item_counts = lines.groupBy(
        null_to_empty("branch").alias("branch"), "item_code"
    ).agg(F.count("*").alias("line_estimate"))
    branch_totals = item_counts.groupBy("branch").agg(
        F.sum("line_estimate").alias("branch_lines")
    )
    is_frequent = F.col("line_estimate") * support_denominator >= F.col("branch_lines")
    return skew_join(item_counts, branch_totals, "branch").filter(is_frequent)
