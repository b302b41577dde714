"""Backtest the stock-turn reorder rule week by week against historical sales.

Lines are pre-aggregated by item and day on the map side. This reduces even a best seller to a few
hundred rows, and its simulation to a fold over a single array of weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import null_to_zero, total
from stockwright.operators import assortment, demand, item_days
from stockwright.operators.lookups import with_stock_turn
from stockwright.operators.relational import skew_join
from stockwright.settings import Settings

DAYS_PER_WEEK = 7
# Approximate number of source sales lines per task when computing the review inputs.
LINES_PER_TASK = 150_000


def backtest_reorder_rule(
    products: DataFrame,
    so_lines: DataFrame,
    lead_times: DataFrame,
    lookups: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return demand and simulated fulfilment for each orderable product with a stock turn.

    Simulates ``backtest_weeks`` reviews, the last a week before the run. At each review, due orders
    are received, stock plus open orders is topped up to the reorder report's target at that date,
    and the week's demand is served from stock. Unmet demand is lost. Initial stock equals the first
    target, and lead time is the supplier's median rounded up to whole weeks.
    """
    products_with_turn = with_stock_turn(
        assortment.filter_orderable(products, settings), lookups
    )
    median_lead_times = lead_times.select("supplier", "median_days")
    lead_weeks = F.greatest(
        F.ceil(F.col("median_days") / DAYS_PER_WEEK), F.lit(1)
    ).cast("int")
    return (
        skew_join(
            products_with_turn.filter(F.isnotnull("turn_months")),
            median_lead_times,
            "supplier",
            "left",
        )
        .select("code", "turn_months", lead_weeks.alias("lead_weeks"))
        .join(_build_review_inputs(so_lines, settings), "code", "left")
        .select(
            "code",
            "lead_weeks",
            F.inline(F.array(_simulate_weeks(settings.backtest_weeks))),
        )
        .withColumn("mean_stock", F.col("stock_weeks") / settings.backtest_weeks)
        .drop("stock", "orders", "on_order", "stock_weeks")
    )


def _build_review_inputs(so_lines: DataFrame, settings: Settings) -> DataFrame:
    """Build a map per ``code`` from review index to its sales rate and the next week's demand."""
    weeks, qty = settings.backtest_weeks, F.col("qty")
    first_review_date = F.lit(settings.days_ago(DAYS_PER_WEEK * weeks).date())
    lines = demand.filter_recent_lines(
        so_lines, settings, DAYS_PER_WEEK * weeks + demand.HISTORY_DAYS
    )
    day_offset = F.datediff(item_days.sales_day(settings), first_review_date).alias(
        "day"
    )
    daily_sales = lines.groupBy("item_code", day_offset).agg(
        F.sum(qty).alias("qty"), total(qty, qty > 0).alias("sold")
    )
    # Set the partition count explicitly: Spark would size it from the daily rows before the explode.
    parallelism = so_lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, lines.count() // LINES_PER_TASK)
    # Each day is demand for the preceding review, and history for reviews in the next 180 days.
    age = F.col("review") * DAYS_PER_WEEK - F.col("day")
    min_review = F.floor((F.col("day") - 1) / DAYS_PER_WEEK)
    affected_reviews = F.sequence(
        min_review, F.floor((F.col("day") + demand.HISTORY_DAYS) / DAYS_PER_WEEK)
    )
    review_totals = (
        daily_sales.repartition(num_partitions, "item_code")
        .withColumn("review", F.explode(affected_reviews.cast("array<int>")))
        .filter(F.col("review").between(0, weeks - 1))
        .groupBy("item_code", "review")
        .agg(
            *demand.period_quantity_aggs(lambda days: age.between(0, days), qty),
            total("sold", age < 0).alias("demand"),
        )
    )
    metrics = F.struct(
        F.expr("IF(sales_180 > 0, monthly_sales, 0) AS monthly_sales"), "demand"
    )
    reviews = F.map_from_entries(F.collect_list(F.struct("review", metrics))).alias(
        "reviews"
    )
    return demand.rename_item_code(
        demand.with_sales_rates(review_totals, settings)
        .groupBy("item_code")
        .agg(reviews)
    )


def _target_stock(review: Column) -> Column:
    turn_qty = F.ceil(F.col("reviews")[review]["monthly_sales"] * F.col("turn_months"))
    return F.greatest(turn_qty.cast("double"), F.lit(0.0))


def _simulate_weeks(weeks: int) -> Column:
    def build_state(**fields: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def simulate_week(acc: Column, review: Column) -> Column:
        received_qty = null_to_zero(F.get(acc["orders"], review - F.col("lead_weeks")))
        stock = acc["stock"] + received_qty
        on_order = acc["on_order"] - received_qty
        order_qty = F.greatest(_target_stock(review) - stock - on_order, F.lit(0.0))
        demand_qty = null_to_zero(F.col("reviews")[review]["demand"])
        served_qty = F.least(stock, demand_qty)
        return build_state(
            stock=stock - served_qty,
            orders=F.array_append(acc["orders"], order_qty),
            on_order=on_order + order_qty,
            demand_units=acc["demand_units"] + demand_qty,
            served_units=acc["served_units"] + served_qty,
            ordered_units=acc["ordered_units"] + order_qty,
            short_weeks=acc["short_weeks"] + (served_qty < demand_qty).cast("int"),
            stock_weeks=acc["stock_weeks"] + (stock - served_qty),
        )

    zero = F.lit(0.0)
    initial_state = build_state(
        stock=_target_stock(F.lit(0)),
        orders=F.array().cast("array<double>"),
        **dict.fromkeys(
            ("on_order", "demand_units", "served_units", "ordered_units"), zero
        ),
        short_weeks=F.lit(0),
        stock_weeks=zero,
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(weeks - 1)), initial_state, simulate_week
    )
