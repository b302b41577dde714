"""Stock clearance and reorder calculations.

Order lines are aggregated per item before being joined to the catalogue, so every join here has
unique keys on both sides and reuses the partitioning of those aggregates.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import null_to_zero, round_even, total
from stockwright.functions.text import brand_key, null_to_empty, order_ref
from stockwright.operators import assortment, demand, pricing
from stockwright.operators.demand import rename_item_code
from stockwright.operators.lookups import with_stock_turn, with_supplier_type
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.relational import skew_join, union_all
from stockwright.settings import Settings

NEED_COLUMNS = ("need_1m", "need_3m", "need_6m")

_PRODUCT_COLUMNS = ("code", "product_name", "style_code", "brand", "stock_control")
_PRICING_COLUMNS = (
    "retail_price",
    "cost_price",
    "landed_cost",
    *pricing.SPECIAL_FIELDS,
    *pricing.SCAN_FIELDS,
    "rrc",
    "rrp_margin",
    "special_margin",
    "stock_value",
)


def stock_cover(
    products: DataFrame, so_lines: DataFrame, po_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Return each stocked product with its prices, sales rates and months of stock cover.

    ``cover`` uses the weighted rate and ``cover_simple`` the simple average. Both are unrounded,
    and null for products with no sales.
    """
    # Scaled by 10, typical weights are whole numbers, so sales and returns cancel to exactly zero.
    scaled_rate = sum(
        F.col(period) * (weight * 10)
        for period, weight in zip(demand.PERIODS, settings.demand_weights)
    )
    return (
        pricing.with_rounded_prices(
            assortment.filter_stocked(products, settings), settings
        )
        .join(
            rename_item_code(demand.sales_velocity(so_lines, settings)), "code", "left"
        )
        .join(
            rename_item_code(demand.compute_last_purchase_age(po_lines, settings)),
            "code",
            "left",
        )
        .select(
            *_PRODUCT_COLUMNS,
            "wholesale_price",
            *_PRICING_COLUMNS,
            *pricing.STOCK_QTY_FIELDS,
            *demand.SALES_TOTALS,
            "weighted_rate",
            "simple_rate",
            "days_since_sale",
            "days_since_purchase",
            F.try_divide("stock_avail", scaled_rate / 10).alias("cover"),
            F.try_divide("stock_avail", "simple_rate").alias("cover_simple"),
        )
    )


def build_overstock_report(
    stock_cover: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Build the report of clearance quantities and prices from ``stock_cover`` output."""
    report = pricing.with_clearance_prices(
        _with_excess(stock_cover, lookups, settings), settings
    )
    # A zero or null purchase age defaults to the length of the sales history.
    purchase_age = F.coalesce(
        F.nullifzero("days_since_purchase"), F.lit(demand.HISTORY_DAYS)
    )
    return (
        report.withColumn("days_since_purchase", purchase_age)
        .fillna(0, (*demand.SALES_TOTALS, "days_since_sale"))
        .drop("weighted_rate", "simple_rate")
    )


def find_excess_stock(
    products: DataFrame, velocity: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Return the products with a positive ``qty_to_clear``, as defined by the overstock report."""
    product_rates = products.join(rename_item_code(velocity), "code", "left")
    return _with_excess(product_rates, lookups, settings).filter(
        F.col("qty_to_clear") > 0
    )


def _with_excess(
    product_rates: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Filter to clearable products and add the units above the brand's target for both rates."""
    clearable = with_stock_turn(
        assortment.filter_clearable(product_rates, settings), lookups
    ).fillna(0, ("turn_months", "weighted_rate", "simple_rate", "stock_avail", "soh"))
    weighted_cols = zip(
        ("monthly_sales", "cover", "qty_to_clear"), _excess_metrics("weighted_rate")
    )
    simple_cols = zip(
        ("monthly_simple", "cover_simple", "qty_to_clear_simple"),
        _excess_metrics("simple_rate"),
    )
    return clearable.withColumns(dict([*weighted_cols, *simple_cols]))


def _excess_metrics(rate_col: str) -> tuple[Column, Column, Column]:
    """Return monthly sales, months of cover and units to clear, rounding at each step.

    An excess of 0 is replaced with all stock on hand, so that stock with no sales gets cleared.
    """
    monthly_sales = round_even(rate_col, 2)
    cover = F.when(
        monthly_sales != 0, round_even(F.try_divide("stock_avail", rate_col), 2)
    ).otherwise(0.0)
    excess_qty = round_even((cover - F.col("turn_months")) * monthly_sales)
    soh = F.col("soh")
    return (
        monthly_sales,
        cover,
        F.when((excess_qty == 0) & (soh > 0), soh).otherwise(excess_qty),
    )


def compute_reorder_lines(
    products: DataFrame, velocity: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Compute four suggested order quantities for orderable products sold in the last 180 days.

    The three ``NEED_COLUMNS`` are past sales minus available and incoming stock, and may be
    negative. ``turn_qty`` is the quantity for the brand's target months of cover, regardless of
    current stock.
    """
    items_with_sales = rename_item_code(velocity).filter(F.col("sales_180") > 0)
    orderable = assortment.filter_orderable(products, settings).join(
        items_with_sales, "code"
    )
    needs = {
        need_col: F.col(sales_col)
        - null_to_zero("stock_avail")
        - null_to_zero("incoming")
        for need_col, sales_col in zip(NEED_COLUMNS, demand.SALES_TOTALS)
    }
    return with_supplier_type(with_stock_turn(orderable, lookups), lookups).withColumns(
        {**needs, "turn_qty": F.expr("ceil(monthly_sales * turn_months)")}
    )


def reorder_report(
    products: DataFrame,
    so_lines: DataFrame,
    po_lines: DataFrame,
    lookups: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Enrich ``compute_reorder_lines`` output with margins, purchases, trend and discounts."""
    priced = pricing.with_rounded_prices(products, settings).join(
        rename_item_code(demand.compute_purchase_velocity(po_lines, settings)),
        "code",
        "left",
    )
    lines = compute_reorder_lines(
        priced, demand.compute_sales_profile(so_lines, settings), lookups, settings
    )
    return lines.select(
        "supplier_type",
        "supplier",
        *_PRODUCT_COLUMNS,
        "turn_qty",
        *NEED_COLUMNS,
        *pricing.STOCK_QTY_FIELDS,
        *demand.SALES_TOTALS,
        *demand.PURCHASE_TOTALS,
        "monthly_sales",
        round_even(F.try_divide("stock_avail", "weighted_rate"), 2).alias("cover"),
        "turn_months",
        *_PRICING_COLUMNS,
        *pricing.FOREIGN_COST_FIELDS,
        *demand.TREND,
        "discount_rate",
    )


def draft_purchase_orders(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add one purchase order number per supplier, and the delivery address, to reorder lines.

    Numbers are assigned in order of supplier type and name, so they are deterministic. Only the
    distinct suppliers are sorted. Products without a supplier share one order.
    """
    # Wrap the supplier in a struct to make the join key null-safe.
    keyed = lines.withColumn("_supplier", F.struct("supplier"))
    suppliers = keyed.select("_supplier", "supplier_type", "supplier").distinct()
    sort_order = [F.asc_nulls_last("supplier_type"), F.asc_nulls_last("supplier")]
    po_numbers = with_running_totals(suppliers, [], sort_order, F.lit(1)).select(
        "_supplier",
        (F.col("position") + (settings.first_po_number - 1)).alias("po_number"),
    )
    address_cols = {
        f"delivery_{name}": F.lit(value)
        for name, value in asdict(settings.delivery).items()
    }
    return (
        skew_join(keyed, po_numbers, "_supplier")
        .drop("_supplier")
        .withColumns(
            {
                "po_ref": F.format_string("PO-%d", "po_number"),
                "short_ref": order_ref("supplier", settings.today),
                **address_cols,
            }
        )
    )


def summarise_stock(
    products: DataFrame, so_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Roll up stock and dead stock by supplier and brand, by supplier, and overall.

    Dead stock is any product with no units sold in the last 180 days.
    """
    sold_items = (
        demand.filter_recent_lines(so_lines, settings)
        .filter(F.col("qty") > 0)
        .select("item_code")
    )
    on_hand = (
        products.filter(F.col("soh") > 0)
        .join(
            rename_item_code(sold_items.distinct()).withColumn("sold", F.lit(True)),
            "code",
            "left",
        )
        .select(
            null_to_empty("supplier").alias("supplier"),
            brand_key(),
            "soh",
            F.expr("cost_price * soh").alias("value"),
            F.isnull("sold").alias("is_dead"),
        )
    )
    # A rollup of empty input has no grand total, so add a placeholder row and drop its subtotals.
    placeholder_row = products.sparkSession.range(1, numPartitions=1).drop("id")
    is_dead = F.col("is_dead")
    return (
        union_all([on_hand, placeholder_row])
        .rollup("supplier", "brand_key")
        .agg(
            F.expr("decode(grouping_id(), 0, 'brand', 1, 'supplier', 'all')").alias(
                "grain"
            ),
            F.count("soh").alias("sku_count"),
            total("soh").alias("units"),
            total("value").alias("stock_value"),
            F.count_if(is_dead).alias("dead_count"),
            total("value", is_dead).alias("dead_value"),
        )
        .filter("sku_count > 0 OR grain = 'all'")
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def find_stock_differences(
    products: DataFrame, product_options: DataFrame, branch_stock: DataFrame
) -> DataFrame:
    """Return the codes whose available stock differs between the three source systems.

    A quantity is null if its source does not list the code. The sources are unioned and
    aggregated, which takes one shuffle where outer joins would take three.
    """
    options = product_options.select(F.inline("sku_options"))
    unioned = union_all(
        [
            products.select("code", null_to_zero("stock_avail").alias("catalogue_qty")),
            options.select(
                "code", null_to_zero("stock_available").alias("options_qty")
            ),
            branch_stock.select("code", null_to_zero("available").alias("branch_qty")),
        ]
    )
    qty_cols = unioned.columns[1:]
    quantities = [null_to_zero(name) for name in qty_cols]
    return (
        unioned.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(*(F.sum(name).alias(name) for name in qty_cols))
        .withColumn("spread", F.greatest(*quantities) - F.least(*quantities))
        .filter(F.col("spread") > 0)
    )
