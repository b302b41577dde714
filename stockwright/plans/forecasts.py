"""Jobs that fit a model, save it under the run date and run inference with the saved model.

Pass the path of a previously saved model as ``model`` to use it and skip training.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import moment
from stockwright.models import demand, lead_time, listed_names, price_response
from stockwright.operators import backorders, offers, orders
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table, read_tables

# Lead times can span months, so the model is evaluated on the last thirteen weeks of orders.
LEAD_TIME_HOLDOUT_DAYS = 91


def demand_forecast(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Fit a 30-day demand forecast per item and evaluate it on a holdout of the last 30 days."""
    so_lines = read_table(spark, input_dir, "so_lines")
    cutoff = settings.days_ago(demand.HORIZON_DAYS)
    fit = partial(demand.fit_forecast, so_lines, cutoff, settings)
    fitted_model = _load_or_fit(spark, settings, model, "demand_trial_model", fit)
    return demand.forecast(so_lines, fitted_model, cutoff, settings)


def forecast_reorder(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compute 30-day reorder quantities from both the model and the fixed-weight baseline."""
    so_lines, products = read_tables(spark, input_dir, "so_lines", "products")
    fit = partial(demand.fit_forecast, so_lines, settings.as_of, settings)
    fitted_model = _load_or_fit(spark, settings, model, "demand_model", fit)
    predictions = demand.forecast(so_lines, fitted_model, settings.as_of, settings)
    return demand.compute_reorder_quantities(products, predictions, settings)


def demand_weights_fit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit per-brand weights for the three sales periods."""
    so_lines, products = read_tables(spark, input_dir, "so_lines", "products")
    cutoff = settings.days_ago(demand.HORIZON_DAYS)
    return demand.fit_brand_weights(so_lines, products, cutoff, settings)


def lead_time_forecast(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Fit a lead time model and evaluate it on a holdout of recent purchase order lines."""
    po_lines, *dimension_tables = read_tables(
        spark, input_dir, "po_lines", "products", "lookups"
    )
    cutoff = datetime.combine(settings.days_ago(LEAD_TIME_HOLDOUT_DAYS), time.min)
    fit = partial(lead_time.fit, po_lines, *dimension_tables, cutoff)
    fitted_model = _load_or_fit(spark, settings, model, "lead_time_trial_model", fit)
    holdout = po_lines.filter(F.col("created_at") >= moment(cutoff))
    return lead_time.predict(holdout, *dimension_tables, fitted_model)


def backorder_predicted_etas(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Predict ETAs for backorders without a supplier date, using the lead time model."""
    sales_orders, purchase_orders, *model_inputs = read_tables(
        spark,
        input_dir,
        "sales_orders",
        "purchase_orders",
        "po_lines",
        "products",
        "lookups",
    )
    fit = partial(lead_time.fit, *model_inputs, settings.as_of)
    fitted_model = _load_or_fit(spark, settings, model, "lead_time_model", fit)
    open_pos = orders.open_purchase_orders(purchase_orders)
    undated_lines = backorders.find_undated_lines(
        orders.get_backorder_lines(sales_orders), open_pos
    )
    return lead_time.predict_arrival_dates(
        undated_lines, *model_inputs, fitted_model, settings
    )


def price_elasticity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the price elasticity of each brand's weekly sales."""
    so_lines, products = read_tables(spark, input_dir, "so_lines", "products")
    fitted_model = price_response.fit_elasticity(so_lines, products, settings)
    return fitted_model.select("brand_key", "item_count", "observations", "elasticity")


def clearance_tier_plan(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Select the clearance price that sells each product's excess stock in time at minimum loss."""
    products, so_lines, lookups = read_tables(
        spark, input_dir, "products", "so_lines", "lookups"
    )
    fit = partial(price_response.fit_elasticity, so_lines, products, settings)
    fitted_model = _load_or_fit(spark, settings, model, "price_response_model", fit)
    return price_response.build_clearance_plan(
        products, so_lines, lookups, fitted_model, settings
    )


def comparison_name_suggestions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Suggest missing comparison-site product names to improve price comparison coverage."""
    products, downloads = read_tables(spark, input_dir, "products", "downloads")
    fit = partial(listed_names.fit, products)
    fitted_model = _load_or_fit(spark, settings, model, "listed_name_model", fit)
    listing_offers = offers.extract_listing_offers(downloads, settings.expand_spans)
    return listed_names.suggest_comparison_names(products, listing_offers, fitted_model)


def _load_or_fit(
    spark: SparkSession,
    settings: Settings,
    stored: str | None,
    name: str,
    fit: Callable[[], DataFrame],
) -> DataFrame:
    return (
        spark.read.parquet(stored)
        if stored
        else Reports.of(spark, settings).store(name, fit())
    )
