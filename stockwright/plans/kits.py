"""Kit pricing, validation and bill of materials (BOM) explosion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.folders import materialize
from stockwright.operators import kits
from stockwright.operators.relational import sort_report
from stockwright.operators.transfers import compute_branch_availability
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.reports import Reports
from stockwright.sources.tables import read_table, read_tables


def kit_repricing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish new kit prices as two reports: kits due a special and regular kits.

    Also publishes the components missing from the catalogue and the promotion name check.
    """
    bom, products, lookups = read_tables(
        spark, input_dir, "kits", "products", "lookups"
    )
    priced = materialize(kits.price_components(bom, products, settings))
    active = kits.filter_active_components(priced, lookups)
    repriced = kits.reprice_kits(active, settings)
    published = Reports.of(spark, settings).publish_all(
        {
            "kits_due_special": repriced.filter("due_special"),
            "kits_regular": repriced.filter("NOT due_special"),
            "kits_inactive_components": _build_inactive_report(priced),
            "kit_promo_check": kits.compare_promotions(active),
        }
    )
    return (
        published["kits_due_special"]
        .unionByName(published["kits_regular"])
        .select(
            "kit_id",
            "kit_code",
            "total_retail",
            "total_price",
            "total_rrc",
            "new_rrp",
            "rrp_change",
            "rrp_margin",
            "new_special",
            "special_margin",
            "new_days",
        )
    )


def kit_components(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price the components of every kit in the catalogue."""
    priced = kits.price_components(
        *read_tables(spark, input_dir, "kits", "products"), settings
    )
    return kits.compute_component_totals(priced)


def kits_inactive_components(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the components of active kits that are missing from the catalogue."""
    priced = kits.price_components(
        *read_tables(spark, input_dir, "kits", "products"), settings
    )
    return Reports.of(spark, settings).publish(
        "kits_inactive_components", _build_inactive_report(priced)
    )


def kit_promo_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a comparison of each kit's current promotion with those it should inherit."""
    report = kits.compare_promotions(
        _load_active_components(spark, input_dir, settings)
    )
    return Reports.of(spark, settings).publish("kit_promo_check", report)


def kit_special_status(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Determine from its components whether each kit's special should start, stop or stay as is."""
    return kits.special_status(_load_active_components(spark, input_dir, settings))


def kit_buildable_stock(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each kit's buildable quantity per branch and its limiting component."""
    bom, branch_stock = read_tables(spark, input_dir, "kits", "branch_stock")
    return kits.compute_buildable_stock(
        bom, compute_branch_availability(branch_stock, settings), settings
    )


def kit_component_demand(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each component's demand as its direct sales plus the units sold in kits."""
    return kits.compute_component_demand(
        *read_tables(spark, input_dir, "kits", "so_lines"), settings
    )


def kit_explosion(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode nested kits into their leaf components and flag cycles."""
    return kits.explode_kits(read_table(spark, input_dir, "kits"))


def _load_active_components(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    bom, products, lookups = read_tables(
        spark, input_dir, "kits", "products", "lookups"
    )
    return kits.filter_active_components(
        kits.price_components(bom, products, settings), lookups
    )


def _build_inactive_report(priced: DataFrame) -> DataFrame:
    return sort_report(
        kits.filter_inactive_components(priced), "kit_code", "kit_id", "component_no"
    )
