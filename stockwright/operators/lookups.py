"""Manually maintained lookup lists, deduplicated by key so that joins cannot fan out.

For duplicate entries, the minimum value is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.text import match_key
from stockwright.operators.relational import skew_join


def get_lookup_list(lookups: DataFrame, list_name: str) -> DataFrame:
    """Return the rows of the given lookup list."""
    return lookups.filter(F.col("list_name") == list_name)


def get_distinct_entries(
    lookups: DataFrame, list_name: str, join_key: str
) -> DataFrame:
    """Return the distinct entries of a lookup list, aliased as ``join_key``."""
    return (
        get_lookup_list(lookups, list_name)
        .select(F.col("entry").alias(join_key))
        .distinct()
    )


def with_stock_turn(products: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``turn_months``, the brand's target months of cover; null for an unlisted brand."""
    stock_turns = (
        get_lookup_list(lookups, "stock_turn")
        .groupBy(match_key("entry").alias("_brand"))
        .agg(F.min("turn_months").alias("turn_months"))
    )
    keyed_products = products.withColumn("_brand", match_key("brand"))
    return skew_join(keyed_products, stock_turns, "_brand", "left").drop("_brand")


def with_supplier_type(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``supplier_type`` (Local or Overseas), joining on the exact supplier name."""
    supplier_types = (
        get_lookup_list(lookups, "supplier_type")
        .groupBy(F.col("entry").alias("supplier"))
        .agg(F.min("detail").alias("supplier_type"))
    )
    return skew_join(rows, supplier_types, "supplier", "left")


def with_branch_name(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``branch_name``, joining on ``branch_id``; null for an unknown branch."""
    branches = get_lookup_list(lookups, "branch").groupBy("branch_id")
    return skew_join(
        rows, branches.agg(F.min("entry").alias("branch_name")), "branch_id", "left"
    )
