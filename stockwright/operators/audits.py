"""Data quality checks on the reports' join keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.numbers import total
from stockwright.functions.text import REFERENCE_STRIP_CHARS, match_key, null_to_empty
from stockwright.operators import orders, suppliers
from stockwright.operators.graph import connected_components
from stockwright.operators.lookups import get_lookup_list
from stockwright.operators.relational import skew_join, union_all
from stockwright.operators.salting import find_heavy_hitters
from stockwright.session import run_concurrently
from stockwright.settings import Settings

# Non-unique join keys used by the reports, per table.
JOIN_COLUMNS = {
    "products": (
        "brand",
        "supplier",
        "supplier_code",
        "comparison_name",
        "competitor_url",
    ),
    "so_lines": ("order_ref", "item_code"),
    "po_lines": ("item_code",),
    "supplier_feeds": ("stock_code",),
}

# SQL expression for each table's foreign key to the product code.
CODE_REFERENCES = {
    "so_lines": "item_code",
    "po_lines": "item_code",
    "sales_orders": "explode(line_items.code)",
    "purchase_orders": "explode(line_items.code)",
    "branch_stock": "code",
    "kits": "explode(product.components.code)",
}


def find_duplicate_keys(
    lookups: DataFrame,
    purchase_orders: DataFrame,
    product_options: DataFrame,
    feeds: DataFrame,
    products: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the join keys that are duplicated on the lookup side of a report's join."""

    def select_keys(
        check_name: str, df: DataFrame, raw_col: str, key: Column, supplier: Column
    ) -> DataFrame:
        return df.select(F.lit(check_name), supplier, key, raw_col).toDF(
            "check_name", "supplier", "match_key", "spelling"
        )

    global_scope = F.lit("")
    supplier_scope = null_to_empty("supplier")
    stock_turns = get_lookup_list(lookups, "stock_turn")
    open_pos = orders.open_purchase_orders(purchase_orders)
    todays_feeds = suppliers.filter_todays_feeds(feeds, settings)
    checks = [
        select_keys(
            "stock_turn", stock_turns, "entry", match_key("entry"), global_scope
        ),
        select_keys(
            "open_po",
            open_pos,
            "po_ref",
            match_key("po_ref", REFERENCE_STRIP_CHARS),
            global_scope,
        ),
        select_keys(
            "sku_option",
            orders.sku_stock(product_options),
            "code",
            F.col("code"),
            global_scope,
        ),
        select_keys(
            "feed", todays_feeds, "stock_code", match_key("stock_code"), supplier_scope
        ),
        select_keys(
            "supplier_code",
            products,
            "supplier_code",
            match_key("supplier_code"),
            supplier_scope,
        ),
    ]
    return (
        union_all(checks)
        .filter(F.col("match_key") != "")
        .groupBy("check_name", "supplier", "match_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("spelling").alias("spellings"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_unknown_codes(
    products: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the codes in ``CODE_REFERENCES`` tables that match no product, with a suggested fix.

    The suggestion is a product code that differs only in case or leading and trailing spaces.
    """
    references = union_all(
        table.select(
            F.lit(name).alias("table_name"), F.expr(CODE_REFERENCES[name]).alias("code")
        )
        for name, table in tables.items()
    )
    normalized_code = F.lower(F.trim("code")).alias("loose_code")
    unknown_codes = (
        references.filter(F.isnotnull("code"))
        .groupBy("table_name", "code")
        .agg(F.count("*").alias("use_count"))
        .join(products.select("code"), "code", "left_anti")
        .select("*", normalized_code)
    )
    suggestions = products.groupBy(normalized_code).agg(
        F.min("code").alias("suggestion")
    )
    return skew_join(unknown_codes, suggestions, "loose_code", "left").select(
        "table_name", "code", "use_count", "suggestion"
    )


def find_duplicate_groups(products: DataFrame) -> DataFrame:
    """Group products transitively linked by comparison name, competitor URL or supplier code.

    Products that share a value are linked to the smallest code among them rather than pairwise,
    so a widely shared placeholder value adds only one edge per product.
    """
    identifiers = (
        products.withColumn("supplier_key", match_key("supplier_code"))
        .selectExpr(
            "code",
            """stack(3,
                'name', '', comparison_name,
                'url', '', competitor_url,
                'supplier_code', supplier, supplier_key) AS (kind, scope, mark)""",
        )
        .filter("scope IS NOT NULL AND mark != ''")
    )
    key_cols = "kind", "scope", "mark"
    key_stats = identifiers.groupBy(*key_cols).agg(
        F.min("code").alias("b"), F.count("*").alias("holders")
    )
    edges = skew_join(
        identifiers, key_stats.filter("holders > 1"), key_cols
    ).selectExpr("code AS a", "b")
    members = connected_components(edges).toDF("code", "group_code")
    groups = (
        members.join(products.select("code", "soh"), "code")
        .groupBy("group_code")
        .agg(F.count("*").alias("group_size"), total("soh").alias("group_soh"))
    )
    return skew_join(members, groups, "group_code").select(
        "code", "group_code", "group_size", "group_soh"
    )


def find_hot_keys(tables: Mapping[str, DataFrame], parts: int = 100) -> DataFrame:
    """Return the ``JOIN_COLUMNS`` values found in more than ``1 / parts`` of their table's rows."""

    def find_column_hot_keys(table_column: tuple[str, str]) -> DataFrame:
        table, column = table_column
        keys = tables[table].select(F.col(column).alias("key"))
        label_cols = F.lit(table).alias("table_name"), F.lit(column).alias(
            "column_name"
        )
        return find_heavy_hitters(keys, ["key"], parts).select(*label_cols, "*")

    table_columns = [
        (table, column) for table in tables for column in JOIN_COLUMNS[table]
    ]
    return union_all(
        run_concurrently(
            tables[table_columns[0][0]].sparkSession,
            find_column_hot_keys,
            table_columns,
        )
    )
