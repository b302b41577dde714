"""Market basket analysis: find items that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators.kits import components
from stockwright.operators.relational import skew_join
from stockwright.settings import Settings

PAIR_KEY = ("item_a", "item_b")


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 128
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` sharing at least ``min_baskets`` baskets, with counts.

    ``basket_items`` must be unique on (``basket``, ``item``). Self-joining a basket of up to
    ``block_size`` items has a bounded cost per item. Among larger baskets, each item's
    ``min_baskets - 1`` largest are deferred from the self-join. A frequent pair shares more baskets
    than that, so it still becomes a candidate, and the deferred baskets are then only probed for
    the other item. Counts are exact, and one order for a third of the catalogue generates no pairs.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > block_size))
    items_with_size = skew_join(basket_items, large_baskets, "basket", "left")
    deferred = materialize(
        _get_largest_baskets(
            items_with_size.filter(F.isnotnull("size")), min_baskets - 1
        )
    )
    items_to_pair = skew_join(items_with_size, deferred, "item", "left").filter(
        "held IS NULL OR NOT array_contains(held, basket)"
    )
    candidates = _join_both_items(
        _count_cooccurrences(items_to_pair, block_size), deferred, "left"
    ).selectExpr(
        *PAIR_KEY,
        "met",
        "coalesce(held_a, array()) AS ask_b",
        "array_except(coalesce(held_b, array()), coalesce(held_a, array())) AS ask_a",
    )
    probes = (
        candidates.filter(F.expr("met + size(ask_a) + size(ask_b)") >= min_baskets)
        .withColumn("basket", F.explode_outer(F.concat("ask_a", "ask_b")))
        .withColumn("item", F.expr("IF(array_contains(ask_a, basket), item_a, item_b)"))
    )
    return (
        skew_join(
            probes,
            items_with_size.filter(F.isnotnull("size")),
            ["basket", "item"],
            "left",
        )
        .groupBy(*PAIR_KEY)
        .agg((F.max("met") + F.count("size")).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def find_kit_candidates(
    so_lines: DataFrame, kits: DataFrame, settings: Settings, min_baskets: int = 3
) -> DataFrame:
    """Return item pairs often ordered together, their lift, and whether a kit contains both."""
    sold_lines = so_lines.filter(
        (F.col("qty") > 0) & (F.col("item_code") != settings.catch_all_code)
    )
    basket_items = materialize(
        sold_lines.selectExpr("order_ref AS basket", "item_code AS item").distinct()
    )
    pairs = materialize(find_frequent_pairs(basket_items, min_baskets))
    order_counts = basket_items.groupBy("item").agg(F.count("*").alias("orders"))
    total_orders = basket_items.select(F.count_distinct("basket")).scalar()
    lift = (
        F.expr("double(baskets)") * total_orders / F.expr("double(orders_a) * orders_b")
    )
    return (
        _join_both_items(pairs, order_counts)
        .join(_find_pairs_in_same_kit(pairs, kits), list(PAIR_KEY), "left")
        .select(
            *PAIR_KEY,
            F.col("baskets").alias("pair_orders"),
            "orders_a",
            "orders_b",
            lift.alias("lift"),
            F.isnotnull("in_kit").alias("in_kit"),
        )
    )


def _join_both_items(
    pairs: DataFrame, item_attrs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``item_attrs`` to both items of each pair, suffixing its columns ``_a`` and ``_b``."""
    for side in "ab":
        suffixed = item_attrs.toDF(*(f"{name}_{side}" for name in item_attrs.columns))
        pairs = skew_join(pairs, suffixed, f"item_{side}", how)
    return pairs


def _get_largest_baskets(items_with_size: DataFrame, count: int) -> DataFrame:
    """Collect each item's ``count`` largest baskets. All items must use the same tie-breaker."""
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    largest = items_with_size.withColumn("rank", rank).filter(F.col("rank") <= count)
    return largest.groupBy("item").agg(F.collect_list("basket").alias("held"))


def _count_cooccurrences(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets containing each pair, salting large baskets to spread them across tasks."""
    num_blocks = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    salted = basket_items.select(
        "basket", "item", F.pmod(F.xxhash64("item"), num_blocks)
    )
    replicated = basket_items.select(
        "basket", "item", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return (
        salted.toDF("basket", "item_a", "block")
        .join(replicated.toDF("basket", "item_b", "block"), ["basket", "block"])
        .filter("item_a < item_b")
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("met"))
    )


def _find_pairs_in_same_kit(pairs: DataFrame, kits: DataFrame) -> DataFrame:
    """Return the pairs that share a kit, joining on the item in fewer kits to limit fan-out."""
    kit_items = (
        components(kits)
        .selectExpr("kit_id", "component_code AS item")
        .dropna()
        .distinct()
    )
    rarer_first = _join_both_items(pairs, kit_items.groupBy("item").count()).selectExpr(
        *PAIR_KEY,
        "IF(count_a <= count_b, item_a, item_b) AS item",
        "IF(count_a <= count_b, item_b, item_a) AS partner",
    )
    candidate_kits = skew_join(rarer_first, kit_items, "item")
    partners = kit_items.toDF("kit_id", "partner")
    matches = skew_join(candidate_kits, partners, partners.columns, "left_semi")
    return matches.selectExpr(*PAIR_KEY, "true AS in_kit").distinct()
