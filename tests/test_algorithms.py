"""Tests comparing the distributed algorithms with brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockwright.operators.baskets import find_frequent_pairs
from stockwright.operators.graph import (
    connected_components,
    expand_to_leaves,
    find_nodes_reaching_cycles,
)
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.relational import explode_children, first_per_key, skew_join
from stockwright.operators.similarity import similarity_join
from stockwright.session import configured
from tests.support import assert_same_rows, collect_by_key, collect_tuples

MANY_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, l string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key long, r string"
    )
    assert collect_tuples(skew_join(left_df, right_df, "key", how)) == collect_tuples(
        left_df.join(right_df, "key", how)
    )


def test_first_per_key_keeps_entire_first_row(spark):
    rows = [("a", 2, 1.0), ("a", 1, None), (None, 5, 3.0), (None, 4, 2.0)]
    df = spark.createDataFrame(rows, "key string, seen int, price double")
    assert collect_tuples(first_per_key(df, ["key"], ["seen"])) == [
        ("a", 1, None),
        (None, 4, 2.0),
    ]


def test_explode_children_preserves_parent_key(spark):
    rows = [(1, [(9, "a"), None]), (2, []), (3, None)]
    parents_df = spark.createDataFrame(
        rows, "id int, items array<struct<id int, code string>>"
    )
    expected_children = [(1, 1, "a"), (1, 2, None)]
    assert (
        collect_tuples(explode_children(parents_df, "items", "no", ["id"]))
        == expected_children
    )
    outer_df = explode_children(parents_df, "items", "no", ["id"], childless=True)
    assert collect_tuples(outer_df) == [*expected_children, (2, 0, None), (3, 0, None)]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_accumulate_across_range_partitions(spark, keys):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "a", "b", None]), n, rng.randint(-3, 9))
        for n in range(900)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        groups[row[0] if keys else None].append(row)
    expected = [
        (*row, index + 1, sum(r[2] for r in group[:index]), sum(r[2] for r in group))
        for group in groups.values()
        for index, row in enumerate(group)
    ]
    df = spark.createDataFrame(rows, "key string, id int, amount int")
    with configured(spark, MANY_PARTITIONS_CONF):
        totals_df = with_running_totals(df, keys, [F.desc("amount"), "id"], "amount")
        assert_same_rows(totals_df.collect(), expected)


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(700, spoke) for spoke in range(600, 800)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges += [(2000, 2000), edges[0], edges[0][::-1]]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_by_key(
        components_df, "node", "root"
    ) == reference_connected_components(edges)


def test_connected_components_on_empty_graph(spark):
    assert (
        connected_components(spark.createDataFrame([], "a int, b int")).collect() == []
    )


def reference_bom_explosion(edges):
    children = defaultdict(list)
    for parent, child, qty in edges:
        children[parent].append((child, qty))

    def iter_leaf_paths(node, qty, visited):
        if node in visited:
            raise RecursionError
        if node not in children:
            yield node, qty, len(visited)
        for child, child_qty in children.get(node, ()):
            yield from iter_leaf_paths(child, qty * child_qty, visited | {node})

    for parent in list(children):
        try:
            leaf_paths = sorted(iter_leaf_paths(parent, 1.0, frozenset()))
        except RecursionError:
            yield parent, None, None, None, True
            continue
        for leaf, group in itertools.groupby(leaf_paths, key=lambda path: path[0]):
            _, quantities, depths = zip(*group)
            yield parent, leaf, sum(quantities), max(depths), False


def test_expand_to_leaves_handles_deep_chains_shared_nodes_and_cycles(spark):
    rng = random.Random(7)
    edges = [(level, level + 1, 1.0) for level in range(70)]
    edges += [
        (a, a + rng.randint(1, 9), rng.choice([0.5, 2.0, 3.0]))
        for a in 2 * [*range(100, 130)]
    ]
    edges += [(200, 200, 1.0), (201, 200, 1.0), (201, 5, 1.0)]
    edges += [(300 + step, 300 + (step + 1) % 9, 4.0) for step in range(9)] + [
        (299, 303, 1.0)
    ]
    leaves_df = expand_to_leaves(
        spark.createDataFrame(edges, "parent int, child int, qty double")
    )
    assert_same_rows(leaves_df.collect(), reference_bom_explosion(edges))


def test_detects_cycles_in_small_random_graphs(spark):
    rng = random.Random(9)
    edges = [
        (offset + rng.randrange(8), offset + rng.randrange(8), 1.0)
        for offset in range(0, 20000, 10)
        for _ in range(rng.randint(1, 12))
    ]
    # A self-loop with an acyclic branch, which pointer jumping alone would never eliminate.
    edges += [(-1, -1, 1.0), (-1, -2, 1.0), (-2, -3, 1.0)]
    expected = sorted((row[0],) for row in reference_bom_explosion(edges) if row[-1])
    edges_df = spark.createDataFrame(edges, "parent int, child int, qty double")
    assert collect_tuples(find_nodes_reaching_cycles(edges_df)) == expected


def test_cyclic_hub_is_not_expanded_for_each_parent(spark):
    # Joining every parent to the hub's leaves would produce ten billion rows.
    edges_df = spark.range(1, 100001).selectExpr(
        "stack(3, id, 0L, 0L, id, 0L, -id) AS (parent, child)", "1D AS qty"
    )
    assert collect_tuples(expand_to_leaves(edges_df).groupBy("has_cycle").count()) == [
        (True, 100001)
    ]


def test_expand_to_leaves_aggregates_paths_without_enumerating_them(spark):
    layered_edges = [
        (2 * n + a, 2 * n + 2 + b, 1.0)
        for n in range(40)
        for a in (0, 1)
        for b in (0, 1)
    ]
    leaves_df = expand_to_leaves(
        spark.createDataFrame(layered_edges, "parent int, child int, qty double")
    )
    assert (
        collect_tuples(leaves_df.filter("parent = 0"), "qty", "depth")
        == [(2.0**39, 40)] * 2
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(40)]
    base_sets = [
        set(rng.sample(vocabulary, size))
        for size in (0, 1, 3, 4, 5, 8, 9, 12, 15, 20, 30)
    ]

    def generate_rows():
        token_sets = (
            rng.choice(base_sets) ^ set(rng.sample(vocabulary, rng.randint(0, 3)))
            for _ in range(200)
        )
        return [
            (rng.choice("st"), " ".join(sorted(tokens)), n)
            for n, tokens in enumerate(token_sets)
        ]

    left_rows = generate_rows()
    right_rows = generate_rows()
    expected = []
    for (left_key, left_tokens, left_id), (
        right_key,
        right_tokens,
        right_id,
    ) in itertools.product(left_rows, right_rows):
        left_tokens = set(left_tokens.split())
        right_tokens = set(right_tokens.split())
        if (
            left_key == right_key
            and left_tokens
            and len(left_tokens & right_tokens) / len(left_tokens | right_tokens)
            >= threshold
        ):
            expected.append(
                (
                    left_id,
                    right_id,
                    len(left_tokens & right_tokens) / len(left_tokens | right_tokens),
                )
            )
    matches_df = similarity_join(
        spark.createDataFrame(left_rows, "key string, words string, a int"),
        spark.createDataFrame(right_rows, "key string, words string, b int"),
        "key",
        threshold,
    )
    assert expected
    assert_same_rows(matches_df.select("a", "b", "similarity").collect(), expected)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 4), (3, 1000), (1, 4), (5, 1)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_baskets, block_size):
    rng = random.Random(13)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 2, 3, 4, 9, 9])) for _ in range(60)
    ]
    baskets += [list(range(30)), list(range(5, 30))]
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    rows = [(f"order{i}", item) for i, items in enumerate(baskets) for item in items]
    basket_items_df = spark.createDataFrame(rows, "basket string, item int")
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert (
        collect_tuples(find_frequent_pairs(basket_items_df, min_baskets, block_size))
        == expected
    )


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    # Generating all item pairs for either large basket would produce five billion rows.
    large_baskets_df = spark.range(200000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket_df = spark.createDataFrame(
        [(7, 10), (7, 20)], "basket long, item long"
    )
    assert collect_tuples(
        find_frequent_pairs(large_baskets_df.union(small_basket_df), 3)
    ) == [(10, 20, 3)]
