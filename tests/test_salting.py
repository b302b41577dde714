"""Test heavy hitters against exact counts, and salted joins against Spark's built-in joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwright.operators.relational import skew_join
from stockwright.operators.salting import find_heavy_hitters, salted_join
from stockwright.session import configured
from tests.support import plan_of, collect_tuples, sample

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_AQE_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}


def hot_key_rows(spark, hot_key="0"):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )


def max_task_share(rows):
    partition_sizes = Counter(
        rows.select(F.spark_partition_id(), "*").toArrow()[0].to_numpy()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_heavy_hitters_are_exact_and_include_null_keys(spark):
    key_expr = "CASE WHEN id < 101 THEN 'a' WHEN id < 201 THEN 'b' WHEN id >= 700 THEN string(id) END"
    df = spark.range(10_000).selectExpr(f"{key_expr} AS key")
    assert collect_tuples(find_heavy_hitters(df, ["key"], 100)) == [
        ("a", 101, 10_000),
        (None, 499, 10_000),
    ]
    assert collect_tuples(find_heavy_hitters(df.limit(0), ["key"], 100)) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    def create_skewed_df(key_counts, value_col, key_type):
        rows = [
            (key, "x", i) for key, count in key_counts.items() for i in range(count)
        ]
        return spark.createDataFrame(
            rows, f"key {key_type}, sub string, {value_col} int"
        )

    # Hot keys: 1 and null on both sides, 2 and 5 on the left, 3 and 6 on the right.
    left_df = create_skewed_df(
        {1: 1100, 2: 2500, 3: 2, 4: 1, 5: 1500, 7: 1, None: 1200}, "_left_share", "int"
    )
    right_df = create_skewed_df(
        {1: 1050, 2: 1, 3: 9000, 4: 2, 6: 1500, None: 1200}, "_matched", "bigint"
    )

    def summarize(df):
        checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))) % 10**9)
        return df.columns, collect_tuples(df.groupBy("key").agg(F.count("*"), checksum))

    with configured(spark, NO_AQE_CONF):
        salted_df = salted_join(left_df, right_df, ["key", "sub"], how)
    assert "SPARK_PARTITION_ID" in plan_of(salted_df)
    assert summarize(salted_df) == summarize(
        left_df.join(right_df, ["key", "sub"], how)
    )


@pytest.mark.parametrize("value", ["0", "NULL"])
def test_skew_join_splits_hot_key_without_aqe(spark, value):
    right_df = spark.range(60_000).selectExpr("id AS key", "id AS fact")
    with configured(spark, NO_AQE_CONF):
        assert (
            max_task_share(hot_key_rows(spark, value).join(right_df, "key", "left"))
            > 0.33
        )
        assert (
            max_task_share(
                skew_join(hot_key_rows(spark, value), right_df, "key", "left")
            )
            < 0.15
        )


@pytest.mark.parametrize("join", [salted_join, skew_join])
def test_hot_key_is_split_when_right_side_is_empty_at_runtime(spark, join):
    empty_df = (
        spark.range(1000).selectExpr("id AS key", "id AS fact").filter("hash(key) = 1")
    )
    # salted_join must work without the session's AQE rule exclusions, which skew_join relies on.
    default_rules_conf = {"spark.sql.adaptive.optimizer.excludedRules": ""}
    aqe_broadcast_conf = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    with configured(
        spark,
        {
            **NO_BROADCAST_CONF,
            **(default_rules_conf if join is salted_join else aqe_broadcast_conf),
        },
    ):
        assert max_task_share(join(hot_key_rows(spark), empty_df, "key", "left")) < 0.15


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_null_keys_are_spread_across_partitions_and_never_match(spark, how):
    left_df = spark.range(5000).selectExpr(
        "string(id) AS code", "IF(id % 5 = 0, id, NULL) AS key"
    )
    right_df = spark.range(2500).selectExpr("nullif(id, 0) AS key", "id AS fact")
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = skew_join(left_df, right_df, "key", how)
        assert max_task_share(joined_df) < 0.15
        assert collect_tuples(joined_df) == collect_tuples(
            left_df.join(right_df, "key", how)
        )


def test_salted_left_join_splits_hot_key_on_right_side(spark):
    with configured(spark, NO_AQE_CONF):
        joined_df = salted_join(
            spark.range(60_000).toDF("key"), hot_key_rows(spark), "key", "left"
        )
        assert max_task_share(joined_df) < 0.15 and joined_df.count() == 79_999


def test_uniform_keys_are_not_salted(spark):
    keys_df = spark.range(50_000).toDF("key")
    assert "share" not in plan_of(salted_join(keys_df, keys_df, "key", "left"))
