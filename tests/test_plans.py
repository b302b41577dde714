"""Test query plans for scan pruning, shuffle counts, absence of Python UDFs and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwright.operators import (
    backorders,
    competitors,
    inventory,
    offers,
    orders,
    suppliers,
)
from stockwright.operators.relational import first_per_key, skew_join
from stockwright.plans import demand
from stockwright.plans.expected import load_expected_sql, list_sql_jobs
from stockwright.plans.registry import JOBS
from stockwright.settings import DEFAULTS
from stockwright.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    configured,
    make_feed_row,
    create_input_df,
    line,
    plan_of,
    make_purchase_order,
    run_with_plan_checks,
    make_sales_order,
    sample,
)

# Simulate cluster-scale data by disabling auto-broadcast and lowering AQE size thresholds to 4 KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_sales_velocity_prunes_columns_pushes_down_date_filter_and_shuffles_once(spark):
    plan = plan_of(demand.sales_velocity(spark, sample("sf0.001")))
    assert "GreaterThan(created_at,2024-01-02T12:00)" in plan
    assert (
        "ReadSchema: struct<created_at:timestamp_ntz,item_code:string,qty:double>"
        in plan
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_reorder_report_shuffles_each_order_line_table_once(spark):
    table_names = "products", "so_lines", "po_lines", "lookups"
    with configured(spark, LARGE_DATA_CONF):
        plan = plan_of(
            inventory.reorder_report(
                *read_tables(spark, sample("sf0.001"), *table_names), DEFAULTS
            )
        )
    assert len(re.findall(r"Exchange hashpartitioning\(item_code", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\(code", plan)) == 1


def test_backorder_lines_push_down_open_order_filters_and_avoid_shuffle(spark):
    lines_df = orders.get_backorder_lines(
        read_table(spark, sample("sf0.001"), "sales_orders")
    )
    plan = plan_of(backorders.past_promise(lines_df, DEFAULTS))
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(status,APPROVED)",
            "IsNull(dispatched_at)",
            "In(stage",
        )
    )
    assert "Exchange" not in plan


def test_page_parsing_pushes_down_kind_filter_and_cleans_body_once(spark):
    downloads_df = spark.read.parquet(sample("sf0.001/downloads.parquet"))
    plan = plan_of(
        offers.filter_page_offers(
            offers.parse_product_pages(downloads_df, "product", "campaign")
        )
    )
    assert "In(kind" in plan and "Exchange" not in plan
    assert plan.count("regexp_replace(body") == 1


def test_first_per_key_applies_partial_window_limit_before_shuffle(spark):
    rows = spark.range(100).withColumn("key", F.col("id") % 3)
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(first_per_key(rows, ["key"], ["id"]))
    )


@pytest.mark.parametrize(("join", "is_split"), [(skew_join, True), (None, False)])
def test_only_skew_join_splits_skewed_key_between_aggregations(spark, join, is_split):
    lines_df = spark.range(90000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "uuid()"
    )
    totals_df = (
        spark.range(90000)
        .groupBy(F.col("id").alias("key") % 50000)
        .count()
        .toDF("key", "n")
    )
    with configured(spark, LARGE_DATA_CONF):
        joined_df = (
            join(lines_df, totals_df, "key")
            if join
            else lines_df.join(totals_df, "key")
        )
        result = joined_df.groupBy("key").agg(F.max("uuid()"), F.sum("n"))
        result.collect()
        assert ("skew=true" in plan_of(result)) == is_split


def create_skewed_df(template_df, key_column, unique_column):
    """Replicate a single-row DataFrame 90,000 times, giving a third of the rows the key 'hot'."""
    ids_df = template_df.sparkSession.range(90000, numPartitions=8)
    replicated_df = ids_df.select(
        "id", template_df.select(F.struct("*")).scalar().alias("row")
    )
    overrides = {
        key_column: F.expr("IF(id % 3 = 0, 'hot', string(id))"),
        unique_column: F.xxhash64("id"),
    }
    return replicated_df.select("id", "row.*").withColumns(overrides).drop("id")


def assert_skew_join_applied(rows, expected_count):
    with configured(rows.sparkSession, LARGE_DATA_CONF):
        assert len(rows.collect()) == expected_count
        assert "skew=true" in plan_of(rows)


def test_skewed_campaign_sku_uses_skew_join(spark):
    products_df = create_input_df(
        spark, "products", [{"code": "a", "supplier_code": "hot"}, {"code": "b"}]
    )
    template_df = spark.sql("SELECT '' AS url, 1D AS price, '' AS stock_text")
    offers_df = create_skewed_df(template_df, "sku", "download_id")
    assert_skew_join_applied(
        competitors.compare_by_sku(products_df, offers_df, DEFAULTS), 30001
    )


def test_skewed_feed_code_is_spread_across_partitions(spark):
    rows = [
        {"code": code, "supplier": "S", "supplier_code": code}
        for code in ("hot", "absent")
    ]
    feeds_df = create_skewed_df(
        create_input_df(spark, "supplier_feeds", [make_feed_row("", "")]),
        "stock_code",
        "quantity",
    )
    feeds_df = feeds_df.withColumn("quantity", F.col("quantity").cast("string"))
    tables = (
        create_input_df(spark, "products", rows),
        feeds_df,
        create_input_df(spark, "lookups", []),
    )
    with configured(spark, LARGE_DATA_CONF):
        result = suppliers.get_supplier_availability(*tables, DEFAULTS)
        rows_per_partition = Counter(result.select(F.spark_partition_id()).collect())
        assert "partial_count" in plan_of(result)
    assert (
        rows_per_partition.total() == 30001 and max(rows_per_partition.values()) < 6000
    )


def test_skewed_po_reference_without_eta_uses_skew_join(spark):
    order = make_sales_order(1, line("a", 1, "hot"), line("a", 1, "absent"))
    lines_df = orders.get_backorder_lines(
        create_input_df(spark, "sales_orders", [order])
    )
    undated_po_df = create_input_df(
        spark, "purchase_orders", [make_purchase_order(0, "", None)]
    )
    open_pos_df = orders.open_purchase_orders(
        create_skewed_df(undated_po_df, "po_ref", "po_id")
    )
    assert_skew_join_applied(
        backorders.find_lines_without_eta(lines_df, open_pos_df), 30001
    )


@pytest.mark.thorough
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_without_auto_broadcast_python_udfs_or_ansi_mode(spark, job):
    folder = sample("sf0.001")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, conf):
        assert_matches_sql(
            run_with_plan_checks(JOBS[job], spark, folder),
            folder,
            load_expected_sql(job),
        )
