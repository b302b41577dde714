"""Tests for partitioning of the reorder rule backtest."""

from collections import Counter

from pyspark.sql import functions as F

from stockwright.operators import backtest
from stockwright.plans import inventory
from stockwright.session import configured
from tests.support import collect_tuples, make_sales_line


def test_partition_size_stays_bounded_as_sales_grow(
    spark, inputs, settings, monkeypatch
):
    monkeypatch.setattr(backtest, "LINES_PER_TASK", 20)
    codes = [f"a{i}" for i in range(100 * spark.sparkContext.defaultParallelism)]
    folder = inputs(
        products=[
            {"code": code, "product_name": "Lens", "brand": "B"} for code in codes
        ],
        so_lines=[make_sales_line(code, 2, age=10) for code in codes],
        lookups=[{"list_name": "stock_turn", "entry": "B", "turn_months": 2}],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        backtest_df = inventory.reorder_backtest(spark, folder, settings)
        rows = collect_tuples(
            backtest_df.select("code", "demand_units", F.spark_partition_id())
        )
    assert [row[:2] for row in rows] == [(code, 2) for code in sorted(codes)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 50
