"""Test the shuffle cost of merging a sales line export."""

from datetime import date
from unittest.mock import patch

from stockwright.sources import merges, stored
from tests.support import create_input_df, plan_of, collect_tuples, make_sales_line


def test_merge_replaces_whole_orders_without_shuffling_export(spark, tmp_path):
    table = merges.sales_lines_table(spark, str(tmp_path))
    initial_lines = [
        make_sales_line("a", 1),
        make_sales_line("b", 2),
        *[make_sales_line("c", 3, order_ref="SO-2")] * 2,
    ]
    with patch.object(
        stored, "marking_writer", wraps=stored.marking_writer
    ) as writer_spy:
        for day, lines in enumerate(
            [initial_lines, [make_sales_line("a", 4)]], start=1
        ):
            merges.merge_sales_export(
                table, create_input_df(spark, "so_lines", lines), date(2024, 7, day)
            )
    assert [
        "Exchange" in plan_of(*call.args) for call in writer_spy.call_args_list
    ] == [False, False]
    assert collect_tuples(table.read(), "order_ref", "qty") == [
        ("SO-1", 4),
        ("SO-2", 3),
        ("SO-2", 3),
    ]
