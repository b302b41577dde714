"""Tests for parsing HTML tables with rowspan and colspan. All pages are synthetic."""

from dataclasses import replace
from itertools import count, product
from random import Random

from stockwright.functions.html_grid import grid_rows
from stockwright.plans import competitors, inventory
from tests.support import (
    make_download,
    evaluate_column_function,
    collect_tuples,
    sample,
)


def parse_grids(spark, *tables):
    grids = evaluate_column_function(
        spark, grid_rows, [f"<table>{table}</table>" for table in tables]
    )
    return [[row.cells for row in rows] for rows in grids]


def reference_grid(rows):
    grid = {}
    for y, cells in enumerate(rows):
        x = 0
        for text, rowspan, colspan in cells:
            x = next(column for column in count(x) if (y, column) not in grid)
            free_columns = [
                column for column in range(x, x + colspan) if (y, column) not in grid
            ]
            grid.update(
                dict.fromkeys(product(range(y, y + rowspan), free_columns), text)
            )
            x += colspan
    return {
        position: text for position, text in grid.items() if position[0] < len(rows)
    }


def test_random_spans_match_reference_implementation(spark):
    rng, labels = Random(1), map(str, count())

    def make_cell():
        return next(labels), rng.choice([1, 1, 2, 4]), rng.choice([1, 1, 1, 2, 3])

    tables = [
        [[make_cell() for _ in range(rng.randint(0, 4))] for _ in range(7)]
        for _ in range(150)
    ]
    markup = [
        "".join(
            "<tr>"
            + "".join(
                "<td rowspan={1} colspan='{2}'>{0}".format(*cell) for cell in cells
            )
            for cells in rows
        )
        for rows in tables
    ]
    for rows, grid in zip(tables, parse_grids(spark, *markup), strict=True):
        actual = {
            (y, x): cell
            for y, cells in enumerate(grid)
            for x, cell in enumerate(cells)
            if cell
        }
        assert actual == reference_grid(rows)


def test_span_edge_cases_match_browser_behaviour(spark):
    assert parse_grids(
        spark,
        '<tr><td ROWSPAN = " 2px">a<td data-colspan=3 title="colspan=3 >">b<tr><td>c',
        "<tr><td colspan=0>a<td colspan=-2>b<td rowspan=two colspan=''>c<tr><th>d",
        "<tr><td rowspan=0>a<td rowspan=99999999999999999999>b<tr><td>c<tr>",
        "<thead><tr><th rowspan=5>a<th>b</thead><tbody><tr><td>c<td>d</tbody>",
        "<tr><td><table><tr><td colspan=9>inner</table><td>b",
        "",
    ) == [
        [["a", "b"], ["a", "c"]],
        [["a", "b", "c"], ["d", None, None]],
        [["a", "b"], ["a", "b", "c"], ["a", "b", None]],
        [["a", "b"], ["c", "d"]],
        [["inner</table>", "b"]],
        [],
    ]
    assert len(parse_grids(spark, "<tr><td colspan=5000>")[0][0]) == 1000
    assert evaluate_column_function(spark, grid_rows, [None, "no table"]) == [
        None,
        None,
    ]


def test_price_lists_are_parsed_by_header_without_trimming(spark, inputs):
    page = """<table><tr><th>Code<th>Supplier<th>Retail<th>Special<th>Control</tr>
        <tr><td> 007<td rowspan=3>A &amp; B<td colspan=2>9.5<td rowspan=2></tr>
        <tr><td>b<td>20<td>15</tr><!-- <tr><td>old -->
        <tr><td>c<td colspan=2>NaN<td>&lt;Batch&gt;</tr></table>"""
    pages = [
        make_download(1, "price_list", page, page_offset=4),
        make_download(2, "price_list", None),
    ]
    assert collect_tuples(
        competitors.spanned_table_load(spark, inputs(downloads=pages))
    ) == [
        (" 007", 4, 1, "A & B", 9.5, 9.5, None, 4),
        ("b", 4, 2, "A & B", 20, 15, None, 3),
        ("c", 4, 3, "A & B", None, None, "<Batch>", 3),
    ]


def test_expand_spans_fills_merged_cells_and_leaves_plain_tables_unchanged(
    spark, inputs, settings
):
    expand_settings = replace(settings, expand_spans=True)
    sheet = (
        "<table><tr><tr><td>Brand<td>Code<tr><td rowspan=2>Kamo<td>a<tr><td>b</table>"
    )
    folder = inputs(downloads=[make_download(1, "sheet", sheet)])
    assert collect_tuples(inventory.transfer_exclusions(spark, folder, settings)) == [
        ("a",)
    ]
    assert collect_tuples(
        inventory.transfer_exclusions(spark, folder, expand_settings)
    ) == [("a",), ("b",)]
    default_rows, expanded_rows = (
        collect_tuples(
            competitors.shop_listing_offers(spark, sample("sf0.001"), job_settings)
        )
        for job_settings in (settings, expand_settings)
    )
    assert default_rows == expanded_rows != []
