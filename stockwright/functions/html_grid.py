"""Expand HTML tables into grids, repeating each cell in every position it spans.

Without expansion, rows below a ``rowspan`` or containing a ``colspan`` have too few cells, so the
remaining values are misaligned with the headers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions import html
from stockwright.functions.columns import ColumnOrName, let

# Maximum spans allowed by the HTML standard.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534

_GRID_SCHEMA = "array<struct<positions array<struct<markup string, rows_left int>>, own_cells int>>"


def grid_rows(markup: ColumnOrName) -> Column:
    """Return the rows of the first table with ``rowspan`` and ``colspan`` expanded.

    Each row has ``cells`` (inner HTML per column) and ``own_cells`` (the number of cells declared
    in that row). A cell starts in the row's first free column, and unfilled columns are null. As in
    browsers, a non-numeric span defaults to 1, a ``rowspan`` of 0 is unbounded, and spans stop at
    the end of their thead, tbody or tfoot. When cells overlap, the earlier row takes precedence.
    """
    rows = F.flatten(
        F.transform(html.extract_table_sections(markup), _build_section_grid)
    )
    return F.transform(
        rows,
        lambda row: row.withField("cells", row["positions"]["markup"]).dropFields(
            "positions"
        ),
    )


def _build_section_grid(rows: Column) -> Column:
    def add_row(grid: Column, cells: Column) -> Column:
        prev_row = F.coalesce(F.try_element_at(grid, F.lit(-1))["positions"], F.array())
        positions = let(
            F.transform(prev_row, _carry_rowspan),
            lambda occupied: _place_cells(cells, occupied),
        )
        row = F.struct(positions.alias("positions"), F.size(cells).alias("own_cells"))
        return F.concat(grid, F.array(row))

    return F.aggregate(
        F.transform(rows, _expand_colspans), F.array().cast(_GRID_SCHEMA), add_row
    )


def _expand_colspans(row: Column) -> Column:
    """Expand each cell of a row into an array with one entry per column it spans."""

    def parse_span(tag: Column, name: str, max_span: int) -> Column:
        digits = F.regexp_extract(html.get_attribute(tag, name), r"\A\s*\+?([0-9]+)", 1)
        return F.least(
            F.coalesce(digits.try_cast("double"), F.lit(1)), F.lit(max_span)
        ).cast("int")

    def expand_cell(tag: Column, markup: Column) -> Column:
        rowspan = F.coalesce(
            F.nullifzero(parse_span(tag, "rowspan", MAX_ROWSPAN)), F.lit(MAX_ROWSPAN)
        )
        position = F.struct(markup.alias("markup"), rowspan.alias("rows_left"))
        return F.array_repeat(
            position, F.greatest(parse_span(tag, "colspan", MAX_COLSPAN), F.lit(1))
        )

    return F.zip_with(html.extract_cell_tags(row), html.row_cells(row), expand_cell)


def _carry_rowspan(position: Column) -> Column:
    rows_left = position["rows_left"] - 1
    return F.when(rows_left > 0, position.withField("rows_left", rows_left))


def _place_cells(cells: Column, occupied: Column) -> Column:
    """Lay out a row's cells around the positions ``occupied`` by rowspans from earlier rows."""

    def place_cell(acc: Column, cell: Column) -> Column:
        remaining = F.slice(occupied, F.size(acc) + 1, F.size(occupied))
        is_free = F.array_append(
            F.transform(remaining, lambda position: position.isNull()), True
        )
        skip_count = F.array_position(is_free, True).cast("int") - 1
        return F.concat(acc, F.array_repeat(F.lit(None), skip_count), cell)

    placed = F.aggregate(cells, F.slice(occupied, 1, 0), place_cell)
    return F.zip_with(
        occupied, placed, lambda carried, current: F.coalesce(carried, current)
    )
