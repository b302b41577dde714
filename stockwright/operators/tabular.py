"""Parse tables stored as text into rows, resolving columns from each document's own header."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import csv_text, html, html_grid, json_text


class TableFormat(NamedTuple):
    """Functions that split a document into lines, split a line into cells, and decode a cell."""

    lines: Callable[[Column], Column]
    cells: Callable[[Column], Column]
    value: Callable[[Column], Column]
    # Fields of the line struct to include as output columns.
    details: tuple[str, ...] = ()


CSV_FILE = TableFormat(csv_text.records, csv_text.fields, csv_text.value)
FIRST_HTML_TABLE = TableFormat(
    lambda page: html.table_rows(html.strip_non_content(page)),
    html.row_cells,
    html.text,
)
# Like FIRST_HTML_TABLE, but a cell is repeated in every row and column that it spans.
SPANNED_HTML_TABLE = TableFormat(
    lambda page: html_grid.grid_rows(html.strip_non_content(page)),
    lambda row: row["cells"],
    html.text,
    details=("own_cells",),
)


def get_html_table_format(expand_spans: bool) -> TableFormat:
    """Return the format for parsing the first table of an HTML page.

    Expanding spans is slower and has no effect on tables without them.
    """
    return SPANNED_HTML_TABLE if expand_spans else FIRST_HTML_TABLE


def parse_table_records(
    documents: DataFrame,
    table_format: TableFormat,
    headers: Mapping[str, str],
    header_row: int = 1,
    keep_empty: bool = False,
) -> DataFrame:
    """Parse the table in ``body`` into one row per line below the header, keeping other columns.

    ``headers`` maps each output column to its header text; only those cells are decoded. Also adds
    a 1-based ``record_no``, the header ``width``, and ``is_whole``: whether the record has that
    many cells. With ``keep_empty``, a document without records produces one row of nulls.
    """
    split_lines, split_cells, decode_cell, detail_fields = table_format
    passthrough_cols = [name for name in documents.columns if name != "body"]
    header = F.transform(
        split_cells(F.get("lines", header_row - 1)), lambda cell: decode_cell(cell)
    )
    column_indices = F.array(
        *(F.array_position("header", title) - 1 for title in headers.values())
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    data_lines = explode(F.slice("lines", header_row + 1, F.array_size("lines")))
    record = F.struct(
        F.expr("index + 1 AS record_no"),
        F.expr("array_size(cells) = width AS is_whole"),
        *(F.col("line")[name].alias(name) for name in detail_fields),
        *(
            decode_cell(F.get("cells", F.col("places")[i])).alias(name)
            for i, name in enumerate(headers)
        ),
    )
    # Emit values through a generator so predicate pushdown cannot inline and re-parse them.
    return (
        documents.select(*passthrough_cols, split_lines(F.col("body")).alias("lines"))
        .withColumn("header", header)
        .withColumns(
            {
                "places": column_indices.cast("array<int>"),
                "width": F.array_size("header"),
            }
        )
        .select(*passthrough_cols, "places", "width", data_lines.alias("index", "line"))
        .withColumn("cells", split_cells(F.col("line")))
        .select(*passthrough_cols, "width", F.inline(F.array(record)))
    )


def parse_json_records(documents: DataFrame) -> DataFrame:
    """Explode the JSON array in ``body`` into one row per ``element``, with a 1-based ``record_no``.

    A document that is not exactly one valid array produces a single row with ``record_no`` 0 and a
    null element.
    """
    records = F.transform(
        json_text.parse_json_array("body"),
        lambda element, index: F.struct(
            (index + 1).alias("record_no"), element.alias("element")
        ),
    )
    malformed_placeholder = F.expr(
        "array(struct(0 AS record_no, string(NULL) AS element))"
    )
    return documents.select(
        "*", F.inline(F.coalesce(records, malformed_placeholder))
    ).drop("body")
