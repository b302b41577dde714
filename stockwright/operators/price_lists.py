"""Parse price lists published as HTML tables in which equal cells are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import html
from stockwright.functions.columns import let
from stockwright.functions.text import empty_to_null
from stockwright.operators.tabular import SPANNED_HTML_TABLE, parse_table_records

PRICE_LIST = "price_list"
PRICE_LIST_HEADERS = {
    "supplier": "Supplier",
    "code": "Code",
    "retail_price": "Retail",
    "special_price": "Special",
    "stock_control": "Control",
}


def parse_price_lists(downloads: DataFrame) -> DataFrame:
    """Parse the price lists into one row per product, with a column for each header.

    A merged cell's value is copied to every row and column it spans, so a price spanning both price
    columns fills both. Text is not trimmed, as codes may begin with a space. Empty cells and
    non-numeric prices become null. ``own_cells`` counts the cells that start in each row.
    """
    pages = downloads.filter(F.col("kind") == PRICE_LIST).select("page_offset", "body")
    untrimmed_format = SPANNED_HTML_TABLE._replace(
        value=lambda cell: let(html.raw_text(cell), empty_to_null)
    )
    return parse_table_records(pages, untrimmed_format, PRICE_LIST_HEADERS).select(
        "code",
        F.col("page_offset").alias("page_no"),
        F.col("record_no").alias("row_no"),
        "supplier",
        *(
            F.nanvl(F.col(price_column).try_cast("double"), F.lit(None)).alias(
                price_column
            )
            for price_column in ("retail_price", "special_price")
        ),
        "stock_control",
        "own_cells",
    )
