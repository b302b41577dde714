"""Shared helpers for building test data and asserting on results."""

from __future__ import annotations

import csv
import math
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.operators.orders import APPROVED, PO_PLACED
from stockwright.session import configured
from stockwright.settings import DEFAULTS
from stockwright.sources.exports import EXPORT_HEADERS
from stockwright.sources.schemas import SCHEMAS

NOW = DEFAULTS.as_of
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow|Coalesce 1\b"
)


def days_ago(days: float = 0, **more: float) -> datetime:
    """Return a timestamp before the default as-of time, or after it for negative values."""
    return NOW - timedelta(days=days, **more)


def sample(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named input schema. Omitted fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of ``create_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        create_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def fail_on_write(rows: DataFrame) -> DataFrame:
    """Return a DataFrame that fails during a write, simulating an interrupted job."""
    return rows.repartition(2).where(F.assert_true(F.rand() > 2, "stopped").isNull())


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def append_table_files(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table in the folder."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows),
            table_dir / f"{len(os.listdir(table_dir)):03d}.parquet",
        )
    return str(folder)


def make_download(
    download_id: int, kind: str, body: str | None, **more: object
) -> dict:
    """Build a ``downloads`` row."""
    defaults = {"url": f"https://shop.example/{download_id}", "fetched_at": NOW}
    return {"download_id": download_id, "kind": kind, "body": body, **defaults, **more}


def make_listing_download(
    download_id: int, shop: str | None, page_offset: int, *offers: tuple[str, str]
) -> dict:
    """Build a ``downloads`` row for a comparison-site page from (name, price) offers."""
    header = (
        "<tr><th>Stock</th><th>Shop price</th><th> Product </th><th></th><th></th></tr>"
    )
    rows = "".join(
        f"<tr><td></td><td>{price}</td><td><a>{name}</a></td></tr>"
        for name, price in offers
    )
    metadata = {
        "url": f"https://compare.example/{shop}",
        "shop": shop,
        "page_offset": page_offset,
    }
    return make_download(
        download_id, "listing", f"<table>{header}{rows}</table>", **metadata
    )


def make_product_page(price: str, sku: str = "AB-1") -> str:
    """Build competitor HTML with a complete offer, valid as a product or campaign page."""
    return f"""
        <h1> Caf&eacute; <em>Lens</em> 7&quot;</h1><div class="mb-2 h1">On sale</div>
        <span class="text-nowrap">Product #55 |</span>
        <span class="small text-nowrap">SKU {sku}</span>
        <!-- <span class="price-with-cents">$1</span> -->
        <span class="price-with-cents">{price}</span>
        <div class="shipping-indent mt-3"><i></i><span><b>Low</b> stock</span>
        <span>Ask</span></div>"""


def make_sales_line(
    code: str | None, qty: float | None, age: float = 0, **more: object
) -> dict:
    """Build an ``so_lines`` row."""
    return {
        "order_ref": "SO-1",
        "item_code": code,
        "qty": qty,
        "created_at": days_ago(age),
        **more,
    }


def line(
    code: str, qty: float | None, po_ref: str | None = None, **more: object
) -> dict:
    """Build a sales or purchase order line item with zero shipped and held quantities."""
    return {
        "code": code,
        "qty": qty,
        "option2": po_ref,
        "qty_shipped": 0,
        "holding_qty": 0,
        **more,
    }


def make_sales_order(order_id: int, *lines: dict, **more: object) -> dict:
    """Build an approved sales order that is waiting on a purchase order."""
    return {
        "order_id": order_id,
        "status": APPROVED,
        "stage": PO_PLACED,
        "line_items": lines,
        **more,
    }


def make_purchase_order(
    po_id: int, po_ref: str, arrival: datetime | None, **more: object
) -> dict:
    """Build an open purchase order."""
    return {
        "po_id": po_id,
        "po_ref": po_ref,
        "status": APPROVED,
        "arrival_eta": arrival,
        **more,
    }


def make_kit(kit_id: int, code: str | None, *components: tuple) -> dict:
    """Build a named kit from (code, quantity) components."""
    entries = [{"code": component, "qty": qty} for component, qty in components]
    return {
        "kit_id": kit_id,
        "product": {"code": code, "kit_name": "Kit", "components": entries},
    }


def make_feed_row(stock_code: str, quantity: str | None, **more: object) -> dict:
    """Build a row of today's feed from supplier S."""
    defaults = {"supplier": "S", "feed_date": DEFAULTS.today, "layout": 1}
    return {"stock_code": stock_code, "quantity": quantity, **defaults, **more}


def make_landed_file(
    file_id: int, dataset: str, path: str, body: str | None, age: float = 0
) -> dict:
    """Build a ``landed_files`` row."""
    location = {"dataset": dataset, "path": path}
    return {"file_id": file_id, **location, "landed_at": days_ago(age), "body": body}


def make_landed_export(
    file_id: int, table: str, *records: Mapping, day: str = "01-07-2024"
) -> dict:
    """Build a landed CSV export from column-to-value mappings. Omitted columns are empty."""
    headers = EXPORT_HEADERS[table]
    lines = [
        headers.values(),
        *([str(record.get(name, "")) for name in headers] for record in records),
    ]
    return make_landed_file(
        file_id, table, f"{table}-{day}.csv", "\n".join(map(",".join, lines))
    )


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each file under the folder, keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to its column value, or to a tuple if several columns are given."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is repeated"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_report_rows(
    root: Path | str, name: str, day: object = DEFAULTS.today
) -> list[dict]:
    """Read a published report in file order, using a CSV reader independent of Spark."""
    folder = Path(root, name, f"report_date={day}" if day else "")
    assert (folder / "_SUCCESS").exists(), f"{folder} is not published"
    csv.field_size_limit(2**30)
    rows = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in the folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: str, query: str) -> int:
    """Assert that column names and rows match the DuckDB result, and return the row count."""
    columns, expected = run_sql(folder, query)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)
    return len(expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    with configured(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return rows._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(rows: DataFrame, column: str) -> int:
    """Execute the DataFrame and sum the output row counts of all scans that read the column."""
    with configured(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = rows.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    matching_scans = (
        scan for scan in scans if column in list(scan.schema().fieldNames())
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def run_with_plan_checks(job: Callable, spark: SparkSession, folder: str) -> DataFrame:
    """Run a job and return its result, rejecting cross joins, Python UDFs and ``coalesce(1)`` in its result or write plans."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer: DataFrameWriter, rows: DataFrame) -> None:
        written_dfs.append(rows)
        original_init(writer, rows)

    with patch.object(DataFrameWriter, "__init__", capture_write):
        result_df = job(spark, folder)
    assert not re.findall(
        UNSCALABLE_PLAN_PATTERN, "\n".join(map(plan_of, [*written_dfs, result_df]))
    )
    return result_df


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, (int, float)):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
