"""Fuzzed copies of the sample tables, with synthetic corrupt values for the tests.

Keys and non-nullable columns are left unchanged. So are document bodies, which the SQL can only
parse in their usual format; ``test_documents`` corrupts those.
"""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from stockwright.sources.schemas import SCHEMAS, UNIQUE_KEY_TABLES
from tests.support import append_table_files, days_ago

PROTECTED_COLUMNS = {
    "branch_stock": {"branch_id"},
    "supplier_feeds": {"supplier", "feed_date", "layout"},
    "downloads": {"download_id", "kind", "url", "fetched_at", "body"},
    "landed_files": {"file_id", "dataset", "path", "landed_at", "body"},
}
KEYED_TABLES = {*UNIQUE_KEY_TABLES, "downloads", "landed_files"}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "-",
    "0",
    "nan",
    "null",
    "miscitem",
    "Packaging",
    'a,"b"\r\n',
    "😀",
    "\uffee",
]
# Quantities are whole numbers. Half a unit can put a total on half a cent, where rounding depends
# on the order in which an engine sums doubles.
EDGE_CASE_QUANTITIES = [0.0, -1.0, 1.0, 1000000.0]
EDGE_CASE_DOUBLES = [*EDGE_CASE_QUANTITIES, 0.5, -2.5]
EDGE_CASE_INTEGERS = [0, -3, 1, 3, 5, 998, 999, 20000]
BOUNDARY_AGES = [-400, 0, 8, 30, 31, 90, 91, 179, 181, 30000]


def write_fuzzed_copy(source: str, target: Path, seed: int, rate: float = 0.04) -> str:
    """Copy the tables, mutating values and duplicating rows and array elements at the given rate."""
    rng = random.Random(seed)

    def fuzz(value, name=None):
        if rng.random() < rate / 2:
            return None
        if isinstance(value, dict):
            return {name: fuzz(field, name) for name, field in value.items()}
        if isinstance(value, list):
            return (
                []
                if rng.random() < rate
                else add_duplicates([fuzz(element) for element in value])
            )
        return pick_edge_case(value, name) if rng.random() < rate else value

    def pick_edge_case(value, name):
        if isinstance(value, str):
            return rng.choice(
                [
                    rng.choice(EDGE_CASE_STRINGS),
                    value.upper(),
                    f" {value}\t",
                    value + "\n",
                ]
            )
        if isinstance(value, datetime):
            return days_ago(rng.choice(BOUNDARY_AGES), microseconds=rng.randint(-1, 1))
        if isinstance(value, float):
            return rng.choice(
                EDGE_CASE_QUANTITIES if name == "qty" else EDGE_CASE_DOUBLES
            )
        return value and rng.choice(EDGE_CASE_INTEGERS)

    def add_duplicates(rows):
        return rows + [row for row in rows if rng.random() < rate]

    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        protected = PROTECTED_COLUMNS.get(name, table.column_names[:1])
        rows = [
            {
                column: value if column in protected else fuzz(value, column)
                for column, value in row.items()
            }
            for row in table.to_pylist()
        ]
        append_table_files(
            target, **{name: rows if name in KEYED_TABLES else add_duplicates(rows)}
        )
    return str(target)
