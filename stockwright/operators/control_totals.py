"""Control totals (counts and sums) for reconciling a load with its source system."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
)

from stockwright.functions.dates import moment
from stockwright.functions.numbers import array_total, total


def compute_control_totals(rows: DataFrame) -> DataFrame:
    """Compute ``row_count``, the non-null count (``filled``) and ``total`` for each leaf column.

    Nested fields are named by dotted path. Strings are summed by length, and dates and timestamps
    as seconds since the Unix epoch. All metrics are computed in a single pass.
    """
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            non_null_count.alias("filled"),
            value_sum.alias("total"),
        )
        for field in rows.schema
        for name, non_null_count, value_sum in _build_field_metrics(
            field.name, field.dataType
        )
    ]
    summary = rows.agg(
        F.count("*").alias("row_count"), F.array(*metrics).alias("figures")
    )
    return summary.select("row_count", F.inline("figures"))


def _build_field_metrics(
    path: str, data_type: DataType, in_list: bool = False
) -> Iterator[tuple[str, Column, Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _build_field_metrics(
                f"{path}.{field.name}", field.dataType, in_list
            )
    elif isinstance(data_type, ArrayType):
        yield from _build_field_metrics(path, data_type.elementType, in_list=True)
    elif in_list:
        numeric_values = F.transform(path, lambda value: _to_numeric(value, data_type))
        yield path, total(F.array_size(F.array_compact(path))), total(
            array_total(numeric_values)
        )
    else:
        yield path, F.count(path), total(_to_numeric(F.col(path), data_type))


def _to_numeric(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        value = F.length(value)
    elif isinstance(data_type, (DateType, TimestampNTZType)):
        value = (value.cast("timestamp_ntz") - moment(datetime(1970, 1, 1))).cast(
            "decimal(18,6)"
        )
    return value.cast("double")
