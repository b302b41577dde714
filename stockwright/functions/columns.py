"""Helpers for building Column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else value


def null_safe_not_equal(value: ColumnOrName, other: object) -> Column:
    """Test null-safe inequality, so that filtering out a value does not also drop nulls."""
    return ~as_column(value).eqNullSafe(other)


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind an expensive ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def hash_join_keys(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    """Hash the join keys, casting to the wider type where the two sides' types differ."""

    def cast_to_common_type(key: str) -> ColumnOrName:
        if left.schema[key].dataType == right.schema[key].dataType:
            return key
        return F.col(key).cast(
            left.select(key).union(right.select(key)).schema[key].dataType
        )

    return F.xxhash64(*map(cast_to_common_type, keys))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
