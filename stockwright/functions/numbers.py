"""Numeric expressions for rounding, totals and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, as_column


def round_even(value: ColumnOrName, places: int = 0) -> Column:
    """Round the scaled double half-to-even, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal representation instead, and differ by a cent
    often enough to change quantities derived from rounded prices. Adding zero normalizes -0.0.
    """
    scale = 10.0**places
    return F.rint(as_column(value) * scale) / scale + 0.0


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 if there are no non-null values."""
    return null_to_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def clamp(value: Column, upper_bound: ColumnOrName) -> Column:
    """Clamp the value between 0 and ``upper_bound``."""
    return F.least(F.greatest(value, F.lit(0)), upper_bound)


def fail_on_nan(name: str) -> Column:
    """Return the named double column, failing the job on NaN so it cannot propagate downstream."""
    return F.when(F.isnan(name), F.raise_error(f"{name} is not a number")).otherwise(
        F.col(name)
    )


def array_total(values: ColumnOrName) -> Column:
    """Sum a numeric array, ignoring nulls. Return 0 for a null or empty array."""
    return null_to_zero(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + null_to_zero(x))
    )
