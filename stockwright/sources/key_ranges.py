"""Build a compact range predicate from any number of keys, for data skipping on sorted tables."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import any_of

_MAX_PREFIX_LENGTH = 24
_APPROX_COUNT_RSD = 0.15


def build_key_range_filter(keys: DataFrame, column: str, ranges: int = 32) -> Column:
    """Return a filter covering all non-null string keys with at most about ``ranges`` ranges.

    A single min-max range would include everything between one outlier and the other keys. Instead,
    keys are grouped by the longest prefix that keeps the group count within the limit, and each
    group gets its own range. Parquet skips the row groups and pages outside all of the ranges.
    """
    key = F.col(column)
    prefixes = [key.substr(1, length) for length in range(1, _MAX_PREFIX_LENGTH + 1)]
    counts = keys.agg(
        *(F.approx_count_distinct(prefix, _APPROX_COUNT_RSD) for prefix in prefixes)
    ).first()
    prefix_length = len(list(takewhile(lambda count: count <= ranges, counts)))
    groups = keys.filter(key.isNotNull()).groupBy(key.substr(1, prefix_length))
    bounds = groups.agg(F.min(key), F.max(key)).collect()
    return any_of(
        key.between(min_key, max_key) for _, min_key, max_key in sorted(bounds)
    )
