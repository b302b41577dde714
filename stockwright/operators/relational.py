"""Generic relational operators for skewed data, where one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from stockwright.functions.columns import (
    ColumnOrName,
    any_of,
    hash_join_keys,
    unique_column_name,
)
from stockwright.operators.salting import salted_join

# This many ids or digests produce a broadcast hash table of at most about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A join to per-key aggregates, or one followed by
    a group-by on the join key, does not qualify and leaves the hot key in one task. Adding the
    key's hash to the join keys gives the join its own partitioning. A side that Spark measures as
    small is still broadcast, in which case there is no overhead. Rows with a null key, which left
    and anti joins keep, are distributed across all tasks up front.

    Falls back to ``salted_join`` for batch inputs when AQE skew join handling is disabled.
    """
    if not (
        _is_aqe_skew_join_enabled(rows.sparkSession)
        or rows.isStreaming
        or other.isStreaming
    ):
        return salted_join(rows, other, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = hash_join_keys(keys, rows, other)
    hash_col = unique_column_name(rows, "_key_hash")
    left_hash = (
        _null_salted_hash(key_hash, rows, keys)
        if how in ("left", "left_anti")
        else key_hash
    )
    left = rows.withColumn(hash_col, left_hash)
    right = other.withColumn(hash_col, key_hash)
    return left.join(right, [*keys, hash_col], how).drop(hash_col)


def fan_out_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join that also handles hot keys in ``other``.

    Spark never splits the right side of an outer join. Matched rows therefore come from an inner
    join, which can split both sides, and unmatched rows from an anti join to the distinct keys.
    """
    unmatched = skew_join(rows, other.select(*on).distinct(), on, "left_anti")
    return union_all([skew_join(rows, other, on), unmatched])


def repeat_rows(rows: DataFrame, count_col: str, chunk_size: int = 1000) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, ``chunk_size`` copies at a time.

    Chunks are spread over a fixed number of partitions because their size before the explode does
    not reflect the work they generate.
    """
    chunk_start = F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk_size)))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = rows.withColumn("_first", chunk_start).repartition(
        num_partitions, *rows.columns, "_first"
    )
    copy_indices = F.sequence(
        "_first", F.least(count_col, F.col("_first") + chunk_size - 1)
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )


def _null_salted_hash(key_hash: Column, rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the key hash, or a hash of the row id where a key is null and cannot match anyway.

    The first non-key string or integer column serves as the row id. Hashing the whole row instead
    would prevent column pruning in the scan.
    """
    id_candidates = (
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    )
    id_col = next(
        (
            name
            for name in id_candidates
            if name not in keys and rows.columns.count(name) == 1
        ),
        None,
    )
    if id_col is None:
        return key_hash
    escaped_name = id_col.replace("`", "``")
    return F.when(
        any_of(map(F.isnull, keys)), F.xxhash64(f"`{escaped_name}`")
    ).otherwise(key_hash)


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    conf_keys = "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"
    return all(spark.conf.get(conf_key).lower() == "true" for conf_key in conf_keys)


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a materialized table of fixed-width keys is small enough to broadcast."""
    return keys.count() <= MAX_BROADCAST_KEYS


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join wide rows to a materialized table of fixed-width keys.

    Triggers a count of the keys. A small key table is broadcast; otherwise the rows are shuffled.
    """
    if is_broadcastable(keys):
        return rows.join(F.broadcast(keys), keys.columns, how)
    return rows.join(keys, keys.columns, how)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``, which must have no ties.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``, which must have no ties."""
    return first_per_key(rows, keys, [F.desc(name) for name in order_by])


def explode_children(
    parents: DataFrame,
    children: ColumnOrName,
    position: str,
    parent_cols: Sequence[ColumnOrName],
    childless: bool = False,
) -> DataFrame:
    """Explode an array of structs into ``parent_cols``, a 1-based position and the struct fields.

    Each child takes its parent columns from the enclosing row, so no join is needed. On a name
    collision the parent column takes precedence. With ``childless``, a parent whose array is null
    or empty produces one row at position 0.
    """
    explode = F.posexplode_outer if childless else F.posexplode
    exploded = parents.select(*parent_cols, explode(children).alias("_index", "_child"))
    parent_names = exploded.columns[:-2]
    child_fields = [
        f"_child.{name}"
        for name in exploded.schema["_child"].dataType.names
        if name not in parent_names
    ]
    return exploded.selectExpr(
        *parent_names, f"coalesce(_index + 1, 0) AS {position}", *child_fields
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def sort_report(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Sort for display: column names sort ascending with nulls last; Columns are used as given."""
    return rows.orderBy(
        *(F.asc_nulls_last(key) if isinstance(key, str) else key for key in keys)
    )
