"""Heavy-hitter detection and salted joins that spread each hot key across many tasks.

Unlike Spark's built-in skew handling, salting does not require adaptive query execution. It can
also split the right side of a left join, and a key whose other side turns out to be empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import hash_join_keys, unique_column_name

# Keys with at most this many rows are not worth salting.
MIN_ROWS_PER_SALT = 1000
# Hash buckets per potential hot key; enough that few other rows collide with a hot key.
_COUNTERS_PER_KEY = 32
_FILTERING_JOINS = ("semi", "left_semi", "anti", "left_anti")


def find_heavy_hitters(
    rows: DataFrame, keys: Sequence[str], k: int, min_rows: int = 0
) -> DataFrame:
    """Return the keys, including nulls, with more than ``1 / k`` of all rows and over ``min_rows``.

    The result has fewer than ``k`` keys, each with its exact ``row_count`` and the ``table_rows``
    total. The first pass counts rows in a fixed number of buckets by key hash. A hot key always
    puts its bucket over the threshold, so the second pass only groups the rows in those buckets.
    Neither pass shuffles the long tail of infrequent keys.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_COUNTERS_PER_KEY * k))
    bucket_counts = (
        rows.groupBy(bucket.alias("counter"))
        .count()
        .rollup("counter")
        .agg(F.sum("count"))
    )
    top_buckets = dict(bucket_counts.orderBy(F.desc("sum(count)")).take(k + 1))
    table_rows = top_buckets.pop(None, 0)
    threshold = max(table_rows // k, min_rows)
    candidates = rows.filter(
        bucket.isin(
            [bucket_id for bucket_id, count in top_buckets.items() if count > threshold]
        )
    )
    key_counts = candidates.groupBy(*keys).agg(F.count("*").alias("row_count"))
    hot_keys = key_counts.filter(F.col("row_count") > threshold)
    return hot_keys.withColumn("table_rows", F.lit(table_rows).cast("long"))


def salted_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting hot keys to balance the tasks.

    Keys are counted on both sides first, so the inputs should be cheap to re-read. A hot key's rows
    are split by salt, and each combination of left and right salt is joined separately. Other keys
    are neither replicated nor split. A row's salt is derived from its input partition id, so a
    retried task sends it to the same shuffle partition.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"a salted join cannot be of type {how}")
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        other = other.filter(F.isnotnull(key))
    if how in _FILTERING_JOINS:
        other = other.select(keys).distinct()
    key_hash = hash_join_keys(keys, rows, other)
    left_salt_counts = _compute_salt_counts(rows, keys, key_hash)
    right_salt_counts = (
        {} if how in _FILTERING_JOINS else _compute_salt_counts(other, keys, key_hash)
    )
    if not left_salt_counts and not right_salt_counts:
        return rows.join(other, keys, how)

    temp_names = "_left_share", "_right_share", "_matched"
    *salt_cols, matched_col = (
        unique_column_name(rows, unique_column_name(other, name)) for name in temp_names
    )
    left = rows.withColumn(salt_cols[0], _assign_salt(left_salt_counts, key_hash))
    left = left.withColumn(salt_cols[1], _explode_salts(right_salt_counts, key_hash))
    right = other.withColumns(
        {
            salt_cols[1]: _assign_salt(right_salt_counts, key_hash),
            matched_col: F.lit(True),
        }
    )
    joined = left.join(
        right.withColumn(salt_cols[0], _explode_salts(left_salt_counts, key_hash)),
        keys + salt_cols,
        how,
    )
    if how == "left":
        # A key that is hot on the right always has matches, so drop unmatched rows from empty salts.
        joined = joined.filter(
            F.isnotnull(matched_col) | ~key_hash.isin(list(right_salt_counts))
        )
    return joined.drop(*salt_cols, matched_col)


def _compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], key_hash: Column
) -> dict[int, int]:
    """Map each hot key's hash to the number of salts needed to reach the target partition size."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_heavy_hitters(
        rows.select(key_hash.alias("hash")), ["hash"], num_partitions, MIN_ROWS_PER_SALT
    )
    rows_per_salt = F.greatest(
        F.col("table_rows") / num_partitions, F.lit(MIN_ROWS_PER_SALT)
    )
    return dict(
        hot_keys.select("hash", F.ceil(F.col("row_count") / rows_per_salt)).collect()
    )


def _salt_count(salt_counts: dict[int, int], key_hash: Column) -> Column:
    if not salt_counts:
        return F.lit(1)
    count_map = F.create_map(
        *(F.lit(x).cast("long") for x in chain(*salt_counts.items()))
    )
    return F.when(
        key_hash.isin(list(salt_counts)), count_map[key_hash].cast("int")
    ).otherwise(1)


def _assign_salt(salt_counts: dict[int, int], key_hash: Column) -> Column:
    return (
        F.spark_partition_id() % _salt_count(salt_counts, key_hash)
        if salt_counts
        else F.lit(0)
    )


def _explode_salts(salt_counts: dict[int, int], key_hash: Column) -> Column:
    return (
        F.explode(F.sequence(F.lit(0), _salt_count(salt_counts, key_hash) - 1))
        if salt_counts
        else F.lit(0)
    )
