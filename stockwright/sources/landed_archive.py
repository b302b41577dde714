"""Append-only archive of landed files, partitioned so that a daily run reads only that day's files.

The archive is the ``landed_files`` table, partitioned by ``dataset`` and ``filed_on``: the date in
the file name, falling back to the date the file landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import list_names, materialize
from stockwright.operators.landed import DATE_PARTITION_COLUMN, date_from_path
from stockwright.operators.relational import filter_by_keys
from stockwright.sources.long_texts import (
    SMALL_ROW_GROUP_OPTIONS,
    use_small_read_batches,
)
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.tables import read_table

_TABLE = "landed_files"
_SCHEMA = f"{SCHEMAS[_TABLE]}, {DATE_PARTITION_COLUMN} date"


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``landed_files`` table, including ``filed_on`` if it is an archive."""
    names = list_names(spark, f"{folder}/{_TABLE}.parquet")
    if any(name.startswith("dataset=") for name in names):
        return _read_archive(spark, folder)
    return read_table(spark, folder, _TABLE)


def find_unarchived_files(files: DataFrame, folder: str) -> DataFrame:
    """Return ``file_id`` and ``landed_at`` of files not yet archived, without reading contents."""
    file_metadata = files.select("file_id", "landed_at")
    if list_names(files.sparkSession, f"{folder}/{_TABLE}.parquet"):
        file_metadata = file_metadata.join(
            _read_archive(files.sparkSession, folder), "file_id", "left_anti"
        )
    return materialize(file_metadata)


def archive_new_files(files: DataFrame, folder: str) -> DataFrame:
    """Append new files to the folder's archive and return the full archive.

    Existing data is never rewritten, so a retry after a failure adds only the missing files.
    """
    new_files = filter_by_keys(
        files, find_unarchived_files(files, folder).select("file_id")
    )
    dated = new_files.withColumn(
        DATE_PARTITION_COLUMN,
        F.coalesce(date_from_path(), F.col("landed_at").cast("date")),
    )
    writer = dated.hint(
        "rebalance", "dataset", DATE_PARTITION_COLUMN
    ).write.partitionBy("dataset", DATE_PARTITION_COLUMN)
    with use_small_read_batches(files.sparkSession):
        writer.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{folder}/{_TABLE}.parquet", mode="append"
        )
    return _read_archive(files.sparkSession, folder)


def _read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/{_TABLE}.parquet")
