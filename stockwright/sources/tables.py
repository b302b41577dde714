"""Readers that resolve input columns by name and validate them against the fixed schemas."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from stockwright.folders import exists
from stockwright.session import run_concurrently
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.table_sets import TableSet


class SchemaError(ValueError):
    """Raised when an input table is missing a required column."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``<folder>/<name>.parquet`` (a file or folder) or from a ``TableSet``.

    Columns may be in any order, and extra columns are ignored. A missing column fails the job,
    because Spark would read it as nulls and the reports would treat those as zero stock or cost.
    A type that cannot be safely cast, such as a string in place of a number, also fails the job.
    """
    return _checked(TableSet.open(spark, folder), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one snapshot, in the given order, validating all before returning."""
    return run_concurrently(
        spark, partial(_checked, TableSet.open(spark, folder)), names
    )


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table."""
    is_in_set = bool(TableSet.open(spark, folder).paths(name))
    return is_in_set or exists(spark, f"{folder}/{name}.parquet")


def _checked(tables: TableSet, name: str) -> DataFrame:
    df = tables.spark.read.parquet(
        *tables.paths(name) or [f"{tables.root}/{name}.parquet"]
    )
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    if missing := set(_field_paths(expected_schema)) - set(_field_paths(df.schema)):
        raise SchemaError(f"table {name} has no column {', '.join(sorted(missing))}")
    # Cast only when needed: it rebuilds nested arrays, which prevents nested schema pruning.
    if df.schema.simpleString() != expected_schema.simpleString():
        df = df.to(expected_schema)
    return spread(df, "download_id") if name == "downloads" else df


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream that also picks up files added later.

    The schema is validated as in ``read_table``, unless no file has arrived yet.
    """
    try:
        read_table(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # The file source requires a directory or a glob; the braces turn a single file into a glob.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{{{name}}}.parquet")
    )


def spread(documents: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan leaves cores idle, as documents are small but slow to parse.

    A large table already has a task for every core, so its documents are never shuffled.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    has_few_partitions = 2 * documents.rdd.getNumPartitions() <= num_cores
    return documents.repartition(num_cores, key) if has_few_partitions else documents


def _field_paths(data_type: DataType, path: tuple[str, ...] = ()) -> Iterator[str]:
    """Yield the dotted path of every leaf field, at any nesting depth."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _field_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, path)
    else:
        yield ".".join(path)
