"""Shared storage utilities for outputs, intermediate results and file listing.

Paths are resolved through the Hadoop FileSystem API, so they can point to HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stockwright.settings import Settings


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwright-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, settings: Settings) -> str:
    """Return the configured output directory, or a new scratch path if none is set."""
    return settings.output_dir or new_scratch_path(spark, "output")


def materialize(
    rows: DataFrame,
    options: Mapping[str, object] | None = None,
    divided_by: str | None = None,
) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table that survives executor loss, and read it back.

    This truncates the lineage of iterative jobs, lets several outputs reuse one result, and gives
    downstream joins accurate size statistics. The table is deleted when the application exits.
    ``options`` are passed to the Parquet writer. ``divided_by`` is the partition column, which may
    move to the end of the schema.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.options(**options or {}).parquet(folder, partitionBy=divided_by)
    fs, path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_narrow(rows: DataFrame, bytes_per_task: int = 1 << 25) -> DataFrame:
    """Materialize narrow rows (a few ID columns) with one task per ``bytes_per_task`` of input.

    The session's partitioning is tuned for wide rows and would produce many small files here.
    Coalescing never increases the partition count, and never reduces it below two per core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(
        rows.coalesce(
            max(2 * cores, min(estimate_input_bytes(rows) // bytes_per_task, 1 << 30))
        )
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's source tables. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, preserving its partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def marking_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster disables markers."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add ``_SUCCESS`` to a directory Spark committed by rename, e.g. an overwritten partition."""
    fs, marker = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    fs.create(marker).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker that ``marking_writer`` creates."""
    return exists(spark, f"{folder}/_SUCCESS")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file via a temp file and rename. Fail if the target already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names (non-recursive), or ``[]`` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so the location resolves the same way outside Spark."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop ``FileSystem`` and ``Path``, which PySpark does not expose."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
