"""Read and write date-partitioned CSV reports and Parquet outputs under one output folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from stockwright.folders import (
    checkpoint_to_storage,
    is_complete,
    list_names,
    mark_complete,
    marking_writer,
    materialize,
    resolve_output_folder,
)
from stockwright.operators.relational import skew_join
from stockwright.session import run_concurrently
from stockwright.settings import Settings
from stockwright.sources.table_sets import TableSet

# RFC 4180 quoting, preserving surrounding whitespace and microseconds so that reports are lossless.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# nullValue is overridden; this sentinel is a pair of Unicode noncharacters, which no text contains.
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": True, "nullValue": "\ufffe\uffff"}
# Spark's partition name for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_DATE_COLUMN = "report_date"
_STAGING_NAME = "_standby"
_DYNAMIC_OVERWRITE_OPTIONS = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class Reports:
    """The outputs of one day, each in ``<root>/<name>/report_date=<day>``.

    Writing replaces that one folder, so a rerun never touches another date or another report.
    A rerun that fails leaves the earlier output as it was. Without a day, outputs are undated and
    lie in ``<root>/<name>``. Spark cannot swap such a folder, so a rerun first writes a standby
    copy under ``<root>/_standby``, and ``read`` takes that for as long as the other is not whole.
    """

    spark: SparkSession
    root: str
    day: date | None

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> Reports:
        """Create the store for the run that the settings describe."""
        return cls(spark, resolve_output_folder(spark, settings), settings.today)

    def dated(self, day: date | None) -> Reports:
        """Return a store for another day under the same root."""
        return Reports(self.spark, self.root, day)

    def folder(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}" + (
            f"/{_DATE_COLUMN}={self.day}" if self.day else ""
        )

    def is_published(self, name: str) -> bool:
        """Return whether the output was fully written. Partial writes do not count."""
        return is_complete(self.spark, self.folder(name))

    def readable_folder(self, name: str) -> str:
        """Return the output's folder, or its staging copy if a rerun failed while overwriting it."""
        for folder in (self.folder(name), self._standby(name)):
            if is_complete(self.spark, folder):
                return folder
        raise FileNotFoundError(f"no finished report in {self.folder(name)}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a CSV report and read it back, so that downstream use does not recompute it.

        A large report spans several files, each with a header. Any sort order is preserved across
        the files in file name order. Array columns are written and returned as JSON strings.
        """
        rows = _convert_columns_of_type(rows, ArrayType, F.to_json)
        # Casting a timestamp to string omits the fractional seconds when they are zero.
        formatted = _convert_columns_of_type(
            rows, TimestampNTZType, lambda ts: ts.cast("string")
        )
        self._write(name, formatted, format="csv", lineSep="\n", **CSV_DIALECT)
        return self.read(name, rows.schema)

    def publish_all(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several reports concurrently."""
        published = run_concurrently(
            self.spark, lambda item: self.publish(*item), reports.items()
        )
        return dict(zip(reports, published))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the latest complete version of a CSV report."""
        reader = self.spark.read.options(**CSV_READ_OPTIONS)
        return reader.csv(self.readable_folder(name), schema, lineSep="\n")

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table for downstream programs and read it back."""
        self._write(name, rows, format="parquet")
        return self.spark.read.schema(rows.schema).parquet(self.folder(name))

    def input_tables(self) -> TableSet:
        """Open the day's current input tables in ``<root>/tables/<day>`` for jobs to read."""
        return TableSet.open(self.spark, f"{self.root}/tables/{self.day}")

    def _write(self, name: str, rows: DataFrame, **options: object) -> None:
        """Write an output, leaving the previous version intact until all new rows are written."""
        folder = self.folder(name)
        _validate_overwrite_target(self.spark, folder)
        if is_complete(self.spark, self._standby(name)):
            self._write_twice(name, rows, **options)
        elif not self.is_published(name):
            _overwrite(rows, folder, **options)
        elif self.day and _DATE_COLUMN not in rows.columns:
            self._swap_in(name, rows, **options)
        else:
            self._write_twice(name, rows, **options)

    def _standby(self, name: str) -> str:
        return Reports(self.spark, f"{self.root}/{_STAGING_NAME}", self.day).folder(
            name
        )

    def _write_twice(self, name: str, rows: DataFrame, **options: object) -> None:
        """Overwrite the output and its staging copy in turn.

        An incomplete copy is overwritten first, so that one copy is always complete.
        """
        targets = [self._standby(name), self.folder(name)]
        _validate_overwrite_target(self.spark, targets[0])
        checkpointed = checkpoint_to_storage(rows)
        for folder in targets if self.is_published(name) else reversed(targets):
            _overwrite(checkpointed, folder, **options)

    def _swap_in(self, name: str, rows: DataFrame, **options: object) -> None:
        """Replace the day's partition on commit, using dynamic partition overwrite."""
        # Spark sorts by the partition column unless the data is already sorted, which may reorder a
        # report. The date is made row-dependent because the optimizer drops a sort by a constant.
        indexed = rows.withColumn("_place", F.monotonically_increasing_id())
        dated = indexed.withColumn(
            _DATE_COLUMN, F.when(F.col("_place") >= 0, F.lit(self.day))
        )
        writer = dated.sortWithinPartitions(_DATE_COLUMN, "_place").drop("_place").write
        writer.partitionBy(_DATE_COLUMN).save(
            f"{self.root}/{name}", **_DYNAMIC_OVERWRITE_OPTIONS, **options
        )
        if self.is_published(name):
            # The old completion marker remains, so there were no rows to replace the partition with.
            _overwrite(rows.limit(0), self.folder(name), **options)
        else:
            mark_complete(self.spark, self.folder(name))


def collect_distinct_dates(rows: DataFrame, column: str) -> set[date | None]:
    """Return the column's distinct dates, which are few enough to collect to the driver."""
    return {day for (day,) in rows.select(column).distinct().collect()}


def overwrite_date_partitions(
    rows: DataFrame, folder: str, column: str, days: set[date | None]
) -> None:
    """Overwrite the partitions for ``days`` in a date-partitioned Parquet table with ``rows``."""
    rows.write.partitionBy(column).save(folder, "parquet", **_DYNAMIC_OVERWRITE_OPTIONS)
    # Dynamic overwrite skips partitions that have no new rows, so clear those explicitly.
    for day in days - collect_distinct_dates(rows, column):
        if list_names(
            rows.sparkSession,
            partition := f"{folder}/{_partition_dir_name(column, day)}",
        ):
            _validate_overwrite_target(rows.sparkSession, partition)
            _overwrite(rows.drop(column).limit(0), partition, format="parquet")


def replace_rows_by_source_file(
    rows: DataFrame, folder: str, column: str, files: DataFrame
) -> None:
    """In a date-partitioned Parquet table, replace all rows loaded from ``files`` with ``rows``.

    Files are identified by ``path`` and date. Only their date partitions are read and written.
    """
    spark = rows.sparkSession
    days = collect_distinct_dates(files, column)
    if partitions := {_partition_dir_name(column, day) for day in days} & set(
        list_names(spark, folder)
    ):
        reader = spark.read.schema(rows.schema).option("basePath", folder)
        existing = reader.parquet(*(f"{folder}/{name}" for name in partitions))
        retained = skew_join(existing, files.select("path"), "path", "left_anti")
        rows = materialize(rows.unionByName(retained))
    overwrite_date_partitions(rows, folder, column, days)


def _partition_dir_name(column: str, day: date | None) -> str:
    return f"{column}={day or NULL_PARTITION}"


def _convert_columns_of_type(
    rows: DataFrame, kind: type, convert: Callable[[Column], Column]
) -> DataFrame:
    names = [field.name for field in rows.schema if isinstance(field.dataType, kind)]
    return (
        rows.withColumns({name: convert(F.col(name)) for name in names})
        if names
        else rows
    )


def _validate_overwrite_target(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder contains anything other than previous job output."""
    for name in list_names(spark, folder):
        if not name.startswith(("part-", "_", ".")):
            raise FileExistsError(f"{folder} holds {name}, which no job wrote")


def _overwrite(rows: DataFrame, folder: str, **options: object) -> None:
    marking_writer(rows).save(folder, mode="overwrite", **options)
