"""Stored sales lines and their daily totals per item, updated incrementally from daily exports."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators import item_days
from stockwright.operators.relational import skew_join
from stockwright.settings import Settings
from stockwright.sources.key_ranges import build_key_range_filter
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.table_sets import PartitionOverwrite, TableSet


@dataclass(frozen=True)
class SalesHistory:
    """A snapshot of the lines and totals. Both are partitioned by month and commit atomically."""

    tables: TableSet
    settings: Settings

    @classmethod
    def open(cls, spark: SparkSession, folder: str, settings: Settings) -> SalesHistory:
        """Open the current snapshot. Its daily cutoff time must match that of this run."""
        tables = TableSet.open(spark, folder)
        day_end = str(settings.as_of.time())
        if tables.notes.get("day_end", day_end) != day_end:
            raise ValueError(
                f"the sales days in {folder} end at {tables.notes['day_end']}"
            )
        return cls(tables, settings)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.tables.version > 0

    def lines(self, month_filter: Callable[[int], bool] = lambda _: True) -> DataFrame:
        """Read the lines of the selected months (yyyyMM, e.g. 202407). Undated lines use month 0."""
        return self._read("lines", SCHEMAS["so_lines"], month_filter)

    def totals(self, since: date = date.min) -> DataFrame:
        """Read the totals from the month of ``since`` onward, pruning earlier partitions."""
        start_month = 100 * since.year + since.month
        return self._read(
            "totals", item_days.TOTALS_SCHEMA, lambda month: month >= start_month
        )

    def lines_of(self, order_refs: DataFrame) -> DataFrame:
        """Return the stored lines for the given ``order_ref`` values.

        Files are sorted by ``order_ref``, which increases over time. A few pushed-down key ranges
        therefore let the scan skip other orders, including those between an old order and new ones.
        """
        candidate_lines = self.lines().filter(
            build_key_range_filter(order_refs, "order_ref")
        )
        return skew_join(candidate_lines, order_refs, "order_ref", "left_semi")

    def started(self, so_lines: DataFrame) -> SalesHistory:
        """Run the initial load from ``so_lines``. The history must not exist yet."""
        return self._published(
            so_lines, item_days.aggregate_daily_totals(so_lines, self.settings), ()
        )

    def updated(self, export: DataFrame) -> SalesHistory:
        """Upsert today's export, replacing all lines of its orders, and return the new snapshot.

        Totals are updated incrementally by subtracting the replaced lines and adding the new ones.
        Only month partitions with changed lines are rewritten, and reapplying an export is
        idempotent. The export is scanned several times. A stale export is rejected.
        """
        today = str(self.settings.today)
        if today < self.tables.notes.get("last_export", today):
            raise ValueError(
                f"the export of {self.tables.notes['last_export']} is already applied"
            )
        order_refs = materialize(export.select("order_ref").distinct())
        signed_lines = item_days.union_signed_lines(
            export, materialize(self.lines_of(order_refs))
        )
        changed_lines = (
            signed_lines.groupBy(export.columns).sum("sign").filter("`sum(sign)` != 0")
        )
        months = {
            month
            for (month,) in changed_lines.select(self._line_month())
            .distinct()
            .collect()
        }

        is_affected = self._line_month().isin(list(months))
        retained_lines = skew_join(
            self.lines(months.__contains__), order_refs, "order_ref", "left_anti"
        )
        totals = item_days.combined(
            self._read("totals", item_days.TOTALS_SCHEMA, months.__contains__),
            item_days.aggregate_daily_totals(
                signed_lines.filter(is_affected), self.settings
            ),
        )
        lines = retained_lines.unionByName(export.filter(is_affected))
        return self._published(lines, totals, months, last_export=today)

    def _published(
        self, lines: DataFrame, totals: DataFrame, months: Collection[int], **notes: str
    ) -> SalesHistory:
        def partition_by_month(
            df: DataFrame, month: Column, sort_key: str
        ) -> PartitionOverwrite:
            rebalanced = df.withColumn("month", month).hint("rebalance", "month")
            return PartitionOverwrite(
                rebalanced.sortWithinPartitions("month", sort_key), "month", months
            )

        tables = {
            "lines": partition_by_month(lines, self._line_month(), "order_ref"),
            "totals": partition_by_month(
                totals, _month_key(F.col("sales_day")), "item_code"
            ),
        }
        day_end = str(self.settings.as_of.time())
        return replace(
            self, tables=self.tables.publish(tables, day_end=day_end, **notes)
        )

    def _line_month(self) -> Column:
        return _month_key(item_days.sales_day(self.settings))

    def _read(
        self, name: str, schema: str, month_filter: Callable[[int], bool]
    ) -> DataFrame:
        spark = self.tables.spark
        paths = [
            path
            for path in self.tables.paths(name)
            if month_filter(int(path.rpartition("=")[2]))
        ]
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _month_key(day: Column) -> Column:
    return F.zeroifnull(100 * F.year(day) + F.month(day))
