"""Parquet tables that support upserts, for clusters without a transactional table format."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.folders import is_complete, list_names, marking_writer
from stockwright.operators.relational import skew_join

# A new table gets one bucket per cluster core, up to this limit. The count is fixed at creation.
MAX_BUCKETS = 1024

_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(full|change|fold)(\d*)-(.*)")
_BUCKET_COLUMN = "key_bucket"


class _Commit(NamedTuple):
    number: int
    kind: str
    buckets: int
    label: str
    folder: str


class _Layer(NamedTuple):
    """The buckets to read from one commit. ``is_whole`` is true if they cover the entire commit."""

    commit: _Commit
    buckets: set[int]
    is_whole: bool

    def folders(self) -> list[str]:
        if self.is_whole:
            return [self.commit.folder]
        return [
            f"{self.commit.folder}/{_BUCKET_COLUMN}={bucket}"
            for bucket in sorted(self.buckets)
        ]


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table stored as a folder of numbered commits, each hash-bucketed by key.

    A delta commit replaces all rows for its keys, so an upsert writes only what changed, and a
    lookup reads only the buckets of its keys. Buckets with many deltas are compacted individually.
    Commits are immutable and visible only once complete, so a job that fails midway leaves the
    previous snapshot readable. Keys must not be null, and concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    # The key columns used for bucketing and lookups. Defaults to the full key.
    bucket_by: tuple[str, ...] = ()
    # A bucket is compacted once it spans more than this many commits.
    compact_after: int = 24
    # With a single bucket, rows are written without a shuffle or a sort.
    max_buckets: int = MAX_BUCKETS

    def exists(self) -> bool:
        """Return whether any commit has completed."""
        return any(is_complete(self.spark, commit.folder) for commit in self._started())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed, so its input can be skipped."""
        labelled_commits = (
            commit for commit in self._started() if commit.label == label
        )
        return any(
            is_complete(self.spark, commit.folder) for commit in labelled_commits
        )

    def labels(self) -> set[str]:
        """Return the labels of all commits, including incomplete ones."""
        return {commit.label for commit in self._started()}

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined to ``matching``.

        ``matching`` holds key columns, at least ``bucket_by``, and should be cheap to scan twice.
        """
        commits, target_buckets = self._started(), None
        if commits and matching is not None:
            buckets = matching.select(self._bucket(commits[0].buckets)).distinct()
            target_buckets = {bucket for (bucket,) in buckets.collect()}
        rows = self._merged(self._layers(target_buckets), matching)
        return rows.filter("NOT _deleted").drop("_deleted").to(self._struct())

    def replace(self, rows: DataFrame, label: str = "load") -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows.withColumn("_deleted", F.lit(False)), "full", label)

    def upsert(
        self, rows: DataFrame, label: str = "merge", delete: Column | None = None
    ) -> None:
        """Replace the rows of each key in ``rows``, or delete the key where ``delete`` is true."""
        is_deleted = F.lit(False) if delete is None else delete
        self._write(rows.withColumn("_deleted", is_deleted), "change", label)
        layer_counts = Counter(
            bucket for layer in self._layers() for bucket in layer.buckets
        )
        if to_compact := {
            bucket
            for bucket, count in layer_counts.items()
            if count > self.compact_after
        }:
            # Keep tombstones, or a bucket with only deleted keys would appear uncompacted.
            self._write(self._merged(self._layers(to_compact)), "fold", label)

    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _bucket(self, num_buckets: int) -> Column:
        schema = self._struct()
        columns = (
            F.col(name).cast(schema[name].dataType)
            for name in self.bucket_by or self.key
        )
        return (
            F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
            if num_buckets > 1
            else F.lit(0)
        )

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        commits = self._started()
        num_cores = self.spark.sparkContext.defaultParallelism
        commit_number = commits[-1].number + 1 if commits else 1
        num_buckets = (
            commits[0].buckets if commits else min(num_cores, self.max_buckets)
        )
        bucketed = rows.to(self._struct().add("_deleted", "boolean")).withColumns(
            {"_commit": F.lit(commit_number), _BUCKET_COLUMN: self._bucket(num_buckets)}
        )
        rebalanced = (
            bucketed.hint("rebalance", _BUCKET_COLUMN) if num_buckets > 1 else bucketed
        )
        writer = marking_writer(rebalanced).partitionBy(_BUCKET_COLUMN)
        writer.parquet(f"{self.folder}/{commit_number:08d}-{kind}{num_buckets}-{label}")

    def _merged(
        self, layers: list[_Layer], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows from each key's latest commit, including tombstones."""

        def scan_matching(selected_layers: list[_Layer]) -> DataFrame:
            rows = self._scan(selected_layers)
            return (
                rows
                if matching is None
                else skew_join(rows, matching, matching.columns, "semi")
            )

        rows = scan_matching(layers)
        if deltas := [layer for layer in layers[1:] if layer.commit.kind == "change"]:
            # Aggregate only the deltas, so a large base layer is filtered but not shuffled.
            latest_commits = (
                scan_matching(deltas)
                .groupBy(*self.key)
                .agg(F.max("_commit").alias("_last"))
            )
            rows = skew_join(rows, latest_commits, self.key, "left")
            rows = rows.filter("_last IS NULL OR _last = _commit")
        return rows.drop("_commit", "_last")

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, _commit int"
        if not layers:
            # limit(0) tells the optimiser the relation is empty, so it can eliminate joins to it.
            return self.spark.createDataFrame([], schema).limit(0)
        folders = [folder for layer in layers for folder in layer.folders()]
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _started(self) -> list[_Commit]:
        """List all commits, complete or not, oldest first. A missing bucket count defaults to 1."""
        matches = filter(
            None,
            map(_COMMIT_NAME_PATTERN.fullmatch, list_names(self.spark, self.folder)),
        )
        return sorted(
            _Commit(
                int(match[1]),
                match[2],
                int(match[3] or 1),
                match[4],
                f"{self.folder}/{match[0]}",
            )
            for match in matches
        )

    def _layers(self, buckets: Collection[int] | None = None) -> list[_Layer]:
        """List the layers of ``buckets`` (default: all), back to each one's last compaction or overwrite."""
        commits, layers = self._started(), []
        pending = set(
            range(commits[0].buckets) if commits and buckets is None else buckets or ()
        )
        while commits and pending:
            commit = commits.pop()
            names = list_names(self.spark, commit.folder)
            if "_SUCCESS" not in names:
                continue
            commit_buckets = {
                int(name.partition("=")[2] or 0)
                for name in names
                if name[0] not in "_."
            }
            if commit_buckets & pending:
                layers.insert(
                    0,
                    _Layer(commit, commit_buckets & pending, commit_buckets <= pending),
                )
            pending -= {"full": set(pending), "fold": commit_buckets, "change": set()}[
                commit.kind
            ]
        return layers
