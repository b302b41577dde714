"""Versioned sets of Parquet tables with atomic multi-table commits.

Each commit is written to a new folder ``versions/<number>`` and becomes visible once its marker
exists. The marker maps every table to the version that holds it, so unchanged tables are not
copied. Versions are immutable: neither a failure at any point nor a commit during a read affects
the last committed version. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockwright.folders import exists, list_names, read_text, write_text
from stockwright.session import run_concurrently

_VERSIONS, _MARKER = "versions", "_COMMITTED"


class PartitionOverwrite(NamedTuple):
    """Rows that overwrite the partitions with the given ``values`` of the partition ``column``."""

    rows: DataFrame
    column: str
    values: Collection[int] = ()


@dataclass(frozen=True)
class TableSet:
    """A snapshot of a set of tables at one version. Version 0 is empty."""

    spark: SparkSession
    root: str
    version: int = 0
    # Maps the relative path of each table or partition to the version that wrote it.
    written_in: Mapping[str, int] = field(default_factory=dict)
    # Commit metadata supplied by the writer, such as the input the tables were built from.
    notes: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TableSet:
        """Open the latest committed version in a root folder, or a specific one by its folder."""
        folder = folder.rstrip("/")
        root, _, suffix = folder.rpartition(f"/{_VERSIONS}/")
        if root and suffix.isdigit():
            candidates = [cls(spark, root, int(suffix))]
        else:
            candidates = [
                cls(spark, folder, version)
                for version in reversed(_list_started_versions(spark, folder))
            ]
        for candidate in candidates:
            if exists(spark, marker_path := f"{candidate.folder}/{_MARKER}"):
                return replace(candidate, **json.loads(read_text(spark, marker_path)))
        return cls(spark, folder)

    @property
    def folder(self) -> str:
        """This version's folder. Using it as a job's input pins the job to this snapshot."""
        return self._folder_of(self.version)

    def paths(self, name: str) -> list[str]:
        """Return the path of a table or of each of its partitions; empty if it is not in the set."""
        entries = (
            entry
            for entry in self.written_in
            if entry.partition("/")[0] == f"{name}.parquet"
        )
        return [
            f"{self._folder_of(self.written_in[entry])}/{entry}"
            for entry in sorted(entries)
        ]

    def stamp(self, names: Collection[str]) -> str:
        """Return a fingerprint that changes if and only if one of these tables is rewritten."""
        paths = (path for name in sorted(names) for path in self.paths(name))
        return " ".join(
            path.removeprefix(f"{self.root}/{_VERSIONS}/") for path in paths
        )

    def read(self, name: str) -> DataFrame:
        """Read a whole table with all of its stored columns."""
        return self.spark.read.parquet(*self.paths(name), recursiveFileLookup=True)

    def publish(
        self, tables: Mapping[str, DataFrame | PartitionOverwrite], **notes: str
    ) -> TableSet:
        """Commit ``tables`` and return the new version. Other tables carry over unchanged."""
        staged = replace(
            self,
            version=max(_list_started_versions(self.spark, self.root), default=0) + 1,
        )
        run_concurrently(
            self.spark, lambda name: staged._write(name, tables[name]), tables
        )

        written_in = dict(self.written_in)
        for name, content in tables.items():
            entries = [table_dir := f"{name}.parquet"]
            if isinstance(content, PartitionOverwrite):
                for value in content.values:
                    written_in.pop(f"{table_dir}/{content.column}={value}", None)
                children = list_names(self.spark, f"{staged.folder}/{table_dir}")
                entries = [
                    f"{table_dir}/{child}"
                    for child in children
                    if child.startswith(f"{content.column}=")
                ]
            written_in.update(dict.fromkeys(entries, staged.version))

        if TableSet.open(self.spark, self.root).version != self.version:
            raise RuntimeError(
                f"another job has changed {self.root}; run this one again"
            )
        manifest = {"written_in": written_in, "notes": notes}
        write_text(
            self.spark, f"{staged.folder}/{_MARKER}", json.dumps(manifest, indent=1)
        )
        return replace(staged, **manifest)

    def unused_folders(self) -> list[str]:
        """List unreferenced older versions, committed or not, safe to delete once no reader uses them."""
        unused = set(_list_started_versions(self.spark, self.root)) - set(
            self.written_in.values()
        )
        return [
            self._folder_of(version)
            for version in sorted(unused)
            if version < self.version
        ]

    def _folder_of(self, version: int) -> str:
        return f"{self.root}/{_VERSIONS}/{version:06d}"

    def _write(self, name: str, content: DataFrame | PartitionOverwrite) -> None:
        is_partitioned = isinstance(content, PartitionOverwrite)
        writer = (
            content.rows.write.partitionBy(content.column)
            if is_partitioned
            else content.write
        )
        writer.parquet(f"{self.folder}/{name}.parquet")


def _list_started_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        map(int, filter(str.isdigit, list_names(spark, f"{root}/{_VERSIONS}")))
    )
