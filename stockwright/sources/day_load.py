"""Incrementally load a day's landed files into its stored tables.

Each table is stored with a digest of the files and settings it was built from. When a page arrives
late, only its table's digest changes, so the contents of other files are not read again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.operators import landed
from stockwright.settings import Settings
from stockwright.sources.landed_archive import read_landed_files
from stockwright.sources.long_texts import stage_landed_files
from stockwright.sources.reports import Reports
from stockwright.sources.table_sets import TableSet
from stockwright.sources.tables import has_table, read_table


@dataclass(frozen=True)
class DayLoad:
    """The day's latest landed files and the ``stored`` tables they are loaded into."""

    stored: TableSet
    files: DataFrame
    forms: DataFrame | None
    settings: Settings
    # Source digest per table, to be published with the table as a note keyed by its name.
    sources: dict[str, str]
    stale: set[str]

    @classmethod
    def of(
        cls, stored: TableSet, input_dir: str, settings: Settings, full_refresh: bool
    ) -> DayLoad:
        """Compare the input files with the last load. ``full_refresh`` marks all tables as stale."""
        spark = stored.spark
        daily_files = landed.filter_files_by_date(
            read_landed_files(spark, input_dir), settings.today
        )
        files = landed.get_latest_files(
            daily_files, (*landed.LANDED_TABLES, *landed.PAGE_DATASETS)
        )
        dataset_checksums = files.groupBy("dataset").agg(
            _checksum("file_id", "path", "landed_at")
        )
        forms = None
        checksums = dict(dataset_checksums.collect())
        if has_table(spark, input_dir, "downloads"):
            forms = read_table(spark, input_dir, "downloads").filter(
                F.col("kind") == "template"
            )
            checksums["forms"] = forms.agg(_checksum("download_id", "body")).first()[0]

        def compute_digest(*datasets: str) -> str:
            inputs = settings, [checksums.get(name) for name in datasets]
            return hashlib.sha256(repr(inputs).encode()).hexdigest()

        digests = {name: compute_digest(name) for name in landed.LANDED_TABLES}
        # The catalogue references competitor pages, so downloads also depend on products.
        digests["downloads"] = compute_digest(
            *landed.PAGE_DATASETS, "products", "forms"
        )
        stale = {
            name
            for name in digests
            if full_refresh or stored.notes.get(name) != digests[name]
        }
        return cls(stored, files, forms, settings, digests, stale)

    def tables(self, reports: Reports) -> dict[str, DataFrame]:
        """Rebuild the stale tables and publish page error reports.

        A rebuilt quarantine table retains the rows of tables that were not stale.
        """
        tables = {}
        if stale_names := [name for name in landed.LANDED_TABLES if name in self.stale]:
            tables = landed.build_daily_tables(self.files, self.settings, stale_names)
            if len(stale_names) < len(landed.LANDED_TABLES):
                retained = self.stored.read(landed.QUARANTINE).filter(
                    ~F.col("table_name").isin(stale_names)
                )
                tables[landed.QUARANTINE] = tables[landed.QUARANTINE].unionByName(
                    retained
                )
        if "downloads" in self.stale:
            products = (
                tables["products"]
                if "products" in tables
                else self.stored.read("products")
            )
            pages = stage_landed_files(
                self.files.filter(F.col("dataset").isin(*landed.PAGE_DATASETS))
            )
            list_records = materialize(landed.parse_page_list_records(pages))
            downloads = landed.downloads(
                pages, list_records, products, self.settings, self.forms
            )
            reports.publish_all(
                landed.build_page_error_reports(list_records, downloads)
            )
            tables["downloads"] = downloads
        return tables


def _checksum(*columns: str) -> Column:
    return F.array(F.count("*"), F.bit_xor(F.xxhash64(*columns)))
