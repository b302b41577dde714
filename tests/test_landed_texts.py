"""Tests that jobs scan landed file bodies once, in small batches. All files are synthetic."""

import random
from contextlib import contextmanager
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stockwright.operators import landed
from stockwright.plans import daily, landing
from stockwright.sources.long_texts import TEXTS_PER_BATCH, stage_landed_files
from stockwright.sources.tables import read_table
from tests.support import (
    make_landed_export,
    make_landed_file,
    plan_of,
    collect_tuples,
    make_sales_line,
)

BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


@contextmanager
def text_scans(spark):
    """Record the reader batch size of each `landed_files.body` scan that feeds a Parquet write."""
    batch_sizes = []
    original_write = DataFrameWriter.parquet
    original_batch_size = spark.conf.get(BATCH_SIZE_KEY)

    def record_scans(writer, *args, **kwargs):
        for plan_line in plan_of(writer._df).splitlines():
            if "landed_files.parquet" in plan_line and "body:string" in plan_line:
                batch_sizes.append(int(spark.conf.get(BATCH_SIZE_KEY)))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_scans):
        yield batch_sizes
    assert spark.conf.get(BATCH_SIZE_KEY) == original_batch_size


def test_staging_preserves_rows_and_writes_small_row_groups(spark, inputs):
    rng = random.Random(1)
    lengths = [5] * 500 + [50_000] * 200
    files = [
        make_landed_file(n, "kits", "a", rng.randbytes(length).hex())
        for n, length in enumerate(lengths)
    ]
    folder = inputs(
        landed_files=[*files, files[0], make_landed_file(-1, "lookups", "b", None)]
    )
    source_df = read_table(spark, folder, "landed_files")
    staged_df = stage_landed_files(source_df)
    assert collect_tuples(staged_df) == collect_tuples(source_df)
    for footer in (
        pq.read_metadata(urlparse(uri).path) for uri in staged_df.inputFiles()
    ):
        assert all(
            footer.row_group(n).total_byte_size < 5e6
            for n in range(footer.num_row_groups)
        )


@pytest.mark.parametrize(
    "job",
    [landing.daily_ingest, landing.supplier_feed_load, landing.landed_files_archive],
)
def test_load_job_scans_file_bodies_once_in_small_batches(
    spark, inputs, settings, monkeypatch, job
):
    monkeypatch.setattr(landed, "LANDED_TABLES", ("so_lines", "po_lines"))
    folder = inputs(
        landed_files=[make_landed_export(1, "so_lines", {"order_ref": "SO-1"})]
    )
    with text_scans(spark) as batch_sizes:
        job(spark, folder, settings)
    assert batch_sizes == [TEXTS_PER_BATCH]


def test_sales_update_scans_export_in_small_batches(spark, inputs, settings):
    folder = inputs(
        so_lines=[make_sales_line("a", 1)],
        landed_files=[make_landed_export(1, "so_lines", make_sales_line("a", 3))],
    )
    with text_scans(spark) as batch_sizes:
        totals = landing.item_day_sales_update(spark, folder, settings)
    assert batch_sizes == [TEXTS_PER_BATCH]
    assert collect_tuples(totals, "item_code", "old_units", "new_units") == [
        ("a", 1, 3)
    ]


def test_pull_completeness_scans_pages_in_small_batches(spark, inputs, settings):
    folder = inputs(
        landed_files=[
            make_landed_file(1, "kits", "exports/0/kits-01-07-2024.json", "[]")
        ]
    )
    with text_scans(spark) as batch_sizes:
        states = landing.pull_completeness(spark, folder, settings, [settings.as_of])
    assert batch_sizes == [TEXTS_PER_BATCH]
    assert collect_tuples(states.filter("pull_complete"), "dataset", "state") == [
        ("kits", "end")
    ]


@pytest.mark.parametrize(
    "job, passes", [(daily.morning_run, 3), (landing.landed_pages_load, 1)]
)
def test_table_load_page_load_and_pull_check_each_scan_once_in_small_batches(
    spark, inputs, settings, monkeypatch, job, passes
):
    monkeypatch.setattr(daily, "MORNING_JOBS", daily.MORNING_JOBS[7:8])
    monkeypatch.setattr(landed, "LANDED_TABLES", ("products", "branch_stock"))
    files = [
        make_landed_export(1, "products", {"code": "a"}),
        make_landed_file(2, "sheet_page", "s", "<p>"),
    ]
    with text_scans(spark) as batch_sizes:
        job(spark, inputs(landed_files=files), settings)
    assert batch_sizes == [TEXTS_PER_BATCH] * passes
    downloads_df = read_table(
        spark, f"{settings.output_dir}/tables/{settings.today}", "downloads"
    )
    assert collect_tuples(downloads_df, "kind", "body") == [("sheet", "<p>")]
