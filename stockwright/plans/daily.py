"""Resumable daily pipelines that run multiple jobs on one day's inputs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.numbers import total
from stockwright.operators.backorders import FLAGS
from stockwright.operators.receivables import SEGMENTS
from stockwright.plans import (
    backorders,
    catalogue,
    competitors,
    inventory,
    kits,
    landing,
    orders,
    pricing,
    suppliers,
)
from stockwright.session import run_concurrently
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.day_load import DayLoad
from stockwright.sources.pages import SERVICE_FIELD_NAMES
from stockwright.sources.reports import Reports
from stockwright.sources.table_sets import TableSet
from stockwright.sources.tables import read_tables

log = logging.getLogger(__name__)


class DailyJob(NamedTuple):
    """A job definition: its function, input tables, control total column and output names.

    If ``outputs`` is empty, the job's result is published under the job name.
    """

    run: Callable[[SparkSession, str, Settings], DataFrame]
    inputs: tuple[str, ...]
    measure: str
    outputs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.run.__name__

    @property
    def record(self) -> str:
        """Name of the run log record that marks the job complete and holds its control totals."""
        return f"run_log/{self.name}"


_STOCK_TABLES = ("products", "so_lines", "po_lines", "lookups")
_PAGE_TABLES = ("products", "downloads")
DAILY_JOBS = (
    DailyJob(
        inventory.overstock_report,
        _STOCK_TABLES,
        "qty_to_clear",
        ("overstock_report", "stock_cover"),
    ),
    DailyJob(inventory.reorder_report, _STOCK_TABLES, "turn_qty", ("reorder_report",)),
    DailyJob(
        inventory.branch_transfers,
        ("products", "branch_stock", "so_lines", "downloads"),
        "qty",
        ("transfers_to_main", "transfers_to_satellite"),
    ),
    DailyJob(
        backorders.backorder_exceptions,
        ("sales_orders", "purchase_orders", "product_options"),
        "past_promise",
        ("backorder_exceptions", "open_purchase_orders", "sku_stock")
        + tuple(f"backorder_exceptions_{flag}" for flag in FLAGS),
    ),
    DailyJob(
        competitors.market_position, _PAGE_TABLES, "min_price", ("market_position",)
    ),
    DailyJob(
        kits.kit_repricing,
        ("kits", "products", "lookups"),
        "new_special",
        (
            "kits_due_special",
            "kits_regular",
            "kits_inactive_components",
            "kit_promo_check",
        ),
    ),
    DailyJob(pricing.margin_check, ("products",), "rrc", ("margin_check",)),
    DailyJob(
        pricing.wholesale_price_list,
        ("products",),
        "wholesale_price",
        ("wholesale_price_list",),
    ),
    DailyJob(
        catalogue.listing_backlog,
        ("products", "lookups"),
        "listing_priority",
        ("listing_backlog",),
    ),
)
MORNING_JOBS = (
    *DAILY_JOBS,
    DailyJob(
        orders.on_hold_by_branch,
        ("sales_orders", "lookups"),
        "holding_qty",
        ("on_hold_by_branch",),
    ),
    DailyJob(orders.pending_action_lines, ("sales_orders",), "bo_qty"),
    DailyJob(
        competitors.competitor_by_url,
        _PAGE_TABLES,
        "rival_price",
        ("competitor_by_url", "product_offers", "product_page_errors"),
    ),
    DailyJob(
        competitors.competitor_by_sku,
        _PAGE_TABLES,
        "rival_price",
        ("competitor_by_sku", "campaign_offers", "campaign_page_errors"),
    ),
    DailyJob(
        competitors.watchlist_price_check,
        _PAGE_TABLES,
        "rival_price",
        ("watchlist_price_check",),
    ),
    DailyJob(
        suppliers.supplier_availability,
        ("products", "supplier_feeds", "lookups"),
        "changed",
        ("supplier_availability", "stock_message_changes"),
    ),
    DailyJob(
        suppliers.vendor_stock_report,
        _PAGE_TABLES,
        "stock_qty",
        ("vendor_stock_report", "vendor_ambiguous_skus"),
    ),
    DailyJob(
        orders.unpaid_orders,
        ("order_list", "so_lines", "lookups"),
        "total_incl",
        tuple(f"unpaid_orders_{segment}" for segment in SEGMENTS),
    ),
    DailyJob(
        suppliers.recent_receipts,
        ("po_lines", "products"),
        "qty",
        ("recent_receipts", "bad_style_codes"),
    ),
)
DAILY_INPUTS = tuple(dict.fromkeys(name for job in DAILY_JOBS for name in job.inputs))
RUN_LOG_SCHEMA = (
    "job string, run_order int, row_count bigint, total double, run_id string"
)
# Output that stores the run ID of the day's latest forced rerun. The initial run has no ID.
_REDO_MARKER = "run_log/redo"
# Keys in the table set's notes under which the load stores its warnings.
_PULL_WARNINGS = "pull_warnings"
_FORM_WARNING = "form_warning"


def daily_run(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    redo: bool = False,
) -> DataFrame:
    """Publish the day's reports and return one row per job with its published row count.

    All inputs are validated before anything is written. Each job is logged once its reports are
    published, so a restart runs only jobs with no run log record or with an incomplete report.
    ``redo`` reruns all jobs, as required after correcting an input. It first invalidates the
    day's run log records, so an interrupted rerun can be resumed by restarting without ``redo``.
    """
    if (tables := TableSet.open(spark, input_dir)).version:
        input_dir = tables.folder
    read_tables(spark, input_dir, *DAILY_INPUTS)
    reports = Reports.of(spark, settings)
    if redo:
        reports.store(
            _REDO_MARKER, spark.range(1).select(F.lit(uuid.uuid4().hex).alias("run_id"))
        )
    redo_id = (
        _read_run_id(reports, _REDO_MARKER)
        if reports.is_published(_REDO_MARKER)
        else None
    )
    attempt = _RunAttempt(reports, input_dir, settings, lambda _: redo_id)
    for run_order, job in enumerate(DAILY_JOBS, start=1):
        attempt.finish(run_order, job)
    run_log = attempt.records(DAILY_JOBS)
    return run_log.select("job", "run_order", "report_date", "row_count")


def morning_run(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = landing.NEXT_DAY_SETTINGS,
    redo: bool = False,
) -> DataFrame:
    """Load the morning's raw files, run all eighteen report jobs and return control totals.

    The input must contain ``landed_files`` and, unless those include the vendor forms,
    ``downloads`` of kind ``template``. The day's tables are written in a single commit, and the
    jobs run concurrently against that version. A restart resumes only unfinished work. If new
    files have landed, only the affected tables are reloaded and only their downstream reports are
    rebuilt. Changed settings or ``redo`` force a full refresh. A missing vendor form or an
    incomplete pull logs a warning without failing the run.
    """
    reports = Reports.of(spark, settings)
    tables = _ensure_tables_loaded(
        reports, input_dir, replace(settings, output_dir=reports.root), redo
    )
    attempt = _RunAttempt(
        reports, tables.folder, settings, lambda job: tables.stamp(job.inputs)
    )
    run_concurrently(
        spark,
        lambda indexed_job: attempt.finish(*indexed_job),
        enumerate(MORNING_JOBS, start=1),
    )
    for note_key in (_PULL_WARNINGS, _FORM_WARNING):
        for warning in tables.notes[note_key].splitlines():
            log.warning(warning)
    return attempt.records(MORNING_JOBS).select(
        "job", "report_date", "row_count", "total"
    )


@dataclass(frozen=True)
class _RunAttempt:
    """One attempt at a day's jobs. A run log record is valid only if its ``run_id`` matches."""

    reports: Reports
    input_dir: str
    settings: Settings
    run_id: Callable[[DailyJob], str | None]

    def finish(self, run_order: int, job: DailyJob) -> None:
        """Run the job and write its run log record, unless it has already completed."""
        reports = self.reports
        settings = replace(self.settings, output_dir=self.reports.root)
        is_complete = all(
            map(reports.is_published, (job.record, *(job.outputs or [job.name])))
        )
        if is_complete and _read_run_id(reports, job.record) == self.run_id(job):
            log.info("%s is already published for %s", job.name, reports.day)
            return
        log.info("running %s for %s", job.name, reports.day)
        result = job.run(reports.spark, self.input_dir, settings)
        record = (result if job.outputs else reports.publish(job.name, result)).select(
            F.lit(job.name).alias("job"),
            F.lit(run_order).alias("run_order"),
            F.count("*").alias("row_count"),
            total(F.col(job.measure).cast("double")).alias("total"),
            F.lit(self.run_id(job)).cast("string").alias("run_id"),
        )
        reports.store(job.record, record)

    def records(self, jobs: Sequence[DailyJob]) -> DataFrame:
        """Return the jobs' run log records in run order, with a ``report_date`` column."""
        paths = (self.reports.folder(job.record) for job in jobs)
        run_log = self.reports.spark.read.schema(RUN_LOG_SCHEMA).parquet(*paths)
        return run_log.withColumn("report_date", F.lit(self.reports.day)).orderBy(
            "run_order"
        )


def _read_run_id(reports: Reports, name: str) -> str | None:
    return (
        reports.spark.read.schema(RUN_LOG_SCHEMA)
        .parquet(reports.folder(name))
        .first()
        .run_id
    )


def _ensure_tables_loaded(
    reports: Reports, input_dir: str, settings: Settings, redo: bool
) -> TableSet:
    """Load the day's tables, skipping those already built from the same files and settings."""
    spark = reports.spark
    table_set = reports.input_tables()
    load = DayLoad.of(table_set, input_dir, settings, redo)
    if not load.stale:
        return table_set
    tables = load.tables(reports)
    notes = {**table_set.notes, **load.sources}
    if load.stale & set(SERVICE_FIELD_NAMES):
        pages = landing.pull_completeness(spark, input_dir, settings, [settings.as_of])
        missing_counts = sorted(
            pages.filter("record_count IS NULL").groupBy("dataset").count().collect()
        )
        notes[_PULL_WARNINGS] = "\n".join(
            f"{count} pages of {name} are wanting; see pull_gaps"
            for name, count in missing_counts
        )
    if "downloads" in tables:
        is_form_missing = (
            tables["downloads"].filter(F.col("kind") == "template").isEmpty()
        )
        warning = "no vendor's form has come, so vendor_stock_report is empty"
        notes[_FORM_WARNING] = warning if is_form_missing else ""
    return table_set.publish(tables, **notes)
