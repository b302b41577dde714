"""Jobs that ingest the daily raw landed files into the input tables for reports.

``daily_ingest`` and ``landed_pages_load`` together populate ``tables/<date>`` in the output folder,
which is then the input of ``daily_run`` and the other jobs. ``morning_run`` runs the full pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import materialize, resolve_output_folder
from stockwright.operators import item_days, landed, pulls
from stockwright.operators.control_totals import compute_control_totals
from stockwright.operators.demand import HISTORY_DAYS, SALES_TOTALS
from stockwright.operators.relational import sort_report, union_all
from stockwright.session import run_concurrently
from stockwright.settings import DEFAULTS, Settings
from stockwright.sources.exports import FEED_COLUMNS
from stockwright.sources.landed_archive import (
    archive_new_files,
    read_landed_files,
    find_unarchived_files,
)
from stockwright.sources.landing_folder import read_landing_folder
from stockwright.sources.long_texts import stage_landed_files
from stockwright.sources.reports import Reports, replace_rows_by_source_file
from stockwright.sources.sales_history import SalesHistory
from stockwright.sources.tables import has_table, read_table

# By default, these jobs load the files for the day after the default run date.
NEXT_DAY_SETTINGS = replace(DEFAULTS, as_of=DEFAULTS.days_ago(-1))
# Time window for the API pulls, and the interval between completeness checks within it.
PULL_HOURS = (time(4), time(6))
CHECK_INTERVAL = timedelta(minutes=10)


def daily_ingest(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Load the day's exports, API pages, feeds and lists as typed tables and return control totals.

    Invalid files and records go to the ``quarantine`` table. All tables are replaced in one atomic
    commit, so an interrupted run leaves the old ones intact. Totals come from the stored tables.
    """
    files = _load_todays_files(spark, input_dir, landed.LANDED_TABLES, settings)
    stored = (
        Reports.of(spark, settings)
        .input_tables()
        .publish(landed.build_daily_tables(files, settings))
    )
    error_counts = (
        stored.read(landed.QUARANTINE)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(record_no = 0) AS bad_files"),
            F.expr("count_if(record_no > 0) AS bad_records"),
        )
    )

    def compute_table_totals(table: str) -> DataFrame:
        return compute_control_totals(stored.read(table)).withColumn(
            "table_name", F.lit(table)
        )

    totals = union_all(
        run_concurrently(spark, compute_table_totals, landed.LANDED_TABLES)
    )
    return (
        totals.join(error_counts, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            "column_name",
            "row_count",
            "bad_files",
            "bad_records",
            "filled",
            "total",
        )
    )


def landed_pages_load(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Build the day's ``downloads`` table from the landed pages and the lists of requested pages.

    Reads the catalogue from the input folder, falling back to the one stored by ``daily_ingest``.
    Also publishes the skipped list records and the URLs with no landed page.
    """
    reports = Reports.of(spark, settings)
    tables = reports.input_tables()
    use_input_catalogue = has_table(spark, input_dir, "products") or not tables.version
    products = read_table(
        spark, input_dir if use_input_catalogue else tables.folder, "products"
    )
    files = stage_landed_files(
        _load_todays_files(spark, input_dir, landed.PAGE_DATASETS, settings)
    )
    list_records = materialize(landed.parse_page_list_records(files))
    downloads = landed.downloads(files, list_records, products, settings)
    stored = tables.publish({"downloads": downloads}).read("downloads")
    reports.publish_all(landed.build_page_error_reports(list_records, stored))
    return stored.selectExpr(
        "kind",
        "url",
        "shop",
        "page_offset",
        "watch_code",
        "file_id",
        "IF(file_id IS NULL, NULL, fetched_at) AS fetched_at",
        "body",
    )


def pull_completeness(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = NEXT_DAY_SETTINGS,
    checks: Sequence[datetime] | None = None,
) -> DataFrame:
    """Check that each of the day's paginated pulls is complete, and report any gaps.

    ``checks`` defaults to the scheduled check times so far in the pull window, plus the run time.
    Missing and malformed pages are published as ``pull_gaps``, with their expected paths.
    """
    if not checks:
        window_start, window_end = (
            datetime.combine(settings.today, hour) for hour in PULL_HOURS
        )
        steps = range(
            (min(window_end, settings.as_of) - window_start) // CHECK_INTERVAL + 1
        )
        checks = [
            *(window_start + step * CHECK_INTERVAL for step in steps),
            settings.as_of,
        ]
    files = read_landed_files(spark, input_dir)
    states = materialize(pulls.compute_page_states(files, settings.today, checks))
    gaps = sort_report(
        pulls.find_page_gaps(states, settings.today), *states.columns[:4]
    )
    Reports.of(spark, settings).publish("pull_gaps", gaps)
    return states


def item_day_sales_update(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Incrementally update the stored sales totals per item and day from the day's export.

    The first run bootstraps the history from ``so_lines``; later runs do not read that table.
    Publishes sales velocity from the totals, and returns the totals before and after the update.
    """
    reports = Reports.of(spark, settings)
    previous_history = SalesHistory.open(
        spark, f"{reports.root}/sales_history", settings
    )
    files = stage_landed_files(
        _load_todays_files(spark, input_dir, ["so_lines"], settings)
    )
    export = landed.table_rows(
        landed.parse_daily_records(files, "so_lines", settings), "so_lines"
    )
    if not previous_history.exists():
        previous_history = previous_history.started(
            read_table(spark, input_dir, "so_lines")
        )
    updated_history = previous_history.updated(materialize(export))

    recent_totals = updated_history.totals(since=settings.days_ago(HISTORY_DAYS).date())
    velocity = item_days.sales_velocity(recent_totals, settings).select(
        "item_code", *SALES_TOTALS, "monthly_sales", "monthly_simple", "days_since_sale"
    )
    reports.publish("sales_velocity", velocity)
    return item_days.compare_totals(previous_history.totals(), updated_history.totals())


def supplier_feed_load(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Load the supplier stock feeds for all dates into one table, and quarantine invalid records.

    Both outputs are partitioned by feed date. A redelivered file replaces only its own rows.
    """
    files = landed.get_latest_files(
        read_landed_files(spark, input_dir), ["supplier_feeds"]
    )
    records = materialize(
        landed.parse_feed_records(stage_landed_files(files), settings)
    )
    root = resolve_output_folder(spark, settings)
    is_valid = F.isnull("problem")
    outputs = {
        f"{root}/supplier_feeds": records.filter(is_valid).drop("problem"),
        f"{root}/supplier_feed_quarantine": records.filter(~is_valid).drop(
            *FEED_COLUMNS
        ),
    }
    loaded_files = files.selectExpr("path", "file_date AS feed_date")
    run_concurrently(
        spark,
        lambda path: replace_rows_by_source_file(
            outputs[path], path, "feed_date", loaded_files
        ),
        outputs,
    )
    return records.select(
        "file_id",
        "record_no",
        "supplier",
        "feed_date",
        "layout",
        *FEED_COLUMNS,
        "problem",
    )


def landed_files_archive(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Archive newly landed files by dataset and date, so daily jobs can prune partitions.

    The output folder then serves as their input. Returns an archive summary per dataset and date.
    """
    return _summarise_archive(
        read_table(spark, input_dir, "landed_files"),
        resolve_output_folder(spark, settings),
    )


def collect_landed_files(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Archive new raw files from a landing folder, and summarise the archive per dataset and date.

    ``input_dir`` has one subfolder per dataset. Page files are named by their percent-encoded URL.
    """
    root = resolve_output_folder(spark, settings)
    new_files = find_unarchived_files(
        read_landing_folder(spark, input_dir, settings.zone), root
    )
    since = new_files.agg(F.min("landed_at")).first()[0]
    return _summarise_archive(
        read_landing_folder(spark, input_dir, settings.zone, since), root
    )


def _summarise_archive(files: DataFrame, root: str) -> DataFrame:
    grouped = archive_new_files(files, root).groupBy(
        "dataset", landed.DATE_PARTITION_COLUMN
    )
    return grouped.agg(
        F.count("*").alias("file_count"), F.max("landed_at").alias("last_landed_at")
    )


def _load_todays_files(
    spark: SparkSession, input_dir: str, datasets: Sequence[str], settings: Settings
) -> DataFrame:
    files = landed.filter_files_by_date(
        read_landed_files(spark, input_dir), settings.today
    )
    return landed.get_latest_files(files, datasets)
