"""Parse the raw files stored in ``landed_files`` into typed records.

Each record has the ``LINEAGE_COLUMNS``, a ``problem`` that is null for valid records, and its
table's columns. An unreadable file yields one record, numbered 0. Bad data never fails a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from stockwright.folders import materialize
from stockwright.functions import csv_text, json_text
from stockwright.functions.columns import any_of
from stockwright.functions.dates import moment, parse_timestamp
from stockwright.functions.text import plain_decimal
from stockwright.operators.ranking import with_running_totals
from stockwright.operators.relational import (
    filter_by_keys,
    last_per_key,
    skew_join,
    union_all,
)
from stockwright.operators.tabular import (
    CSV_FILE,
    parse_json_records,
    parse_table_records,
)
from stockwright.session import run_concurrently
from stockwright.settings import Settings
from stockwright.sources import exports, pages
from stockwright.sources.long_texts import stage_landed_files
from stockwright.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, UNIQUE_KEY_TABLES

LINEAGE_COLUMNS = ("file_id", "path", "landed_at", "record_no")
# Tables that are ingested from files.
LANDED_TABLES = (
    *exports.EXPORT_HEADERS,
    *pages.SERVICE_FIELD_NAMES,
    "supplier_feeds",
    "lookups",
)
QUARANTINE = "quarantine"
# Source datasets for the downloads table.
PAGE_DATASETS = (
    "watch_list",
    "campaign_list",
    "rival_page",
    "listing_page",
    "sheet_page",
    "vendor_form",
)
# Date partition column of the landed files archive.
DATE_PARTITION_COLUMN = "filed_on"
TIME_FORMATS = ("dd/MM/yyyy HH:mm", "yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy")
# CSV headers of the competitor page lists, keyed by download kind.
PAGE_LIST_HEADERS = {
    "watch": {"url": "URL", "watch_code": "code"},
    "campaign": {"url": "link-href"},
}

_DATED_DATASETS = [name for name in LANDED_TABLES if name != "lookups"]
# Every file in these datasets becomes a download of this kind, even if no list references it.
_PAGE_KIND_BY_DATASET = {"sheet_page": "sheet", "vendor_form": "template"}
_DATED_FILENAME_PATTERN = r"([^/]*)-([0-9]{2}-[0-9]{2}-[0-9]{4})\.(?:csv|json)\z"
_LISTING_URL_PATTERN = r"(?s)\A(.*/shop/([^/]+)/section/[^/]+)\?s=([0-9]{1,9})\z"


def date_from_path() -> Column:
    """Parse the date suffix of a file's ``path``; null if it is missing or invalid."""
    return parse_timestamp(
        F.regexp_extract("path", _DATED_FILENAME_PATTERN, 2), ["dd-MM-yyyy"]
    ).cast("date")


def filter_files_by_date(files: DataFrame, day: date) -> DataFrame:
    """Keep files with the given date in their name, plus all files from undated datasets.

    In a partitioned archive, partitions for other dates are pruned.
    """
    matches_date = any_of(
        F.col("path").endswith(f"-{day:%d-%m-%Y}.{ext}") for ext in ("csv", "json")
    )
    is_undated = ~F.col("dataset").isin(_DATED_DATASETS)
    if DATE_PARTITION_COLUMN in files.columns:
        files = files.filter(is_undated | (F.col(DATE_PARTITION_COLUMN) == day))
    return files.filter(is_undated | matches_date)


def get_latest_files(landed_files: DataFrame, datasets: Iterable[str]) -> DataFrame:
    """Return the latest version of each path in the datasets, even if corrupt, with ``file_date``.

    Superseded versions are identified without reading file contents. In a partitioned archive,
    date partitions that contain only superseded files are then pruned.
    """
    files = landed_files.filter(F.col("dataset").isin(*datasets))
    file_key = ["dataset", "path"]
    latest_id = F.max(F.struct("landed_at", "file_id"))["file_id"].alias("last")
    duplicate_paths = (
        files.groupBy(*file_key).agg(latest_id, F.count("*").alias("n")).filter("n > 1")
    )
    superseded_ids = (
        skew_join(files, duplicate_paths, file_key)
        .filter("file_id != last")
        .select("file_id")
    )
    latest_files = filter_by_keys(files, materialize(superseded_ids), "left_anti")
    if DATE_PARTITION_COLUMN in files.columns:
        partitions = (
            latest_files.groupBy("dataset")
            .agg(F.collect_set(DATE_PARTITION_COLUMN))
            .collect()
        )
        latest_files = latest_files.filter(
            any_of(
                (F.col("dataset") == name) & F.col(DATE_PARTITION_COLUMN).isin(dates)
                for name, dates in partitions
            )
        )
    return latest_files.withColumn("file_date", date_from_path())


def build_daily_tables(
    files: DataFrame, settings: Settings, table_names: Sequence[str] = LANDED_TABLES
) -> dict[str, DataFrame]:
    """Build the given tables from the day's latest files, reporting errors in ``QUARANTINE``."""
    files = stage_landed_files(files.filter(F.col("dataset").isin(*table_names)))

    def read_records(table: str) -> DataFrame:
        return materialize(parse_daily_records(files, table, settings))

    records = dict(
        zip(
            table_names, run_concurrently(files.sparkSession, read_records, table_names)
        )
    )
    validation_results = union_all(
        rows.select(F.lit(table).alias("table_name"), *LINEAGE_COLUMNS, "problem")
        for table, rows in records.items()
    )
    tables = {table: table_rows(rows, table) for table, rows in records.items()}
    return {**tables, QUARANTINE: validation_results.filter(F.isnotnull("problem"))}


def parse_daily_records(files: DataFrame, table: str, settings: Settings) -> DataFrame:
    """Parse one table's records for the run date from the output of ``get_latest_files``.

    Lookup files are undated, so they are not filtered by date.
    """
    files = files.filter(F.col("dataset") == table)
    if table == "lookups":
        return _parse_lookup_records(files, settings)
    files = files.filter(F.col("file_date") == settings.today)
    if table == "supplier_feeds":
        return parse_feed_records(files, settings)
    if table in pages.SERVICE_FIELD_NAMES:
        records = _parse_service_records(files, table, settings)
    else:
        records = _cast_to_schema(
            _parse_csv_records(files, exports.headers(table, settings)), table
        )
    return _flag_problem(records, "missing_key", F.isnull(REQUIRED_COLUMNS[table]))


def table_rows(records: DataFrame, table: str) -> DataFrame:
    """Return valid records in the table's schema, keeping the latest per unique key, if any."""
    valid_records = records.filter(F.isnull("problem"))
    if table in UNIQUE_KEY_TABLES:
        valid_records = last_per_key(
            valid_records,
            [REQUIRED_COLUMNS[table]],
            ["landed_at", "file_id", "record_no"],
        )
    return valid_records.select(StructType.fromDDL(SCHEMAS[table]).names)


def parse_feed_records(files: DataFrame, settings: Settings) -> DataFrame:
    """Parse supplier stock files into raw string fields, using each file's first matching layout."""
    layouts = {
        layout_no: exports.headers(f"feed{layout_no}", settings)
        for layout_no in exports.FEED_HEADERS
    }
    layout_matches = (
        F.when(_has_headers(headers), layout_no)
        for layout_no, headers in layouts.items()
    )
    feed_files = files.withColumn("header", csv_text.header("body")).withColumns(
        {
            "supplier": F.when(
                F.isnotnull("file_date"),
                F.regexp_extract("path", _DATED_FILENAME_PATTERN, 1),
            ),
            "feed_date": F.col("file_date"),
            "layout": F.coalesce(*layout_matches),
        }
    )
    feed_files = _flag_problem(feed_files, "bad_name", F.isnull("file_date"))
    feed_files = _flag_problem(
        feed_files, "no_layout", F.isnotnull("body") & F.isnull("layout")
    )
    records = _parse_csv_records(
        feed_files, _resolve_headers("layout", layouts, exports.FEED_COLUMNS)
    )
    return records.select(
        *LINEAGE_COLUMNS,
        "problem",
        *StructType.fromDDL(SCHEMAS["supplier_feeds"]).names,
    )


def parse_page_list_records(files: DataFrame) -> DataFrame:
    """Parse the watch and campaign lists into records with ``kind``, ``url`` and ``watch_code``."""
    records = union_all(
        _parse_csv_records(
            files.filter(F.col("dataset") == f"{kind}_list"), headers
        ).select(*LINEAGE_COLUMNS, "problem", F.lit(kind).alias("kind"), *headers)
        for kind, headers in PAGE_LIST_HEADERS.items()
    )
    return _flag_problem(records, "no_address", F.isnull("url"))


def downloads(
    files: DataFrame,
    list_records: DataFrame,
    products: DataFrame,
    settings: Settings,
    forms: DataFrame | None = None,
) -> DataFrame:
    """Build the downloads table from requested competitor pages, listings, sheets and forms.

    Each row carries its ``file_id``. A requested page that never landed has none, and is treated as
    a fetch that failed during the run. ``forms`` are extra downloads appended to the vendor forms
    that landed as files. Downloads are matched and numbered in file order before page bodies are
    joined in.
    """
    product_urls = (
        products.selectExpr("competitor_url AS url").filter("url != ''").distinct()
    )
    list_entries = list_records.filter(F.isnull("problem")).selectExpr(
        "kind", "url", "watch_code", "struct(file_id, record_no) AS entry"
    )
    requested_pages = union_all(
        [list_entries, product_urls.withColumn("kind", F.lit("product"))]
    )

    def get_file_metadata(dataset: str) -> DataFrame:
        dataset_files = files.filter(F.col("dataset") == dataset)
        return dataset_files.selectExpr(
            "path AS url", "file_id", "landed_at AS fetched_at"
        )

    url, shop, offset = (
        F.regexp_extract("url", _LISTING_URL_PATTERN, group) for group in (1, 2, 3)
    )
    listings = (
        get_file_metadata("listing_page")
        .filter(F.col("url").rlike(_LISTING_URL_PATTERN))
        .withColumns(
            {
                "kind": F.lit("listing"),
                "url": url,
                "shop": shop,
                "page_offset": offset.try_cast("int"),
            }
        )
    )
    fetches = [
        skew_join(requested_pages, get_file_metadata("rival_page"), "url", "left"),
        listings,
    ]
    fetches += [
        get_file_metadata(name).withColumn("kind", F.lit(kind))
        for name, kind in _PAGE_KIND_BY_DATASET.items()
    ]
    bodies = files.select("file_id", "body", F.lit(True).alias("is_file"))
    if forms is not None:
        extra_forms = forms.selectExpr(
            "*", "download_id AS file_id", "false AS is_file"
        )
        fetches.append(extra_forms.drop("download_id", "body"))
        bodies = bodies.unionByName(extra_forms.select(bodies.columns))
    metadata = union_all([*fetches, bodies.drop("body").limit(0)]).fillna(
        True, "is_file"
    )
    metadata = metadata.withColumn(
        "fetched_at", F.coalesce("fetched_at", moment(settings.as_of))
    )
    order_by = [F.desc("is_file"), F.asc_nulls_last("file_id"), "kind", "url", "entry"]
    numbered = with_running_totals(materialize(metadata), [], order_by, F.lit(1))
    with_bodies = skew_join(numbered, bodies, ["file_id", "is_file"], "left")
    return with_bodies.withColumnRenamed("position", "download_id").selectExpr(
        *StructType.fromDDL(SCHEMAS["downloads"]).names,
        "IF(is_file, file_id, NULL) AS file_id",
    )


def build_page_error_reports(
    list_records: DataFrame, downloads_df: DataFrame
) -> dict[str, DataFrame]:
    """Return reports of skipped list records and pages that never landed, keyed by report name."""
    missing_pages = downloads_df.filter("file_id IS NULL AND kind != 'template'")
    return {
        "skipped_list_records": list_records.filter(F.isnotnull("problem")),
        "missing_pages": missing_pages.select("kind", "url", "watch_code"),
    }


def _flag_problem(rows: DataFrame, problem: str, condition: Column) -> DataFrame:
    """Set ``problem`` on rows that match the condition, unless it is already set."""
    existing_problem = ["problem"] if "problem" in rows.columns else []
    return rows.withColumn(
        "problem", F.coalesce(*existing_problem, F.when(condition, problem))
    )


def _has_headers(headers: Mapping[str, str | Column]) -> Column:
    required_headers = F.array_compact(F.array(*map(F.lit, headers.values())))
    return F.array_size(F.array_except(required_headers, "header")) == 0


def _resolve_headers(
    layout_column: str,
    layouts: Mapping[object, Mapping[str, str]],
    column_names: Iterable[str],
) -> dict[str, Column]:
    """Map each column name to its source header, selected per file by ``layout_column``."""
    return {
        name: F.coalesce(
            *(
                F.when(F.col(layout_column) == key, layout[name])
                for key, layout in layouts.items()
                if name in layout
            )
        )
        for name in column_names
    }


def _parse_csv_records(
    files: DataFrame, headers: Mapping[str, str | Column]
) -> DataFrame:
    """Parse CSV files into string columns, all null for a record with the wrong field count."""
    files = files.withColumn("header", csv_text.header("body"))
    files = _flag_problem(files, "no_body", F.isnull("body"))
    files = _flag_problem(files, "missing_header", ~_has_headers(headers)).drop(
        "header"
    )
    parseable_files = files.withColumn(
        "body", F.when(F.isnull("problem"), F.col("body"))
    )
    records = parse_table_records(parseable_files, CSV_FILE, headers, keep_empty=True)
    records = records.filter("problem IS NOT NULL OR record_no IS NOT NULL").fillna(
        0, "record_no"
    )
    fields = {name: F.expr(f"IF(is_whole, {name}, NULL)") for name in headers}
    return _flag_problem(records, "field_count", ~F.col("is_whole")).withColumns(fields)


def _parse_lookup_records(files: DataFrame, settings: Settings) -> DataFrame:
    layouts = {name: exports.headers(name, settings) for name in exports.LIST_HEADERS}
    list_files = files.withColumn(
        "list_name", F.regexp_extract("path", r"([^/]*)\.csv\z", 1)
    )
    headers = _resolve_headers(
        "list_name", layouts, StructType.fromDDL(SCHEMAS["lookups"]).names[1:]
    )
    return _cast_to_schema(
        _parse_csv_records(
            list_files.filter(F.col("list_name").isin(*layouts)), headers
        ),
        "lookups",
    )


def _cast_to_schema(records: DataFrame, table: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    typed_columns = {
        field.name: _parse_value(field.name, field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    cast_failed = any_of(
        F.isnotnull(name) & value.isNull() for name, value in typed_columns.items()
    )
    flagged = _flag_problem(records, "bad_value", cast_failed)
    return flagged.withColumns(typed_columns).select(
        *LINEAGE_COLUMNS, "problem", *schema.names
    )


def _parse_value(text: str, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text, TIME_FORMATS)
    if isinstance(data_type, IntegralType):
        return F.regexp_extract(text, r"\A-?[0-9]+\z", 0).try_cast(data_type)
    return plain_decimal(text)


def _parse_service_records(
    files: DataFrame, table: str, settings: Settings
) -> DataFrame:
    documents = files.select(*LINEAGE_COLUMNS[:-1], "body")
    elements = parse_json_records(_flag_problem(documents, "no_body", F.isnull("body")))
    parse_result = json_text.validate_and_cast(
        F.col("element"), pages.build_service_schema(table)
    )
    # Use a generator so each record is parsed once, regardless of how many columns are selected.
    records = elements.select("*", F.inline(F.array(parse_result)))
    records = _flag_problem(records, "bad_json", F.col("record_no") == 0)
    records = _flag_problem(records, "bad_value", ~F.col("fits"))
    columns = pages.extract_table_columns(F.col("value"), table, settings.zone)
    return records.select(*LINEAGE_COLUMNS, "problem", *columns)
