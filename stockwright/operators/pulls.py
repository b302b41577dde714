"""Completeness checks for paginated pulls from the source services.

A crawler saves page p of its n-th pull as ``exports/<10000 n + p>/<dataset>-dd-mm-yyyy.json`` and
stops at the first empty page. If a page never lands, its orders are silently missing from the
records. This can only be detected from the gap in the page numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions import json_text
from stockwright.functions.dates import moment
from stockwright.operators.landed import filter_files_by_date
from stockwright.operators.relational import union_all
from stockwright.sources.exports import FILE_DATE_FORMAT
from stockwright.sources.long_texts import stage_landed_files
from stockwright.sources.pages import SERVICE_FIELD_NAMES

PAGES_PER_PULL = 10_000

_PULL_KEY = ["checked_at", "dataset", "pull_no"]


def compute_page_states(
    landed_files: DataFrame, day: date, check_times: Sequence[datetime]
) -> DataFrame:
    """Compute the ``state`` of every expected page in the day's pulls, as of each check time.

    A page is 'missing' if it has not landed, 'broken' if it is not a single valid JSON array, 'end'
    if the array is empty, and otherwise 'ok' with a ``record_count``. The latest version of each
    page is used. A pull ends at its first empty page or, failing that, one page after the last one
    seen. Pull 0 is always expected. ``pull_complete`` is true if the pull has no missing or broken
    pages. Each page is parsed once, regardless of the number of checks.
    """
    checked_at = F.explode(F.array(*map(moment, sorted(set(check_times))))).alias(
        "checked_at"
    )
    latest_version = F.max(F.struct("landed_at", "file_id", "record_count"))
    seen_pages = (
        materialize(_get_landed_pages(landed_files, day))
        .select("*", checked_at)
        .filter("landed_at <= checked_at")
        .groupBy(*_PULL_KEY, "page_no")
        .agg(
            latest_version["record_count"].alias("record_count"),
            F.lit(True).alias("is_seen"),
        )
    )
    required_pulls = (
        landed_files.sparkSession.range(1, numPartitions=1)
        .select(checked_at)
        .withColumns(
            {
                "dataset": F.explode(F.lit(list(SERVICE_FIELD_NAMES))),
                "pull_no": F.lit(0),
            }
        )
    )
    last_page = F.expr(
        "coalesce(min(page_no) FILTER (WHERE record_count = 0), max(page_no) + 1, 0)"
    )
    pull_bounds = (
        union_all([seen_pages, required_pulls])
        .groupBy(_PULL_KEY)
        .agg(last_page.alias("last_page"))
    )
    expected_pages = pull_bounds.select(
        *_PULL_KEY, F.explode(F.sequence(F.lit(0), "last_page")).alias("page_no")
    )

    state = F.expr("""CASE WHEN is_seen IS NULL THEN 'missing'
                           WHEN record_count IS NULL THEN 'broken'
                           WHEN record_count = 0 THEN 'end' ELSE 'ok' END""")
    is_complete = F.bool_and(F.isnotnull("record_count")).over(
        Window.partitionBy(_PULL_KEY)
    )
    return expected_pages.join(seen_pages, [*_PULL_KEY, "page_no"], "left").select(
        *_PULL_KEY,
        "page_no",
        state.alias("state"),
        "record_count",
        is_complete.alias("pull_complete"),
    )


def find_page_gaps(page_states: DataFrame, day: date) -> DataFrame:
    """Return the missing and broken pages, each with the ``expected_path`` to refetch it to."""
    export_no = F.col("pull_no") * PAGES_PER_PULL + F.col("page_no")
    return page_states.filter(F.isnull("record_count")).select(
        *_PULL_KEY, "page_no", "state", _path(export_no, day).alias("expected_path")
    )


def _path(export_no: Column, day: date) -> Column:
    return F.format_string(
        f"exports/%d/%s-{day:{FILE_DATE_FORMAT}}.json", export_no, "dataset"
    )


def _get_landed_pages(landed_files: DataFrame, day: date) -> DataFrame:
    """Return every landed version of the day's pages. ``record_count`` is null if malformed."""
    export_no = F.regexp_extract("path", r"\Aexports/([0-9]{1,9})/", 1).try_cast("int")
    files = filter_files_by_date(
        landed_files.filter(F.col("dataset").isin(*SERVICE_FIELD_NAMES)), day
    )
    return stage_landed_files(
        files.filter(export_no.isNotNull() & (F.col("path") == _path(export_no, day)))
    ).select(
        "dataset",
        F.floor(export_no / PAGES_PER_PULL).cast("int").alias("pull_no"),
        (export_no % PAGES_PER_PULL).alias("page_no"),
        "landed_at",
        "file_id",
        F.array_size(json_text.parse_json_array("body")).alias("record_count"),
    )
