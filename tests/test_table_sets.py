"""Tests for atomic multi-table commits and the morning run built on them. All data is synthetic."""

import logging
import re
from dataclasses import replace
from pathlib import Path

import pytest

from stockwright.operators import landed
from stockwright.plans import daily, landing
from stockwright.sources import table_sets
from stockwright.sources import tables as table_reading
from stockwright.sources.landed_archive import read_landed_files
from stockwright.sources.reports import Reports
from stockwright.sources.table_sets import PartitionOverwrite, TableSet
from stockwright.sources.tables import read_table, read_tables
from tests.support import (
    days_ago,
    collect_by_key,
    make_landed_export,
    get_file_mtimes,
    make_landed_file,
    read_report_rows,
    collect_tuples,
    sample,
    count_scanned_rows,
    fail_on_write,
)


def test_publish_preserves_unchanged_data_and_versions_are_immutable(spark, tmp_path):
    def make_df(*values):
        return spark.createDataFrame([(n, n // 10) for n in values], "n int, ten int")

    first = TableSet.open(spark, str(tmp_path)).publish(
        {
            "a": make_df(1),
            "b": make_df(2),
            "split": PartitionOverwrite(make_df(1, 11, 21), "ten"),
        }
    )
    changes = {"a": make_df(), "split": PartitionOverwrite(make_df(12), "ten", [1, 2])}
    second = first.publish(changes, source="é")
    assert TableSet.open(spark, str(tmp_path)) == second and second.notes == {
        "source": "é"
    }
    assert [collect_tuples(second.read(name), "n") for name in ("a", "b", "split")] == [
        [],
        [(2,)],
        [(1,), (12,)],
    ]
    assert collect_tuples(TableSet.open(spark, first.folder).read("split")) == [
        (1,),
        (11,),
        (21,),
    ]

    with pytest.raises(RuntimeError, match="another job"):
        first.publish({"b": make_df(3)})
    third = second.publish(
        {"b": make_df(4), "split": PartitionOverwrite(make_df(), "ten", [0])}
    )
    assert [Path(folder).name for folder in third.unused_folders()] == [
        "000001",
        "000003",
    ]


def test_reload_failure_at_any_stage_preserves_all_previous_tables(
    spark, inputs, settings, monkeypatch
):
    def make_input_dir(code):
        return inputs(
            landed_files=[
                make_landed_export(1, "products", {"code": code}),
                make_landed_file(2, "lookups", "wholesaler.csv", f"Company\n{code}"),
            ]
        )

    def read_committed_state():
        tables_dir = f"{settings.output_dir}/tables/{settings.today}"
        products, *others, lookups = read_tables(
            spark, tables_dir, *landed.LANDED_TABLES
        )
        return (
            products.first().code,
            lookups.first().entry,
            sum(df.count() for df in others),
        )

    def fail_on_sixth_table(records, table):
        df = original_table_rows(records, table)
        return fail_on_write(spark.range(9)) if table == landed.LANDED_TABLES[5] else df

    def fail_on_commit_marker(spark, location, text):
        Path(location + ".half").write_text(text[:9])
        raise OSError("stopped")

    landing.daily_ingest(spark, make_input_dir("old"), settings)
    original_table_rows = landed.table_rows
    new_input_dir = make_input_dir("new")
    for fault in [
        (landed, "table_rows", fail_on_sixth_table),
        (table_sets, "write_text", fail_on_commit_marker),
    ]:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(*fault)
            landing.daily_ingest(spark, new_input_dir, settings)
        assert read_committed_state() == ("old", "old", 0)
    landing.daily_ingest(spark, new_input_dir, settings)
    assert read_committed_state() == ("new", "new", 0)


def test_morning_run_resumes_warns_on_missing_inputs_and_ingests_late_files(
    spark, inputs, settings, monkeypatch, caplog
):
    margins, wholesale, pending = (daily.MORNING_JOBS[index] for index in (6, 7, 10))
    monkeypatch.setattr(daily, "MORNING_JOBS", (margins, wholesale, pending))
    monkeypatch.setattr(landed, "LANDED_TABLES", ("products", "sales_orders"))
    initial_export = make_landed_export(
        1, "products", {"code": "a", "wholesale_price": 5}
    )
    input_dir = inputs(landed_files=[initial_export])
    original_publish = Reports.publish
    output_dir = settings.output_dir

    def fail_on_margin_report(store, name, df):
        return original_publish(
            store, name, fail_on_write(df) if name == "margin_check" else df
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Reports, "publish", fail_on_margin_report)
        daily.morning_run(spark, input_dir, settings)
    completed_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(output_dir).items()
        if "margin" not in name
    }
    with caplog.at_level(logging.WARNING):
        totals = collect_by_key(
            daily.morning_run(spark, input_dir, settings), "job", "row_count", "total"
        )
    assert totals == {
        margins.name: (1, 0),
        wholesale.name: (1, 5),
        pending.name: (0, 0),
    }
    assert {
        item for item in get_file_mtimes(output_dir).items() if "margin" not in item[0]
    } == completed_mtimes.items()
    assert (
        "no vendor's form" in caplog.text and "pages of kits are wanting" in caplog.text
    )
    assert read_report_rows(output_dir, "pending_action_lines") == []

    caplog.clear()
    late_export = make_landed_export(2, "products", {"code": "a", "wholesale_price": 7})
    input_dir = inputs(
        landed_files=[
            initial_export,
            late_export,
            make_landed_file(3, "vendor_form", "form.csv", "SKU\nx"),
        ]
    )
    assert (
        collect_by_key(daily.morning_run(spark, input_dir, settings), "job", "total")[
            wholesale.name
        ]
        == 7
    )
    assert (
        len(read_report_rows(output_dir, wholesale.name)) == 1
        and "form" not in caplog.text
    )


def test_late_page_reloads_only_its_table_and_reruns_only_dependent_reports(
    spark, inputs, settings, monkeypatch, caplog
):
    wholesale, pending = (daily.MORNING_JOBS[index] for index in (7, 10))
    monkeypatch.setattr(daily, "MORNING_JOBS", (wholesale, pending))
    monkeypatch.setattr(landed, "LANDED_TABLES", ("products", "sales_orders"))
    files = [
        make_landed_export(
            1, "products", {"code": "a", "wholesale_price": 5}, {"soh": "junk"}
        )
    ]

    def land_file_and_run(dataset, path, body):
        files.append(make_landed_file(len(files) + 1, dataset, path, body))
        caplog.clear()
        with caplog.at_level(logging.INFO, daily.log.name):
            totals = daily.morning_run(spark, inputs(landed_files=files), settings)
        assert collect_by_key(totals, "job", "total") == {
            wholesale.name: 5,
            pending.name: 0,
        }
        tables = Reports.of(spark, settings).input_tables()
        written_entries = (
            entry
            for entry, version in tables.written_in.items()
            if version == tables.version
        )
        return (
            sorted(Path(entry).stem for entry in written_entries),
            sorted(re.findall(r"running (\w+)", caplog.text)),
            [
                name
                for (name,) in collect_tuples(
                    tables.read(landed.QUARANTINE), "table_name"
                )
            ],
            "sales_orders are wanting" in caplog.text,
        )

    page = "sales_orders", "exports/0/sales_orders-01-07-2024.json"
    assert land_file_and_run(*page, "[{")[1:] == (
        [pending.name, wholesale.name],
        ["products", "sales_orders"],
        True,
    )
    assert land_file_and_run("sheet_page", "sheet", "<table></table>") == (
        ["downloads"],
        [],
        ["products", "sales_orders"],
        True,
    )
    assert land_file_and_run(*page, "[]") == (
        ["quarantine", "sales_orders"],
        [pending.name],
        ["products"],
        False,
    )


@pytest.mark.parametrize("job", daily.MORNING_JOBS, ids=lambda job: job.name)
def test_morning_job_reads_exactly_its_declared_inputs(
    spark, inputs, settings, monkeypatch, job
):
    tables_read = set()
    original_checked = table_reading._checked

    def record_read(tables, name):
        tables_read.add(name)
        return original_checked(tables, name)

    monkeypatch.setattr(table_reading, "_checked", record_read)
    job.run(spark, inputs(), settings)
    assert tables_read == set(job.inputs)


def test_daily_load_reads_only_current_day_file_bodies_from_thirty_day_archive(
    spark, inputs, settings
):
    def make_daily_files(age):
        day = f"{days_ago(age):%d-%m-%Y}"
        page = make_landed_file(100 + age, "sheet_page", "s", str(age), age)
        return [
            make_landed_export(age, "products", {"code": f"day{age}"}, day=day),
            page,
        ]

    for ages in (range(10, 30), range(30)):
        input_dir = inputs(
            landed_files=[file for age in ages for file in make_daily_files(age)]
        )
        archive_summary = landing.landed_files_archive(spark, input_dir, settings)
    assert collect_tuples(archive_summary, "file_count") == [(1,)] * 60

    output_dir = settings.output_dir
    for file in Path(output_dir).glob(
        "landed_files.parquet/dataset=products/*/*.parquet"
    ):
        if file.parent.name != f"filed_on={settings.today}":
            file.write_text("deliberately ruined, so that opening it would fail")
    landing.daily_ingest(spark, output_dir, settings)
    assert collect_tuples(
        landing.landed_pages_load(spark, output_dir, settings), "body"
    ) == [("0",)]
    assert collect_tuples(
        read_table(spark, f"{output_dir}/tables/{settings.today}", "products"), "code"
    ) == [("day0",)]
    pages = landed.get_latest_files(
        read_landed_files(spark, output_dir), landed.PAGE_DATASETS
    )
    assert count_scanned_rows(pages.select("body"), "body") == 1
