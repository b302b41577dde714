"""Test streaming jobs with late data, restarts, and failures between batch write and commit."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from stockwright.plans import live
from stockwright.sources.stored import StoredTable
from stockwright.sources.tables import read_stream
from stockwright.streaming.suppliers import stock_changes
from tests.support import (
    append_table_files,
    days_ago,
    collect_by_key,
    make_download,
    make_feed_row,
    create_input_df,
    line,
    make_product_page,
    make_purchase_order,
    collect_tuples,
    make_sales_order,
    sample,
    make_sales_line,
)


@pytest.fixture
def arrive(spark, tmp_path, settings, monkeypatch):
    """Return a runner that appends input files, fails the job after an upsert, then restarts it."""
    original_upsert = StoredTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped")

    def run_with_restart(job, **tables):
        input_dir = append_table_files(tmp_path / "input", **tables)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(StoredTable, "upsert", upsert_then_fail)
            job(spark, input_dir, settings)
        return job(spark, input_dir, settings)

    return run_with_restart


def test_late_sales_lines_update_totals_for_their_event_date(spark, arrive, settings):
    job = live.stream_daily_branch_sales
    arrive(
        job,
        so_lines=[
            make_sales_line("a", 2, 0, unit_price=0.1),
            make_sales_line("a", 1, 400),
            {"order_ref": "undated"},
        ],
    )
    late_lines = [
        make_sales_line("a", -1, 400, unit_price=5),
        make_sales_line("a", None, 0, branch="Hillside Branch"),
    ]
    assert collect_tuples(arrive(job, so_lines=late_lines)) == [
        (days_ago(400).date(), "main", 2, 1, 1, -5),
        (days_ago(0).date(), "main", 1, 2, 0, 0.2),
        (days_ago(0).date(), "satellite", 1, 0, 0, 0),
    ]
    quarantine_df = spark.read.parquet(
        f"{settings.output_dir}/daily_branch_sales/quarantine"
    )
    assert collect_tuples(quarantine_df, "order_ref") == [("undated",)]


def test_alerts_are_inserted_updated_and_deleted(arrive):
    job = live.stream_reorder_alerts
    products = [
        {"code": code, "stock_avail": 1}
        for code in ("rising", "returned", "later", "miscitem")
    ]
    lines = [
        make_sales_line("rising", 2, 1),
        make_sales_line("returned", 3),
        make_sales_line("later", 1),
        make_sales_line("miscitem", 9),
    ]
    alerts_df = arrive(job, products=products, so_lines=lines)
    assert collect_by_key(alerts_df, "code", "need") == {"rising": 1, "returned": 2}
    lines = [
        make_sales_line("rising", 4, 30),
        make_sales_line("rising", 50, 31),
        make_sales_line("returned", -2),
        make_sales_line("later", 1),
    ]
    assert collect_by_key(
        arrive(job, so_lines=lines), "code", "need", "last_sold_at"
    ) == {
        "rising": (5, days_ago(1)),
        "later": (1, days_ago(0)),
    }


def test_late_feed_corrects_change_log(arrive):
    def make_observation(code, day, quantity):
        return make_feed_row(code, quantity, feed_date=date(2024, 6, day))

    def ingest_and_collect_changes(*rows):
        change_log_df = arrive(
            live.stream_supplier_stock_changes, supplier_feeds=rows, lookups=[]
        )
        return [
            (key, change_date.day, previous_date.day, in_stock)
            for _, key, change_date, previous_date, in_stock in collect_tuples(
                change_log_df
            )
        ]

    initial_rows = (
        make_observation("a", 1, "1"),
        make_observation("a", 4, "0"),
        make_observation("b", 1, "1"),
        make_observation("b", 3, "1"),
    )
    assert ingest_and_collect_changes(
        *initial_rows,
        make_observation("c", 1, "1"),
        make_observation("c", 2, "0"),
        make_observation("-", 1, "1"),
    ) == [
        ("a", 4, 1, False),
        ("c", 2, 1, False),
    ]
    assert ingest_and_collect_changes(
        make_observation("A", 2, "0"),
        make_observation("b", 2, "junk"),
        make_observation("c", 2, "5"),
        make_observation("-", 2, "0"),
    ) == [
        ("a", 2, 1, False),
        ("b", 2, 1, False),
        ("b", 3, 2, True),
    ]


def test_late_price_observations_are_ordered_by_event_time(arrive):
    def make_page_download(download_id, age_days, price, kind="product"):
        return make_download(
            download_id,
            kind,
            make_product_page(price),
            url="u",
            fetched_at=days_ago(age_days),
        )

    job = live.stream_rival_prices
    pages = [
        make_page_download(1, 1, "$30"),
        make_page_download(2, 0, "Call us"),
        make_page_download(3, 0, "$1", "campaign"),
    ]
    assert collect_tuples(arrive(job, downloads=pages)) == [
        ("u", 1, 30, days_ago(1), None, 30)
    ]
    late_pages = [
        make_page_download(4, 9, "$10"),
        make_page_download(5, 2, "$50"),
        make_page_download(6, 2, "$40"),
    ]
    assert collect_tuples(arrive(job, downloads=late_pages)) == [
        ("u", 4, 30, days_ago(1), 40, 10)
    ]


def test_purchase_order_sets_eta_for_earlier_and_later_sales_orders(arrive):
    job = live.stream_backorder_etas
    backorder = make_sales_order(
        1, line("a", 1, "po 1"), line("b", 1, "po 2"), line("c", 1, "po 2")
    )
    etas_df = arrive(
        job,
        sales_orders=[backorder],
        purchase_orders=[make_purchase_order(1, "PO-1", days_ago(-4))],
    )
    assert collect_tuples(etas_df) == [(1, 3, 2, None)]
    etas_df = arrive(
        job,
        sales_orders=[
            make_sales_order(2, line("a", 1, "PO1")),
            make_sales_order(3, line("a", 1)),
        ],
        purchase_orders=[
            make_purchase_order(2, "PO-2", days_ago(-9)),
            make_purchase_order(3, "PO-1", days_ago(0)),
        ],
    )
    assert collect_tuples(etas_df) == [
        (1, 3, 0, date(2024, 7, 13)),
        (2, 1, 0, date(2024, 7, 8)),
        (3, 1, 1, None),
    ]


@pytest.mark.parametrize(
    ("job", "streamed", "static"),
    [
        (live.stream_daily_branch_sales, ["so_lines"], []),
        (live.stream_reorder_alerts, ["so_lines"], ["products"]),
        (live.stream_supplier_stock_changes, ["supplier_feeds"], ["lookups"]),
        (live.stream_rival_prices, ["downloads"], []),
        (live.stream_backorder_etas, ["sales_orders", "purchase_orders"], []),
    ],
)
def test_out_of_order_micro_batches_match_single_batch(
    spark, tmp_path, settings, job, streamed, static
):
    sample_dir = sample("sf0.001")
    for table_name in (*streamed, *static):
        rows = (
            spark.read.parquet(f"{sample_dir}/{table_name}.parquet")
            .toArrow()
            .to_pylist()
        )
        random.Random(1).shuffle(rows)
        num_files = 3 if table_name in streamed else 1
        for start in range(num_files):
            append_table_files(
                tmp_path / "input", **{table_name: rows[start::num_files]}
            )
    incremental_df = job(
        spark, str(tmp_path / "input"), replace(settings, files_per_batch=1)
    )
    assert (
        collect_tuples(incremental_df) == collect_tuples(job(spark, sample_dir)) != []
    )


@pytest.mark.parametrize("items", [2_000, 20_000])
def test_micro_batch_updates_only_affected_state_and_writes_only_changes(
    spark, tmp_path, items
):
    def run_available_now(*rows):
        input_dir = append_table_files(tmp_path / "input", supplier_feeds=rows)
        feeds_df = read_stream(spark, input_dir, "supplier_feeds")
        lookups_df = create_input_df(spark, "lookups", [])
        (query,) = stock_changes(feeds_df, lookups_df, str(tmp_path / "log")).start(
            availableNow=True
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    def make_daily_feed(day, num_items, quantity_fn):
        overrides = {"feed_date": date(2024, 6, day)}
        return [
            make_feed_row(f"item{n}", quantity_fn(n), **overrides)
            for n in range(num_items)
        ]

    run_available_now(
        *make_daily_feed(1, items, lambda n: "0"),
        *make_daily_feed(2, items, lambda n: "1"),
    )
    for file in tmp_path.glob("log/*-batch0/*/*.parquet"):
        file.write_text("deliberately ruined, so that reading the history would fail")
    state_metrics = run_available_now(
        *make_daily_feed(3, 1000, lambda n: "0" if n < 7 else "1")
    )
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1000, items)
    assert spark.read.parquet(str(*tmp_path.glob("log/*-batch1"))).count() == 7
