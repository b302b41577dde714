"""Test retraction-based incremental updates of daily item totals, and the reorder backtest."""

from dataclasses import replace
from datetime import date

import pytest

from stockwright.operators import demand, item_days, landed
from stockwright.plans import inventory, landing
from stockwright.sources.key_ranges import build_key_range_filter
from stockwright.sources.reports import Reports
from stockwright.sources.sales_history import SalesHistory
from stockwright.sources.tables import read_table
from tests.support import (
    days_ago,
    assert_same_rows,
    make_landed_export,
    create_input_df,
    collect_tuples,
    count_scanned_rows,
    make_sales_line,
    fail_on_write,
)


@pytest.fixture
def history(spark, settings):
    """Return a function that opens the sales history ``days_later`` days after the first run."""

    def open_history(days_later=0):
        run_settings = replace(settings, as_of=days_ago(-days_later))
        return SalesHistory.open(
            spark, f"{settings.output_dir}/sales_history", run_settings
        )

    return open_history


def test_export_replaces_whole_orders_and_sales_day_ends_at_noon(
    spark, inputs, settings, history
):
    def make_export_line(*values):
        return dict(zip(("order_ref", "item_code", "created_at", "qty"), values))

    existing_lines = [
        make_sales_line("a", 0.1, 400, order_ref="moved"),
        make_sales_line("gone", 5, 1, order_ref="moved"),
        make_sales_line("a", 0.2, 400, order_ref="stays"),
        make_sales_line(None, 1, order_ref="stays"),
        make_sales_line("b", 2, 1, order_ref="emptied"),
        {"order_ref": "moved", "item_code": "undated"},
    ]
    export = make_landed_export(
        1,
        "so_lines",
        make_export_line("moved", "a", "30/06/2024 12:00", 3),
        make_export_line("emptied", "", "", ""),
        make_export_line("new", "a", "2024-06-30 12:00:01", -1),
        make_export_line("new", "a", "01/07/2024 12:00", ""),
        make_export_line("stays", "a", "not a date", 9),
    )
    input_dir = inputs(so_lines=existing_lines, landed_files=[export])
    assert collect_tuples(
        landing.item_day_sales_update(spark, input_dir, settings)
    ) == [
        ("a", days_ago(400).date(), 2, 0.3, 1, 0.2),
        ("a", date(2024, 6, 30), 0, 0, 1, 3),
        ("a", date(2024, 7, 1), 0, 0, 2, -1),
        ("b", date(2024, 6, 30), 1, 2, 0, 0),
        ("gone", date(2024, 6, 30), 1, 5, 0, 0),
    ]
    first_snapshot = history()
    assert (
        collect_tuples(first_snapshot.totals(), "item_code") == [("a",)] * 3
        and first_snapshot.lines().count() == 6
    )
    landing.item_day_sales_update(spark, input_dir, settings)
    assert history().tables.written_in == first_snapshot.tables.written_in


def test_incremental_update_prunes_reads_and_rewrites_only_affected_partitions(
    spark, history
):
    def create_lines_df(order_numbers, qty):
        rows = [
            make_sales_line(f"i{n % 7}", qty, (4000 - n) / 10, order_ref=f"SO-{n:05d}")
            for n in order_numbers
        ]
        return create_input_df(spark, "so_lines", rows)

    initial = history().started(create_lines_df(range(4000), 0.1))
    export_df = create_lines_df(range(3900, 4010), 0.7)
    assert (
        count_scanned_rows(initial.lines_of(export_df.select("order_ref")), "qty")
        <= 320
    )
    with_old_orders_df = initial.lines_of(
        export_df.union(create_lines_df([3, 1500], 1)).select("order_ref")
    )
    assert (
        with_old_orders_df.count() == 102
        and count_scanned_rows(with_old_orders_df, "qty") <= 3 * 320
    )
    updated = history(1).updated(export_df)
    rewritten = {
        partition
        for partition, version in updated.tables.written_in.items()
        if version == 2
    }
    assert {partition[-6:] for partition in rewritten} == {"202406", "202407"}
    expected_df = create_lines_df(range(3900), 0.1).union(export_df)
    assert collect_tuples(updated.lines()) == collect_tuples(expected_df)
    assert collect_tuples(updated.totals()) == collect_tuples(
        item_days.aggregate_daily_totals(expected_df, updated.settings)
    )
    with pytest.raises(ValueError, match="already applied"):
        history(0).updated(export_df)
    with pytest.raises(ValueError, match="end at 12:00"):
        history(1.25)


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        ["", "a", "a", "é", "😀", None],
        [chr(0x4E00 + n) for n in range(0, 600, 2)],
    ],
)
def test_key_range_filter_covers_all_keys_with_bounded_range_count(spark, wanted):
    keys_df = spark.createDataFrame([(key,) for key in wanted], "ref string")
    is_covered = build_key_range_filter(keys_df, "ref", ranges=8)
    assert collect_tuples(keys_df.filter(is_covered)) == collect_tuples(
        keys_df.dropna()
    )
    assert str(is_covered).count(">=") <= 16
    assert spark.sql("SELECT 'b' AS ref").filter(is_covered).isEmpty()


def test_failed_update_leaves_lines_and_totals_unchanged(spark, history, monkeypatch):
    history().started(create_input_df(spark, "so_lines", [make_sales_line("a", 1)]))
    monkeypatch.setattr(
        item_days, "combined", lambda totals_df, _: fail_on_write(totals_df)
    )
    with pytest.raises(Exception, match="stopped"):
        history().updated(create_input_df(spark, "so_lines", [make_sales_line("a", 2)]))
    assert (
        collect_tuples(history().lines(), "qty")
        == collect_tuples(history().totals(), "units")
        == [(1,)]
    )


def test_totals_and_velocity_match_full_recompute_on_dirty_data(
    spark, disturbed, tmp_path
):
    settings = replace(landing.NEXT_DAY_SETTINGS, output_dir=str(tmp_path))
    result_df = landing.item_day_sales_update(spark, disturbed, settings)

    files = landed.get_latest_files(
        read_table(spark, disturbed, "landed_files"), ["so_lines"]
    )
    export_df = landed.table_rows(
        landed.parse_daily_records(files, "so_lines", settings), "so_lines"
    )
    existing_df = read_table(spark, disturbed, "so_lines")
    merged_df = (
        existing_df.join(export_df, "order_ref", "left_anti")
        .unionByName(export_df)
        .cache()
    )
    totals = {}
    for offset, lines_df in ((0, existing_df), (2, merged_df)):
        for line in lines_df.dropna(subset=["item_code", "created_at"]).collect():
            day = settings.days_ago((settings.as_of - line.created_at).days).date()
            metrics = totals.setdefault((line.item_code, day), [0, 0.0, 0, 0.0])
            metrics[offset] += 1
            metrics[offset + 1] += line.qty or 0
    assert_same_rows(
        result_df.collect(), [(*key, *metrics) for key, metrics in totals.items()]
    )

    columns = (
        "item_code",
        *demand.SALES_TOTALS,
        "monthly_sales",
        "monthly_simple",
        "days_since_sale",
    )
    recomputed_df = demand.sales_velocity(merged_df, settings).select(*columns)
    published_df = Reports.of(spark, settings).read(
        "sales_velocity", recomputed_df.schema
    )
    assert collect_tuples(published_df) == collect_tuples(recomputed_df) != []
    merged_df.unpersist()


def test_backtest_counts_lost_sales_until_orders_arrive(spark, inputs, settings):
    products = [
        {"code": "a", "brand": "Kamo", "supplier": "slow"},
        {"code": "idle", "brand": "Kamo"},
        {"code": "unlisted", "brand": "Other"},
        {"code": "miscitem", "brand": "Kamo"},
    ]
    # Stock was reviewed 28, 21, 14 and 7 days ago, with target levels of 4, 10, 12 and 12.
    lines = [
        make_sales_line("a", 4, 28),
        make_sales_line("a", 6, 21),
        make_sales_line("a", 3, 15),
        make_sales_line("a", -1, 15),
        make_sales_line("a", 2),
    ]
    input_dir = inputs(
        products=products,
        so_lines=[*lines, make_sales_line("a", 50, -0.01)],
        po_lines=[
            {
                "item_code": "a",
                "qty": 1,
                "created_at": days_ago(9),
                "received_at": days_ago(1),
            }
        ],
        lookups=[{"list_name": "stock_turn", "entry": "Kamo", "turn_months": 2}],
    )
    backtest_df = inventory.reorder_backtest(
        spark, input_dir, replace(settings, backtest_weeks=4)
    )
    assert collect_tuples(backtest_df) == [
        ("a", 2, 11, 6, 12, 2, 2),
        ("idle", 1, 0, 0, 0, 0, 0),
    ]
