"""Test gap detection in paginated pulls. All pages are synthetic."""

from dataclasses import replace

from stockwright.plans import landing
from tests.support import (
    NOW,
    days_ago,
    make_landed_file,
    read_report_rows,
    collect_tuples,
)


def make_landed_page(file_id, page_number, body, age=0.2, dataset="kits"):
    return make_landed_file(
        file_id, dataset, f"exports/{page_number}/kits-01-07-2024.json", body, age
    )


def test_missing_and_malformed_pages_are_reported_until_valid_pages_land(
    spark, inputs, settings
):
    folder = inputs(
        landed_files=[
            make_landed_page(1, 0, "[1, {}]"),
            make_landed_page(2, 2, "[1"),
            make_landed_page(3, 3, " [ ] "),
            make_landed_page(4, 5, "[1]"),
            make_landed_page(5, 1, "[null]", age=0),
            make_landed_page(6, 2, "[1]", age=0),
            make_landed_page(7, 20_001, "[1]"),
            make_landed_page(9, 20_000, "[] []"),
            make_landed_page(8, 20_000, "[]"),
            make_landed_page(10, "01", "[]"),
            make_landed_page(11, "1/retry", "[]"),
            make_landed_page(12, 10**9, "[]"),
            make_landed_page(13, 0, "[]", dataset="branch_stock"),
        ]
    )
    states_df = landing.pull_completeness(
        spark, folder, settings, [days_ago(0.1), NOW, NOW]
    )
    incomplete_rows = [
        (2, 0, "broken", None, False),
        (2, 1, "ok", 1, False),
        (2, 2, "missing", None, False),
    ]
    assert [
        row[2:] for row in collect_tuples(states_df.filter("dataset = 'kits'"))
    ] == [
        (0, 0, "ok", 2, False),
        (0, 1, "missing", None, False),
        (0, 2, "broken", None, False),
        (0, 3, "end", 0, False),
        *incomplete_rows,
        (0, 0, "ok", 2, True),
        (0, 1, "ok", 1, True),
        (0, 2, "ok", 1, True),
        (0, 3, "end", 0, True),
        *incomplete_rows,
    ]
    gaps = read_report_rows(settings.output_dir, "pull_gaps")
    assert [gap["expected_path"] for gap in gaps if gap["checked_at"] == str(NOW)][
        :3
    ] == [
        "exports/0/branch_stock-01-07-2024.json",
        "exports/20000/kits-01-07-2024.json",
        "exports/20002/kits-01-07-2024.json",
    ]


def test_run_during_pull_window_stops_checks_at_as_of_time(spark, inputs, settings):
    early_settings = replace(settings, as_of=NOW.replace(hour=4, minute=15))
    states_df = landing.pull_completeness(spark, inputs(), early_settings).filter(
        "dataset = 'kits'"
    )
    assert [
        (f"{checked_at:%H:%M}", state)
        for checked_at, state in collect_tuples(states_df, "checked_at", "state")
    ] == [
        ("04:00", "missing"),
        ("04:10", "missing"),
        ("04:15", "missing"),
    ]
