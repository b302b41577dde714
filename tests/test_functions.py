"""Tests for the text, numeric and date column functions."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.functions import dates, numbers, text
from stockwright.functions.columns import null_safe_not_equal
from tests.support import NOW, days_ago, evaluate_column_function


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def test_match_key_lowercases_and_strips_only_configured_characters(spark):
    cases = {
        "Skavo-Rin (NZ)/$\r": "skavorinnz",
        "ÜBER_Vane": "über_vane",
        "a\tb,c": "a\tb,c",
        " - ": None,
        "": None,
        None: None,
    }
    assert_cases(spark, text.match_key, cases)
    assert_cases(spark, lambda value: text.match_key(text.match_key(value)), cases)


def test_reference_match_key_also_strips_tabs(spark):
    cases = {"PO-12 (A)/$": "po12a", "po\t12a": "po12a"}
    assert_cases(
        spark, lambda value: text.match_key(value, text.REFERENCE_STRIP_CHARS), cases
    )


def test_plain_decimal_is_stricter_than_cast(spark):
    invalid = [
        "nan",
        "Infinity",
        "1e3",
        "+1",
        " 1",
        "1\n",
        ".5",
        "5.",
        "1d",
        "٣",
        "",
        None,
    ]
    assert_cases(
        spark, text.plain_decimal, {"007": 7.0, "-1.50": -1.5, **dict.fromkeys(invalid)}
    )


def test_parse_money_preserves_sign_only_for_listing_prices(spark):
    cases = {"$1,299.00": 1299.0, "\n$\xa050 ": 50.0, "($3)": 3.0, "Call us": None}
    assert_cases(spark, text.parse_money, {**cases, "-$5": 5.0})
    assert_cases(
        spark,
        lambda value: text.parse_money(value, text.LISTING_PRICE_STRIP_CHARS),
        {**cases, "-$5": -5.0},
    )


def test_parse_quantity(spark):
    cases = {"10+": 10.0, "-3": 3.0, "(4)\r": 4.0, "2.5": None, "ask": None, "+": None}
    assert_cases(spark, text.parse_quantity, cases)


def test_parse_paid_percent_uses_only_first_occurrence(spark):
    cases = {
        "<b>PAID: 50%</b>": 50.0,
        "PAID:  -12.5 %": 12.5,
        "PAID: half, PAID: 50%": 0.0,
        "PAID: 50": 0.0,
        None: 0.0,
    }
    assert_cases(spark, text.parse_paid_percent, cases)


def test_strip_markup_normalises_status_text(spark):
    cases = {
        "<fontcolor=red>On Hold/Credit</font>\t": "on holdcredit",
        "<b>X</b>": "<b>x<b>",
    }
    assert_cases(spark, text.strip_markup, {**cases, None: None})


def test_keywords_are_literal_and_case_sensitive(spark):
    cases = {
        "Demo unit": True,
        "dEMO": False,
        "a.b (x)": True,
        "axb x": False,
        None: False,
    }
    assert_cases(
        spark, lambda value: text.contains_any(value, ["Demo", "a.b (x)"]), cases
    )
    assert_cases(spark, lambda value: text.contains_any(value, []), {"Demo": False})


def test_null_safe_not_equal_is_true_for_null_input(spark):
    assert_cases(
        spark,
        lambda value: null_safe_not_equal(value, "x"),
        {"x": False, "y": True, None: True},
    )


def test_short_order_reference(spark):
    cases = {"Urvemork": "PO - Urvork-010724", "Éa": "PO - ÉaÉa-010724", None: None}
    assert_cases(spark, lambda value: text.order_ref(value, date(2024, 7, 1)), cases)


def test_word_set_key_ignores_order_case_and_duplicates(spark):
    cases = {
        "Lens 50mm, LENS cap": "50mm cap lens",
        "Übung": "bung",
        "--": "",
        None: "",
    }
    assert_cases(spark, lambda value: text.word_set_key(text.word_set(value)), cases)


@pytest.mark.parametrize("places", [0, 2, 3])
def test_round_even_matches_numpy_on_ties(spark, places):
    values = (np.arange(-5000, 5000) + 0.5) / 10**places
    rounded = evaluate_column_function(
        spark,
        lambda value: numbers.round_even(value, places),
        values.tolist(),
        "double",
    )
    assert rounded == np.round(values, places).tolist()


def test_round_even_does_not_return_negative_zero(spark):
    assert (
        str(evaluate_column_function(spark, numbers.round_even, [-0.3], "double"))
        == "[0.0]"
    )


def test_array_total_ignores_nulls(spark):
    arrays = [[1.0, None, -3.0], [], None]
    assert evaluate_column_function(
        spark, numbers.array_total, arrays, "array<double>"
    ) == [-2.0, 0.0, 0.0]


def test_elapsed_days_floors_to_whole_days_across_dst_transition(spark):
    cases = {
        NOW: 0,
        days_ago(microseconds=-1): -1,
        days_ago(31, microseconds=-1): 30,
        days_ago(31): 31,
        days_ago(181, microseconds=-1): 180,
        days_ago(181): 181,
        None: None,
    }
    assert_cases(
        spark, lambda value: dates.elapsed_days(value, NOW), cases, "timestamp_ntz"
    )
    window_cases = {ts: None if age is None else age <= 30 for ts, age in cases.items()}
    assert_cases(
        spark,
        lambda value: dates.is_within_days(value, 30, NOW),
        window_cases,
        "timestamp_ntz",
    )


def test_add_days_returns_null_on_timestamp_overflow(spark):
    cases = {10: days_ago(-10), -200: days_ago(200), 2**31 - 1: None, None: None}
    assert_cases(
        spark, lambda days: dates.add_days(dates.moment(NOW), days), cases, "int"
    )


def test_parse_timestamp_requires_exact_format_match(spark):
    formats = "dd/MM/yyyy HH:mm", "yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy"
    invalid = [
        "30/02/2024 10:00",
        "01/13/2024 10:00",
        "1/2/2024 10:00",
        "01/02/2024 24:00",
        "01/02/2024",
        "2024-02-01 10:00:60",
        "2024-02-01 10:00:00 x",
        "01-02-0000",
        "01-02-2024\n",
        "",
        None,
    ]
    cases = {
        # This local time falls in a DST gap in the test session's time zone.
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "05-04-2024": datetime(2024, 4, 5),
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, lambda value: dates.parse_timestamp(value, formats), cases)


def test_total_is_zero_when_no_rows_match(spark):
    row = (
        spark.range(3)
        .select(numbers.total("id", F.col("id") > 5), numbers.total("id"))
        .first()
    )
    assert tuple(row) == (0, 3)
