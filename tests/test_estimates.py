"""Tests of approximate aggregates against exact results, and models against held-out data."""

import math
import random
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.functions.dates import moment
from stockwright.models import demand, lead_time, listed_names
from stockwright.operators.offers import extract_listing_offers
from stockwright.plans import forecasts, sales
from stockwright.plans.expected import prepend_shared_ctes
from stockwright.settings import DEFAULTS
from stockwright.sources.tables import read_table, read_tables
from tests.support import (
    days_ago,
    assert_same_rows,
    collect_by_key,
    line,
    make_listing_download,
    make_purchase_order,
    collect_tuples,
    run_sql,
    make_sales_order,
    sample,
    make_sales_line,
)

SALES_HISTORY_SQL = """
    SELECT item_code,
           coalesce(sum(qty) FILTER (age BETWEEN 0 AND 30), 0) AS b1,
           coalesce(sum(qty) FILTER (age BETWEEN 31 AND 90), 0) AS b2,
           coalesce(sum(qty) FILTER (age BETWEEN 91 AND 180), 0) AS b3,
           coalesce(sum(qty) FILTER (age BETWEEN -30 AND -1), 0) AS y
    FROM (SELECT *, floor(epoch(TIMESTAMP '2024-06-01 12:00' - created_at) / 86400) AS age
          FROM so_lines WHERE qty > 0 AND item_code IS NOT NULL)
    GROUP BY 1 HAVING b1 + b2 + b3 > 0"""


@pytest.fixture(params=["largest", "disturbed"])
def folder(request, disturbed):
    return disturbed if request.param == "disturbed" else sample("sf0.1")


def run_exact_query(folder, query):
    return run_sql(folder, prepend_shared_ctes(f"-- uses: priced\n{query}"))[1]


def test_approx_brand_counts_are_within_five_percent(spark, folder):
    query = """
        SELECT brand_key, period, count(*), count(DISTINCT order_ref), count(DISTINCT code)
        FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), 'all']) AS period
              FROM so_lines JOIN priced ON code = item_code
              WHERE qty > 0 AND created_at IS NOT NULL)
        GROUP BY 1, 2"""
    exact_rows = sorted(run_exact_query(folder, query))
    estimates = collect_tuples(sales.approx_brand_orders(spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for estimate, exact in zip(estimates, exact_rows):
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_empty_order_ref_counts_as_an_order(spark, inputs):
    folder = inputs(
        products=[{"code": ""}], so_lines=[make_sales_line("", 1, order_ref="")]
    )
    result = sales.approx_brand_orders(spark, folder)
    assert collect_tuples(result) == [("", "2024-07", 1, 1, 1), ("", "all", 1, 1, 1)]


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    query = """
        SELECT brand_key, list_sort(list((unit_price - coalesce(discount, 0) / qty) / retail_price))
        FROM so_lines JOIN priced ON code = item_code
        WHERE qty > 0 AND unit_price > 0 AND retail_price > 0 GROUP BY 1"""
    price_ratios = dict(run_exact_query(folder, query))
    rows = collect_tuples(sales.approx_price_quantiles(spark, folder))
    assert {row[0]: row[1] for row in rows} == {
        brand: len(ratios) for brand, ratios in price_ratios.items()
    }
    for brand, count, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            low = max(math.floor((quantile - 0.01) * count), 1)
            high = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                price_ratios[brand][low - 1]
                <= estimate
                <= price_ratios[brand][high - 1]
            )


def test_price_quantiles_exclude_returns_free_items_and_unpriced_products(
    spark, inputs
):
    lines = [
        make_sales_line("a", 2, unit_price=100, discount=20 * step or None)
        for step in range(10)
    ]
    lines += [
        make_sales_line("a", -1, unit_price=5),
        make_sales_line("a", 1, unit_price=0),
        make_sales_line("a", None, unit_price=5),
    ]
    lines += [
        make_sales_line(code, 1, unit_price=5) for code in ("unpriced", "unknown", None)
    ]
    products = [
        {"code": "a", "retail_price": 100},
        {"code": "unpriced", "retail_price": 0},
    ]
    result = sales.approx_price_quantiles(
        spark, inputs(products=products, so_lines=lines)
    )
    assert collect_tuples(result) == [("", 10, 0.1, 0.5, 0.9)]


def test_low_volume_brand_weights_shrink_toward_prior(spark, inputs):
    # With one unit in the first bucket and a target of zero, w1 minimises w1^2 + (w1 - 0.5)^2.
    lines = [
        make_sales_line("a", 1, 40),
        make_sales_line("a", -5, 10),
        make_sales_line("a", None, 100),
        make_sales_line("only since", 9, 10),
    ]
    products = [{"code": "a"}, {"code": "only since", "brand": "Kamo"}]
    result = forecasts.demand_weights_fit(
        spark, inputs(products=products, so_lines=lines)
    )
    assert collect_tuples(result) == [("", 1, 0.25, 0.3, 0.2)]


def test_brand_weights_match_ridge_regression_solution(spark, folder):
    query = f"""
        SELECT brand_key, list([b1, b2, b3, y])
        FROM ({SALES_HISTORY_SQL}) JOIN priced ON code = item_code GROUP BY 1"""
    prior = np.column_stack([np.eye(3), [0.5, 0.3, 0.2]])
    expected = []
    for brand, items in run_exact_query(folder, query):
        rows = np.vstack([items, prior])
        expected.append(
            (brand, len(items), *np.linalg.lstsq(rows[:, :3], rows[:, 3])[0])
        )
    assert_same_rows(forecasts.demand_weights_fit(spark, folder).collect(), expected)


@pytest.mark.parametrize(("tables", "error_share"), [("sf0.01", 0.85), ("sf0.1", 0.7)])
def test_demand_forecast_outperforms_fixed_weight_baseline(spark, tables, error_share):
    rows = collect_tuples(forecasts.demand_forecast(spark, sample(tables)))
    query = f"SELECT item_code, y, b1 * 0.5 + b2 * 0.3 + b3 * 0.2 FROM ({SALES_HISTORY_SQL})"
    assert_same_rows([row[:3] for row in rows], run_exact_query(sample(tables), query))
    actual, baseline, predicted = np.array([row[1:] for row in rows]).T
    assert abs(predicted - actual).sum() <= error_share * abs(baseline - actual).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert predicted.min() >= 0


def test_saved_demand_model_does_not_leak_sales_after_cutoff(spark, settings):
    folder, cutoff = sample("sf0.001"), days_ago(30)
    result = forecasts.demand_forecast(spark, folder, settings).select(
        "item_code", "forecast_units"
    )
    train_df = read_table(spark, folder, "so_lines").filter(
        F.col("created_at") <= moment(cutoff)
    )
    saved_model = spark.read.parquet(f"{settings.output_dir}/demand_trial_model")
    for model in (saved_model, demand.fit_forecast(train_df, cutoff, settings)):
        forecast_df = demand.forecast(train_df, model, cutoff, settings).select(
            result.columns
        )
        assert_same_rows(forecast_df.collect(), result.collect())


@pytest.mark.parametrize(("tables", "error_share"), [("sf0.01", 0.95), ("sf0.1", 0.6)])
def test_lead_time_forecast_outperforms_median_baseline(spark, tables, error_share):
    days = "epoch(received_at - created_at) / 86400"
    ((median,),) = run_exact_query(
        sample(tables),
        f"SELECT median({days}) FROM po_lines WHERE {days} >= 0 AND received_at < '2024-04-01'",
    )
    query = f"""
        SELECT po_ref, item_code, max({days}) FROM po_lines
        WHERE created_at >= '2024-04-01' AND item_code IS NOT NULL AND ({days} < 0) IS NOT TRUE
        GROUP BY 1, 2"""
    rows = collect_tuples(forecasts.lead_time_forecast(spark, sample(tables)))
    assert_same_rows([row[:3] for row in rows], run_exact_query(sample(tables), query))
    assert min(row[3] for row in rows) >= 0
    actual, predicted = np.array([row[2:] for row in rows if row[2] is not None]).T
    assert abs(predicted - actual).mean() <= error_share * abs(median - actual).mean()


def test_both_forecasts_outperform_baselines_in_earlier_period(spark):
    folder = sample("sf0.1")
    backtest_settings = replace(DEFAULTS, as_of=days_ago(120))
    demand_df = forecasts.demand_forecast(spark, folder, backtest_settings).drop(
        "item_code"
    )
    actual, baseline, predicted_units = np.array(demand_df.collect()).T
    assert abs(predicted_units - actual).sum() <= 0.7 * abs(baseline - actual).sum()
    lead_time_df = forecasts.lead_time_forecast(
        spark, folder, backtest_settings
    ).dropna()
    actual, predicted_days = np.array(
        collect_tuples(lead_time_df, "actual_days", "predicted_days")
    ).T
    assert (
        abs(predicted_days - actual).mean()
        <= 0.6 * abs(np.median(actual) - actual).mean()
    )


def test_saved_lead_time_model_does_not_leak_receipts_after_cutoff(spark, settings):
    folder = sample("sf0.01")
    cutoff = datetime(2024, 4, 1)
    result = set(
        collect_tuples(
            forecasts.lead_time_forecast(spark, folder, settings).drop("actual_days")
        )
    )
    lines, *catalogue = read_tables(spark, folder, "po_lines", "products", "lookups")
    received_at = F.col("received_at")
    masked_df = lines.withColumn(
        "received_at", F.when(received_at < moment(cutoff), received_at)
    )
    holdout_df = masked_df.filter(F.col("created_at") >= moment(cutoff))
    saved_model = spark.read.parquet(f"{settings.output_dir}/lead_time_trial_model")
    for model in (saved_model, lead_time.fit(masked_df, *catalogue, cutoff)):
        assert result <= set(
            collect_tuples(
                lead_time.predict(holdout_df, *catalogue, model).drop("actual_days")
            )
        )


def test_item_inherits_order_supplier_only_when_it_has_a_majority(spark, inputs):
    def make_po_line(po_ref, code, age_days, received_at=None):
        timestamps = {"created_at": days_ago(age_days), "received_at": received_at}
        return {"po_ref": po_ref, "item_code": code, **timestamps}

    history = 99 * [
        make_po_line("old", "a", 200, days_ago(197)),
        make_po_line("old", "z", 200, days_ago(170)),
    ]
    recent = [
        make_po_line(codes, code, 5) for codes in ("abz", "az", "z?") for code in codes
    ]
    products = [{"code": code, "supplier": name} for code, name in zip("abz", "NNF")]
    result = forecasts.lead_time_forecast(
        spark, inputs(po_lines=history + recent, products=products)
    )
    days = {
        (order, code): round(predicted)
        for order, code, _, predicted in result.collect()
    }
    assert [days["abz", "z"], days["az", "a"], days["az", "z"], days["z?", "?"]] == [
        3,
        3,
        30,
        30,
    ]


@pytest.mark.parametrize(
    ("job", "key", "figure"),
    [
        (forecasts.demand_forecast, ["item_code"], "forecast_units"),
        (forecasts.forecast_reorder, ["code"], "order_qty"),
        (forecasts.lead_time_forecast, ["po_ref", "item_code"], "predicted_days"),
        (forecasts.backorder_predicted_etas, ["order_id", "line_no"], "lead_days"),
        (forecasts.clearance_tier_plan, ["code"], "qty_to_clear"),
        (forecasts.comparison_name_suggestions, ["code"], "confidence"),
    ],
)
def test_dirty_data_yields_one_finite_value_per_key(spark, disturbed, job, key, figure):
    rows = collect_tuples(job(spark, disturbed), figure, *key)
    assert len({row[1:] for row in rows}) == len(rows) > 0
    assert all(0 <= row[0] < math.inf for row in rows)


def test_models_handle_cold_start(spark, inputs):
    po_line = {"po_ref": "p", "item_code": "new", "created_at": days_ago(1)}
    folder = inputs(
        so_lines=[make_sales_line("new", 181, 31)],
        po_lines=[po_line],
        products=[{"code": "a"}],
    )
    assert_same_rows(
        forecasts.demand_forecast(spark, folder).collect(), [("new", 0, 90.5, 30)]
    )
    assert collect_tuples(forecasts.lead_time_forecast(spark, folder)) == [
        ("p", "new", None, 0)
    ]
    assert collect_tuples(forecasts.clearance_tier_plan(spark, folder)) == []
    assert collect_tuples(forecasts.comparison_name_suggestions(spark, folder)) == []


def test_reorder_uses_saved_model_without_retraining(spark, inputs, tmp_path):
    spark.createDataFrame([([0.25] * 5,)], "weights array<double>").write.parquet(
        f"{tmp_path}/m"
    )
    stock = {"short": 2, "covered": 6, "plenty": 11}
    folder = inputs(
        products=[
            {"code": code, "stock_avail": n - 1, "incoming": 1}
            for code, n in stock.items()
        ],
        so_lines=[make_sales_line(code, 20, 3) for code in stock],
    )
    result = forecasts.forecast_reorder(spark, folder, model=f"{tmp_path}/m")
    quantities = collect_by_key(result, "code", "order_qty", "rule_order_qty")
    assert quantities == {"short": (3, 8), "covered": (0, 4)}


def test_backorders_without_eta_use_typical_supplier_lead_time(spark, inputs):
    def make_po_line(po_ref, age_days, received_at=None):
        return {
            "po_ref": po_ref,
            "item_code": "a",
            "created_at": days_ago(age_days),
            "received_at": received_at,
        }

    references = ["po 1", "po 2", "to order", "po 3", "po 4"]
    history = [
        make_po_line("PO-0", 90, days_ago(90 - days)) for days in [10] * 70 + [45] * 30
    ]
    folder = inputs(
        products=[{"code": "a", "supplier": "S"}],
        po_lines=[
            *history,
            make_po_line("PO-1", 4),
            make_po_line("PO-2", 30),
            make_po_line("PO-4", 375),
        ],
        sales_orders=[make_sales_order(1, *(line("a", 1, ref) for ref in references))],
        purchase_orders=[
            make_purchase_order(1, "PO-1", None),
            make_purchase_order(3, "PO-3", days_ago(-1)),
        ],
    )
    result = forecasts.backorder_predicted_etas(spark, folder)
    assert collect_by_key(
        result, "line_no", "lead_days", "customer_eta", "overdue", "beyond_history"
    ) == {
        1: (10, date(2024, 7, 10), False, False),
        2: (45, date(2024, 7, 19), True, False),
        3: (10, date(2024, 7, 14), False, False),
        5: (None, None, True, True),
    }


def test_clearance_price_is_below_active_special_price(spark, inputs):
    prices = {"retail_price": 230, "cost_price": 100, "landed_cost": 100}
    special = {
        "stock_avail": 2,
        "soh": 2,
        "special_start": days_ago(1),
        "special_days": 9,
        **prices,
    }
    products = [
        {"code": str(price), "special_price": price, **special}
        for price in (160, 117.3, 25)
    ]
    plan = forecasts.clearance_tier_plan(
        spark, inputs(products=products), replace(DEFAULTS, clear_within_days=9999)
    )
    assert collect_by_key(
        plan, "current_price", "tier", "clearance_price", "markdown_cost"
    ) == {160: (2, 152.95, 14.1), 117.3: (None, None, None), 25: (None, None, None)}
    tiered_rows = (
        forecasts.clearance_tier_plan(spark, sample("sf0.1"))
        .dropna(subset="tier")
        .collect()
    )
    assert tiered_rows and all(
        row.clearance_price < row.current_price for row in tiered_rows
    )


def test_clearance_tier_increases_with_excess_stock(spark, inputs):
    # Price elasticity is -2, with sales of 36 units a day at the average price of 138. Over 90 days
    # the three tiers would sell about 1,700, 2,650 and 4,490 units.
    stock = {"little": 1500, "more": 2500, "much": 4300, "hopeless": 9000}
    prices = {"retail_price": 230, "cost_price": 100, "landed_cost": 100}
    products = [{"code": code, "stock_avail": n, **prices} for code, n in stock.items()]
    products.append(
        {"code": "below cost", "stock_avail": 1, "soh": 1, **prices, "retail_price": 50}
    )
    lines = [
        make_sales_line(code, 100 * (230 / price) ** 2, 7 * week, unit_price=price)
        for code in stock
        for week, price in enumerate([230, 115] * 13)
    ]
    plan = forecasts.clearance_tier_plan(
        spark, inputs(products=products, so_lines=lines)
    )
    assert collect_by_key(
        plan, "code", "tier", "clearance_price", "clears_in_time"
    ) == {
        "little": (1, 190.9, True),
        "more": (2, 152.95, True),
        "much": (3, 117.3, True),
        "hopeless": (3, 117.3, False),
        "below cost": (None, None, None),
    }
    assert plan.first().elasticity == pytest.approx(-2, abs=0.05)


def test_name_suggestions_recover_held_out_manual_matches(spark):
    products, downloads = read_tables(spark, sample("sf0.1"), "products", "downloads")
    offers = extract_listing_offers(downloads)
    is_held_out = F.crc32("code") % 4 == 0
    offer_names = {name for (name,) in collect_tuples(offers, "listed_name")}
    labels = collect_by_key(products.filter(is_held_out), "code", "comparison_name")
    labels = {code: name for code, name in labels.items() if name in offer_names}
    masked_df = products.withColumn(
        "comparison_name", F.when(~is_held_out, F.col("comparison_name"))
    )
    suggestions = collect_by_key(
        listed_names.suggest_comparison_names(
            masked_df, offers, listed_names.fit(masked_df)
        ),
        "code",
        "suggested_name",
    )
    correct_count = sum(suggestions.get(code) == name for code, name in labels.items())
    assert correct_count >= 0.9 * len(labels) > 1000
    assert correct_count >= 0.97 * len(suggestions.keys() & labels.keys())


def test_name_suggestions_require_matching_model_and_colour(spark, inputs):
    rng = random.Random(4)
    products = []
    for number in range(100, 160):
        category = rng.choice(["Zoom Lens", "Bag"])
        colour = rng.choice(["Black", "Silver"])
        names = {"product_name": f"Kamo Pro AB{number} {category} {colour}"}
        products.append(
            {
                "code": str(number),
                "comparison_name": f"Kamo AB{number} {colour}",
                **names,
            }
        )
    products += [
        {"code": "listed", "product_name": "Kamo Pro XY900 Zoom Lens Black"},
        {"code": "other colour", "product_name": "Kamo Pro XY901 Bag Black"},
        {"code": "other model", "product_name": "Kamo Pro XY902 Bag Black"},
        {"code": "nameless"},
    ]
    names = [
        "KAMO XY900, Black",
        "Kamo XY900 Silver",
        "Kamo XY901 Silver",
        "Kamo Black",
        "--",
    ]
    folder = inputs(
        products=products,
        downloads=[make_listing_download(1, "s", 0, *((name, "5") for name in names))],
    )
    result = forecasts.comparison_name_suggestions(spark, folder)
    assert collect_tuples(result, "code", "suggested_name", "name_in_use") == [
        ("listed", names[0], False)
    ]


def test_name_suggestions_match_long_names_and_names_with_an_extra_token(spark, inputs):
    long_name = "Urv Field Kit with Two Lamps Three Stands One Case and Cables"
    names = {"long": long_name, "short": "Kamo XY900 Tripod Black"}
    offer_names = {"long": long_name, "short": "New Kamo XY900 Tripod Black"}
    folder = inputs(
        products=[{"code": code, "product_name": name} for code, name in names.items()],
        downloads=[
            make_listing_download(
                1,
                "s",
                0,
                *(
                    (offer_name, "5")
                    for offer_name in [*offer_names.values(), "Urv Tripod"]
                ),
            )
        ],
    )
    suggestions = collect_by_key(
        forecasts.comparison_name_suggestions(spark, folder), "code", "suggested_name"
    )
    assert suggestions == offer_names
