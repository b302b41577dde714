"""Tests for competitor offers and price comparisons. All shops and pages are synthetic."""

from dataclasses import replace

from stockwright.plans import competitors
from tests.support import (
    days_ago,
    collect_by_key,
    make_download,
    make_listing_download,
    make_product_page,
    read_report_rows,
    collect_tuples,
)


def test_listing_stops_at_first_page_with_too_few_columns_and_keeps_first_offer(
    spark, inputs
):
    pages = [
        make_listing_download(
            1, "s", 100, ("Lens", "$5"), ("Bag", "$1"), ("Cap &amp; Strap", "-$2")
        ),
        make_listing_download(
            2, "s", 0, ("Lens", "$9"), ("Lens", "$7"), ("Bag", "ask"), (" ", "$1")
        ),
        {
            **make_listing_download(3, "s", 200),
            "body": "<table><tr><th>Product<th>Shop price<tr><td>x<td>1",
        },
        make_listing_download(4, "s", 300, ("Stale", "$1")),
        {
            **make_listing_download(5, "s", 300, ("Other section", "$1,000")),
            "url": "elsewhere",
        },
        {**make_listing_download(6, "failed", 0), "body": None},
        make_listing_download(7, "failed", 0, ("Fetched again", "$1")),
        make_listing_download(8, "paused", 0),
        make_listing_download(9, "paused", 100, ("After an empty page", "$3")),
        make_listing_download(10, None, 0, ("No shop", "$1")),
    ]
    assert collect_tuples(
        competitors.shop_listing_offers(spark, inputs(downloads=pages))
    ) == [
        ("paused", "After an empty page", 3, 100, 9, 1),
        ("s", "Bag", None, 0, 2, 3),
        ("s", "Cap & Strap", -2, 100, 1, 3),
        ("s", "Lens", 9, 0, 2, 1),
        ("s", "Other section", 1000, 300, 5, 1),
    ]


def test_market_position_excludes_own_listing_from_min_price(spark, inputs, settings):
    comparison_names = {"dear": "Lens", "level": "Bag", "alone": "Cap", "unnamed": ""}
    folder = inputs(
        products=[
            {
                "code": code,
                "comparison_name": name,
                "retail_price": 100,
                "cost_price": 40,
            }
            for code, name in comparison_names.items()
        ],
        downloads=[
            make_listing_download(1, "own", 0, ("Lens", "80")),
            make_listing_download(2, "Foto.One", 0, ("Lens", "95"), ("Bag", "100")),
            make_listing_download(3, "foto one", 0, ("Lens", "110")),
        ],
    )
    result_df = competitors.market_position(spark, folder, settings)
    assert collect_by_key(result_df, "code", "own_price", "min_price", "verdict") == {
        "dear": (80, 95, "Too High"),
        "level": (99999, 100, ""),
        "alone": (99999, 99999, "Too Low"),
    }
    overpriced_row = {
        row["code"]: row
        for row in read_report_rows(settings.output_dir, "market_position")
    }["dear"]
    assert (overpriced_row["price_foto_one"], overpriced_row["price_foto_one_"]) == (
        "95.0",
        "110.0",
    )
    assert (overpriced_row["margin"], overpriced_row["rival_margin"]) == (
        "0.54",
        "0.516",
    )

    no_sentinel_df = competitors.market_position(
        spark, folder, replace(settings, missing_listing_price=None)
    )
    assert collect_by_key(no_sentinel_df, "code", "min_price", "verdict")["alone"] == (
        None,
        None,
    )


def test_market_position_has_price_column_for_every_shop(spark, inputs, settings):
    shops = range(55)
    pages = [
        make_listing_download(n, f"shop {n:03d}", 0, ("Lens", str(900 - n)))
        for n in shops
    ]
    folder = inputs(
        products=[{"code": "a", "comparison_name": "Lens"}], downloads=pages
    )
    assert (
        competitors.market_position(spark, folder, settings).first().min_price
        == 900 - shops[-1]
    )
    (row,) = read_report_rows(settings.output_dir, "market_position")
    assert [float(row[f"price_shop_{n:03d}"]) for n in shops] == [
        900 - n for n in shops
    ]


def test_each_page_yields_offer_or_extraction_error(spark, inputs):
    valid_page = make_product_page("$1,250<sup>.50</sup>")
    invalid_bodies = {
        "no_body": None,
        "no_name": valid_page.replace("h1", "h2"),
        "no_price": valid_page.replace('cents"', 'cents-was"'),
        "no_sku": valid_page.replace("small text-nowrap", "small"),
        "no_stock": valid_page.replace("<i></i>", "</div>"),
    }
    pages = [
        make_download(n, "product", body, url=url)
        for n, (url, body) in enumerate(invalid_bodies.items())
    ]
    pages += [
        make_download(8, "product", valid_page),
        make_download(9, "campaign", make_product_page("Call us")),
    ]
    folder = inputs(downloads=pages)
    errors_df = competitors.page_extraction_errors(spark, folder)
    assert collect_by_key(errors_df, "url", "problem") == {
        problem: problem for problem in invalid_bodies
    }
    assert collect_tuples(
        competitors.product_page_offers(spark, folder).drop("kind", "url")
    ) == [
        (8, 'Café Lens 7"', 1250.5, "55", "AB-1", "Low stock"),
        (9, "On sale", None, "55", "AB-1", "Low stock"),
    ]


def test_page_with_many_unclosed_tags_yields_extraction_error(spark, inputs):
    page = make_download(
        1, "product", "<h1>Lens</h1>" + '<span class="text-nowrap">x' * 4000
    )
    errors_df = competitors.page_extraction_errors(spark, inputs(downloads=[page]))
    assert collect_tuples(errors_df, "problem") == [("no_price",)]


def test_uses_latest_fetch_per_url_even_if_it_failed(spark, inputs, settings):
    fetches = [("a", 1, "$90"), ("a", 2, "$10"), ("b", 2, "$90"), ("b", 2, None)]
    folder = inputs(
        products=[
            {"code": code, "competitor_url": code, "retail_price": 80, "cost_price": 40}
            for code in "ab"
        ],
        downloads=[
            make_download(
                n,
                "product",
                price and make_product_page(price),
                url=url,
                fetched_at=days_ago(age),
            )
            for n, (url, age, price) in enumerate(fetches)
        ],
    )
    assert collect_tuples(competitors.competitor_by_url(spark, folder, settings)) == [
        ("a", 80, 40, 90, -10, "Too Low", 0.425, 0.489),
        ("b", 80, 40, 0, 80, "Too High", 0.425, None),
    ]
    assert len(read_report_rows(settings.output_dir, "product_offers")) == 3
    (error_row,) = read_report_rows(settings.output_dir, "product_page_errors")
    assert (error_row["url"], error_row["problem"]) == ("b", "no_body")


def test_campaign_offers_match_by_supplier_code(spark, inputs):
    supplier_codes = {"twice": "ab (1)\n", "comma": "ab,1", "blank": " - "}
    skus = ["AB-1", "A,B/1", "-"]
    folder = inputs(
        products=[
            {"code": code, "supplier_code": supplier_code}
            for code, supplier_code in supplier_codes.items()
        ],
        downloads=[
            make_download(n, "campaign", make_product_page("5", sku))
            for n, sku in enumerate(skus)
        ],
    )
    assert collect_tuples(
        competitors.competitor_by_sku(spark, folder), "code", "download_id"
    ) == [
        ("blank", None),
        ("comma", None),
        ("twice", 0),
        ("twice", 1),
    ]


def test_watchlist_offer_is_extracted_only_from_its_container(spark, inputs):
    page = """
        <p class="mb-2">Opening hours</p>
        <div class="main-body mb-2"><div><h2 class="mb-2"> Lens </h2></div>
          <b class="price-with-cents">$92</b></div>
        <div class="main-body"><div></div></div><span class="price-with-cents">$1</span>"""
    fetches = [(page, "a"), (None, "a"), (page, "unknown")]
    folder = inputs(
        products=[{"code": "a", "retail_price": 100, "cost_price": 40}],
        downloads=[
            make_download(n, "watch", body, watch_code=code)
            for n, (body, code) in enumerate(fetches)
        ],
    )
    assert collect_tuples(competitors.watchlist_price_check(spark, folder)) == [
        (0, 1, "a", "Lens", 92, 100, 40, 8, 0.5),
        (0, 2, "a", None, None, 100, 40, None, None),
        (1, 0, "a", None, None, 100, 40, None, None),
    ]
