"""Tests for parsing HTML, CSV and JSON string columns, using Python's parsers as a reference.

All documents, including the malformed ones, are synthetic.
"""

import csv
import io
import json
import random
from html import escape, unescape
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from stockwright.functions import csv_text, html
from stockwright.operators.stock_pages import parse_stock_records
from stockwright.operators.tabular import (
    CSV_FILE,
    FIRST_HTML_TABLE,
    parse_table_records,
)
from tests.support import (
    make_download,
    evaluate_column_function,
    create_input_df,
    collect_tuples,
)

CSS_CLASSES = ["price", "price-was", "big", "mb-2", "mb-20", "Price"]
EDGE_CASE_TEXTS = ["", " 5 ", "a<b", "R&D", "&amp;", "é😀", '"q"', "it's", "\n"]


def generate_element(rng, depth=0):
    """Generate a random (tag, classes, children) tuple whose children are elements or text."""
    children = [
        (
            generate_element(rng, depth + 1)
            if rng.random() < 0.7 - depth / 8
            else rng.choice(EDGE_CASE_TEXTS)
        )
        for _ in range(rng.randint(0, 3))
    ]
    tag = rng.choice(["div", "span", "b", "divx"])
    return tag, rng.sample(CSS_CLASSES, rng.randint(0, 3)), children


def render_html(node, rng):
    if isinstance(node, str):
        ignored_markup = '<div class="price big"><span class="price">0'
        return escape(node) + rng.choice(
            ["", f"<!-- {ignored_markup} -->", f"<script>'{ignored_markup}'</script>"]
        )
    tag, classes, children = node
    quote = rng.choice(['"', "'"] + [""] * (len(classes) == 1))
    attributes = [
        f"class={quote}{' '.join(classes)}{quote}",
        'data-class="price"',
        "hidden",
    ]
    attributes.append(rng.choice(['title="a > b"', "title=' class=price '"]))
    rng.shuffle(attributes)
    inner_html = "".join(render_html(child, rng) for child in children)
    return f"<{rng.choice([tag, tag.upper()])} {' '.join(attributes)}>{inner_html}</{tag} >"


def text_of(node):
    return node if isinstance(node, str) else "".join(map(text_of, node[2]))


def select(node, selector):
    """Return the elements that match the selector, in document order."""
    if isinstance(node, str):
        return []
    tag, *classes = selector.split(".")
    root_matches = (
        [node] if tag in ("", node[0]) and set(classes) <= set(node[1]) else []
    )
    return root_matches + [
        element for child in node[2] for element in select(child, selector)
    ]


def find_first_text(nodes, selector):
    return next(
        (text_of(element) for node in nodes for element in select(node, selector)), None
    )


@pytest.mark.parametrize("depth", [0, 1, html.PATTERN_DEPTH])
@pytest.mark.parametrize("selector", ["div", "span.price", "div.big.price", ".mb-2"])
def test_element_selection_matches_reference(spark, monkeypatch, selector, depth):
    monkeypatch.setattr(html, "PATTERN_DEPTH", depth)
    rng = random.Random(selector)
    trees = [generate_element(rng) for _ in range(400)]
    pages = [render_html(tree, rng) for tree in trees]
    actual = evaluate_column_function(
        spark,
        lambda page: html.raw_text(
            html.element(html.strip_non_content(page), selector)
        ),
        pages,
    )
    assert actual == [find_first_text([tree], selector) for tree in trees]


@pytest.mark.parametrize("container", ["div", "span.price", "div.big.price", ".mb-2"])
def test_select_first_per_container_matches_reference(spark, container):
    rng = random.Random(container)
    trees = [generate_element(rng) for _ in range(400)]

    def extract_texts(page):
        matches = html.select_first_per_container(
            html.strip_non_content(page), container, a=".mb-2", b="div"
        )
        return F.transform(
            F.concat(matches["a"], matches["b"]), lambda element: html.raw_text(element)
        )

    assert evaluate_column_function(
        spark, extract_texts, [render_html(tree, rng) for tree in trees]
    ) == [
        [
            find_first_text(node[2], selector)
            for selector in (".mb-2", "div")
            for node in select(tree, container)
        ]
        for tree in trees
    ]


def test_parses_many_unclosed_containers(spark):
    page = "".join(f'<div class="x"><img class="y">no<i>{n}</i>' for n in range(30_000))
    pages = [page, '<div class="x"><i>cut</div>off</i><p class="y">', "no tags", None]
    actual = evaluate_column_function(
        spark,
        lambda body: html.select_first_per_container(body, "div.x", a="i", b=".y"),
        pages,
    )
    assert actual == [[(str(n), "") for n in range(30_000)], [("cut", None)], [], None]


def test_character_reference_decoding_matches_html_unescape(spark):
    rng = random.Random(1)
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFF,
        0x1F600,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    fragments = [
        "&",
        "&",
        "#",
        "x",
        "0",
        "38",
        ";",
        "amp",
        "not",
        "in",
        "lt",
        "dollar",
        " ",
        "=",
        "é",
    ]
    texts = [f"a&{name}b" for name in html5] + [
        f"&#{n};&#x00{n:X}-" for n in code_points
    ]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(3000)]
    assert evaluate_column_function(spark, html.raw_text, texts) == list(
        map(unescape, texts)
    )


def test_handles_malformed_and_edge_case_html(spark):
    cases = {
        '<p class="x">never closed <b>bold': "never closed bold",
        '<p class="x">cut off at </': "cut off at",
        '<img class="x" src="a.png">text after it': "",
        '<i class="x">&#233;&#xE9;&eacute;&apos;&nbsp;&amp;lt;&unknown;&nbsp;</i>': (
            "ééé'\xa0&lt;&unknown;"
        ),
        '<i class="x">1 < 2 &#x110000;</i>': "1 < 2 \ufffd",
        '<!-- never closed <i class="x">y</i>': None,
        '<i class="x': None,
        "": None,
        None: None,
    }
    actual = evaluate_column_function(
        spark,
        lambda page: html.text(html.element(html.strip_non_content(page), ".x")),
        cases,
    )
    assert actual == list(cases.values())


def test_parses_large_and_pathological_pages_without_truncation(spark):
    target_element = '<span class="x">found</span>'
    pages = [
        "<p>filler</p>" * 20000 + target_element,
        "<span " + "a=b " * 30000 + ">" + target_element,
        "<" * 100000 + target_element,
        '<span class="x">' + "<span>" * 3000 + "found" + "</span>" * 3001 + "outside",
    ]
    actual = evaluate_column_function(
        spark,
        lambda page: html.text(html.element(html.strip_non_content(page), "span.x")),
        pages,
    )
    assert actual == ["found"] * len(pages)


def test_parses_nested_tables_and_omitted_closing_tags(spark):
    page = """
        <TABLE><tr><th>Name<th> Price
        <tr><td>a <table><tr><td>inner</td></tr></table></td><td>1</td></tr>
        <tr><td>short
        </table><table><tr><td>second<td>table</table>"""
    documents_df = spark.createDataFrame([(page,)], "body string")
    records_df = parse_table_records(
        documents_df, FIRST_HTML_TABLE, {"price": "Price", "name": "Name"}
    )
    assert collect_tuples(records_df, "record_no", "name", "price", "is_whole") == [
        (1, "a inner", "1", True),
        (2, "short", None, False),
    ]


def test_csv_parsing_matches_csv_module(spark):
    rng = random.Random(1)
    fragments = ['"', '"', '""', ",", ",", "\n", "\r\n", " ", "a", "é"]
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)
    ]

    def parse_csv(body):
        return F.transform(
            csv_text.records(F.concat(F.lit("\ufeff"), body)),
            lambda record: F.transform(
                csv_text.fields(record), lambda field: csv_text.value(field)
            ),
        )

    for body, actual in zip(bodies, evaluate_column_function(spark, parse_csv, bodies)):
        records = csv.reader(io.StringIO(body, newline=""))
        assert actual == [
            [field or None for field in record] for record in records if record
        ], body


def test_csv_columns_are_resolved_by_header_per_file(spark):
    long_name = 'x, "y"\n' * 30000
    files = [
        (1, "Code,Name\r\n007, a \r\n\r\n8"),
        (2, 'Name,,Code\n"' + long_name.replace('"', '""') + '",,9\n'),
        (3, "Other\n1"),
        (4, "Code,Name"),
        (5, None),
    ]
    documents_df = spark.createDataFrame(files, "id int, body string")
    records_df = parse_table_records(
        documents_df, CSV_FILE, {"code": "Code", "name": "Name"}
    )
    assert collect_tuples(
        records_df, "id", "record_no", "code", "name", "is_whole"
    ) == [
        (1, 1, "007", " a ", True),
        (1, 2, "8", None, False),
        (2, 1, "9", long_name, True),
        (3, 1, None, None, True),
    ]


def test_stock_page_must_be_valid_json_array(spark):
    record = '{"code": "a", "branchId": 3, "available": 1}'
    invalid_bodies = [
        None,
        "",
        "null",
        '"[]"',
        record,
        f"[{record}",
        f"[{record}] x",
        f"[{record}]]",
        "[1,]",
        f'[{record}],"next":2',
        f'[{record}],"complete":true}} junk',
        f'[{record}],["end"]] junk',
        f'[{record}],["\\u0065nd"]]',
        f"[{record}],[]",
        "[NaN]",
        "['a']",
        "[01]",
        '["a\nb"]',
    ]
    pages = [
        make_download(n, "stock", body)
        for n, body in enumerate([*invalid_bodies, " [] "])
    ]
    actual = collect_tuples(
        parse_stock_records(create_input_df(spark, "downloads", pages)),
        "record_no",
        "code",
        "problem",
    )
    assert actual == [(0, None, "bad_page")] * len(invalid_bodies)


def test_duplicate_json_keys_do_not_drop_records(spark):
    body = r"""[{"code": "a\"\\", "branchId": 3, "available": 1, "bin": {"x": 1, "x": 2}, "bin": 2},
                {"code": "b", "branchId": 3, "available": 1, "available": 2},
                "{\"code\": \"c\"}"]"""
    records_df = parse_stock_records(
        create_input_df(spark, "downloads", [make_download(1, "stock", body)])
    )
    assert collect_tuples(records_df, "code", "available", "problem") == [
        ('a"\\', 1, None),
        ("b", 2, None),
        (None, None, "bad_record"),
    ]


def test_json_fields_must_match_expected_types(spark):
    elements = [
        {"code": "a", "branchId": 3, "available": -2, "bin": {"aisle": 1}},
        {"code": "", "branchId": 0, "available": 1.5e2},
        {"code": 7, "branchId": "3", "available": "1"},
        {"Code": "a", "branchId": 3.0, "available": True},
        {"code": "a", "branchId": 2**70, "available": 0.1},
        None,
        ["a", 3, 1],
    ]
    records_df = parse_stock_records(
        create_input_df(
            spark, "downloads", [make_download(1, "stock", json.dumps(elements))]
        )
    )
    assert collect_tuples(
        records_df, "record_no", "code", "branch_id", "available", "problem"
    ) == [
        (1, "a", 3, -2.0, None),
        (2, "", 0, 150.0, None),
        (3, None, None, None, "bad_record"),
        (4, None, None, None, "bad_record"),
        (5, "a", None, 0.1, "bad_record"),
        (6, None, None, None, "bad_record"),
        (7, None, None, None, "bad_record"),
    ]
