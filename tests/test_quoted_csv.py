"""Test parsing of large multiline CSV files against Python's ``csv``. All data is synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from stockwright.functions import csv_text
from stockwright.plans import loads
from stockwright.session import configured
from stockwright.sources import exports
from stockwright.sources.quoted_csv import QuotedCsvReader
from stockwright.sources.tables import read_table
from tests.support import collect_tuples, run_with_plan_checks

# Raw CSV fields. Some resemble complete records or record boundaries.
EDGE_CASE_FIELDS = [
    "",
    "plain",
    "é😀漢",
    '7" wide',
    'a""b',
    "back\\slash",
    '""',
    '"a,b"',
    '"\n"',
    '"\n\n\r\n"',
    '"x""\n""y"',
    '"\n1,2,3\n4,""5"",6\n"',
    '"""\n,"',
    '"cr\rinside"',
    '"shut" late"',
    "\ufeff",
]


def parse_with_python(text):
    reader = csv.reader(line + "\n" for line in text.split("\n"))
    first_line = 1
    for record in reader:
        if record:
            yield first_line, [field or None for field in record]
        first_line = reader.line_num + 1


def parse_with_spark(reader):
    values = F.transform("fields", csv_text.value)
    return collect_tuples(reader.records().select("record_no", "first_line", values))


@pytest.mark.parametrize(("range_bytes", "records"), [(3, 8), (101, 150), (5000, 3000)])
def test_records_match_python_csv_for_any_split_size(
    spark, tmp_path, range_bytes, records
):
    rng = Random(range_bytes)
    lines = [",".join(rng.choices(EDGE_CASE_FIELDS, k=3)) for _ in range(records)]
    # Include a multiline header and a record that spans several byte ranges.
    lines[0], lines[5] = '"first\nname",b,c', 'a,"' + "long,\n" * range_bytes + '",c'
    text = (
        "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
        + "no,line,end"
    )
    (tmp_path / "big.csv").write_bytes(f"\ufeff{text}".encode())

    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(range_bytes)}):
        reader = QuotedCsvReader(spark, str(tmp_path / "big.csv"))
    (_, header), *expected = parse_with_python(text)
    assert reader.header() == header == ["first\nname", "b", "c"]
    assert parse_with_spark(reader) == [
        (record_no, *record) for record_no, record in enumerate(expected, 1)
    ]
    assert (
        reader.ranges.count() > 15
        and not reader.ranges.filter("first_own_place IS NULL").isEmpty()
    )


def test_records_are_numbered_per_file(spark, tmp_path):
    for name, text in {
        "1.csv": 'a\n"x\ny"\nz\n',
        "2.csv": "\n\na\nw",
        "empty.csv": "",
    }.items():
        (tmp_path / name).write_text(text)
    reader = QuotedCsvReader(spark, str(tmp_path))
    assert reader.header() == ["a"]
    assert parse_with_spark(reader) == [(1, 2, ["x\ny"]), (1, 4, ["w"]), (2, 4, ["z"])]


@pytest.mark.parametrize(
    ("texts", "message"),
    [
        (['Company\n"cut\noff'], "ends inside a quoted field"),
        (['Company\n"a\nb"\n', "Firm\nc\n"], "header does not conform"),
        (['Firm\n"a\nb"\n'], "no column Company"),
        (['Company\n"a\nb"\rc\n'], "line 2 has a carriage return"),
    ],
)
def test_malformed_file_fails_load(spark, tmp_path, texts, message):
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with pytest.raises(Exception, match=message):
        exports.read_csv(
            spark, str(tmp_path), "lookups", {"entry": "Company"}
        ).collect()


def test_wide_export_is_read_without_codegen_fallback(spark, tmp_path):
    headers = exports.EXPORT_HEADERS["products"]
    buffer = io.StringIO()
    csv.DictWriter(buffer, headers).writerows(
        [headers, {"code": "a", "description": '7"\nwide'}]
    )
    (tmp_path / "wide.csv").write_bytes(buffer.getvalue().encode())
    with configured(spark, {"spark.sql.codegen.fallback": "false"}):
        (row,) = exports.read_csv(spark, str(tmp_path), "products", headers).collect()
    assert (row.code, row.description, row.soh) == ("a", '7"\nwide', None)


def test_large_export_load_casts_types_and_overwrites_on_rerun(
    spark, tmp_path, settings
):
    def load(*products):
        headers = exports.EXPORT_HEADERS["products"]
        buffer = io.StringIO()
        csv.DictWriter(buffer, sorted(headers)).writerows([headers, *products])
        (input_dir := tmp_path / str(len(products))).mkdir()
        (input_dir / "products-01-07-2024.csv").write_bytes(buffer.getvalue().encode())
        return run_with_plan_checks(
            lambda *args: loads.large_export_load(*args, settings),
            spark,
            str(input_dir),
        )

    loaded_df = load(
        {"code": "007", "description": " a\r\nb\n", "soh": 2},
        {"code": "x", "brand": ""},
    )
    assert collect_tuples(
        loaded_df, "record_no", "first_line", "code", "brand", "soh", "description"
    ) == [
        (1, 2, "007", None, 2, " a\r\nb\n"),
        (2, 5, "x", None, None, None),
    ]
    load({"code": "y", "special_days": 999})
    stored_df = read_table(
        spark, f"{settings.output_dir}/tables/{settings.today}", "products"
    )
    assert collect_tuples(stored_df, "code", "special_days") == [("y", 999)]
