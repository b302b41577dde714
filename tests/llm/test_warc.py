"""Tests for writing and reading WARC archives. All pages and corrupt data are synthetic."""

import gzip
import hashlib
import tracemalloc
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockwright.llm import jobs, task_files, warc
from stockwright.llm.warc_records import GZIP_MAGIC, ArchiveReader, encode_record
from tests.llm.support import generate_text, create_df
from tests.support import collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWLED_AT = datetime(2024, 7, 1)


def read_in_splits(content, split_size):
    return [
        record
        for start in range(0, len(content), split_size)
        for record in ArchiveReader(pa.BufferReader(content)).records(
            start, start + split_size
        )
    ]


def uncompressed_record(block):
    record = gzip.decompress(encode_record({"WARC-Type": "resource"}, block))
    return gzip.compress(record, compresslevel=0)


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10**9])
def test_splits_of_any_size_return_each_record_once(size):
    blocks = [b"", b"\r\n\r\n", GZIP_MAGIC * 9, gzip.compress(b"WARC/1.1\r\n"), b"last"]
    content = b"".join(map(uncompressed_record, blocks))
    assert [record.block for record in read_in_splits(content, size)] == blocks


@pytest.mark.parametrize("size", [3000, 70_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    rng = Random(1)
    nested_records = [encode_record({}, rng.randbytes(5000)) for _ in range(40)]
    blocks = [
        b"first",
        b"".join(nested_records),
        b"middle",
        nested_records[0] + nested_records[1],
    ]
    content = b"".join(map(uncompressed_record, blocks))
    assert nested_records[5] in content
    assert [record.block for record in read_in_splits(content, size)] == blocks


@pytest.mark.parametrize("size", [1000, 50_000, 10**9])
def test_corruption_is_reported_without_losing_other_records(size):
    blocks = [Random(n).randbytes(9000) for n in range(30)]
    members = [encode_record({}, block) for block in blocks]
    members[12] = members[12][:500] + b"?" * 9 + members[12][509:]
    records = read_in_splits(b"junk" + b"".join(members)[:-5], size)
    actual_blocks = [record.block if record.headers else None for record in records]
    assert actual_blocks == [None, *blocks[:12], None, *blocks[13:29], None]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = generate_text(Random(2), 300_000)
    pages = [
        (7, "http://a.example/7", large_html),
        (3, None, large_html),
        (9, "a\r\nWARC-Type: b", large_html),
        (1, "", small_html),
        (2, "", small_html),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_html),
        (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (3, None, large_html),
        (None, "u", large_html),
    ]
    colliding_columns = dict.fromkeys(["digest", "payload", "key"], F.lit("own"))
    create_df(spark, pages, PAGE_SCHEMA).withColumns(colliding_columns).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_rows = jobs.warc_round_trip(
        spark, str(tmp_path), f"{tmp_path}/my archives"
    ).collect()

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        type_and_reference = ("revisit", 3) if page_id in (7, 9) else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    expected = [build_expected_row(*page) for page in pages]
    assert sorted((row[:5] for row in result_rows), key=str) == sorted(
        expected, key=str
    )
    assert {"about:blank", "a%0D%0AWARC-Type:%20b"} < {row.url for row in result_rows}
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("my*/*.warc.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 3


def test_single_archive_is_read_by_multiple_tasks(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", generate_text(Random(n), 500)) for n in range(200)
    ]
    pages_df = create_df(spark, pages, PAGE_SCHEMA).coalesce(1)
    assert collect_tuples(
        warc.write_archives(pages_df, str(tmp_path), CRAWLED_AT), "records"
    ) == [(200,)]
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=50_000)
    rows = records_df.select("url", "payload", F.spark_partition_id()).collect()
    assert sorted((row.url, row.payload.decode()) for row in rows) == sorted(
        page[1:] for page in pages
    )
    assert len({row[2] for row in rows}) > 4
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df, str(tmp_path), CRAWLED_AT)


def test_empty_input_and_empty_files_return_no_records(spark, tmp_path):
    assert (
        warc.write_archives(
            create_df(spark, [], PAGE_SCHEMA), str(tmp_path), CRAWLED_AT
        ).count()
        == 0
    )
    (tmp_path / "empty.warc.gz").touch()
    assert (
        warc.describe_payloads(warc.read_archives(spark, str(tmp_path))).collect() == []
    )


def test_multi_record_gzip_member_is_rejected_with_bounded_memory():
    raw_record = gzip.decompress(encode_record({}, bytes(1 << 20)))
    multi_record_member = gzip.compress(raw_record * 200, 1)
    valid_member = encode_record({"WARC-Type": "resource"}, b"x")
    tracemalloc.start()
    records = list(
        ArchiveReader(pa.BufferReader(multi_record_member + valid_member)).records(
            0, 1 << 30
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(record.offset, record.block) for record in records] == [
        (0, b""),
        (len(multi_record_member), b"x"),
    ]
    assert peak_bytes < 20 << 20


def test_maps_hadoop_uri_schemes_and_rejects_unknown_scheme():
    assert task_files.to_arrow_uri("s3a://made-up/a%20b") == "s3://made-up/a%20b"
    assert task_files.to_arrow_uri("hdfs://host:8020/s3a:x") == "hdfs://host:8020/s3a:x"
    with pytest.raises(ValueError, match="pass a locator"):
        task_files.locate("madeup://store/crawl")
