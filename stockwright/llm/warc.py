"""Write web pages to WARC archives, and read archives of any size in parallel.

Tasks open files through Arrow's file systems, so a folder can be on a shared mount, HDFS or an
object store that the executors can reach. Other locations need a custom ``locator``; without one
they are rejected before any job runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.folders import materialize
from stockwright.llm.batches import iter_slices
from stockwright.llm.task_files import FileSystemResolver, locate, resolve_executor_uri
from stockwright.llm.warc_records import ArchiveReader, Record, encode_record
from stockwright.operators.relational import skew_join

# Standard WARC profile for a revisit record whose payload duplicates an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "WARC-Page-ID"

_RECORD_SCHEMA = """
    archive string, offset long, length long, record_type string, record_id string, url string,
    refers_to_record string, headers map<string, string>, payload binary
"""
_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 100,
    locator: FileSystemResolver = locate,
) -> DataFrame:
    """Write one record per page and one archive per partition, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest key is
    stored as a response and the others as revisits of it. ``crawled_at`` is in UTC. Each archive
    is written to a temporary file and renamed when complete, so a task retry leaves no partial or
    duplicate archive. The manifest lists each ``archive`` and its number of ``records``. It is
    stored in ``_archives``, and the write fails if the folder already has one.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. Spaces and control
    characters in headers are percent-encoded. A page with a null key is always a response, and
    duplicate rows are each written. Other columns are ignored, and empty input writes no archive.
    """
    uri = resolve_executor_uri(pages.sparkSession, folder, locator)
    rows = pages.select(
        F.col(html).cast("binary").alias("payload"),
        F.col(key).alias("key"),
        F.coalesce(F.col(url), F.lit("about:blank")).alias("url"),
    )
    rows = rows.withColumn("digest", F.sha2(F.coalesce("payload", F.lit(b"")), 256))
    eligible = rows.where(
        (F.length("payload") >= min_revisit_bytes) & F.col("key").isNotNull()
    )
    payloads = eligible.groupBy("digest").agg(
        F.min(F.struct("key", "url")).alias("original"), F.max("key").alias("last")
    )
    # Materialize so the size is known: with few duplicates, the join avoids shuffling the pages.
    duplicates = materialize(payloads.where("last > original.key").drop("last"))
    records = skew_join(rows, duplicates, "digest", "left").withColumn(
        "original", F.when(F.col("key") > F.col("original.key"), F.col("original"))
    )

    spark = pages.sparkSession
    schema = "archive string, records long"
    write_partition = partial(
        _write_archive, uri, locator, f"{crawled_at:%Y-%m-%dT%TZ}"
    )
    records.mapInArrow(write_partition, schema).write.parquet(f"{folder}/_archives")
    return spark.read.schema(schema).parquet(f"{folder}/_archives")


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int | None = None,
    locator: FileSystemResolver = locate,
) -> DataFrame:
    """Read the ``*.warc.gz`` files in a folder into one row per record.

    Files are split into byte ranges of ``split_bytes`` (by default Spark's maximum file partition
    size), so even a single large archive is read in parallel. Each row has the ``archive``, the
    record's ``offset`` and ``length`` in it, its ``record_type``, ``record_id``, ``url`` and
    ``refers_to_record``, its ``headers`` keyed by lower-case name, and its ``payload``.

    Bytes that are not a valid record in its own gzip member produce a row of type ``damaged``, and
    later records are still read. Decompression stops once a member exceeds its declared length,
    so a task holds one record at a time. An empty file or folder produces no rows.
    """
    resolve_executor_uri(spark, folder, locator)
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.where("length > 0").select("_metadata.file_path", F.explode(starts))
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(
        _read_ranges, locator, split_bytes, to_arrow_schema(schema)
    )
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), *splits.columns
    )
    return partitioned_splits.mapInArrow(read_partition, schema)


def describe_payloads(records: DataFrame) -> DataFrame:
    """Replace each record's payload with ``payload_bytes`` and ``payload_digest`` (SHA-256).

    A revisit takes both values from the record it refers to, and gets that record's headers as
    ``original_headers``. All three are null if the referenced record is not in ``records``.
    """
    stat_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    with_stats = materialize(records.withColumns(stat_columns).drop("payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = with_stats.where(~is_revisit)
    revisits = with_stats.where(is_revisit).drop(*stat_columns)
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("headers").alias("original_headers"),
        *stat_columns,
    ).dropDuplicates(["refers_to_record"])
    resolved = skew_join(revisits, originals, "refers_to_record", "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _write_archive(
    folder: str,
    locator: FileSystemResolver,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for columns in iter_slices(
            batch.select(["payload", "key", "url", "digest", "original"]).columns
        )
        for page in zip(*(column.to_pylist() for column in columns))
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    file_system, path = locator(folder)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page_record(date, *page))
            record_count += 1
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _encode_page_record(
    date: str,
    payload: bytes | None,
    key: object,
    url: str,
    digest: str,
    original: dict | None,
) -> bytes:
    payload = payload or b""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, key, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if key is not None:
        headers[PAGE_ID_HEADER] = _escape_header_value(str(key))
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            date, original["key"], original["url"], digest
        )
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return encode_record(
        headers, http_header % len(payload) + (b"" if original else payload)
    )


def _record_id(*parts: object) -> str:
    """Return a deterministic id, so a revisit can be written independently of its original."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", value)


def _read_ranges(
    locator: FileSystemResolver,
    split_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri, start in chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    ):
        file_system, path = locator(uri)
        with file_system.open_input_file(path) as file:
            for record in ArchiveReader(file).records(start, start + split_bytes):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(archive: str, record: Record) -> dict:
    return {
        "archive": archive,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": record.headers.get("warc-type") if record.headers else "damaged",
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "refers_to_record": record.headers.get("warc-refers-to"),
        "headers": record.headers,
        "payload": record.payload(),
    }
