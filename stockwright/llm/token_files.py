"""Read and write token ids as Huffman-coded binary files that support random access.

An output folder contains one ``part-*.tok`` file per key range, in the format defined by
``shard_format``, and an ``_index`` Parquet table with one row per block. Only files listed in the
index are read, so orphaned files from failed or retried tasks are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import is_complete, list_names, marking_writer, materialize
from stockwright.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    broadcast_model,
)
from stockwright.llm.huffman import HuffmanCode
from stockwright.llm.shard_format import ShardFormat
from stockwright.llm.task_files import FileSystemResolver, locate, resolve_executor_uri
from stockwright.llm.token_blocks import (
    Encoder,
    count_ids,
    iter_token_blocks,
    build_sorted_blocks,
)
from stockwright.operators.ranking import with_running_totals

_INDEX_SCHEMA = (
    "file string, offset long, size long, first_key long, n_docs long, n_tokens long"
)
_BLOCK_LOCATION_COLUMNS = "file", "offset"
_MAX_POSITION = 2**63 - 1


def write_token_files(
    docs: DataFrame,
    folder: str,
    column: str = "token_ids",
    encoder: Encoder | None = None,
    key: str = "doc_id",
    max_code_bits: int = 18,
    checkpoint_interval: int = 256,
    block_size: int = 1 << 20,
    file_size: int = 1 << 26,
    locator: FileSystemResolver = locate,
) -> DataFrame:
    """Write the documents' token ids to a new folder in ascending key order and return the index.

    ``column`` holds arrays of ids, or values that ``encoder`` converts to ids. Rows are
    range-partitioned, sorted, encoded once and staged in scratch storage. The files are then
    written with a Huffman code built from the global id frequencies. Each block holds about
    ``block_size`` bytes or elements of the column, and each file about ``file_size`` bytes of it.
    The index lists each block's ``file``, ``offset``, ``size``, ``first_key``, ``n_docs``,
    ``n_tokens`` and ``start``.

    Null arrays are stored as empty, and null ids are skipped. Null keys sort first. Rows with
    duplicate keys are all stored, ordered deterministically by content. A very long document
    produces an oversized block. Other columns are ignored, and empty input produces an empty index.
    The write fails if an id is outside [0, 2**24) or there are more distinct ids than codes.
    """
    spark = docs.sparkSession
    uri = resolve_executor_uri(spark, folder, locator)
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    limit_arrow_batch_size(spark)
    rows = docs.select(
        F.col(column).alias("content"), F.col(key).cast("long").alias("key")
    )
    staged = build_sorted_blocks(rows, encoder, block_size, file_size)
    code = HuffmanCode.from_counts(count_ids(staged), max_code_bits)
    layout_bc = broadcast_model(spark, ShardFormat(code, checkpoint_interval))
    blocks = materialize(
        staged.mapInArrow(partial(_write_files, uri, locator, layout_bc), _INDEX_SCHEMA)
    )

    with_totals = with_running_totals(blocks, [], _BLOCK_LOCATION_COLUMNS, "n_tokens")
    index = with_totals.select(*blocks.columns, F.col("total_before").alias("start"))
    marking_writer(index).parquet(f"{folder}/_index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the block index of a token folder, raising an error if the write did not complete."""
    if not is_complete(spark, f"{folder}/_index"):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    return spark.read.schema(f"{_INDEX_SCHEMA}, start long").parquet(f"{folder}/_index")


def read_token_files(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    stop: int = _MAX_POSITION,
    key: str = "doc_id",
    packed: bool = False,
    task_size: int = 1 << 24,
    locator: FileSystemResolver = locate,
) -> DataFrame:
    """Read each document's key, global token offset ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` and ``stop`` restrict the read to a range of token positions. Decoding begins at the
    preceding checkpoint, and documents at the boundaries are truncated to the range. With
    ``packed``, ids are returned as a binary value of little-endian 32-bit integers instead of an
    array. Each task reads consecutive blocks totalling about ``task_size`` ids. A corrupt block
    raises an error.
    """
    uri = resolve_executor_uri(spark, folder, locator)
    overlaps_range = (F.col("start") < stop) & (F.expr("start + n_tokens") >= start)
    blocks = read_index(spark, folder).filter(overlaps_range)
    total_size = blocks.agg(F.sum(F.expr("n_tokens + n_docs"))).first()[0] or 0
    num_partitions = max(
        total_size // task_size + 1, spark.sparkContext.defaultParallelism
    )
    partitioned = blocks.repartitionByRange(
        num_partitions, *_BLOCK_LOCATION_COLUMNS
    ).sortWithinPartitions(*_BLOCK_LOCATION_COLUMNS)
    id_type = "binary" if packed else "array<int>"
    schema = f"key long, start long, n_tokens long, token_ids {id_type}"
    read_partition = partial(_read_blocks, uri, locator, start, stop, packed)
    return partitioned.mapInArrow(read_partition, schema).withColumnRenamed("key", key)


def _write_files(
    folder: str,
    locator: FileSystemResolver,
    layout: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one file per run of consecutive blocks in a key range, named to sort in key order."""
    file_system, path = locator(folder)
    column_names = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
    runs = groupby(
        enumerate(iter_token_blocks(batches)),
        lambda item: (item[1].range, item[1].number - item[0]),
    )
    for _, run in runs:
        blocks, entries = map(itemgetter(1), run), []
        first = next(blocks)
        # Use a unique suffix because another attempt of this task may still be running.
        file_name = (
            f"part-{first.range:08d}-{first.number:08d}-{uuid.uuid4().hex[:12]}.tok"
        )
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as file:
            file.write(layout.value.head())
            for *_, keys, lengths, ids in chain([first], blocks):
                offset, size = file.tell(), file.write(
                    layout.value.pack(keys, lengths, ids)
                )
                entries.append((offset, size, keys[0].as_py(), len(keys), len(ids)))
        index_columns = [pa.array(column, pa.int64()) for column in zip(*entries)]
        yield pa.record_batch(
            [pa.array([file_name] * len(entries)), *index_columns], column_names
        )


def _read_blocks(
    folder: str,
    locator: FileSystemResolver,
    start: int,
    stop: int,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = locator(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            layout = ShardFormat.from_head(file)
            for entry in file_entries:
                block = layout.unpack(file.read_at(entry["size"], entry["offset"]))
                doc_offsets = entry["start"] + np.append(0, np.cumsum(block.lengths))
                clipped_offsets = doc_offsets.clip(start, stop)
                ids = layout.ids(block, *(clipped_offsets[[0, -1]] - entry["start"]))
                columns = {
                    "key": block.keys,
                    "start": clipped_offsets[:-1],
                    "n_tokens": np.diff(clipped_offsets),
                    "token_ids": _split_by_document(
                        ids, clipped_offsets - clipped_offsets[0], packed
                    ),
                }
                starts_in_range = (start <= doc_offsets[:-1]) & (
                    doc_offsets[:-1] < stop
                )
                yield pa.record_batch(columns).filter(
                    starts_in_range | (np.diff(clipped_offsets) > 0)
                )


def _split_by_document(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return to_list_array(ids.view(np.int32), np.diff(offsets))
    byte_offsets = pa.array(4 * offsets, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(ids.astype("<u4", copy=False))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
