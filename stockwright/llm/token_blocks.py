"""Stage documents in scratch storage as sorted blocks of token ids, ahead of Huffman coding.

Building a Huffman code requires the frequencies of all ids before any can be written. Staging the
ids with light compression means each document is tokenized only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from stockwright.folders import materialize
from stockwright.llm.batches import to_list_array, broadcast_model, iter_slices
from stockwright.llm.huffman import MAX_CODE_BITS

# Maps each value of a column to a list of token ids.
Encoder = Callable[[pa.Array], pa.ListArray]

# Limits the counts collected to the driver and the broadcast Huffman code (one byte per id).
MAX_VOCABULARY = 1 << MAX_CODE_BITS

_ID_BYTES = MAX_CODE_BITS // 8
# By default, the Parquet writer buffers at least 100 rows in memory, regardless of their size.
_BLOCKS_PER_BATCH = 4
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}
_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "number": pa.int32(),
        "keys": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "ids": pa.binary(),
    }
)


class TokenBlock(NamedTuple):
    """A block of consecutive documents, identified by ``range`` partition and block ``number``."""

    range: int
    number: int
    keys: pa.Int64Array
    lengths: np.ndarray
    ids: np.ndarray


def build_sorted_blocks(
    rows: DataFrame, encoder: Encoder | None, block_size: int, partition_size: int
) -> DataFrame:
    """Encode each row's ``content`` and materialize the token ids in blocks sorted by ``key``."""
    spark = rows.sparkSession
    encoder_bc = broadcast_model(spark, encoder or _drop_null_ids)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk
            for batch in batches
            for chunk in iter_slices(batch.columns, block_size)
        )
        for block_number, (content, keys) in enumerate(slices):
            id_lists = encoder_bc.value(content)
            block_id = [TaskContext.get().partitionId()], [block_number]
            doc_columns = (
                to_list_array(values, [len(keys)])
                for values in (keys, id_lists.value_lengths())
            )
            compressed_ids = _compress_ids(id_lists.flatten().to_numpy())
            yield pa.record_batch(
                [*block_id, *doc_columns, [compressed_ids]], schema=_SCHEMA
            )

    is_array = isinstance(rows.schema["content"].dataType, ArrayType)
    row_bytes = (
        4 * F.array_size("content").cast("long")
        if is_array
        else F.octet_length("content")
    )
    num_partitions = (rows.agg(F.sum(row_bytes)).first()[0] or 0) // partition_size + 1
    # The content hash and source partition id let even duplicate rows spread across partitions.
    sort_keys = [F.col("key"), F.xxhash64("content"), F.col("origin")]
    partitioned = rows.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        max(num_partitions, spark.sparkContext.defaultParallelism), *sort_keys
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys).select("content", "key")
    options = {
        **_LARGE_ROW_WRITE_OPTIONS,
        "parquet.block.size": max(_BLOCKS_PER_BATCH * block_size, 4096),
    }
    try:
        return materialize(
            sorted_df.mapInArrow(encode_partition, from_arrow_schema(_SCHEMA)), options
        )
    finally:
        # Python workers outlive the job and would otherwise retain the encoder and its cache.
        encoder_bc.destroy()


def iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Yield the blocks in a partition of ``build_sorted_blocks`` output, decompressing lazily."""
    for batch in batches:
        for partition_id, block_number, keys, length_list, ids in zip(*batch.columns):
            lengths = length_list.values.to_numpy()
            ids = _decompress_ids(ids.as_buffer(), int(lengths.sum()))
            yield TokenBlock(
                partition_id.as_py(), block_number.as_py(), keys.values, lengths, ids
            )


def count_ids(blocks: DataFrame) -> np.ndarray:
    """Return the frequency of each token id across all blocks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for block in iter_token_blocks(batches):
            counts = np.bincount(block.ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "n": totals[seen_ids]})

    counts_by_id = dict(
        blocks.mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .collect()
    )
    counts = np.zeros(max(counts_by_id, default=-1) + 1, np.int64)
    counts[list(counts_by_id)] = list(counts_by_id.values())
    return counts


def _drop_null_ids(lists: pa.Array) -> pa.ListArray:
    ids = lists.flatten()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(lists)), lengths)[
        ids.is_valid().to_numpy(False)
    ]
    return to_list_array(
        ids.drop_null(), np.bincount(row_indices, minlength=len(lists))
    )


def _compress_ids(ids: np.ndarray) -> bytes:
    """Compress the ids as byte planes, lowest byte first, the layout a fast codec handles best."""
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= MAX_VOCABULARY:
        raise ValueError(f"token ids must lie between 0 and {MAX_VOCABULARY - 1}")
    planes = ids.astype("<i4").view(np.uint8).reshape(-1, 4).T[:_ID_BYTES].ravel()
    return pa.Codec("zstd", compression_level=1).compress(planes, asbytes=True)


def _decompress_ids(compressed: pa.Buffer, count: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed, _ID_BYTES * count, "zstd"), np.uint8
    )
    ids = np.zeros((count, 4), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(_ID_BYTES, count)):
        ids[:, byte_index] = plane
    return ids.view("<i4").ravel()
