"""Merge joins over sorted streams of phrase counts, as in Heafield et al. (2013).

When phrases are sorted word by word, each comes after its prefixes and before its extensions. The
streams of 0, 1, 2, ... words can therefore be read in lockstep with one cursor each: at any phrase,
the cursors of the shorter streams point to its prefixes. No lookups or hash tables are needed.

The sorted streams are range-partitioned evenly, even if that splits a common word's extensions. A
small summary of each partition is enough to compute the cursor state at every boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from stockwright.folders import checkpoint_to_storage
from stockwright.llm.batches import to_list_array

_RANGE_SUMMARY_SCHEMA = "range int, last array<long>, lead array<long>"


def merge_streams(
    counts: DataFrame, max_words: int, beginnings: str, extension: str
) -> DataFrame:
    """Add prefix and extension count columns to phrase counts (``lang``, ``words``, ``count``).

    The column named by ``beginnings`` lists the counts of a phrase's proper prefixes, of 0, 1, ...
    words. The column named by ``extension`` is the highest count among its one-word extensions, or
    0. The input must contain every prefix of every phrase, including the empty one. Reverse the
    words to operate on suffixes instead.
    """
    sort_keys = "lang", "words"
    sorted_counts = counts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Checkpoint so that both passes and any task retries see the same range partitions.
    streams = checkpoint_to_storage(
        sorted_counts.withColumns(
            {"range": F.spark_partition_id(), "length": F.size("words")}
        )
    )
    summary_input = streams.select("range", "length", "count")
    summaries = summary_input.mapInArrow(
        partial(_summarize_range, max_words), _RANGE_SUMMARY_SCHEMA
    ).collect()
    # Small enough to broadcast: 2 * max_words values per partition.
    borders = counts.sparkSession.sparkContext.broadcast(
        _compute_boundary_states(sorted(summaries), max_words)
    )
    schema = StructType(list(streams.schema))
    schema.add(beginnings, ArrayType(LongType())).add(extension, LongType())
    merge_join = partial(_merge_join_range, borders, beginnings, extension)
    return streams.mapInArrow(merge_join, schema).drop("range", "length")


def _advance_cursor(
    batch: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance one stream's cursor through a batch, in lockstep with the next longer stream.

    Returns the stream's row positions, the cumulative number of cursor advances at each row, and
    the longer stream's maximum count before the first position and after each one.
    """
    lengths = batch["length"].to_numpy()
    counts = batch["count"].to_numpy()
    positions = np.flatnonzero(lengths == length)
    advances = np.cumsum(lengths == length)
    extension_counts = np.append(0, np.where(lengths == length + 1, counts, 0))
    return (
        positions,
        advances,
        np.maximum.reduceat(extension_counts, np.append(0, positions + 1)),
    )


def _summarize_range(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each stream's ``last`` count (or 0) and max extension count before its first phrase."""
    last = np.zeros(max_words, np.int64)
    lead = np.zeros(max_words, np.int64)
    batch = None
    for batch in batches:
        for length in range(max_words):
            positions, _, max_counts = _advance_cursor(batch, length)
            if not last[length]:
                lead[length] = max(lead[length], max_counts[0])
            if len(positions):
                last[length] = batch["count"][positions[-1]].as_py()
    if batch is not None:
        yield pa.record_batch(
            {"range": batch["range"][:1], "last": [last], "lead": [lead]}
        )


def _compute_boundary_states(
    summaries: Iterable[tuple], max_words: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return, per range and stream, the count at the cursor when the range starts, and the maximum
    extension count in later ranges for the phrase at the cursor when the range ends."""
    start_counts, lookaheads = {}, {}
    cursor_counts = lookahead = np.zeros(max_words, np.int64)
    for range_id, last, _ in summaries:
        start_counts[range_id], cursor_counts = cursor_counts, np.where(
            last, last, cursor_counts
        )
    for range_id, last, lead in reversed(summaries):
        lookaheads[range_id], lookahead = lookahead, np.where(
            last, lead, np.maximum(lead, lookahead)
        )
    return {
        range_id: (start_counts[range_id], lookaheads[range_id])
        for range_id in start_counts
    }


def _merge_join_range(
    borders: Broadcast,
    beginnings: str,
    extension: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge-join a range in one pass, buffering each cursor's row until its extensions are read."""
    pending: dict[int, tuple[pa.RecordBatch, int]] = {}
    cursor_counts = lookahead = None

    def flush_pending(length: int, remaining_max: int) -> pa.RecordBatch:
        row, running_max = pending.pop(length)
        return row.append_column(
            extension, pa.array([max(running_max, remaining_max)], pa.int64())
        )

    for batch in batches:
        if cursor_counts is None:
            cursor_counts, lookahead = map(
                np.copy, borders.value[batch["range"][0].as_py()]
            )
        lengths = batch["length"].to_numpy()
        counts = batch["count"].to_numpy()
        cursors = [
            _advance_cursor(batch, length) for length in range(len(cursor_counts))
        ]
        prefix_counts = np.empty((len(batch), len(cursor_counts)), np.int64)
        for length, (positions, advances, _) in enumerate(cursors):
            prefix_counts[:, length] = np.append(
                cursor_counts[length], counts[positions]
            )[advances]
        cursor_counts, is_prefix = (
            prefix_counts[-1],
            np.arange(len(cursor_counts)) < lengths[:, None],
        )
        joined = batch.append_column(
            beginnings, to_list_array(prefix_counts[is_prefix], lengths)
        )

        extension_counts = np.zeros(len(batch), np.int64)
        is_complete = np.ones(len(batch), bool)
        for length, (positions, _, max_counts) in enumerate(cursors):
            if length in pending and len(positions):
                yield flush_pending(length, max_counts[0])
            elif length in pending:
                pending[length] = pending[length][0], max(
                    pending[length][1], max_counts[0]
                )
            if len(positions):
                extension_counts[positions], is_complete[positions[-1]] = (
                    max_counts[1:],
                    False,
                )
                pending[length] = joined.take(positions[-1:]), max_counts[-1]
        yield joined.append_column(extension, pa.array(extension_counts)).filter(
            is_complete
        )
    for length in list(pending):
        yield flush_pending(length, lookahead[length])
