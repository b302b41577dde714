"""Helpers for running NumPy code in Spark tasks on size-limited slices of Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.operators.relational import unique_column_name

# Small enough that per-character arrays for one slice fit in the CPU cache.
SLICE_SIZE = 1 << 17
# Keep batches small: the JVM and Python hold several off-heap copies of each one.
_ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` with an Arrow UDF, replacing columns of the same name.

    ``func`` takes one Arrow array per input and returns the values of each new column. Each call
    covers about ``slice_size`` bytes or elements of the first input. Only the input columns are
    sent to Python, and no shuffle is needed.
    """
    limit_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch.flatten(), slice_size):
                results = zip(func(*columns), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = unique_column_name(rows, "result")
    udf_input = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    output_cols = {name: F.col(result_col)[name] for name in output_schema.names}
    return (
        rows.withColumn(result_col, udf(udf_input))
        .withColumns(output_cols)
        .drop(result_col)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_LIMIT)


def iter_slices(
    columns: Sequence[pa.Array], size: int = SLICE_SIZE
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices, each with about ``size`` bytes or elements of the first column."""
    is_list = pa.types.is_list(columns[0].type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(columns[0])
    weights = lengths.fill_null(0).to_numpy().astype(np.int64) + 16
    slice_ids = (np.cumsum(weights) - weights) // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
    ):
        yield [column[start:end] for column in columns]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their n + 1 offsets. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset :][: len(filled) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model along with its class definition. The caller must limit the model size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value. Plain pickle only stores a class reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
