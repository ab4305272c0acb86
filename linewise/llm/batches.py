"""Helpers for moving data between Spark, Arrow and NumPy in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from linewise.llm.arrays import slice_by_budget, sizes_to_offsets

MAX_BATCH_BYTES = 1 << 20


class _PickledByValue:
    """Wrapper that unpickles to its value, even on executors without this package installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size. Workers reuse it, and its caches, across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def text_or_empty(text: Column | str) -> Column:
    """Coerce a string to valid UTF-8, replacing null with the empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return np.asarray(pc.binary_length(values), np.int64)


def as_byte_buffer(values: pa.Array) -> np.ndarray:
    """View string or binary values as one contiguous byte buffer. Values must not be null."""
    if not len(values):
        return np.empty(0, np.uint8)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, values.offset + len(values) + 1)
    return np.frombuffer(data or b"", np.uint8)[offsets[values.offset] : offsets[-1]]


def binary_array(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """View a byte buffer as an Arrow binary array with the given value sizes."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """View flat values as an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    sizes = np.full(len(matrix), matrix.shape[1] * matrix.itemsize)
    return binary_array(matrix.tobytes(), sizes).cast(pa.binary())


def binary_to_matrix(values: pa.Array, dtype: type | str) -> np.ndarray:
    """Deserialize a non-empty array of equal-length binary values into matrix rows."""
    return as_byte_buffer(values).view(dtype).reshape(len(values), -1)


def split_batch_by_bytes(
    batch: pa.RecordBatch, text_col: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most ``budget`` bytes of text, or one oversized row."""
    return (
        batch[row_slice]
        for row_slice in slice_by_budget(byte_lengths(batch[text_col]), budget)
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches so that all but the last have exactly ``batch_size`` rows."""
    buffered: list[pa.RecordBatch] = []
    rows_needed = batch_size
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.concat_batches([*buffered, batch[:rows_needed]])
            buffered = []
            batch = batch[rows_needed:]
            rows_needed = batch_size
        buffered.append(batch)
        rows_needed -= len(batch)
    if rows_needed < batch_size:
        yield pa.concat_batches(buffered)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    budget: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts, in chunks of about ``budget`` bytes.

    ``func`` receives the texts, with nulls replaced by empty strings, followed by the
    corresponding slice of each extra column.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = slice_by_budget(byte_lengths(columns[0]), budget)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Mark as nondeterministic so Spark doesn't inline the UDF into filters and evaluate it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        text_or_empty(text), *extra_cols
    )
