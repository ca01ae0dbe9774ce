"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20
MAX_BATCH_BYTES = 4 << 20
_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words in input order: `distinct[codes[i]]` is in text `rows[i]`."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return Words(row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured.

    The JVM and the Python worker each hold several copies of a batch, all of them off-heap.
    """
    if spark.conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF_KEY, MAX_BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in slices of about `limit` bytes or elements of `column`, plus one row."""
    for batch in batches:
        if batch.num_rows:
            values = batch[column]
            size_fn = (
                pc.list_value_length
                if pa.types.is_nested(values.type)
                else pc.binary_length
            )
            starts = sizes_to_offsets(size_fn(values).fill_null(0).to_numpy())[:-1]
            boundaries = np.flatnonzero(np.diff(starts // limit)) + 1
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield batch.slice(start, end - start)
    # Workers are reused and would otherwise retain their peak memory in every later stage.
    pa.default_memory_pool().release_unused()


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group tuples into batches of bounded size, assuming the last field dominates row size."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*buffer), schema.types)), schema=schema
        )

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row[-1] or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` into consecutive runs of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily builds and caches `factory(*args)` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
