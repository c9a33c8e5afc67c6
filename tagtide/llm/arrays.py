"""Helpers for batches of texts as flat NumPy arrays: ``data`` concatenates them; text ``i`` starts at ``offsets[i]``."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

ChunkFunction = Callable[..., pa.Array]

# Fixed per-row cost counted towards the chunk size, so that long runs of empty rows are also split into chunks.
_ROW_OVERHEAD = 256


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(coalesce(text).cast("binary"), lit(b""))


def chunked_udf(
    func: ChunkFunction, return_type: pa.DataType, chunk_size: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to binary or list columns, about ``chunk_size`` bytes or items at a time.

    This keeps the memory usage of ``func`` independent of Spark's batch size.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*chunk).cast(return_type)
            for chunk in _iter_chunks(columns, chunk_size)
        ]
        return pa.concat_arrays(results or [pa.array([], return_type)])

    return arrow_udf(apply, from_arrow_type(return_type))


def streaming_udf(
    func_factory: Callable[[], ChunkFunction], return_type: pa.DataType, chunk_size: int
) -> Callable[..., Column]:
    """Like ``chunked_udf``, but build the function once per task with ``func_factory`` and yield results per chunk."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for chunk in _iter_chunks([batch], chunk_size):
                yield func(*chunk).cast(return_type)

    return arrow_udf(apply, from_arrow_type(return_type))


def flatten_byte_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``data, offsets`` for an array of byte strings, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from elements of any width. This is the inverse of ``flatten_byte_strings``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_to_bytes(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to a byte string."""
    return to_byte_strings(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``max_length``.

    Return each part's source range index, start and length. Empty ranges produce no parts.
    """
    offsets = lengths_to_offsets(-(-lengths // max_length))
    range_idx = offsets_to_row_indices(offsets)
    relative_starts = (np.arange(offsets[-1]) - offsets[range_idx]) * max_length
    return (
        range_idx,
        starts[range_idx] + relative_starts,
        np.minimum(lengths[range_idx] - relative_starts, max_length),
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total size below ``limit`` when its last item is excluded."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the sliding byte window at each position of ``data`` as one ``dtype`` value, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _iter_chunks(
    columns: Sequence[pa.Array], chunk_size: int
) -> Iterator[list[pa.Array]]:
    column_lengths = [
        (
            pc.list_value_length(column)
            if pa.types.is_nested(column.type)
            else pc.binary_length(column)
        )
        for column in columns
    ]
    for row_slice in slice_by_size(
        sum(lengths.fill_null(0).to_numpy() for lengths in column_lengths)
        + _ROW_OVERHEAD,
        chunk_size,
    ):
        yield [column[row_slice] for column in columns]
