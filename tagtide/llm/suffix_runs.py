"""Partition the suffixes of a corpus into buckets so that suffixes with the same prefix go to the same task.

A suffix is bucketed by its *anchor*: the substring of a fixed, shorter length with the lowest hash within its first
``prefix_length`` bytes (a minimizer; Roberts et al., 2004). Consecutive suffixes usually share an anchor, so they are
shuffled together as a single *run*.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tagtide.llm.arrays import (
    flatten_byte_strings,
    mix64,
    slice_by_size,
    split_ranges,
    windows,
)

# Only periodic text has longer runs. Splitting them produces duplicate runs, of which only two copies are sorted.
MAX_RUN_LENGTH = 256
_CHUNK_BYTES = 1 << 16
_POSITION_MASK = (1 << 24) - 1


def build_suffix_runs(
    texts: DataFrame, prefix_length: int, anchor_length: int
) -> DataFrame:
    """Build runs from ``key_a, key_b, text`` rows. Each suffix of at least ``prefix_length`` bytes is in exactly one.

    A run is ``count`` consecutive suffixes beginning at ``start``. ``digest`` is a hash of the bytes they cover, and
    ``anchors`` is 2 if their anchor occurs more than once in those bytes, otherwise 1.
    """

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_byte_strings(batch["text"])
            suffix_counts = np.maximum(np.diff(offsets) - prefix_length + 1, 0)
            _, range_starts, counts = split_ranges(
                offsets[:-1], suffix_counts, _CHUNK_BYTES
            )
            chunks = slice_by_size(
                np.diff(range_starts, append=len(data)), _CHUNK_BYTES
            )
            for i in range(0, len(chunks), 16):
                chunk_runs = [
                    _compute_runs(
                        data,
                        range_starts[chunk],
                        counts[chunk],
                        prefix_length,
                        anchor_length,
                    )
                    for chunk in chunks[i : i + 16]
                ]
                starts, *other_columns = map(np.concatenate, zip(*chunk_runs))
                row_indices = np.searchsorted(offsets, starts, "right") - 1
                columns = [
                    batch["key_a"].take(row_indices),
                    batch["key_b"].take(row_indices),
                    starts - offsets[row_indices],
                    *other_columns,
                ]
                yield pa.record_batch(columns, column_names)

    column_names = ["key_a", "key_b", "start", "count", "bucket", "digest", "anchors"]
    return texts.mapInArrow(
        generate_runs, ", ".join(f"{name} bigint" for name in column_names)
    )


def _compute_runs(
    data: np.ndarray,
    range_starts: np.ndarray,
    counts: np.ndarray,
    prefix_length: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return ``start, count, bucket, digest, anchors`` arrays for the runs in the given suffix ranges."""
    base = range_starts[0]
    range_starts, range_stops = range_starts - base, range_starts - base + counts
    data = data[base : base + range_stops[-1] + prefix_length - 1]
    hashes = _hash_substrings(data, anchor_length).view(np.int64)
    anchors = _sliding_argmin(hashes, prefix_length - anchor_length + 1)

    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds = np.unique(
        np.concatenate(
            [
                range_starts,
                range_stops,
                changes[hashes[anchors[changes]] != hashes[anchors[changes - 1]]],
            ]
        )
    )
    in_range = (
        bounds[:-1]
        < range_stops[np.searchsorted(range_starts, bounds[:-1], "right") - 1]
    )
    _, starts, counts = split_ranges(
        bounds[:-1][in_range], np.diff(bounds)[in_range], MAX_RUN_LENGTH
    )

    text = data.tobytes()
    last_suffixes = starts + counts - 1
    byte_ranges = zip(starts.tolist(), (last_suffixes + prefix_length).tolist())
    digests = np.array(
        [xxhash.xxh3_64_intdigest(text[start:stop]) for start, stop in byte_ranges],
        np.uint64,
    )
    has_repeated_anchor = anchors[starts] != anchors[last_suffixes]
    return (
        base + starts,
        counts,
        hashes[anchors[starts]],
        digests.view(np.int64),
        1 + has_repeated_anchor,
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (at least 8) by repeatedly combining hashes of shorter substrings."""
    hashes = windows(data, "<u8")[: len(data) - 7].copy()
    hashed_length = 8
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix64(hashes[:-step] + hashed_length) + hashes[step:]
        hashed_length = hashed_length + step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the first minimum in each sliding window, comparing only the high bits of the hashes."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return minima & _POSITION_MASK
