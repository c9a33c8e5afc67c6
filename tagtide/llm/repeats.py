"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

1. Suffix positions are partitioned into buckets (``build_suffix_runs``). A bucket whose anchor occurs only once has no
   duplicates, so unique text is never sorted.
2. The remaining runs are joined to the bytes they cover. Two copies of a run are enough to detect a duplicate, and the
   result applies to every copy, so any number of copies costs as much to sort as one pair.
3. Each task builds the suffix array of its buckets (``suffix_array``) and flags adjacent suffixes with equal prefixes.
4. An oversized bucket, such as one for a line shared by many documents, is re-bucketed with longer anchors instead of
   being sorted. In the last pass the anchors have the minimum repeat length, so a bucket contains only duplicates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tagtide.llm.arrays import (
    flatten_byte_strings,
    expand_ranges,
    slice_by_size,
    utf8,
    windows,
)
from tagtide.llm.groups import map_whole_groups
from tagtide.llm.suffix_array import SuffixSorter
from tagtide.llm.suffix_runs import MAX_RUN_LENGTH, build_suffix_runs
from tagtide.operators.joins import with_group_aggregates
from tagtide.sinks.scratch import store

_KEY_COLUMNS = ["key_a", "key_b"]
_SHARD_BYTES = 2 << 20
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_TYPE = pa.struct(
    [("removed_spans", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())]
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Add ``removed_spans``, the maximal ``[start, end)`` ranges of repeated UTF-8 bytes, and ``kept``, the remainder.

    A byte is repeated if it is in a substring of ``min_bytes`` bytes that also occurs elsewhere in the input, including
    in the same document. All occurrences are removed, and matches never cross document boundaries. ``kept`` is a string
    with partial characters at span boundaries dropped, or the exact bytes if ``whole_characters`` is false.

    Each row is a separate document regardless of its id, so duplicate rows match each other. Null text is treated as
    empty. Other columns pass through, except that existing ``removed_spans`` and ``kept`` columns are replaced.
    ``bucket_bytes`` caps the size of a bucket that a task sorts and does not affect the result. ``docs`` is read three
    times.
    """
    if not 24 <= min_bytes <= 10_000:
        raise ValueError(f"min_bytes must lie between 24 and 10,000, got {min_bytes}")
    text = utf8(text_column)
    join_keys = xxhash64(id_column).alias("key_a"), xxhash64(text).alias("key_b")
    anchor_lengths = min_bytes // 3, min_bytes - min_bytes // 10, min_bytes
    duplicates = _find_duplicate_suffixes(
        docs.select(*join_keys, text.alias("text")),
        min_bytes,
        anchor_lengths,
        bucket_bytes,
    )

    span = struct("start", (col("start") + col("count") + min_bytes - 1).alias("end"))
    spans = duplicates.groupBy(*_KEY_COLUMNS).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    docs_with_spans = docs.select(*join_keys, struct("*").alias("row")).join(
        spans, _KEY_COLUMNS, "left"
    )
    full_text = utf8(col("row")[text_column])
    result = _remove_spans(
        when(col("spans").isNotNull(), full_text), col("spans"), whole_characters
    )
    return docs_with_spans.select(
        *[
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in _RESULT_TYPE.names
        ],
        result["removed_spans"].alias("removed_spans"),
        coalesce(result["kept"], full_text)
        .cast("string" if whole_characters else "binary")
        .alias("kept"),
    )


def _find_duplicate_suffixes(
    texts: DataFrame,
    prefix_length: int,
    anchor_lengths: Sequence[int],
    bucket_bytes: int,
) -> DataFrame:
    """Find ranges of suffixes that share their first ``prefix_length`` bytes with another suffix.

    Returns a materialized DataFrame with columns ``key_a, key_b, start, count``.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    all_runs = store(build_suffix_runs(texts, prefix_length, anchor_length))
    candidates = with_group_aggregates(
        all_runs, ["bucket"], [*_KEY_COLUMNS, "start"], size=F.sum("anchors")
    ).where("size > 1")
    is_oversized = lit(bool(remaining_lengths)) & (
        col("size") * (prefix_length + MAX_RUN_LENGTH) > bucket_bytes
    )
    runs = store(
        candidates.withColumn("is_crowded", is_oversized).drop("anchors", "size"),
        replacing=[all_runs],
    )

    segments = store(_fetch_segments(texts, runs, prefix_length))
    sortable = segments.where("NOT is_crowded").drop("is_crowded")
    schema = "bucket bigint, digest bigint, skipped bigint, tied bigint"
    matches = map_whole_groups(
        sortable,
        "bucket",
        lambda shard: _find_shard_duplicates(shard, prefix_length),
        schema,
        _SHARD_BYTES,
    )
    intermediates = [segments]
    if not runs.where("is_crowded").isEmpty():
        oversized = (
            segments.where("is_crowded")
            .select("bucket", "digest", "text")
            .toDF(*_KEY_COLUMNS, "text")
        )
        intermediates.append(
            _find_duplicate_suffixes(
                oversized, prefix_length, remaining_lengths, bucket_bytes
            )
        )
        matches = matches.union(intermediates[-1])
    duplicates = store(matches.distinct(), replacing=intermediates)
    ranges = runs.join(duplicates, ["bucket", "digest"]).selectExpr(
        *_KEY_COLUMNS, "start + skipped AS start", "tied AS count"
    )
    return store(ranges, replacing=[runs, duplicates])


def _fetch_segments(texts: DataFrame, runs: DataFrame, prefix_length: int) -> DataFrame:
    """Return each distinct run's bytes as ``bucket, digest, is_crowded, text``, with two rows for a duplicated run."""
    location = struct(*_KEY_COLUMNS, "start", "count")
    group_columns = ["bucket", "digest", "is_crowded"]
    sample_locations = F.slice(
        array(F.min(location), F.max(location)),
        1,
        least(count("*"), lit(2)).cast("int"),
    )
    sampled_runs = (
        runs.groupBy(*group_columns)
        .agg(sample_locations.alias("places"))
        .select(*group_columns, inline("places"))
    )
    runs_by_text = sampled_runs.groupBy(*_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "count", *group_columns))).alias("runs")
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, offsets), batch_runs = (
                flatten_byte_strings(batch["text"]),
                batch["runs"].flatten(),
            )
            starts = (
                offsets[pc.list_parent_indices(batch["runs"]).to_numpy()]
                + batch_runs.field("start").to_numpy()
            )
            sizes, view = batch_runs.field(
                "count"
            ).to_numpy() + prefix_length - 1, memoryview(data)
            for chunk in slice_by_size(sizes, _SHARD_BYTES):
                segments = [
                    bytes(view[start : start + size])
                    for start, size in zip(
                        starts[chunk].tolist(), sizes[chunk].tolist()
                    )
                ]
                yield pa.record_batch(
                    {name: batch_runs.field(name)[chunk] for name in group_columns}
                    | {"text": pa.array(segments)}
                )

    texts_with_runs = (
        texts.dropDuplicates(_KEY_COLUMNS)
        .join(runs_by_text, _KEY_COLUMNS)
        .select("text", "runs")
    )
    return texts_with_runs.mapInArrow(
        extract_segments,
        "bucket bigint, digest bigint, is_crowded boolean, text binary",
    )


def _find_shard_duplicates(
    segments: pa.RecordBatch, prefix_length: int
) -> pa.RecordBatch:
    """Return each segment's ranges of suffixes whose prefix matches an adjacent entry in the suffix array."""
    data, offsets = flatten_byte_strings(segments["text"])
    prefixes = windows(data, f"S{prefix_length}")
    is_duplicate = np.zeros(len(data), bool)
    for bucket in SuffixSorter(data).buckets(
        expand_ranges(offsets[:-1], np.diff(offsets) - prefix_length + 1)
    ):
        sorted_prefixes = prefixes[bucket]
        matches_next = sorted_prefixes[1:] == sorted_prefixes[:-1]
        is_duplicate[bucket[1:][matches_next]] = is_duplicate[
            bucket[:-1][matches_next]
        ] = True
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    key_columns = {
        name: segments[name].take(row_indices) for name in ("bucket", "digest")
    }
    return pa.record_batch(
        key_columns | {"skipped": starts - offsets[row_indices], "tied": stops - starts}
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Merge sorted, overlapping spans and remove them from the text. ``kept`` is null for rows without spans."""

    def merge_and_remove(
        data: bytes | None, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list, bytes | None]:
        if data is None:
            return [], None
        ends = np.maximum.accumulate(ends)
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        pieces = [
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        ]
        if whole_characters:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        return list(zip(starts, ends)), b"".join(pieces)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        bounds = np.cumsum(pc.list_value_length(span_lists).fill_null(0).to_numpy())[
            :-1
        ]
        starts, ends = (
            np.split(field.to_numpy(), bounds)
            for field in span_lists.flatten().flatten()
        )
        return pa.array(
            list(map(merge_and_remove, texts.to_pylist(), starts, ends)), _RESULT_TYPE
        )

    return remove_spans_udf(text, spans)
