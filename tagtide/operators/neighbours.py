"""Approximate nearest neighbours by cosine similarity, using an inverted file index (Sivic and Zisserman, 2003).

Centroids are fitted by k-means on a bounded sample, and each item is assigned to its nearest centroid. Large clusters
are split into blocks, so a task holds one small block regardless of skew. Items search their own block and then the
nearest other blocks, where both queries and candidates keep only matches at least as good as their current top k.
Exact neighbours are computed for a small sample, and more blocks are searched until it reaches the target recall.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tagtide.operators.joins import broadcast_if_small
from tagtide.operators.ranking import rank_tags
from tagtide.sinks.scratch import release, store

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = "item string, other string, similarity double"
# Vectors are serialised as a bitmap of their non-zero components plus the values of those components.
_PACKED_SCHEMA = "item string, width int, filled binary, values binary"
_RECALL_SAMPLE_SIZE = 500
_FEWEST_CENTRES = 512
_MOST_CENTRES = 4096
_FEWEST_PER_CENTRE = 64
_SAMPLE_PER_CENTRE = 64
_LARGEST_SAMPLE = 131_072
_FITTING_STEPS = 8
_INITIAL_SEARCH_BLOCKS = 16
_QUERIES_PER_BATCH = 65_536
_ROWS_PER_PRODUCT = 512
# Unit vectors quantised at this scale have exact dot products, so results do not depend on batching.
_QUANTISATION_SCALE = 2048
# Single-precision cosine similarities that differ by less than this are treated as ties.
_ROUNDING_TOLERANCE = 1e-5
_NO_THRESHOLD = -2.0


def nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.93, block_size: int = 2048
) -> DataFrame:
    """Return each item's approximate ``k`` nearest neighbours as ``item, rank, other, similarity``.

    ``vectors`` must be a materialised table with a string ``item`` and a unit-length ``vector``.

    Similarities are exact. The search achieves at least ``recall`` on a sample, which estimates overall recall to
    within about 0.01. ``block_size`` only trades the work per block against the number of blocks searched. The result
    does not depend on how the vectors are partitioned.
    """
    if not 0 < recall < 1 or block_size <= k:
        raise ValueError(
            "recall must lie between 0 and 1, and a block must hold more than k items"
        )
    num_items = vectors.count()
    if not num_items:
        return _best(vectors.sparkSession.createDataFrame([], _PAIR_SCHEMA), k)
    centroids = _fit_centroids(
        vectors, num_items, _choose_num_centroids(num_items, block_size)
    )
    items = store(
        vectors.mapInArrow(
            lambda batches: (_pack_vectors(b, centroids) for b in batches),
            f"{_PACKED_SCHEMA}, centre long",
        )
    )
    cluster_sizes = dict(items.groupBy("centre").count().collect())
    block_counts = np.array(
        [
            math.ceil(cluster_sizes.get(centroid, 0) / block_size)
            for centroid in range(len(centroids))
        ]
    )
    indexed_items = items.withColumn("block", _assign_block(block_counts)).drop(
        "centre"
    )

    thresholds = store(_compute_exact_thresholds(items, k))
    required_hits = recall * (thresholds.agg(F.sum("neighbours")).first()[0] or 0)
    neighbours = store(
        _best(
            indexed_items.groupBy("block").applyInArrow(
                lambda block: _find_nearest(block, block, k), _PAIR_SCHEMA
            ),
            k,
        )
    )
    blocks_searched = 1
    while blocks_searched < block_counts.sum():
        search_limit = min(
            max(3 * blocks_searched // 2, _INITIAL_SEARCH_BLOCKS, k + 1),
            block_counts.sum(),
        )
        neighbours = _search_blocks(
            indexed_items,
            neighbours,
            k,
            _select_search_blocks(
                centroids, block_counts, blocks_searched, search_limit
            ),
        )
        blocks_searched = search_limit
        if (
            neighbours.join(thresholds, "item")
            .filter(col("similarity") >= col("bar") - _ROUNDING_TOLERANCE)
            .count()
            >= required_hits
        ):
            break
    release(items, thresholds)
    return neighbours


def _compute_exact_thresholds(items: DataFrame, k: int) -> DataFrame:
    """Run a brute-force search for the recall sample and return ``item, bar, neighbours``.

    ``bar`` is the lowest similarity among an item's true top ``k`` neighbours, and ``neighbours`` is their count.
    """
    sample = items.orderBy(xxhash64("item")).limit(_RECALL_SAMPLE_SIZE).toArrow()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            matches
            for batch in batches
            for matches in _find_nearest(sample, pa.table(batch), k).to_batches()
        )

    neighbours = _best(items.mapInArrow(search, _PAIR_SCHEMA), k)
    return neighbours.groupBy("item").agg(
        F.min("similarity").alias("bar"), count("*").alias("neighbours")
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return rank_tags(pairs, ["item"], k, by="similarity", item="other")


def _choose_num_centroids(num_items: int, block_size: int) -> int:
    """Choose the number of centroids.

    Small inputs get few enough that the first search round covers every block; larger ones get enough to separate items.
    """
    if num_items <= block_size * _INITIAL_SEARCH_BLOCKS // 2:
        return math.ceil(num_items / block_size)
    return min(
        max(math.isqrt(2 * num_items), _FEWEST_CENTRES),
        math.ceil(num_items / _FEWEST_PER_CENTRE),
        _MOST_CENTRES,
    )


def _fit_centroids(
    vectors: DataFrame, num_items: int, num_centroids: int
) -> np.ndarray:
    """Fit spherical k-means on a deterministic sample, selected and ordered by item hash."""
    item_hash = xxhash64(lit("sample"), "item")
    sample = vectors.filter(
        pmod(item_hash, lit(num_items))
        < min(num_centroids * _SAMPLE_PER_CENTRE, _LARGEST_SAMPLE)
    )
    points = _to_matrix(
        sample.select("vector", item_hash.alias("code"))
        .toArrow()
        .sort_by("code")["vector"]
    )
    centroids = points[:num_centroids].copy()
    for _ in range(_FITTING_STEPS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            similarities.argmax(axis=1)
            for _, similarities in _iter_centroid_similarities(points, centroids)
        ]
    )


def _iter_centroid_similarities(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    quantised_centroids = np.rint(centroids * _QUANTISATION_SCALE).T
    return (
        (rows, np.rint(points[rows] * _QUANTISATION_SCALE) @ quantised_centroids)
        for rows in _iter_row_slices(len(points))
    )


def _assign_block(block_counts: np.ndarray) -> Column:
    """Hash each item to one of its centroid's blocks, given the number of blocks per centroid."""
    offset, num_blocks = (
        lit(per_centroid)[col("centre").cast("int")]
        for per_centroid in (block_counts.cumsum() - block_counts, block_counts)
    )
    return (offset + pmod(xxhash64("item"), num_blocks)).cast("int")


def _select_search_blocks(
    centroids: np.ndarray, block_counts: np.ndarray, start: int, stop: int
) -> Column:
    """Return the block IDs at ``[start, stop)`` in each item's search order: its own block, then nearest first."""

    @arrow_udf("array<int>")
    def rank_blocks(items: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(items)
        block_ids = np.empty((len(items), stop), np.int32)
        block_ids[:, 0] = table["block"].to_numpy()
        for rows, similarities in _iter_centroid_similarities(
            _unpack_vectors(table), centroids
        ):
            similarities = similarities.take(
                np.repeat(np.arange(len(centroids)), block_counts), axis=1
            )
            for position in range(1, stop):
                similarities[
                    np.arange(len(similarities)), block_ids[rows, position - 1]
                ] = -np.inf
                block_ids[rows, position] = similarities.argmax(axis=1)
        return pa.array(list(block_ids[:, start:]))

    return rank_blocks(struct("block", "width", "filled", "values"))


def _search_blocks(
    indexed_items: DataFrame, neighbours: DataFrame, k: int, block_ids: Column
) -> DataFrame:
    """Search each item's ``block_ids`` and return the updated top ``k``, replacing the stored ``neighbours``.

    Queries against a hot block are split into several batches.
    """
    thresholds = neighbours.filter(col("rank") == k).select(
        "item", (col("similarity") - _ROUNDING_TOLERANCE).alias("bar")
    )
    routed_items = store(
        indexed_items.withColumn("route", block_ids).join(
            thresholds.hint("shuffle_hash"), "item", "left"
        )
    )
    block_queries = routed_items.withColumn("block", explode("route"))
    batch_counts = store(
        block_queries.groupBy("block").agg(
            ceil(count("*") / _QUERIES_PER_BATCH).alias("turn")
        )
    )
    batch_lookup = broadcast_if_small(batch_counts)
    queries = block_queries.join(batch_lookup, "block").withColumn(
        "turn", pmod(xxhash64("block", "item"), "turn")
    )
    candidates = routed_items.join(batch_lookup, "block").withColumn(
        "turn", expr("explode(sequence(0L, turn - 1))")
    )
    queries, candidates = (
        _realias_columns(side.drop("route")).groupBy("block", "turn")
        for side in (queries, candidates)
    )
    matches = queries.cogroup(candidates).applyInArrow(
        lambda batch, block: _find_nearest(batch, block, k, both_ways=True),
        _PAIR_SCHEMA,
    )
    pairs = (
        matches.union(neighbours.drop("rank"))
        .repartition("item")
        .groupBy("item", "other")
    )
    return store(
        _best(pairs.agg(F.max("similarity").alias("similarity")), k),
        replacing=[neighbours, routed_items, batch_counts],
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references when both sides of a cogroup come from the same table."""
    return df.toDF(*df.columns)


def _find_nearest(
    queries: pa.Table, candidates: pa.Table, k: int, both_ways: bool = False
) -> pa.Table:
    """Find each query's ``k`` nearest candidates that meet its threshold (``bar``), if any. Ties are broken by name.

    With ``both_ways``, the same dot products are reused to also return at least each candidate's top ``k`` queries
    that meet its threshold.
    """
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    queries = queries.sort_by("item")
    candidates = candidates.sort_by("item")
    if len(queries) and len(candidates):
        self_indices = (
            pc.index_in(queries["item"], candidates["item"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        query_ids, candidate_ids = np.split(
            np.arange(len(queries) + len(candidates)), [len(queries)]
        )
        thresholds = np.concatenate(
            [_get_thresholds(queries), _get_thresholds(candidates)]
        )
        candidate_matrix = _unpack_vectors(candidates).T
        product_buffer = np.empty((_ROWS_PER_PRODUCT, len(candidates)), np.float32)
        for rows in _iter_row_slices(len(queries)):
            has_self_match = self_indices[rows] >= 0
            similarities = np.matmul(
                _unpack_vectors(queries[rows]),
                candidate_matrix,
                out=product_buffer[: len(has_self_match)],
            )
            similarities[has_self_match, self_indices[rows][has_self_match]] = -np.inf
            matches += _select_top_k(
                similarities, query_ids[rows], candidate_ids, thresholds, k
            )
            if both_ways:
                matches += _select_top_k(
                    similarities.T, candidate_ids, query_ids[rows], thresholds, k
                )
    item_ids, other_ids, similarity = map(np.concatenate, zip(*matches))
    names = pa.concat_tables([queries.select(["item"]), candidates.select(["item"])])[
        "item"
    ]
    return pa.table(
        {
            "item": names.take(item_ids),
            "other": names.take(other_ids),
            "similarity": similarity.clip(-1, 1),
        }
    )


def _get_thresholds(items: pa.Table) -> np.ndarray:
    return (
        items["bar"].fill_null(_NO_THRESHOLD).to_numpy()
        if "bar" in items.column_names
        else np.full(len(items), _NO_THRESHOLD)
    )


def _select_top_k(
    similarities: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> list[tuple]:
    """Return ``(row, column, similarity)`` arrays for up to ``k`` matches per row that meet the row's threshold.

    Once a row has ``k`` matches, its threshold is raised in place to just above the k-th similarity.
    """
    matches = []
    meets_threshold = similarities.max(axis=1) >= thresholds[rows]
    while meets_threshold.any() and len(matches) < k:
        rows = rows[meets_threshold]
        similarities = similarities[meets_threshold]
        row_indices = np.arange(len(rows))
        max_indices = similarities.argmax(axis=1)
        max_similarities, similarities[row_indices, max_indices] = (
            similarities[row_indices, max_indices],
            -np.inf,
        )
        meets_threshold = max_similarities >= thresholds[rows]
        matches.append(
            (
                rows[meets_threshold],
                columns[max_indices[meets_threshold]],
                max_similarities[meets_threshold],
            )
        )
    if len(matches) == k:
        thresholds[rows[meets_threshold]] = np.nextafter(
            max_similarities[meets_threshold], np.inf
        )
    return matches


def _iter_row_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_PRODUCT)
        for start in range(0, num_rows, _ROWS_PER_PRODUCT)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float32, copy=False)
        .reshape(len(vectors), -1)
    )


def _pack_vectors(batch: pa.RecordBatch, centroids: np.ndarray) -> pa.RecordBatch:
    matrix = _to_matrix(batch["vector"])
    nonzero_mask = matrix != 0
    return pa.record_batch(
        {
            "item": batch["item"],
            "width": np.full(len(matrix), matrix.shape[1], np.int32),
            "filled": [bits.tobytes() for bits in np.packbits(nonzero_mask, axis=1)],
            "values": [
                vector[row_mask].tobytes()
                for vector, row_mask in zip(matrix, nonzero_mask)
            ],
            "centre": _find_nearest_centroids(matrix, centroids),
        }
    )


def _unpack_vectors(items: pa.Table) -> np.ndarray:
    bits, values = (b"".join(items[name].to_numpy()) for name in ("filled", "values"))
    nonzero_mask = np.unpackbits(
        np.frombuffer(bits, np.uint8).reshape(len(items), -1),
        1,
        items["width"][0].as_py(),
    )
    matrix = np.zeros(nonzero_mask.shape, np.float32)
    matrix.put(
        np.flatnonzero(nonzero_mask.view(bool)), np.frombuffer(values, np.float32)
    )
    return matrix
