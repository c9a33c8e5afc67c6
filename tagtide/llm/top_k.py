"""Exact top-k inner product search over vectors bucketed by norm (LEMP; Teflioudi et al., 2015).

An inner product is at most the product of the norms. Once a query has ``k`` results, their lowest score therefore sets
a *local threshold* for each bucket: the cosine similarity its largest-norm vector would need. Above 1 the bucket is
skipped. High thresholds use coordinate pruning, and lower ones norm pruning. Remaining candidates are scored exactly.

On the cluster, items are partitioned by norm (the ``shelf`` column), and each task searches one partition for one block
of queries. The partition with the largest norms is searched first. Each query is then shuffled only to the partitions
that can still improve its results.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    create_map,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    map_values,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tagtide.sinks.scratch import store

# At or above this local threshold, coordinate pruning removes enough candidates to be worth its cost.
COORDINATE_THRESHOLD = 0.85
_FOCUS_COORDINATES = 4
_BUCKET_ROWS = 1024
_CLASSES_PER_DOUBLING = 4
# Bounds are widened by this much, so that rounding never prunes a tie.
_TOLERANCE = 1e-6


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_same_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4096,
    shelf_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` items by inner product for each query, breaking ties by the smaller item id.

    The output columns are ``query_id``, ``rank``, the item id and ``score``.

    Integer vectors give exact integer scores, clamped to the 64-bit range; others give doubles. Shorter vectors are
    zero-padded. Rows with a null id, a null vector or a null or non-finite component are dropped. Duplicate rows are
    treated as separate queries or items. Other columns are ignored.
    ``block_rows`` and ``shelf_rows`` bound the queries and items per task and do not affect the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries, items = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, items)
    )
    integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    # Among items with identical vectors, only those with the k + 1 smallest ids can appear in a result.
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    items = (
        items.withColumn("place", duplicate_rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )
    queries, items = (
        store(df.withColumn("row", monotonically_increasing_id()))
        for df in (queries, items)
    )

    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    queries = queries.withColumn(
        "block", pmod(xxhash64("row"), lit(num_blocks)).cast("int")
    )
    partition_id, count_partitions = _plan_norm_partitions(items, shelf_rows)
    partitioned_items = items.select(
        "id",
        "vector",
        partition_id.alias("shelf"),
        _explode_range("block", 0, lit(num_blocks)),
    )

    def search_group(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        return _search_partition(query_table, item_table, k, exclude_same_id, integral)

    def run_search(query_df: DataFrame, item_df: DataFrame) -> DataFrame:
        schema = f"row bigint, id {dict(items.dtypes)['id']}, score {'bigint' if integral else 'double'}"
        return (
            query_df.groupBy("block", "shelf")
            .cogroup(item_df.groupBy("block", "shelf"))
            .applyInArrow(search_group, schema)
        )

    first_pass = store(
        run_search(
            queries.withColumns({"shelf": lit(0), "floor": lit(-math.inf)}),
            partitioned_items.filter("shelf = 0"),
        )
    )
    min_scores = first_pass.groupBy("row").agg(
        when(count("*") == k, F.min("score").cast("double")).alias("floor")
    )
    min_norm = when(col("floor") > 0, try_divide("floor", "length")).otherwise(0)
    pending_queries = (
        queries.join(min_scores, "row", "left")
        .fillna(-math.inf, "floor")
        .withColumn("shelves", count_partitions(min_norm))
    )
    pending_queries = store(pending_queries.filter("shelves > 1"))
    max_partitions = pending_queries.agg(F.max("shelves")).first()[0] or 1
    candidate_items = partitioned_items.filter(
        col("shelf").between(1, max_partitions - 1)
    )
    second_pass = run_search(
        pending_queries.select("*", _explode_range("shelf", 1, col("shelves"))),
        candidate_items,
    )

    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "id"))
    top_k = (
        first_pass.union(second_pass).withColumn("rank", rank).filter(col("rank") <= k)
    )
    with_query_ids = top_k.join(
        queries.select("row", col("id").alias("query_id")), "row"
    )
    return with_query_ids.select(
        "query_id", "rank", col("id").alias(id_column), "score"
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
    valid = vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return valid.withColumn(
        "length", expr("aggregate(vector, 0D, (length, x) -> hypot(length, x))")
    )


def _explode_range(name: str, start: int, stop: Column) -> Column:
    return explode(sequence(lit(start), stop - 1)).alias(name)


def _plan_norm_partitions(items: DataFrame, shelf_rows: int):
    """Return a partition id expression, and a function mapping a minimum norm to the number of partitions to search.

    Norms are binned into a few classes per doubling, so the range of a double bounds the rows collected to the driver.
    Small classes share a partition and large ones are spread over several.
    """
    norm_class = floor(
        log2(least(col("length") + 1e-300, lit(1e300))) * _CLASSES_PER_DOUBLING
    )
    class_stats = items.groupBy(norm_class).agg(count("*"), F.max("length")).collect()
    entries, offset = [], 0
    for class_id, size, max_norm in sorted(class_stats, reverse=True) or [(0, 1, 0.0)]:
        entry = {
            "before": offset,
            "size": size,
            "longest": max_norm,
            "shelves": math.ceil((offset + size) / shelf_rows),
        }
        entries += [
            lit(class_id),
            struct(*[lit(value).alias(name) for name, value in entry.items()]),
        ]
        offset += size
    plan = create_map(*entries)
    class_entry = plan[norm_class.cast("int")]
    partition_id = floor(
        (class_entry["before"] + pmod(xxhash64("row"), class_entry["size"]))
        / shelf_rows
    ).cast("int")

    def count_partitions(min_norm: Column) -> Column:
        eligible = F.filter(
            map_values(plan),
            lambda entry: entry["longest"] >= min_norm * (1 - _TOLERANCE),
        )
        return array_max(eligible["shelves"])

    return partition_id, count_partitions


class _Vectors(NamedTuple):
    exact: np.ndarray
    floats: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Vectors":
        vectors = table["vector"].combine_chunks()
        values = vectors.flatten().to_numpy()
        exact = np.zeros((len(vectors), dim), values.dtype)
        exact[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
        floats = exact.astype(np.float64)
        return cls(
            exact, floats, np.linalg.norm(floats, axis=1), table["id"].to_numpy()
        )

    def directions(self, rows: np.ndarray) -> np.ndarray:
        return self.floats[rows] / np.maximum(self.lengths[rows, None], 1e-300)


class _TopKAccumulator:
    """The running top-k items for each query in a task. ``floors`` holds the minimum score a new item must reach."""

    def __init__(
        self, min_scores: np.ndarray, k: int, id_order: np.ndarray, integral: bool
    ) -> None:
        self.floors = min_scores.copy()
        self.k = k
        self._id_order = id_order
        self.items = np.full((len(min_scores), k), -1)
        self.scores = np.zeros(
            (len(min_scores), k), np.int64 if integral else np.float64
        )

    def offer(
        self,
        queries: np.ndarray,
        items: np.ndarray,
        products: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        is_candidate = allowed & (products >= self.floors[queries, None])
        if np.count_nonzero(is_candidate) > 2 * self.k * len(queries):
            is_candidate &= (
                products
                >= np.partition(np.where(allowed, products, products.min()), -self.k)[
                    :, [-self.k]
                ]
            )
        new = np.nonzero(is_candidate)
        old = np.nonzero(self.items[queries] >= 0)
        rows = np.concatenate([new[0], old[0]])
        items = np.concatenate([items[new[1]], self.items[queries][old]])
        scores = np.concatenate([products[new], self.scores[queries][old]])
        order = np.lexsort((-self._id_order[items], scores, -rows))[::-1]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        (
            self.items[queries[rows[order]], ranks],
            self.scores[queries[rows[order]], ranks],
        ) = (items[order], scores[order])
        full_queries = queries[self.items[queries, -1] >= 0]
        self.floors[full_queries] = self.scores[full_queries, -1]


def _search_partition(
    query_table: pa.Table,
    item_table: pa.Table,
    k: int,
    exclude_same_id: bool,
    integral: bool,
) -> pa.Table:
    dims = [
        table["vector"].combine_chunks().value_lengths().to_numpy()
        for table in (query_table, item_table)
    ]
    queries, items = (
        _Vectors.of(table, np.concatenate(dims).max(initial=1))
        for table in (query_table, item_table)
    )
    results = _TopKAccumulator(
        query_table["floor"].to_numpy(),
        k,
        np.unique(items.ids, return_inverse=True)[1],
        integral,
    )

    def score_candidates(rows: np.ndarray, columns: np.ndarray) -> None:
        if len(columns):
            allowed = (queries.ids[rows, None] != items.ids[columns]) | (
                not exclude_same_id
            )
            results.offer(
                rows,
                columns,
                _products(queries, rows, items, columns, integral),
                allowed,
            )

    for bucket in _parts(np.argsort(-items.lengths), _BUCKET_ROWS):
        with np.errstate(all="ignore"):
            min_norms = np.where(
                results.floors > 0,
                results.floors / queries.lengths * (1 - _TOLERANCE),
                0,
            )
            thresholds = np.where(
                min_norms > 0, min_norms / items.lengths[bucket[0]], 0
            )
        for rows in _parts(np.flatnonzero(thresholds < COORDINATE_THRESHOLD), 256):
            score_candidates(
                rows, bucket[items.lengths[bucket] >= min_norms[rows].min()]
            )
        for rows in _parts(
            np.flatnonzero((thresholds >= COORDINATE_THRESHOLD) & (thresholds <= 1)), 32
        ):
            feasible = feasible_by_coordinates(
                queries.directions(rows), thresholds[rows], items.directions(bucket)
            )
            score_candidates(rows, bucket[feasible.any(axis=0)])
    hits = np.nonzero(results.items >= 0)
    columns = [
        query_table["row"].take(hits[0]),
        item_table["id"].take(results.items[hits]),
        results.scores[hits],
    ]
    return pa.table(columns, ["row", "id", "score"])


def feasible_by_coordinates(
    queries: np.ndarray, thresholds: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Return a mask of the query-item pairs of unit vectors whose cosine similarity may reach the query's threshold.

    Only the query's largest coordinates by magnitude are checked. The angle between two vectors is at least the
    difference between their angles to any axis, which bounds each coordinate.
    """
    focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(queries, focus_dims, axis=1).clip(-1, 1))
    max_delta = np.arccos(thresholds)[:, None]
    lower = np.cos(np.minimum(angles + max_delta, np.pi))
    upper = np.cos(np.maximum(angles - max_delta, 0))
    values = items.T[focus_dims]
    return (
        (values >= lower[..., None] - _TOLERANCE)
        & (values <= upper[..., None] + _TOLERANCE)
    ).all(axis=1)


def _products(
    queries: _Vectors,
    rows: np.ndarray,
    items: _Vectors,
    columns: np.ndarray,
    integral: bool,
) -> np.ndarray:
    """Compute inner products. Large integer scores use Python ints, as doubles are exact only up to 2 ** 53."""
    if (
        not integral
        or queries.lengths[rows].max() * items.lengths[columns].max() < 2**52
    ):
        return (queries.floats[rows] @ items.floats[columns].T).astype(
            np.int64 if integral else np.float64
        )
    products = (
        queries.exact[rows].astype(object) @ items.exact[columns].astype(object).T
    )
    return products.clip(-(2**63), 2**63 - 1).astype(np.int64)


def _parts(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
