import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagtide.llm.queries import embedding_neighbours
from tagtide.llm.top_k import feasible_by_coordinates, top_inner_products
from tests.llm.corpus import to_multiset


def brute_force_top_k(queries, items, k, exclude_same_id):
    for query_id, query in queries:
        scored = [
            (sum(a * b for a, b in zip_longest(query, item, fillvalue=0)), item_id)
            for item_id, item in items
            if not (exclude_same_id and item_id == query_id)
        ]
        for rank, (score, item_id) in enumerate(
            sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, item_id, score


def table(spark, rows, element_type="bigint"):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors_df.selectExpr(
        "*", "'extra' AS id", "'extra' AS row", "'extra' AS score"
    )


def generate_clustered_vectors(count):
    """Generate vectors clustered around a few directions, with norms spanning two orders of magnitude."""
    rng = np.random.default_rng(0)
    directions = (
        rng.normal(size=(6, 8))[rng.integers(6, size=count)]
        + rng.normal(size=(count, 8)) / 5
    )
    return list(
        enumerate(
            (directions * rng.choice([1, 5, 30, 95, 100], (count, 1)))
            .astype(int)
            .tolist()
        )
    )


def test_coordinate_pruning_is_selective_without_false_negatives():
    vectors = np.random.default_rng(1).normal(size=(2000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    feasible = feasible_by_coordinates(vectors[:50], np.full(50, 0.9), vectors)
    assert feasible[vectors[:50] @ vectors.T >= 0.9].all()
    assert feasible.mean() < 0.1


@pytest.mark.parametrize("block_rows, shelf_rows", [(4096, 16_384), (40, 300)])
def test_results_are_exact_regardless_of_partitioning(spark, block_rows, shelf_rows):
    items = generate_clustered_vectors(5000) + [(n, [7] * 8) for n in range(5000, 6500)]
    queries = items[::61]
    result_df = top_inner_products(
        table(spark, queries),
        table(spark, items),
        5,
        True,
        block_rows=block_rows,
        shelf_rows=shelf_rows,
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k(queries, items, 5, True)
    )


@pytest.mark.parametrize("k", [2, 20])
def test_handles_ties_zeros_negatives_and_edge_case_rows(spark, k):
    valid = [
        (1, [0, 0]),
        (2, [1, 1]),
        (3, [1, 1]),
        (3, [1, 1]),
        (4, [-5, -5]),
        (5, []),
        (6, [2]),
        (7, [0, 2, 9]),
    ]
    valid += [(8, [2**31 + 1, 3]), (9, [2**31 + 1, 2])]
    vectors_df = table(spark, [*valid, (10, None), (11, [1, None]), (None, [1, 1])])
    result_df = top_inner_products(
        vectors_df, vectors_df, k, exclude_same_id=True, shelf_rows=4
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k(valid, valid, k, True)
    )


def test_supports_floats_and_drops_non_finite_vectors(spark):
    valid = [(1, [0.5, -0.25]), (2, [1.5, 2.0]), (3, [-1.0, 0.125])]
    vectors_df = table(
        spark, [*valid, (4, [math.nan, 1.0]), (5, [-math.inf, 1.0])], "float"
    )
    assert to_multiset(
        top_inner_products(vectors_df, vectors_df, 2).collect()
    ) == to_multiset(brute_force_top_k(valid, valid, 2, False))


def test_empty_queries_or_items_return_no_rows(spark):
    empty_df = table(spark, [])
    non_empty_df = table(spark, [(1, [1])])
    assert (
        top_inner_products(empty_df, non_empty_df, 3).collect()
        == top_inner_products(non_empty_df, empty_df, 3).collect()
        == []
    )


def test_sample_neighbours_ignore_invalid_embeddings(spark, sample_dir, tmp_path):
    sample_table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid_table = pa.table(
        [[-20, -40, -60, -80], [None, [None], [math.nan], [math.inf]]],
        schema=sample_table.schema,
    )
    pq.write_table(
        pa.concat_tables([sample_table, invalid_table]), tmp_path / "embeddings.parquet"
    )
    items = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in sample_table.to_pylist()
    ]
    expected = brute_force_top_k(
        [item for item in items if item[0] % 20 == 0], items, 20, True
    )
    assert to_multiset(
        embedding_neighbours(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)
