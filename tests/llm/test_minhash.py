import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagtide.llm.arrays import flatten_byte_strings
from tagtide.llm.minhash import (
    ShingleMatcher,
    drop_near_duplicates,
    least_agreeing,
    find_near_duplicate_groups,
)
from tagtide.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_bytes,
    to_multiset,
    connected_components,
    documents,
    generate_text,
    replace_random_words,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows, threshold_pct):
    shingle_sets = [(doc_id, set(map(hash, shingles(text)))) for doc_id, text in rows]
    valid_sets = [
        (doc_id, hashes)
        for doc_id, hashes in shingle_sets
        if hashes and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(valid_sets, 2)
        if 100 * (overlap := len(first & second))
        >= threshold_pct * (len(first) + len(second) - overlap)
    ]
    groups = connected_components([doc_id for doc_id, _ in rows], edges)
    return [(doc_id, len(hashes), groups[doc_id]) for doc_id, hashes in shingle_sets]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_pruning_bounds_match_beta_posterior():
    rates = np.linspace(0, 1, 200_001)

    def posterior_tail_mass(num_matches):
        density = rates**num_matches * (1 - rates) ** (64 - num_matches)
        return density[rates >= 0.8].sum() / density.sum()

    min_matches = least_agreeing(64, 0.8, 1e-3)
    assert (
        posterior_tail_mass(min_matches - 1) < 1e-3 <= posterior_tail_mass(min_matches)
    )


@pytest.mark.parametrize("similarity, least, most", [(0.8, 0.99, 1), (0.5, 0, 0.001)])
def test_screening_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, least, most
):
    candidates = (np.random.default_rng(0).random((20_000, 256)) >= similarity).astype(
        np.uint8
    )
    retained = ShingleMatcher(0.8, miss_probability=0.01).screen(
        np.zeros(256, np.uint8), candidates
    )
    assert least <= len(retained) / len(candidates) <= most


def test_signatures_behave_as_independent_hashes_with_full_recall_at_threshold():
    matcher, num_pairs = ShingleMatcher(0.85), 10_000
    texts = as_bytes(
        [
            make_numbered_words(30 * i, 30 * i + num_words)
            for num_words in (24, 21)
            for i in range(num_pairs)
        ]
    )
    first, second = flatten_byte_strings(matcher.sketch_chunk(texts).field("sketch"))[
        0
    ].reshape(2, num_pairs, -1)
    match_counts = (first == second).sum(axis=1)
    match_rate = 0.85 + 0.15 / 256
    assert match_counts.mean() == pytest.approx(256 * match_rate, abs=0.3)
    assert match_counts.var() == pytest.approx(
        256 * match_rate * (1 - match_rate), rel=0.1
    )
    bands = (first == second)[:, : matcher.bands * matcher.band_bytes].reshape(
        num_pairs, matcher.bands, -1
    )
    assert bands.all(axis=2).any(axis=1).all()
    assert len(matcher.screen(np.zeros(256, np.uint8), first ^ second)) == num_pairs


def test_handles_edge_cases_exact_threshold_and_transitive_matches(spark):
    long_text = generate_text("long", 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        "É a b c d e",
        "é a b c d e",
        long_text,
        replace_random_words(long_text, 9, 0),
    ]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 84/100 is just below it.
    texts += [
        make_numbered_words(0, 24),
        make_numbered_words(0, 21),
        make_numbered_words(100, 204),
        make_numbered_words(100, 188),
    ]
    chain = [
        make_numbered_words(1000 + 6 * step, 1104 + 6 * step) for step in range(40)
    ]
    random.Random(0).shuffle(chain)
    rows = [
        *enumerate(texts + chain),
        (None, long_text),
        (500, generate_text(1, 40)),
        (500, generate_text(1, 40)),
        (500, generate_text(2, 40)),
    ]
    rows.append((501, generate_text(2, 40)))
    docs = documents(spark, rows, "id", "handle", "group", "n_shingles", "component_id")
    assert to_multiset(
        find_near_duplicate_groups(docs, ShingleMatcher(0.85)).collect()
    ) == to_multiset(brute_force_clusters(rows, 85))


def test_tiling_preserves_large_groups(spark):
    original = generate_text("original", 150)
    template = generate_text("template", 100)
    texts = [
        replace_random_words(original, 1 + seed % 4, seed) for seed in range(240)
    ] + [original] * 100
    texts += [
        replace_random_words(text, 2, 1000 + seed)
        for seed, text in enumerate(texts[:80])
    ]
    texts += [f"{template} {generate_text(seed, 5 + seed % 40)}" for seed in range(100)]
    rows = list(enumerate(reversed(texts)))
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows), tile_rows=16).collect()
    ) == to_multiset(brute_force_clusters(rows, 80))


def test_prunes_documents_sharing_only_boilerplate(spark):
    template = generate_text("template", 104)
    rows = [
        (n, f"{template} {make_numbered_words(100 * n, 100 * n + num_unique)}")
        for n, num_unique in enumerate([0, 25, 26, 60])
    ]
    texts = documents(spark, rows).select(
        col("doc_id").alias("handle"), col("text").cast("binary")
    )
    assert to_multiset(ShingleMatcher(0.8).hopeless(texts).collect()) == to_multiset(
        [(2,), (3,)]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    expected = [
        (1, replace_random_words(text, 1, 0)),
        (4, other),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs = documents(
        spark,
        [(2, text), (3, text), (3, text), (4, other), (4, "short"), *expected],
        "id",
        "row",
    )
    assert to_multiset(drop_near_duplicates(docs).collect()) == to_multiset(
        (*row, "extra", "extra") for row in expected
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_groups(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, size, group, doc_id == group)
        for doc_id, size, group in brute_force_clusters(sample_texts, 85)
    ]
    assert to_multiset(near_duplicates(spark, sample_dir).collect()) == to_multiset(
        expected
    )
