import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tagtide.llm.arrays import to_code_points
from tagtide.llm.edit_fingerprints import (
    EditMatcher,
    group_by_edit_distance,
    is_within_edit_distance,
)
from tagtide.llm.queries import edited_copies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_bytes,
    to_multiset,
    connected_components,
    documents,
    generate_text,
)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "#"), (1, ""), (1, "語")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(deadline=None, max_examples=1000, database=None)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 7))
def test_is_within_edit_distance_matches_reference(first, second, limit):
    assert is_within_edit_distance(
        to_code_points(first), to_code_points(second), limit
    ) == (edit_distance(first, second) <= limit)


def test_fingerprint_is_independent_of_other_texts_in_chunk():
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 500), generate_text(1, 20)]
    matcher = EditMatcher()
    unbatched = [
        matcher.fingerprint_chunk(as_bytes([text]))[0].as_py() for text in texts
    ]
    assert matcher.fingerprint_chunk(as_bytes(texts)).to_pylist() == unbatched
    assert unbatched[0] == unbatched[1] == bytes(len(unbatched[-1]))
    assert len(set(unbatched)) == len(texts) - 1


def test_similarity_decreases_with_edits_anywhere_in_long_text(spark):
    text = generate_text(0, 8000)
    other = generate_text(1, 8000)
    matcher = EditMatcher()
    middle = len(text) // 2
    candidates = [
        text,
        f"shifted {text}",
        apply_random_edits(text, 40, 0),
        text[:middle] + other[middle:],
        other,
        None,
    ]
    comparison_df = spark.range(1).select(
        matcher.compare(*[lit(value).cast("string") for value in (text, *candidates)])
    )
    fingerprint, results = comparison_df.first()[0]
    assert fingerprint == results[0].fingerprint
    same, shifted, scattered, half, unrelated, empty = (
        similarity for _, similarity, _ in results
    )
    assert (
        same == 1
        and shifted > 0.95
        and scattered > 0.8
        and 0.4 < half < 0.75
        and unrelated < 0.3
        and empty < 0.1
    )
    assert [is_match for *_, is_match in results] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_groups_only_near_duplicates(spark):
    originals = [generate_text(seed, 400) for seed in range(100)]
    rows = list(enumerate(originals))
    rows += [
        (1000 + n, apply_random_edits(text, 1 + n % 8, n))
        for n, text in enumerate(originals)
    ]
    rows += [(2000 + n, text + "#" * 20) for n, text in enumerate(originals)]
    rows += [(3000 + n, apply_random_edits(originals[0], 2, n)) for n in range(150)]
    groups = {
        row.doc_id: row.group_id
        for row in group_by_edit_distance(
            documents(spark, rows), tile_rows=64
        ).collect()
    }
    assert np.mean([groups[1000 + n] == n for n in range(100)]) >= 0.95
    assert all(groups[n] == n and groups[1000 + n] in (n, 1000 + n) for n in range(100))
    assert all(groups[n] == n for n in range(2000, 2100))
    assert {groups[3000 + n] for n in range(150)} == {0}


def test_edited_copies_matches_brute_force_groups(spark, sample_texts, tmp_path):
    rows = [(doc_id, text) for doc_id, text in sample_texts if len(text or "") >= 200]
    rows += [
        (-1 - n, apply_random_edits(text, 1 + n % 4, n))
        for n, (_, text) in enumerate(rows[::5])
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {doc_id: to_code_points(text) for doc_id, text in rows}
    candidate_pairs = [
        (a, b)
        for a, b in combinations(texts, 2)
        if abs(len(texts[a]) - len(texts[b])) <= 8
    ]
    groups = connected_components(
        texts,
        [
            (a, b)
            for a, b in candidate_pairs
            if is_within_edit_distance(texts[a], texts[b], 8)
        ],
    )
    result_df = edited_copies(spark, str(tmp_path)).drop("fingerprint")
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, group, doc_id == group) for doc_id, group in groups.items()
    )


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "some text"),
        (3, "some text"),
        (4, "some text"),
        (None, "some text"),
    ]
    result_df = group_by_edit_distance(
        documents(spark, rows, "id", "sketch", "group_id")
    ).select("doc_id", "group_id")
    assert to_multiset(result_df.collect()) == to_multiset(
        [(1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (None, None)]
    )


def test_empty_input(spark):
    assert group_by_edit_distance(documents(spark, [])).collect() == []
