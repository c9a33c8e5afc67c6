import hashlib
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.queries import repeated_passages
from tagtide.llm.repeats import remove_repeats
from tagtide.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text


def brute_force_repeats(rows, length):
    """Yield the expected ``(doc_id, spans, kept)`` by counting every substring of ``length`` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(data[offset : offset + length])
        for data in texts
        for offset in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if hash_counts[hash(data[offset : offset + length])] > 1:
                mask[offset : offset + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def run_repeat_removal(docs, length, **options):
    rows = remove_repeats(docs, length, whole_characters=False, **options).collect()
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=9), st.integers(1, 60)),
        min_size=1,
        max_size=6,
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = "".join(pattern * repetitions for pattern, repetitions in runs).encode() * 2
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_edge_case_rows_and_boundaries_match_brute_force(spark):
    passage, short_passage, split_passage = (
        generate_text(seed, 80).encode("ascii", "ignore").decode() for seed in "abc"
    )
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"],
        *[f"{delimiter}{short_passage[:199]}{delimiter}" for delimiter in "12"],
        *[split_passage[:150], split_passage[150:300], split_passage[:300]],
        f"{generate_text(1, 60)} between {generate_text(1, 60)}",
        "xy" * 100 + "x",
        "pq" * 101,
        long_text,
        f"{long_text[59_000:62_000]} {generate_text(2, 40)} {long_text[-200:]}",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(3, 90)),
        (None, generate_text(4, 90) + passage),
        (0, generate_text(5, 50)),
    ]
    rows += [(99, generate_text(6, 70))] * 3
    docs = documents(spark, rows, "kept", "spans", "row", "key_a", "start", "a.b")
    assert run_repeat_removal(docs, 200) == to_multiset(brute_force_repeats(rows, 200))


def test_skewed_buckets_are_repartitioned_without_data_loss(spark):
    rng = random.Random(0)
    shared_passages = [generate_text(f"shared {size}", size) for size in (3, 5, 6, 12)]
    padding = ["".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(800)]
    rows = [
        (n, padding[n] + rng.choice(shared_passages) + padding[-n]) for n in range(400)
    ]
    rows += [(n, generate_text("copy", 30)) for n in range(400, 600)] + [
        (600, "z" * 20_000)
    ]
    assert run_repeat_removal(
        documents(spark, rows), 40, bucket_bytes=2000
    ) == to_multiset(brute_force_repeats(rows, 40))


def test_preserves_character_boundaries_and_extra_columns(spark):
    passage = generate_text(7, 60)
    docs = documents(
        spark, [(1, f"Aä{passage}éB"), (2, f"CĤ{passage}èD"), (3, "clean")], "row"
    )
    assert to_multiset(
        remove_repeats(docs).select("doc_id", "row", "kept").collect()
    ) == to_multiset([(1, "extra", "AB"), (2, "extra", "CD"), (3, "extra", "clean")])


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(documents(spark, []), 200) == to_multiset([])


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            sample_texts, brute_force_repeats(sample_texts, 200)
        )
    ]
    assert to_multiset(repeated_passages(spark, sample_dir).collect()) == to_multiset(
        expected
    )
