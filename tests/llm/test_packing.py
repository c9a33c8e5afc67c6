import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm.packing import balance_steps, pack_documents, pack_tiers
from tagtide.llm.queries import packed_pieces
from tagtide.llm.token_ids import TokenEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, documents, generate_text

FRAGMENTS = [
    *"ab1'.,\n\t\x1c\x85\xa0\u2003\u3000é語<",
    " ",
    " ",
    "  ",
    "'s",
    "'ll",
    "The",
    "<|endoftext|>",
]


@cache
def encoders(file):
    return Tokenizer.from_file(file), TokenEncoder(
        Path(file).read_text(encoding="utf-8")
    )


def encode_text(tokenizer_dir, text):
    tokenizer, _ = encoders(f"{tokenizer_dir}/byte_bpe_50k.json")
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def check_sequence_lengths(pieces):
    """Assert that each sequence's pieces are non-empty and contiguous, and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id, piece.window]
            and piece.length > 0
        )
        lengths[piece.sequence_id, piece.window] += piece.length
    return lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_tokenizer(tokenizer_dir, name, texts):
    tokenizer, encoder = encoders(f"{tokenizer_dir}/{name}")
    ids, offsets = encoder.encode(as_bytes(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_assigns_tiers_by_length_and_fills_gaps_with_short_documents():
    sequences = pack_tiers(np.array([13, 3, 6, 2, 4, 16 + 4]), tiers=(4, 8, 16))
    assert [
        (sequence.window, [(piece.doc, piece.length) for piece in sequence.pieces])
        for sequence in sequences
    ] == [
        (16, [(5, 16)]),
        (16, [(0, 13), (1, 3)]),
        (8, [(2, 6), (3, 2)]),
        (4, [(5, 4)]),
        (4, [(4, 4)]),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 100), max_size=40),
    st.sets(st.integers(1, 40), min_size=1, max_size=3),
)
def test_every_token_is_packed_once_into_full_windows(lengths, tiers):
    sequences = pack_tiers(np.array(lengths, np.int64), list(tiers))
    packed = [
        (piece.doc, piece.start + n)
        for sequence in sequences
        for piece in sequence.pieces
        for n in range(piece.length)
    ]
    assert sorted(packed) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(
        sum(piece.length for piece in sequence.pieces) == sequence.window
        for sequence in sequences[:-1]
    )


def test_steps_balance_load_across_devices():
    lengths = np.random.default_rng(0).lognormal(6, 1, 5000).astype(np.int64) + 1
    busy_time = idle_time = 0
    for step in balance_steps(pack_tiers(lengths, (512, 1024, 2048)), 2048, devices=8):
        assert len({sequence.window for _, sequence in step}) == 1
        costs = np.bincount(
            [device for device, _ in step], [sequence.cost for _, sequence in step], 8
        )
        busy_time = busy_time + costs.sum()
        idle_time = idle_time + (costs.max() - costs).sum()
    assert idle_time < 0.01 * busy_time


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_text(0, 40_000)),
        (51, "twice"),
        (51, "twice"),
    ]
    docs = documents(spark, rows, "id", "start", "token_ids")
    pieces = pack_documents(
        docs, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=1, shard_bytes=100_000
    ).collect()
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(np.frombuffer(piece.token_ids, "<u4"), piece.start)
    )
    encoded_docs = [(doc_id, encode_text(tokenizer_dir, text)) for doc_id, text in rows]
    assert packed == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in encoded_docs
        for pos, token in enumerate(ids)
    )
    assert (
        sum(
            length != window
            for (_, window), length in check_sequence_lengths(pieces).items()
        )
        <= 3
    )


def test_packs_multiple_shards_per_task(spark, tokenizer_dir):
    rows = [(n, generate_text(n, 200)) for n in range(600)]
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    pieces = pack_documents(
        documents(spark, rows), file, end_id=1, shard_bytes=30_000
    ).collect()
    packed = b"".join(piece.token_ids for piece in sorted(pieces))
    assert packed == b"".join(
        encode_text(tokenizer_dir, text).tobytes() for _, text in rows
    )
    assert (
        sum(
            length != window
            for (_, window), length in check_sequence_lengths(pieces).items()
        )
        <= 8
    )
    assert len({(piece.step_id, piece.window) for piece in pieces}) == len(
        {piece.step_id for piece in pieces}
    )


def test_empty_input(spark, tokenizer_dir):
    assert (
        pack_documents(
            documents(spark, []), f"{tokenizer_dir}/byte_bpe_50k.json", end_id=1
        ).collect()
        == []
    )


def test_packs_sample_corpus_losslessly_with_low_padding(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    tokens_by_doc = {
        doc_id: encode_text(tokenizer_dir, text) for doc_id, text in sample_texts
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sum(window for _, window in check_sequence_lengths(pieces))
        < 1.005 * packed_counts.total()
    )
