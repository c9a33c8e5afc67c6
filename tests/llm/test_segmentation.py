from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline
from sentencepiece import SentencePieceProcessor

from tagtide.llm.queries import best_segmentations
from tagtide.llm.segmentation import Segmenter, decode_pieces, encode_n_best
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_bytes,
    to_multiset,
    documents,
    generate_text,
)

N_BEST = 6


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@cache
def loaded(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    normal_ids = [
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    ]
    return (
        model,
        {model.id_to_piece(n): n for n in normal_ids},
        min(map(model.get_score, normal_ids)) - 10,
    )


@cache
def segmenter(model_file):
    return Segmenter(Path(model_file).read_bytes(), N_BEST)


def reference_n_best(model_file, text, n):
    """Return the ``n`` best segmentations as ``(score, ids)``, keeping the top ``n`` for each prefix."""
    model, vocab, unknown_score = loaded(model_file)
    text, best = model.normalize(text), [[(0.0, ())]]
    for end in range(1, len(text) + 1):
        pieces = [
            (start, vocab[text[start:end]])
            for start in range(end)
            if text[start:end] in vocab
        ]
        candidates = [
            (score + model.get_score(p), (*ids, p))
            for start, p in pieces
            for score, ids in best[start]
        ]
        if text[end - 1] not in vocab:
            byte_ids = [
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[end - 1].encode()
            ]
            candidates += [
                (score + unknown_score, (*ids, *byte_ids))
                for score, ids in best[end - 1]
            ]
        best.append(sorted(candidates, reverse=True)[:n])
    return best[-1]


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.text("the in.aé\n🜁 ", max_size=9), min_size=1, max_size=4))
def test_short_texts_match_exhaustive_search(model_file, texts):
    for text, actual in zip(
        texts, segmenter(model_file).encode(as_bytes(texts)).to_pylist()
    ):
        all_segmentations = reference_n_best(model_file, text, 10**6)
        assert [seg["score"] for seg in actual] == [
            score for score, _ in all_segmentations[:N_BEST]
        ]
        assert len(
            {(seg["score"], tuple(seg["ids"])) for seg in actual}
            & set(all_segmentations)
        ) == len(actual)


@pytest.mark.parametrize(
    "text",
    [generate_text(0, 60), "the same word " * 20, "a" * 200, "=" * 150 + " " * 40],
)
def test_long_texts_and_ties_match_reference_scores(model_file, text):
    (actual,) = segmenter(model_file).encode(as_bytes([text])).to_pylist()
    assert [seg["score"] for seg in actual] == [
        score for score, _ in reference_n_best(model_file, text, N_BEST)
    ]
    assert len({tuple(seg["ids"]) for seg in actual}) == N_BEST
    model = loaded(model_file)[0]
    assert all(sum(map(model.get_score, seg["ids"])) == seg["score"] for seg in actual)


@pytest.mark.parametrize(
    "text",
    [
        "Segmentation of ordinary words,\nwith naïve guesses.",
        "unbelievably",
        generate_text(2, 12),
    ],
)
def test_matches_sentencepiece_n_best_in_unigram_mode(model_file, text):
    # Appending these bytes to a serialised model sets the trainer spec's model type to "unigram".
    unigram_proto = Path(model_file).read_bytes() + bytes([0x12, 0x02, 0x18, 0x01])
    model = SentencePieceProcessor(model_proto=unigram_proto)
    (actual,) = Segmenter(unigram_proto, N_BEST).encode(as_bytes([text])).to_pylist()
    assert [seg["ids"] for seg in actual] == model.nbest_encode(text, nbest_size=N_BEST)


def test_segmentations_decode_to_original_text(spark, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        generate_text(1, 100_000),
        "語" * 20_000 + "end",
    ]
    encoded_df = documents(spark, list(enumerate(texts))).select(
        "text", inline(encode_n_best("text", model_file, 2))
    )
    rows = encoded_df.withColumn("decoded", decode_pieces("ids", model_file)).collect()
    assert to_multiset([row.text] for row in rows) == to_multiset(
        [text] for text in texts for _ in range(2 if text else 1)
    )
    assert all(
        row.decoded == loaded(model_file)[0].decode(row.ids) == (row.text or "")
        for row in rows
    )


def test_flags_text_that_fails_round_trip(model_file):
    actual = (
        segmenter(model_file).encode(as_bytes(["a b", "a\u2581b", None])).to_pylist()
    )
    assert [
        {seg["round_trip"] for seg in segmentations} for segmentations in actual
    ] == [{True}, {False}, {True}]


def test_decodes_edge_case_id_lists(spark, model_file):
    model = loaded(model_file)[0]
    id_lists = [
        None,
        [],
        [1, *model.encode("two words"), 2],
        [None, -1, 10**6],
        [model.piece_to_id("<0xC3>")],
    ]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded = [
        text
        for _, text in sorted(
            ids_df.select("n", decode_pieces("ids", model_file)).collect()
        )
    ]
    assert decoded == [None, "", "two words", model.decode([0, 0, 0]), "\ufffd"]


def test_empty_input_returns_no_rows(spark, model_file):
    assert (
        documents(spark, []).select(encode_n_best("text", model_file)).collect() == []
    )


def test_sample_corpus_segmentations_are_lossless_ranked_and_unique(
    spark, sample_dir, sample_texts
):
    rows = best_segmentations(spark, sample_dir).collect()
    scores = {(row.doc_id, row["rank"]): row.score for row in rows}
    assert all(row.round_trip for row in rows)
    assert {doc_id for doc_id, rank in scores if rank == 1} == {
        doc_id for doc_id, _ in sample_texts
    }
    assert all(
        score <= scores[doc_id, rank - 1]
        for (doc_id, rank), score in scores.items()
        if rank > 1
    )
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == len(rows)
