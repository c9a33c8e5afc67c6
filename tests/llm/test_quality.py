import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagtide.llm.quality import SIMILARITY_EXPONENT, NeighbourClassifier
from tagtide.llm.queries import quality_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def spoilt(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 80).split()
    return [" ".join(words[:1] * 80), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, spoilt(n) if n < 45 else generate_text(n, 80)) for n in range(150)]
    labels = [(n, int(n >= 45)) for n in range(150)] + [
        (None, 0),
        (3, None),
        (4, 0),
        (999, 1),
    ]
    docs = documents(
        spark, [*rows, *rows[:5], (None, "no id")], "id", "label", "terms", "quality"
    )
    return docs, spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return NeighbourClassifier.fit(*training, neighbours=9)


def scores(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        score
        for _, score in sorted(
            docs.select("doc_id", model.score(spark, "text")).collect()
        )
    ]


def test_fit_uses_one_example_per_labelled_document_up_to_max_examples(training, model):
    assert len(model.labels) == 150
    assert len(NeighbourClassifier.fit(*training, max_examples=40).labels) == 40


def test_blockwise_voting_matches_brute_force_knn(model):
    texts = as_bytes([f"{generate_text(n, n)} {spoilt(n)}" for n in range(1, 150)])
    expected = []
    for vector in model.latent_vectors(texts).astype(np.int64):
        cosines = model.examples.astype(np.int64) @ vector
        is_neighbour = cosines >= sorted(cosines)[-9]
        expected.append(
            np.average(
                model.labels[is_neighbour],
                weights=cosines[is_neighbour] ** float(SIMILARITY_EXPONENT),
            )
        )
    assert model.vote(texts).to_pylist() == pytest.approx(expected)


def test_scores_unseen_and_edge_case_texts(spark, model):
    results = scores(
        spark,
        model,
        [
            *map(spoilt, range(300, 303)),
            generate_text("new", 50),
            generate_text("long", 200_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert results[:7] == pytest.approx([0, 0, 0, 1, 1, 0.7, 0.7])
    assert all(0 <= score <= 1 for score in results)


def test_empty_labels_and_empty_input(spark, training, model):
    untrained = NeighbourClassifier.fit(
        training[0], spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert scores(spark, untrained, ["some text", None]) == [0.5, 0.5]
    assert scores(spark, model, []) == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    results = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in results.items()
    )
    assert (
        np.mean(
            [
                results[doc_id].predicted == true_labels[doc_id]
                for doc_id in true_labels
                if results[doc_id].held_out
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        1 - true_labels[doc_id] if results[doc_id].held_out else true_labels[doc_id]
        for doc_id in true_labels
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == results
