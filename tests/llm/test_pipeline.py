from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tagtide.llm.tables import read_corpus_table
from tagtide.sinks.scratch import store
from tests.llm.corpus import generate_text, replace_random_words

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SHARED_PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(60)} | {
    60: None,
    61: "",
    62: generate_text("long", 30_000),
    None: generate_text("no id", 90),
}
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_DOCS = {
    n: "$$$ ".join(generate_text(n, 100).split()) for n in range(100, 150)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: replace_random_words(CLEAN_DOCS[1], 2, 0)}
SHARED_PASSAGE_DOCS = {
    300: f"{generate_text(300, 80)}A{SHARED_PASSAGE}A",
    301: f"B{SHARED_PASSAGE}B{generate_text(301, 80)}",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    300: f"{generate_text(300, 80)}AA",
    301: f"BB{generate_text(301, 80)}",
}


def write_corpus(spark, output_dir, texts, labels):
    rows = [
        (doc_id, text, None, "somewhere", None if text is None else len(text))
        for doc_id, text in texts
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS kept", "2 AS score"
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items(),
        (2, CLEAN_DOCS[2]),
    ]
    labels = [(n, 1) for n in range(50)] + [(n, 0) for n in range(100, 140)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, corpus_dir
):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    schema = spark.createDataFrame([], DOCUMENT_SCHEMA).dtypes
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS,
            CLEAN_DOCS | SHARED_PASSAGE_DOCS,
            EXPECTED_DOCS,
        ],
    ):
        docs = store(stage(spark, docs.selectExpr("*", "1 AS kept"), corpus_dir))
        rows = docs.collect()
        assert docs.dtypes == schema
        assert {row.doc_id: row.text for row in rows} == expected
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


def test_packed_sequences_decode_to_cleaned_texts(spark, corpus_dir, tokenizer_dir):
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == {doc_id: text or "" for doc_id, text in EXPECTED_DOCS.items()}


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
