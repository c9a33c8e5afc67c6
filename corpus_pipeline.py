"""From raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages but the last return
only the columns of ``documents``. Null text is treated as an empty string, and empty input produces empty output.

Stage order matters. Quality filtering runs first, so that a low-quality document cannot be chosen to represent a
near-duplicate cluster. Document deduplication runs before substring deduplication, which would otherwise remove the
text of both a document and its duplicate.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tagtide.llm.minhash import ShingleMatcher, drop_near_duplicates
from tagtide.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_scorer,
    build_training_pieces,
)
from tagtide.llm.repeats import remove_repeats
from tagtide.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tagtide.session import build_session
from tagtide.sinks.scratch import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return docs.select(*DOCUMENT_COLUMNS).filter(
        train_quality_scorer(spark, sf_dir)("text") >= QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their five-word shingles, keeping the lowest ID per cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), ShingleMatcher(threshold=0.8, words=5)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes. Documents without any are left unchanged."""
    has_removed_spans = size("removed_spans") > 0
    updates = {"text": col("kept"), "n_chars": length("kept")}
    deduplicated = remove_repeats(docs.select(*DOCUMENT_COLUMNS), min_bytes=200)
    updated = deduplicated.withColumns(
        {
            name: when(has_removed_spans, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
    return updated.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences of up to 2,048 tokens, returning one row per piece with its tokens."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), replacing=[docs])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
