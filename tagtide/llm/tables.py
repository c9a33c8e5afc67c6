"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.tables import repartition_small_scan

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, text`` for all documents, with enough partitions to use every core."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
