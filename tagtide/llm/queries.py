"""Reports that run the corpus operators over the full tables in a corpus directory."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
)

from tagtide.llm.arrays import utf8
from tagtide.llm.edit_fingerprints import EditMatcher, group_by_edit_distance
from tagtide.llm.license_templates import BASE_PHRASES
from tagtide.llm.licenses import scan_licenses
from tagtide.llm.minhash import ShingleMatcher, find_near_duplicate_groups
from tagtide.llm.packing import pack_documents
from tagtide.llm.quality import NeighbourClassifier
from tagtide.llm.repeats import remove_repeats
from tagtide.llm.segmentation import encode_n_best
from tagtide.llm.tables import read_corpus_table, read_texts
from tagtide.llm.top_k import top_inner_products
from tagtide.llm.url_rules import apply_url_rules, create_rule_table

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3
END_ID = 1
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``.

    Self-matches are excluded. Components are first quantized to ``floor(64 * x)``, so the scores are exact integers.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        "transform(embedding, x -> if(abs(x) < double('inf'), floor(64 * double(x)), NULL)) AS embedding",
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0),
        vectors,
        k,
        exclude_same_id=True,
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, base phrase positions, license labels and best match score."""
    scans = read_texts(spark, data_dir).select(
        "doc_id", scan_licenses("text").alias("scan")
    )
    matches = col("scan.matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(match_array: Column) -> Column:
        return array_join(array_sort(array_distinct(match_array["label"])), ",")

    return scans.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``held_out`` flag, quality ``score`` and ``predicted`` label."""
    score = train_quality_scorer(spark, data_dir)("text").alias("score")
    scored = read_texts(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of up to 2,048 tokens, replacing each piece's tokens with a checksum."""
    return build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL host and path, longest matching rule in ``URL_RULES``, and verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, byte and span counts for repeats of 200+ bytes, and a hash of the remainder."""
    docs = remove_repeats(
        read_texts(spark, data_dir), min_bytes=200, whole_characters=False
    )
    n_bytes = length(utf8("text")).cast("bigint")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's five-word shingle count, near-duplicate group, and whether deduplication keeps it."""
    groups = find_near_duplicate_groups(
        read_texts(spark, data_dir), ShingleMatcher(threshold)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def edited_copies(spark: SparkSession, data_dir: str, max_edits: int = 8) -> DataFrame:
    """Return each document's edit fingerprint, edit-distance group, and whether deduplication keeps it."""
    groups = group_by_edit_distance(read_texts(spark, data_dir), EditMatcher(max_edits))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("group_id")))


def best_segmentations(
    spark: SparkSession, data_dir: str, n: int = 3, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``n`` best segmentations with their ``rank``, score, piece ids and round-trip flag."""
    model_path = _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    encoded = read_texts(spark, data_dir).select(
        "doc_id", posexplode_outer(encode_n_best("text", model_path, n))
    )
    return encoded.selectExpr(
        "doc_id", "pos + 1 AS rank", "bigint(size(col.ids)) AS n_pieces", "col.*"
    )


REPORTS = (
    embedding_neighbours,
    license_labels,
    quality_scores,
    packed_pieces,
    url_verdicts,
    repeated_passages,
    near_duplicates,
    edited_copies,
    best_segmentations,
)


def train_quality_scorer(
    spark: SparkSession, data_dir: str
) -> Callable[[Column | str], Column]:
    """Train on the labelled documents outside the holdout set and return a function that scores a text column."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = NeighbourClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
    return lambda text: model.score(spark, text)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack_documents`` with the byte-level tokenizer and add ``ids_crc32``, the CRC-32 of each piece's tokens."""
    pieces = pack_documents(
        docs, _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), END_ID
    )
    return pieces.select(
        *pieces.columns[:3], crc32("token_ids").alias("ids_crc32"), *pieces.columns[3:]
    )


def _is_held_out() -> Column:
    """Return a predicate that selects a deterministic 20% holdout set by the CRC-32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)
