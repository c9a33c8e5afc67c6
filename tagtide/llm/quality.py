"""A k-nearest-neighbours classifier for document quality.

Texts are represented as weighted counts of hashed terms and projected into a low-dimensional space fitted by latent
semantic analysis (LSA; Deerwester et al., 1990) on the labelled examples. The example vectors are broadcast, and texts
are compared with all of them in blocks. A document's text is the only input to its score.
"""

import string
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tagtide.llm.arrays import (
    chunked_udf,
    flatten_byte_strings,
    mix64,
    offsets_to_row_indices,
    rows_to_bytes,
    utf8,
)
from tagtide.llm.words import Words
from tagtide.sinks.scratch import release, store

# Each word contributes three terms: the word itself, its shape and its length. It adds a repetition term for each of
# the few preceding words that it repeats.
_WORD_TERMS = 512
_SHAPE_TERMS = 480
_LENGTH_TERMS = 28
_ECHO_TERMS = 4
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _ECHO_TERMS
_REPEAT_DISTANCES = range(1, _ECHO_TERMS + 1)
# Votes are weighted by cosine similarity raised to this power, so that a few close examples of a rare kind are not
# outvoted by distant ones.
SIMILARITY_EXPONENT = 8

# Word shapes preserve punctuation and map every other byte to its character class.
_BYTE_CLASSES = np.minimum(np.arange(256, dtype=np.uint64), 128)
for _alike in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASSES[list(_alike.encode())] = ord(_alike[0])

# Latent vectors are scaled to this norm and rounded to integers. Their dot products are exact in float32, so a text's
# score does not depend on which block it is in.
_QUANTISATION_SCALE = 4000
_BLOCK_ROWS = 64
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN model holding the LSA projection and the labelled examples in the latent space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = 25,
        dimensions: int = 48,
        max_examples: int = 16_384,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "NeighbourClassifier":
        """Fit the classifier on documents with a label between 0 and 1.

        ``max_examples`` limits the model size, and therefore the data collected (2 kB per example) and broadcast. Above
        that limit, examples are sampled by id hash. Null ids and labels are ignored, multiple labels for an id are
        averaged, and an id with multiple texts contributes one example.
        """
        raw_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        texts = docs.select(col(id_column).alias("id"), utf8(text_column).alias("text"))
        mean_labels = (
            raw_labels.filter("label BETWEEN 0 AND 1")
            .groupBy("id")
            .agg(avg("label").alias("label"))
        )
        matched_labels = store(
            mean_labels.join(texts.select("id").distinct(), "id").withColumn(
                "draw", xxhash64("id") / 2.0**64
            )
        )
        # ``draw`` is uniform between -0.5 and 0.5, so only a small multiple of the sample size needs to be sorted.
        candidates = matched_labels.filter(
            col("draw") + 0.5
            <= (2 * max_examples + 100) / max(matched_labels.count(), 1)
        )
        sample = candidates.orderBy("draw", "id").limit(max_examples)

        def encode_term_weights(chunk: pa.Array) -> pa.Array:
            return rows_to_bytes(compute_term_weights(chunk).astype(np.float16))

        terms = chunked_udf(encode_term_weights, pa.binary(), _CHUNK_BYTES)(
            "text"
        ).alias("terms")
        rows = texts.join(broadcast(sample), "id").select("id", "label", terms)
        table = (
            rows.groupBy("id", "label")
            .agg(F.max("terms").alias("terms"))
            .toArrow()
            .sort_by("id")
        )
        release(matched_labels)
        weights = (
            flatten_byte_strings(table["terms"].combine_chunks())[0]
            .view(np.float16)
            .reshape(-1, NUM_TERMS)
        )
        blocks = np.array_split(weights, len(weights) // 1024 + 1)
        projection = _fit_lsa_projection(blocks, max(1, min(dimensions, len(weights))))
        examples = np.concatenate([_quantise(block @ projection) for block in blocks])
        return cls(projection, examples, table["label"].to_numpy(), neighbours)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Score each text as the similarity-weighted mean label of its ``neighbours`` nearest examples.

        Examples tied with the last neighbour are included. A text that is null, empty or has no positive cosine
        similarity to any example gets the mean of all labels. A model without examples scores every text 0.5.
        """
        broadcast_model = spark.sparkContext.broadcast(astuple(self))
        score_udf = chunked_udf(
            lambda texts: _score_by_neighbours(texts, *broadcast_model.value),
            pa.float64(),
            _CHUNK_BYTES,
        )
        return score_udf(utf8(text))

    def latent_vectors(self, texts: pa.Array) -> np.ndarray:
        return _quantise(compute_term_weights(texts) @ self.projection)

    def vote(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of binary texts."""
        return _score_by_neighbours(
            texts, self.projection, self.examples, self.labels, self.neighbours
        )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``sqrt(term count / word count)`` for each text and term.

    The square root makes a corrupted section stand out even when it is a small part of the text.
    """
    words = Words.of(*flatten_byte_strings(texts))
    text_idx = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()
    word_ends = words.starts + words.lengths - 1
    first, second, last = (
        _BYTE_CLASSES[words.data[pos]]
        for pos in (words.starts, np.minimum(words.starts + 1, word_ends), word_ends)
    )
    shapes = mix64(first << 16 | second << 8 | last)
    repeats = {
        lag: (hashes[lag:] == hashes[:-lag]) & (text_idx[lag:] == text_idx[:-lag])
        for lag in _REPEAT_DISTANCES
    }
    flat_indices = [
        text_idx * NUM_TERMS + (hashes % _WORD_TERMS).view(np.int64),
        text_idx * NUM_TERMS + _WORD_TERMS + (shapes % _SHAPE_TERMS).view(np.int64),
        text_idx * NUM_TERMS
        + _WORD_TERMS
        + _SHAPE_TERMS
        + np.minimum(words.lengths, _LENGTH_TERMS)
        - 1,
        *[
            text_idx[lag:][is_repeat] * NUM_TERMS + NUM_TERMS - lag
            for lag, is_repeat in repeats.items()
        ],
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS
    ).reshape(len(texts), NUM_TERMS)
    return np.sqrt(counts / np.maximum(np.diff(words.offsets), 1)[:, None])


def _score_by_neighbours(
    texts: pa.Array,
    projection: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    k: int,
) -> pa.Array:
    if not len(labels):
        return pa.array(np.full(len(texts), 0.5))
    vectors = _quantise(compute_term_weights(texts) @ projection)
    scores = np.full(len(texts), labels.mean())
    kth_idx = max(len(labels) - k, 0)
    for start in range(0, len(texts), _BLOCK_ROWS):
        similarities = vectors[start : start + _BLOCK_ROWS] @ examples.T
        cutoffs = np.maximum(
            np.partition(similarities, kth_idx, axis=1)[:, [kth_idx]], 1
        )
        rows, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoffs), len(labels)
        )
        weights = (
            similarities[rows, neighbour_idx].astype(np.float64)
            / _QUANTISATION_SCALE**2
        ) ** SIMILARITY_EXPONENT
        total_weight, weighted_sum = (
            np.bincount(rows, values, len(similarities))
            for values in (weights, weights * labels[neighbour_idx])
        )
        np.divide(
            weighted_sum,
            total_weight,
            out=scores[start : start + _BLOCK_ROWS],
            where=total_weight > 0,
        )
    return pa.array(scores)


def _fit_lsa_projection(blocks: list[np.ndarray], dimensions: int) -> np.ndarray:
    """Fit a projection combining IDF weights with the top right singular vectors of a term matrix given in blocks."""
    doc_freqs = sum(np.count_nonzero(block, axis=0) for block in blocks)
    idf = 1 + np.log((1 + sum(map(len, blocks))) / (1 + doc_freqs))
    _, eigenvectors = np.linalg.eigh(
        sum(
            rows.T @ rows for rows in (_normalise_rows(block * idf) for block in blocks)
        )
    )
    return idf[:, None] * eigenvectors[:, -dimensions:]


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
        :, None
    ]
    return vectors


def _quantise(vectors: np.ndarray) -> np.ndarray:
    return np.rint(_normalise_rows(vectors) * _QUANTISATION_SCALE).astype(np.float32)
