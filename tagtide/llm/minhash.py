"""Near-duplicate detection by Jaccard similarity of word shingles, with sequential Bayesian verification.

MinHash banding generates candidate pairs. Their signatures are then compared one batch of hashes at a time, and a pair
is pruned as soon as the posterior probability that it reaches the threshold is negligible (BayesLSH-Lite; Satuluri and
Parthasarathy, 2012). The remaining pairs are verified on their full shingle sets, so there are no false positives.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from tagtide.llm.arrays import (
    chunked_udf,
    flatten_byte_strings,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    rows_to_bytes,
    utf8,
)
from tagtide.llm.linking import (
    TILE_ROWS,
    Matcher,
    build_keyed_texts,
    find_duplicate_groups,
)
from tagtide.llm.words import Words, lower_ascii
from tagtide.operators.joins import broadcast_if_small
from tagtide.sinks.scratch import store

HASHES_PER_BATCH = 32
_MIN_BATCHES = 8
_CHUNK_BYTES = 1 << 19
_SKETCH_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("digest", pa.binary()), ("sketch", pa.binary())]
)


class ShingleMatcher(Matcher):
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``words`` consecutive words with ASCII letters lowercased. A text with fewer words is a single shingle,
    and a text without words has no shingles and matches nothing. Banding and pruning each have a false negative rate of
    at most about half of ``miss_probability``, which determines the number of hashes.
    """

    band_bytes = 6

    def __init__(
        self, threshold: float = 0.8, words: int = 5, miss_probability: float = 1e-6
    ) -> None:
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and words > 0):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and words must be positive"
            )
        self.words = words
        self.shared, self.of = Fraction(str(threshold)).as_integer_ratio()
        # Signatures keep only one byte per hash, so account for chance collisions.
        match_rate = min(threshold + (1 - threshold) / 256, 0.999)
        self.bands = math.ceil(
            math.log(miss_probability / 2) / math.log1p(-(match_rate**self.band_bytes))
        )
        num_batches = max(
            _MIN_BATCHES, math.ceil(self.bands * self.band_bytes / HASHES_PER_BATCH)
        )
        self.least_agreeing = [
            least_agreeing(
                HASHES_PER_BATCH * (batch + 1),
                match_rate,
                miss_probability / 2 / num_batches,
            )
            for batch in range(num_batches)
        ]
        self._multipliers = (
            mix64(
                np.arange(1, num_batches * HASHES_PER_BATCH + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )

    def sketch(self, text: Column) -> Column:
        """Compute an ``n_shingles, digest, sketch`` struct from a binary text column.

        The digest identifies the shingle set and is null if the set is empty.
        """
        return chunked_udf(self.sketch_chunk, _SKETCH_TYPE, _CHUNK_BYTES)(text)

    def sketch_chunk(self, texts: pa.Array) -> pa.Array:
        """Sketch an Arrow array of texts. Each hash function multiplies the shingle hashes by an odd constant."""
        shingle_sets = self._hashed_sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.zeros((len(shingle_sets), len(self._multipliers)), np.uint64)
        permuted = np.empty_like(shingles)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
                for factor in self._multipliers
            ]
        )
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, rows_to_bytes(mix64(min_hashes).astype(np.uint8))],
            _SKETCH_TYPE.names,
        )

    def screen(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(other_sketches))
        match_counts = np.zeros(len(other_sketches), np.int64)
        for batch, min_matches in enumerate(self.least_agreeing):
            if not len(candidates):
                break
            batch_slice = slice(
                batch * HASHES_PER_BATCH, (batch + 1) * HASHES_PER_BATCH
            )
            match_counts += (
                other_sketches[candidates, batch_slice] == sketch[batch_slice]
            ).sum(axis=1)
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
        return candidates[np.argsort(-match_counts, kind="stable")]

    def verifier(self, texts: pa.Array) -> Callable[[int, int], bool]:
        """Return an exact Jaccard check that compares the shingles themselves rather than their hashes."""
        word_ids, starts, offsets = self._shingles(texts, Words.numbers)
        shingles = (
            rows_to_bytes(sliding_window_view(word_ids, self.words)[starts])
            .dictionary_encode()
            .indices.to_numpy()
        )
        get_shingle_set = cache(
            lambda text_idx: _sorted_unique(
                shingles[offsets[text_idx] : offsets[text_idx + 1]]
            )
        )

        def is_match(left: int, right: int) -> bool:
            combined = np.concatenate([get_shingle_set(left), get_shingle_set(right)])
            union_size = len(_sorted_unique(combined))
            return (len(combined) - union_size) * self.of >= union_size * self.shared

        return is_match

    def hopeless(self, texts: DataFrame) -> DataFrame:
        """Return the handles of texts with too many unshared shingles to reach the threshold.

        A typical case is distinct pages generated from the same long template.
        """

        def hash_shingles(chunk: pa.Array) -> pa.Array:
            return pa.array(
                [hashes.view(np.int64) for hashes in self._hashed_sets(chunk)]
            )

        shingle_sets = chunked_udf(
            hash_shingles, pa.list_(pa.int64()), _CHUNK_BYTES
        ).asNondeterministic()("text")
        exploded = texts.select("handle", shingle_sets.alias("own")).selectExpr(
            "handle", "size(own) AS n", "explode(own) AS one"
        )
        doc_freqs = exploded.groupBy("one").agg(
            count("*").alias("users"), *[F.max(x).alias(x) for x in ("handle", "n")]
        )
        unshared_counts = doc_freqs.filter("users = 1").groupBy("handle", "n").count()
        return unshared_counts.filter(
            (col("n") - col("count")) / col("n") < self.shared / self.of
        ).select("handle")

    def _shingles(
        self, texts: pa.Array, encode_words: Callable[[Words], np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return encoded words (zero-padded for short texts), shingle start indices and per-text shingle offsets."""
        data, offsets = flatten_byte_strings(texts)
        words = Words.of(lower_ascii(data), offsets)
        word_counts = np.diff(words.offsets)
        padding = np.maximum(self.words - word_counts, 0)
        encoded = np.insert(
            encode_words(words), np.repeat(words.offsets[1:], padding), 0
        )
        shingle_counts = np.where(
            word_counts, word_counts + padding - self.words + 1, 0
        )
        return (
            encoded,
            expand_ranges(
                lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
            ),
            lengths_to_offsets(shingle_counts),
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        word_hashes, starts, offsets = self._shingles(texts, Words.hashes)
        hashes = word_hashes
        for shift in range(1, self.words):
            hashes = mix64(hashes[:-1]) + word_hashes[shift:]
        return [
            _sorted_unique(text_hashes)
            for text_hashes in np.split(mix64(hashes[starts]), offsets[1:-1])
        ]


def least_agreeing(num_hashes: int, match_rate: float, min_posterior: float) -> int:
    """Return the minimum matches out of ``num_hashes`` for which ``P(true rate >= match_rate) >= min_posterior``.

    With a uniform prior, the posterior after ``m`` matches is Beta(m + 1, num_hashes - m + 1). Its mass above a given
    rate equals the probability of at most ``m`` successes in ``num_hashes + 1`` trials at that rate.
    """
    trials = num_hashes + 1

    def binomial_pmf(m: int) -> float:
        log_comb = math.log(math.comb(trials, m))
        return math.exp(
            log_comb + m * math.log(match_rate) + (trials - m) * math.log1p(-match_rate)
        )

    return sum(
        mass < min_posterior
        for mass in accumulate(map(binomial_pmf, range(num_hashes)))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    matcher: ShingleMatcher | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    Unmatched rows use their own id as ``component_id``. Null texts are treated as empty, and rows with a null id match
    nothing. Rows that share an id count as one document with the matches of all its texts. Other columns are ignored.
    ``tile_rows`` bounds the work per task and does not affect the result. ``docs`` is read twice.
    """
    matcher = matcher or ShingleMatcher()
    texts = build_keyed_texts(docs, id_column, text_column)
    sketched = texts.select(
        "id", "handle", matcher.sketch(col("text")).alias("sketched")
    )
    sketches = store(sketched.select("id", "handle", "sketched.*"))
    return sketches.join(
        find_duplicate_groups(texts, sketches, matcher, tile_rows), "id", "left"
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("group", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    matcher: ShingleMatcher | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id in each near-duplicate group and preserving all columns.

    Among rows that share an id, the one with the longest text is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, matcher, id_column, text_column).toDF(
        "id", "n_shingles", "group"
    )
    id_counts = (
        groups.dropna(subset="id")
        .groupBy("id", (col("id") == col("group")).alias("stays"))
        .count()
    )
    affected_ids = store(id_counts.filter("NOT stays OR count > 1").drop("count"))
    rows = docs.select(col(id_column).alias("id"), struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_small(affected_ids.select("id")), "id", "left_anti"
    )
    if not affected_ids.filter("stays").isEmpty():
        duplicate_id_rows = rows.join(
            broadcast_if_small(affected_ids.filter("stays").select("id")),
            "id",
            "left_semi",
        )
        sort_key = struct(
            length(utf8(col("row")[text_column])), xxhash64(to_json("row"))
        )
        deduped = deduped.union(
            duplicate_id_rows.groupBy("id").agg(max_by("row", sort_key))
        )
    return deduped.select("row.*")


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
