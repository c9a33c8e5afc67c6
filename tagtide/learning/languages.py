"""Language identification using naive Bayes over hashed character n-grams.

N-grams are hashed in batches with NumPy; building a string per n-gram, as ``HashingTF`` requires, is many times slower.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    when,
)

from tagtide.functions.text import is_blank
from tagtide.learning.holdout import Holdout
from tagtide.operators.messages import deduplicate_messages
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages, read_table

# Pickle this module's helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NGRAM_LENGTHS = (1, 3, 5)
# The model has 2 ** BUCKET_BITS weights per language, regardless of vocabulary size.
BUCKET_BITS = 16
SMOOTHING = 0.01
# Caps the model at 128 MiB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 512

_NUM_BUCKETS = 1 << BUCKET_BITS
# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each deduplicated, non-blank message outside the training set.

    A message is labelled if its language code exactly matches one in ``languages``. ``role`` is 'test' for labelled
    messages in the last hour, and 'unlabelled' for messages with an undetermined or non-standard code, which can then
    be assigned to a language's board.
    """
    messages = read_messages(spark, data_dir)
    known_languages = read_table(spark, data_dir, "languages").selectExpr(
        "code AS lang", "code AS label"
    )
    role = (
        when(col("label").isNull(), "unlabelled")
        .when(col("received_at") < Holdout.of(messages).cut, "training")
        .otherwise("test")
    )
    texts = deduplicate_messages(messages, "lang", "text").where(~is_blank("text"))
    texts = store(
        texts.join(known_languages, "lang", "left").select(
            "message_id", role.alias("role"), "lang", "text"
        )
    )
    model = LanguageModel.fit(texts.where(col("role") == "training"))
    return model.transform(texts.where(col("role") != "training")).drop("text")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier. ``weights`` holds one row of hash bucket log-probabilities per language."""

    langs: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "LanguageModel":
        """Fit on ``lang, text`` rows. Only counts aggregated by language and bucket are collected to the driver."""
        if (
            num_languages := examples.select("lang").distinct().count()
        ) > MAX_LANGUAGES:
            raise ValueError(
                f"a model holds at most {MAX_LANGUAGES} languages, but the examples have {num_languages}"
            )
        texts = examples.select("lang", _own_words("text"))
        partial_counts = texts.mapInPandas(
            _count_runs, "lang string, bucket int, n bigint"
        )
        bucket_counts = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
            .to_pandas()
        )
        lang_indices, langs = pd.factorize(bucket_counts["lang"], sort=True)
        counts = np.full((len(langs), _NUM_BUCKETS), SMOOTHING)
        counts[lang_indices, bucket_counts["bucket"]] += bucket_counts["n"]
        return cls(
            langs.to_numpy(),
            np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Add ``predicted_lang`` based on each row's full ``text``; it is null if the training set was empty."""
        if not len(self.langs):
            return messages.withColumn("predicted_lang", lit(None).cast("string"))
        langs = self.langs
        broadcast_weights = messages.sparkSession.sparkContext.broadcast(self.weights)

        @pandas_udf("string")
        def predict_language(texts: pd.Series) -> pd.Series:
            text_indices, buckets = _hash_char_ngrams(texts)
            scores = [
                np.bincount(text_indices, lang_weights[buckets], len(texts))
                for lang_weights in broadcast_weights.value
            ]
            return pd.Series(langs[np.argmax(scores, axis=0)])

        return messages.withColumn(
            "predicted_lang", predict_language(_own_words("text"))
        )


def _own_words(text_col: str) -> Column:
    """Lowercase and space-pad the text, remove URLs, mentions and ``#`` signs, and collapse whitespace."""
    padded = concat_ws("", lit(" "), text_col, lit(" "))
    cleaned = regexp_replace(padded, r"\s(?:@|https?://)\S*", "")
    return lower(regexp_replace(cleaned, r"[\s#]+", " ")).alias("text")


def _hash_char_ngrams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the source text index and hash bucket of every character n-gram in a batch."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    char_text_indices = np.repeat(np.arange(len(texts)), texts.str.len())
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    text_indices = []
    buckets = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            start_text_indices = char_text_indices[: len(hashes)]
            is_within_text = start_text_indices == char_text_indices[length - 1 :]
            text_indices.append(start_text_indices[is_within_text])
            buckets.append(hashes[is_within_text] >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(text_indices), np.concatenate(buckets).astype(np.intp)


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one partition's n-gram counts as ``lang, bucket, n`` rows."""
    counts_by_lang = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts_by_lang[lang] = counts_by_lang.get(lang, 0) + np.bincount(
                _hash_char_ngrams(texts)[1], minlength=_NUM_BUCKETS
            )
    for lang, counts in counts_by_lang.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        yield pd.DataFrame(
            {"lang": lang, "bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
        )
