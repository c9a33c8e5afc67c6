"""Find semantically similar tags from their context words rather than from tag co-occurrence."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    xxhash64,
)

from tagtide.functions.text import extract_plain_words, tags
from tagtide.operators.joins import null_safe_join
from tagtide.operators.neighbours import nearest_neighbours
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = 128
SIMILAR_PER_TAG = 5
_TAGS_PER_GROUP = 20_000


def similar_tags(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the five nearest neighbours, with their ``similarity``, of every tag that co-occurs with a word.

    Texts are deduplicated first, so that redeliveries and mass-posted copies do not bias the vectors.
    """
    texts = (
        read_messages(spark, data_dir)
        .select("text")
        .filter(col("text").contains(settings.prefix))
        .distinct()
    )
    vectors = store(
        build_tag_vectors(texts, settings.prefix).withColumnRenamed("tag", "item")
    )
    return nearest_neighbours(vectors, SIMILAR_PER_TAG).withColumnRenamed("item", "tag")


def build_tag_vectors(messages: DataFrame, prefix: str = "#") -> DataFrame:
    """Return ``tag, vector``: a hashed, L2-normalised TF-IDF vector of the words in each tag's messages.

    Signed feature hashing (Weinberger et al., 2009) keeps cosine similarities unbiased and, unlike Word2Vec, needs no
    in-memory vocabulary. Word weights are aggregated once per message and then added to each of its tags, so the cost
    is linear in the message length.
    """
    tokenised = messages.select(
        monotonically_increasing_id().alias("message"),
        array_distinct(tags("text", prefix)).alias("tags"),
        array_distinct(transform(extract_plain_words("text", prefix), lower)).alias(
            "words"
        ),
    )
    tokenised = store(tokenised.filter(size("tags") > 0))
    num_messages, num_tag_occurrences = tokenised.agg(
        count("*"), F.sum(size("tags"))
    ).first()
    message_words = tokenised.select(
        "message", explode("words").alias("word")
    ).withColumn("word", xxhash64("word"))
    idf = message_words.groupBy("word").agg(
        log((num_messages + 1) / count("*")).alias("rarity")
    )

    components = (
        null_safe_join(message_words, idf.hint("shuffle_hash"), ["word"])
        .selectExpr(
            "message",
            f"int(pmod(word, {DIMENSIONS})) AS dimension",
            "signum(word) * rarity AS value",
        )
        .repartition("message")
        .groupBy("message", "dimension")
        .agg(F.sum("value").alias("value"))
        .join(
            tokenised.select("message", explode("tags").alias("tag")).hint(
                "shuffle_hash"
            ),
            "message",
        )
        .groupBy("tag", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    bucket = pmod(
        xxhash64("tag"), lit(1 + (num_tag_occurrences or 0) // _TAGS_PER_GROUP)
    ).alias("group")
    return (
        components.select("*", bucket)
        .groupBy("group")
        .applyInArrow(_build_unit_vectors, "tag string, vector array<float>")
    )


def _build_unit_vectors(components: pa.Table) -> pa.Table:
    """Pivot ``tag, dimension, value`` rows into L2-normalised ``tag, vector`` rows, dropping zero vectors."""
    encoded_tags = components["tag"].combine_chunks().dictionary_encode()
    matrix = np.zeros((len(encoded_tags.dictionary), DIMENSIONS))
    matrix[encoded_tags.indices.to_numpy(), components["dimension"].to_numpy()] = (
        components["value"].to_numpy()
    )
    norms = np.linalg.norm(matrix, axis=1)
    nonzero = np.flatnonzero(norms)
    vectors = (matrix[nonzero] / norms[nonzero, None]).astype(np.float32)
    return pa.table(
        {
            "tag": encoded_tags.dictionary.take(nonzero),
            "vector": pa.array(list(vectors), pa.list_(pa.float32())),
        }
    )
