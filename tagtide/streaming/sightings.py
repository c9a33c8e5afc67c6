"""Streaming deduplication that distinguishes a key's first occurrence from duplicates, with no time limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, struct, when

from tagtide.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob


class PersistentKeyStateMixin(StreamJob):
    """Settings for jobs that use ``add_new_key_markers``. Keys never expire, so state is stored on disk in RocksDB."""

    output_mode = "update"
    spark_defaults = ROCKSDB_STATE_SETTINGS


def add_new_key_markers(stream: DataFrame, key: str) -> DataFrame:
    """Append one marker row per key in each batch, containing only the key and an ``is_new`` flag.

    State tracks the keys but no other input columns. ``dropDuplicates`` would keep an arbitrary row of the batch and
    send all rows for a hot key to one task, whereas partial aggregation combines them before the shuffle.
    """
    # All rows in a batch share one checkpointed timestamp, so replays are deterministic.
    timestamped_keys = stream.select(key, current_timestamp().alias("batch_time"))
    markers = timestamped_keys.groupBy(key).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return stream.unionByName(markers, allowMissingColumns=True)


def summarize_key_occurrences(
    batch: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order``, with ``is_new`` and ``last_seen`` columns.

    ``batch`` must come from ``add_new_key_markers``.
    """
    value_columns = [
        column for column in batch.columns if column not in (key, *order, "is_new")
    ]
    summary = batch.groupBy(key).agg(
        F.min(when(col("is_new").isNull(), struct(*order, *value_columns))).alias(
            "first"
        ),
        bool_or("is_new").alias("is_new"),
        F.max(order[0]).alias("last_seen"),
    )
    return summary.select(key, "first.*", "is_new", "last_seen")
