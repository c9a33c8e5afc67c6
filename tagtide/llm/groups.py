"""Apply a Python function to many small groups of rows in batches, avoiding a JVM-Python round trip per group."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_whole_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Apply ``func`` to shards of about ``shard_bytes``, each holding complete groups sorted by the integer ``key``.

    Groups are never split, so the caller must ensure that every group is small.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _iter_shards(batches, key, shard_bytes))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], key: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_shard = max(1, batch.num_rows * shard_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_shard):
            shard = pa.concat_batches([*pending, batch.slice(start, rows_per_shard)])
            keys = shard[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield shard.slice(0, last_group_start)
            pending = [shard.slice(last_group_start)]
    yield from pending
