"""Top-k selection per group, without shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALT_BUCKETS = 64
_MIN_BUCKETS = 4
_TASKS_PER_BUCKET = 16


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, numbered from 1 in the ``rank`` column.

    Spark's window group limit optimisation applies the limit before the shuffle, so a skewed group sends only ``k`` rows
    per task. If ``k`` exceeds the optimiser's threshold, each group is salted and every bucket is limited to ``k`` rows
    first, which has the same effect.
    """

    def limit_per_group(
        df: DataFrame, partition_keys: Sequence[Column | str]
    ) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return df.withColumn(rank, position).filter(col(rank) <= k)

    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rows = limit_per_group(
            rows, [*keys, pmod(xxhash64(*rows.columns), lit(_NUM_SALT_BUCKETS))]
        )
    return limit_per_group(rows, keys)


def repartition_by_item_bucket(
    rows: DataFrame, keys: Sequence[str], item: str, partitions: int | None = None
) -> DataFrame:
    """Repartition pre-aggregated rows by ``keys`` and a hash bucket of ``item``, stored in the ``part`` column.

    A pre-shuffle limit prunes nothing when a group is spread across thousands of tasks. Using one bucket per 16 shuffle
    partitions makes the limit effective while still distributing skewed groups. ``partitions`` sets the number of
    output partitions and defaults to the session's shuffle setting.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(
        xxhash64(item), lit(max(_MIN_BUCKETS, shuffle_partitions // _TASKS_PER_BUCKET))
    )
    bucketed = rows.withColumn("part", bucket)
    return (
        bucketed.repartition(partitions, *keys, "part")
        if partitions
        else bucketed.repartition(*keys, "part")
    )


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in ``order``."""
    return top_k(rows, keys, order, 1, rank="_position").drop("_position")


def last_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group in ``order``."""
    return first_row_per_group(rows, keys, [desc(column) for column in order])


def rank_tags(
    counts: DataFrame, keys: Sequence[str], k: int, by: str = "n", item: str = "tag"
) -> DataFrame:
    """Build a leaderboard of the top ``k`` items per group. Ties are broken by UTF-8 order for deterministic results.

    The output columns are the keys, ``rank``, the item and then all remaining columns.
    """
    other_columns = [column for column in counts.columns if column not in (*keys, item)]
    return top_k(counts, keys, [desc(by), item], k).select(
        *keys, "rank", item, *other_columns
    )


def most_frequent(item: str, n: str) -> Column:
    """Aggregate a group to the ``item`` with the largest ``n``, as ``struct<item, n>``.

    Null items are ignored. Unlike ``max_by``, this breaks ties deterministically by choosing the smallest item.
    """
    best = F.min(
        when(
            col(item).isNotNull(),
            struct((-col(n)).alias("minus_n"), col(item).alias("item")),
        )
    )
    return struct(best["item"].alias("item"), (-best["minus_n"]).alias("n"))
