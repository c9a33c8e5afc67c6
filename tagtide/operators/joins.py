"""Skew-tolerant joins that treat null as a regular key value, as ``groupBy`` does."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_NUM_SALTS = 64
_BLOOM_FILTER_WORDS = 1 << 19


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping one copy of the key columns.

    Unless one side is small enough to broadcast, each side gets its own shuffle, even directly after a ``groupBy`` on
    the same keys. This plan shape lets adaptive query execution split a skewed key across several tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_columns: Sequence[str], **totals: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without sending a whole group to one task.

    Rows are salted by ``salt_columns``. The ``totals`` are partially aggregated before the shuffle and replicated only
    to the salts that occur in their group. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*salt_columns), lit(_NUM_SALTS)))
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    aggregated = salted.groupBy(*keys).agg(
        *agg_exprs, expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    )
    salts = expr(
        f"explode(filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)) AS _salt"
    )
    return null_safe_join(
        salted, aggregated.select(*keys, *totals, salts), [*keys, "_salt"]
    ).drop("_salt")


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` occur in ``lookup``, allowing false positives, without shuffling ``df``.

    Each lookup key sets one bit in a broadcast Bloom filter. Its size is fixed, so more keys only raise the false
    positive rate.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bloom_filter), is_set, "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count and ignores row size, so ``df`` should be materialised and have narrow, fixed-width rows.
    """
    return broadcast(df) if df.count() <= max_rows else df
