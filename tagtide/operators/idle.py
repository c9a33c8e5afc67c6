"""The idle rule that a dashboard server uses to stop a job producing empty leaderboards.

A counter starts at 0. If it exceeds ``IDLE_THRESHOLD``, the next leaderboard triggers a stop regardless of its contents
and resets the counter. Otherwise the leaderboard is forwarded, and increments the counter if it is empty. The count is
cumulative: a non-empty leaderboard does not reset it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tagtide.operators.timeline import run_state_machine

IDLE_THRESHOLD = 3
NUM_COUNTER_STATES = IDLE_THRESHOLD + 2


def apply_idle_rule(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    counters: DataFrame | None = None,
) -> DataFrame:
    """Apply the idle rule to each key's rows in ``order``, adding ``stop`` and ``blanks`` (the updated counter).

    The ``empty`` column flags empty leaderboards; it is null for other row types, which leave the counter unchanged.
    ``counters`` (``keys`` and ``blanks``) carries state over from a previous batch. ``df`` needs a ``slice`` column,
    e.g. from ``timeline.add_time_slices``, so that a long history is processed in parallel.
    """
    initial_state = (
        None if counters is None else counters.withColumnRenamed("blanks", "state")
    )
    return run_state_machine(
        df, keys, order, "empty", advance_counter, NUM_COUNTER_STATES, initial_state
    ).select(
        *df.columns,
        (col("empty").isNotNull() & (col("state") > IDLE_THRESHOLD)).alias("stop"),
        advance_counter(col("state"), col("empty")).alias("blanks"),
    )


def advance_counter(counter: Column, empty: Column) -> Column:
    """Return the counter value after processing one row."""
    return (
        when(empty.isNull(), counter)
        .when(counter > IDLE_THRESHOLD, 0)
        .otherwise(counter + empty.cast("int"))
    )
