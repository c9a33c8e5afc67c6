"""Skew-resistant running totals and lag/lead values over time-ordered rows.

A window function ordered over an entire key runs in a single task. These operators split each key's rows into
consecutive slices. The per-key pass scans only one summary row per slice to compute the values carried across slice
boundaries, and the slices are then processed in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    zeroifnull,
)

from tagtide.functions.clock import DAY, HOUR, MINUTE, shifted, to_interval_index
from tagtide.functions.folds import StepFunction, exclusive_scan
from tagtide.operators.joins import null_safe_join
from tagtide.sinks.scratch import store

SLICE_ROWS = 1 << 16
SPAN_SLICES = 1 << 14

_BEFORE, _OWN, _AFTER = -1, 0, 1


def add_time_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``slice`` index that is non-decreasing in ``order``, with at most ``SLICE_ROWS`` rows per key and slice.

    Uses one-minute slices when possible. If any exceeds the limit, all rows are sorted and sliced by position instead.
    """
    minute_slices_df = df.withColumn("slice", to_interval_index(order[0], MINUTE))
    if (
        minute_slices_df.groupBy(*keys, "slice")
        .count()
        .filter(col("count") > SLICE_ROWS)
        .isEmpty()
    ):
        return minute_slices_df
    positional_slice = call_function(
        "div", monotonically_increasing_id(), lit(SLICE_ROWS)
    )
    return store(df.orderBy(*keys, *order).withColumn("slice", positional_slice))


def add_ordered_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_index: Column,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns per key, sorted by ``order``, which must be unique within a key.

    Each mapping pairs an output column name with an input expression: ``totals`` gives inclusive running sums,
    ``previous`` lag values and ``following`` lead values. ``slice_index`` can be a time bucket if each key has one row
    per time step; otherwise use the column from ``add_time_slices``. ``df`` is evaluated more than once, so
    materialize it first if it is expensive to compute.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    sliced_df = df.withColumns(
        {**totals, **previous, **following, "_slice": slice_index, "_place": lit(_OWN)}
    )
    sort_key = struct(*order)
    summaries_df = sliced_df.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in totals],
        *[max_by(name, sort_key).alias(name) for name in previous],
        *[min_by(name, sort_key).alias(name) for name in following],
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    before_cols = [
        F.sum(name)
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias(name)
        for name in totals
    ]
    before_cols += [lag(name).over(key_window).alias(name) for name in previous]
    after_cols = [lead(name).over(key_window).alias(name) for name in following]
    for position, boundary_cols in ((_BEFORE, before_cols), (_AFTER, after_cols)):
        if boundary_cols:
            boundary_df = summaries_df.select(
                *keys, "_slice", lit(position).alias("_place"), *boundary_cols
            )
            sliced_df = sliced_df.unionByName(boundary_df, allowMissingColumns=True)

    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_place", *order)
    output_cols = {
        name: F.sum(name).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
        for name in totals
    }
    output_cols |= {name: lag(name).over(slice_window) for name in previous}
    output_cols |= {name: lead(name).over(slice_window) for name in following}
    return (
        sliced_df.withColumns(output_cols)
        .filter(col("_place") == _OWN)
        .drop("_slice", "_place")
    )


def run_state_machine(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item: str,
    transition: StepFunction,
    num_states: int,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transition`` to each key's ``item`` column in ``order`` and add the ``state`` before each row.

    States are integers in ``range(num_states)``. Each key starts from its ``state`` in ``initial``, defaulting to 0.
    The scan is inherently sequential, but the state space is small, so a transition table is precomputed for every
    ``slice`` and every span of ``SPAN_SLICES`` slices. Only the spans are scanned per key (about 32 for a year of
    one-minute slices). This gives each span's start state, which is then propagated to its slices.
    """
    value_cols = [
        column for column in df.columns if column not in (*keys, "slice", *order)
    ]
    span = call_function("div", col("slice"), lit(SPAN_SLICES)).alias("span")
    slices_df = _collect_sorted_rows(df, [*keys, "slice"], [*order, *value_cols])
    spans_df = _collect_sorted_rows(
        slices_df,
        [*keys, span],
        ["slice", _build_transition_table(num_states, item, transition)],
    )
    per_key_df = _collect_sorted_rows(
        spans_df, keys, ["span", _build_transition_table(num_states)]
    ).filter(size("rows") > 0)
    if initial is not None and keys:
        per_key_df = null_safe_join(per_key_df, initial, keys, "left")
    else:
        per_key_df = per_key_df.withColumn(
            "state", lit(0) if initial is None else initial.agg(F.max("state")).scalar()
        )
    span_states_df = _explode_with_states(
        per_key_df.withColumn("state", zeroifnull("state")), keys
    ).drop("leads_to")
    slice_states_df = _explode_with_states(
        null_safe_join(spans_df, span_states_df, [*keys, "span"]), keys
    ).drop("leads_to")
    row_states_df = _explode_with_states(
        null_safe_join(slices_df, slice_states_df, [*keys, "slice"]),
        [*keys, "slice"],
        item,
        transition,
    )
    return row_states_df.select(*df.columns, "state")


def add_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_s: int,
    sum_specs: Mapping[str, tuple[Column | str, int, int]],
) -> DataFrame:
    """Add rolling sums per key. Expects one row per key and time step of ``step_s`` seconds.

    ``sum_specs`` maps each output column name to a value and inclusive frame bounds, in steps from the current row:
    ``("n", -3, -1)`` sums ``n`` over the three preceding steps. Missing steps count as 0. The window is partitioned by
    key and day, and rows near midnight are replicated into the adjacent day to keep its frames complete.
    """
    lookback_s = -min(0, *(first for _, first, _ in sum_specs.values())) * step_s
    lookahead_s = max(0, *(last for _, _, last in sum_specs.values())) * step_s
    days = sequence(
        to_interval_index(shifted(time_col, -lookahead_s), DAY),
        to_interval_index(shifted(time_col, lookback_s), DAY),
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy("_step")
    sum_cols = {
        name: coalesce(F.sum(value).over(day_window.rangeBetween(first, last)), lit(0))
        for name, (value, first, last) in sum_specs.items()
    }
    replicated_df = df.select(
        "*",
        to_interval_index(time_col, step_s).alias("_step"),
        explode(days).alias("_day"),
    )
    return (
        replicated_df.withColumns(sum_cols)
        .filter(col("_day") == to_interval_index(time_col, DAY))
        .drop("_step", "_day")
    )


def explode_seconds(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one per epoch second from ``first`` to ``last`` inclusive, as timestamp column ``name``.

    Ranges are split into one-hour chunks first to bound the array size.
    """
    hours_df = df.filter(first <= last).withColumn(
        "_from", explode(sequence(first, last, lit(HOUR)))
    )
    chunk_start = col("_from")
    seconds_df = hours_df.withColumn(
        name, explode(sequence(chunk_start, least(chunk_start + (HOUR - 1), last)))
    )
    return seconds_df.withColumn(name, timestamp_seconds(name)).drop("_from")


def _collect_sorted_rows(
    df: DataFrame, group_cols: Sequence[Column | str], fields: Sequence[Column | str]
) -> DataFrame:
    """Group by ``group_cols`` and collect ``fields`` into a sorted array of structs named ``rows``."""
    return df.groupBy(*group_cols).agg(
        sort_array(collect_list(struct(*fields))).alias("rows")
    )


def _apply_transition(state: Column, leads_to: Column) -> Column:
    return get(leads_to, state)


def _build_transition_table(
    num_states: int,
    item: str = "leads_to",
    transition: StepFunction = _apply_transition,
) -> Column:
    """Build an array that maps each start state to the end state after a group's collected rows."""
    end_states = transform(
        lit(list(range(num_states))),
        lambda state: aggregate(col("rows")[item], state, transition),
    )
    return end_states.alias("leads_to")


def _explode_with_states(
    grouped_df: DataFrame,
    key_cols: Sequence[str],
    item: str = "leads_to",
    transition: StepFunction = _apply_transition,
) -> DataFrame:
    """Explode the collected rows with the ``state`` before each row, starting from the group's ``state``."""
    prior_states = exclusive_scan(col("rows")[item], col("state"), transition).alias(
        "state"
    )
    return grouped_df.select(
        *key_cols, inline(arrays_zip("rows", prior_states))
    ).select(*key_cols, "rows.*", "state")
