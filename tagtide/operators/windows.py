"""Exact aggregates over sliding windows.

Grouping by ``window(time, '60 seconds', '5 seconds')`` replicates every row twelve times before the shuffle, and since
most tags are rare, map-side aggregation does little to offset that. This module groups consecutive windows into blocks
and keeps one row per block and key, with an array of per-window sums. With twelve panes per window, a row belongs to
at most two blocks, and the arrays are exploded into per-window rows only after the shuffle.

Windows are indexed by their end and panes by their start, both in slides since the epoch: pane ``p`` belongs to
windows ``p + 1`` to ``p + panes``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    lit,
    nth_value,
    posexplode,
    sequence,
    timestamp_seconds,
    transform,
)

from tagtide.functions.clock import (
    DAY,
    floor_time,
    to_interval_index,
    from_interval_index,
)
from tagtide.operators.ranking import repartition_by_item_bucket, most_frequent
from tagtide.settings import BoardSettings

_MAX_BLOCK_WIDTH = 12
_WINDOWS_PER_TASK = 256


@dataclass(frozen=True)
class WindowRange:
    """An inclusive range of window indices. Empty and falsy if ``last`` is less than ``first``."""

    first: int
    last: int
    settings: BoardSettings

    @classmethod
    def holding(
        cls, df: DataFrame, time_col: str, settings: BoardSettings
    ) -> "WindowRange":
        """Return the range from the first to the last window that contains a row of ``df``."""
        first_pane, last_pane = df.agg(
            to_interval_index(F.min(time_col), settings.slide_s),
            to_interval_index(F.max(time_col), settings.slide_s),
        ).first()
        return (
            cls(0, -1, settings)
            if first_pane is None
            else cls(first_pane + 1, last_pane + settings.panes, settings)
        )

    def __len__(self) -> int:
        return max(0, self.last - self.first + 1)

    @property
    def last_pane(self) -> int:
        """The first pane of the last window. For a range from ``holding``, this is the latest non-empty pane."""
        return self.last - self.settings.panes

    def start(self) -> Column:
        """Return the start timestamp of the first window."""
        return self._time(self.first - self.settings.panes)

    def first_end(self) -> Column:
        return self._time(self.first)

    def last_end(self) -> Column:
        return self._time(self.last)

    def ends(self, spark: SparkSession) -> DataFrame:
        """Return one ``window_end`` row per window, for filling in empty windows."""
        num_partitions = min(
            len(self) // _WINDOWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        indices_df = spark.range(
            self.first, self.last + 1, numPartitions=num_partitions
        )
        return indices_df.select(
            from_interval_index(col("id"), self.settings.slide_s).alias("window_end")
        )

    def _time(self, index: int) -> Column:
        return timestamp_seconds(lit(index * self.settings.slide_s))


def pane_counts(
    df: DataFrame,
    keys: Sequence[str],
    settings: BoardSettings,
    time_col: str = "received_at",
) -> DataFrame:
    """Count rows as ``n`` by ``pane_start`` and ``keys``. Each pane is one slide interval long."""
    return df.groupBy(
        floor_time(time_col, settings.slide_s).alias("pane_start"), *keys
    ).agg(count("*").alias("n"))


def explode_window_ends(time_col: Column | str, settings: BoardSettings) -> Column:
    """Generate the ``window_end`` of every window containing ``time_col``. Intended for rows pre-aggregated by pane."""
    pane = to_interval_index(time_col, settings.slide_s)
    window_ends = transform(
        sequence(pane + 1, pane + settings.panes),
        lambda index: from_interval_index(index, settings.slide_s),
    )
    return explode(window_ends).alias("window_end")


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    settings: BoardSettings,
    time_col: str,
    only: WindowRange | None = None,
) -> DataFrame:
    """Sum each measure by ``window_end`` and ``keys``, keeping rows where the first measure's sum is positive.

    ``only`` restricts the windows computed, so a live stream's single new window needs just one plain aggregation.
    """
    blocks = _WindowBlocks(settings, only)
    return blocks.windows(
        blocks.sums(blocks.place(df, keys, measures, time_col), keys, measures),
        keys,
        list(measures),
    )


def sliding_counts(
    df: DataFrame, keys: Sequence[str], settings: BoardSettings
) -> DataFrame:
    """Count rows as ``n`` by ``window_end`` and ``keys``, using arrival time."""
    return sliding_sums(df, keys, {"n": lit(1)}, settings, "received_at")


def sliding_top_k_candidates(
    panes_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    settings: BoardSettings,
    only: WindowRange | None = None,
) -> DataFrame:
    """Compute ``sliding_sums`` of pane counts by ``keys`` and ``tag``, for top-k candidates by the first measure.

    If ``k`` tags stay at or above a threshold throughout a block, a tag that never reaches it cannot be in the top k of
    any window in that block. At high volume, this prunes nearly all tags before they are exploded into per-window rows.
    """
    blocks = _WindowBlocks(settings, only)
    tag_keys = [*keys, "tag"]
    if blocks.width == 1:
        return sliding_sums(panes_df, tag_keys, measures, settings, "pane_start", only)

    partitioned_df = repartition_by_item_bucket(
        blocks.place(panes_df, tag_keys, measures, "pane_start"),
        ["_block", *keys],
        "tag",
    )
    sums_df = blocks.sums(partitioned_df, [*tag_keys, "part"], measures)
    rank_measure = next(iter(measures))
    return blocks.windows(
        blocks.contenders(sums_df, keys, rank_measure), tag_keys, list(measures)
    )


def sliding_distinct(
    df: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    output_col: str,
    settings: BoardSettings,
    ranked: str | None = None,
    contenders_only: bool = False,
) -> DataFrame:
    """Count distinct ``distinct_col`` values as ``output_col`` and rows as ``n``, by ``window_end`` and ``keys``.

    If a key will be ranked downstream, pass it as ``ranked`` to partition the rows for ranking. ``contenders_only``
    then prunes its values that cannot be in the top ``k`` by ``output_col``. Such a key has many rare values, whose
    wide block rows gain little from map-side aggregation, so narrow pane counts are shuffled before summing by block.
    """
    blocks = _WindowBlocks(settings)
    if ranked:
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        leaderboard_keys = [key for key in keys if key != ranked]
        measures = {output_col: col(output_col), "n": col("n")}
        panes_df = _count_pane_members(df, keys, distinct_col, output_col, settings)
        assigned_df = blocks.place(
            panes_df, [*keys, "_overlap"], measures, "pane_start"
        )
        # Each task aggregates, prunes and ranks, so use partitions a third of the usual size.
        partitioned_df = repartition_by_item_bucket(
            assigned_df,
            ["_block", *leaderboard_keys],
            ranked,
            partitions=3 * shuffle_partitions,
        )
        sums_df = blocks.sums(
            partitioned_df, [*keys, "part"], measures, after_overlap=output_col
        )
        return blocks.windows(
            (
                blocks.contenders(sums_df, leaderboard_keys, output_col)
                if contenders_only
                else sums_df
            ),
            keys,
            [output_col, "n"],
        )

    value_keys = [*keys, distinct_col]
    count_measure = {"n": lit(1)}
    per_value_df = blocks.sums(
        blocks.place(df, value_keys, count_measure, "received_at"),
        value_keys,
        count_measure,
    )
    per_key_df = per_value_df.groupBy("_block", *keys).agg(
        _array_of([f"count_if(n[{slot}] > 0)" for slot in range(blocks.width)]).alias(
            output_col
        ),
        _array_of([f"sum(n[{slot}])" for slot in range(blocks.width)]).alias("n"),
    )
    return blocks.windows(per_key_df, keys, [output_col, "n"])


def sliding_peaks(
    panes_df: DataFrame, keys: Sequence[str], settings: BoardSettings
) -> DataFrame:
    """Return each key's maximum window count ``peak_n`` and the end ``peak_end`` of the first window to reach it."""
    blocks = _WindowBlocks(settings)
    count_measure = {"n": col("n")}
    block_peaks_df = blocks.sums(
        blocks.place(panes_df, keys, count_measure, "pane_start"), keys, count_measure
    ).withColumns(
        {
            "n": array_max("n"),
            "end": blocks.window_end(array_position("n", array_max("n")) - 1),
        }
    )
    peak = most_frequent("end", "n")
    return block_peaks_df.groupBy(*keys).agg(
        peak["n"].alias("peak_n"), peak["item"].alias("peak_end")
    )


def _count_pane_members(
    df: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    output_col: str,
    settings: BoardSettings,
) -> DataFrame:
    """Count distinct values as ``output_col`` and rows as ``n``, by ``pane_start``, ``keys`` and ``_overlap``.

    ``_overlap`` is the number of the pane's windows that also contain the value's previous pane and so already count
    it. Rows are pre-aggregated by pane so that a hot value does not overload a single task. The panes are then
    partitioned by day, with those near midnight replicated into the next day.
    """
    pane = col("_pane")
    panes_per_day = max(DAY // settings.slide_s, settings.panes)
    day = floor(pane / panes_per_day)
    last_day = floor((pane + settings.panes) / panes_per_day)
    grouped = df.groupBy(
        *keys,
        distinct_col,
        to_interval_index("received_at", settings.slide_s).alias("_pane"),
    )
    replicated_df = grouped.agg(count("*").alias("n")).select(
        explode(sequence(day, last_day)).alias("_day"), "*"
    )
    previous_pane = lag(pane).over(
        Window.partitionBy(*keys, distinct_col, "_day").orderBy(pane)
    )
    overlap = greatest(previous_pane + settings.panes - pane, lit(0))
    overlap_df = replicated_df.withColumn("_overlap", overlap).filter(
        col("_day") == day
    )
    counts_df = overlap_df.groupBy(*keys, "_pane", "_overlap").agg(
        count("*").alias(output_col), F.sum("n").alias("n")
    )
    return counts_df.withColumn(
        "pane_start", from_interval_index(pane, settings.slide_s)
    ).drop("_pane")


class _WindowBlocks:
    """Groups windows into blocks of ``width``, starting at window ``origin``. A slot is an index within a block."""

    def __init__(
        self, settings: BoardSettings, only: WindowRange | None = None
    ) -> None:
        self.settings, self.only = settings, only
        self.origin = only.first if only else 0
        self.width = min(
            settings.panes, _MAX_BLOCK_WIDTH, len(only) if only else _MAX_BLOCK_WIDTH
        )

    def place(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Column],
        time_col: str,
    ) -> DataFrame:
        """Assign each row's keys and measures to every ``_block`` it belongs to, with the pane's ``_offset`` in it."""
        pane = to_interval_index(time_col, self.settings.slide_s) - self.origin
        indexed_df = df.select(
            *keys,
            *[value.alias(name) for name, value in measures.items()],
            pane.alias("_pane"),
        )
        first_window = "_pane + 1"
        last_window = f"_pane + {self.settings.panes}"
        if self.only is not None:
            first_window = f"greatest({first_window}, 0)"
            last_window = f"least({last_window}, {len(self.only) - 1})"
            indexed_df = indexed_df.filter(f"{first_window} <= {last_window}")
        block_expr = f"explode(sequence(floor(({first_window}) / {self.width}), floor(({last_window}) / {self.width}))) AS _block"
        return indexed_df.selectExpr("*", block_expr).selectExpr(
            "*", f"int(_pane - _block * {self.width}) AS _offset"
        )

    def sums(
        self,
        assigned_df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Column],
        after_overlap: str | None = None,
    ) -> DataFrame:
        """Aggregate each measure into an array of per-slot sums, by ``_block`` and ``keys``.

        The measure named by ``after_overlap`` is excluded from each row's first ``_overlap`` windows.
        """
        agg_exprs = []
        for name in measures:
            start_offset = "_offset + _overlap" if name == after_overlap else "_offset"
            slot_conditions = [
                f"_offset >= {slot - self.settings.panes} AND {start_offset} < {slot}"
                for slot in range(self.width)
            ]
            agg_exprs.append(
                _array_of(
                    [
                        f"sum(if({condition}, `{name}`, 0))"
                        for condition in slot_conditions
                    ]
                ).alias(name)
            )
        return assigned_df.groupBy("_block", *keys).agg(*agg_exprs)

    def contenders(
        self, sums_df: DataFrame, keys: Sequence[str], rank_measure: str
    ) -> DataFrame:
        """Keep rows whose ``rank_measure`` reaches the threshold that ``k`` rows of their ``part`` meet in every slot."""
        by_min_desc = Window.partitionBy("_block", *keys, "part").orderBy(
            desc("_least")
        )
        threshold = nth_value("_least", self.settings.k).over(
            by_min_desc.rowsBetween(Window.unboundedPreceding, 0)
        )
        threshold_df = sums_df.withColumn("_least", array_min(rank_measure)).withColumn(
            "_level", threshold
        )
        return threshold_df.filter(
            col("_level").isNull() | (array_max(rank_measure) >= col("_level"))
        )

    def windows(
        self, sums_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Explode block sums into one row per window, keeping those where the first measure is positive."""
        first_measure, *other_measures = measures
        slots_df = sums_df.select(
            "_block",
            *keys,
            *other_measures,
            posexplode(first_measure).alias("_slot", first_measure),
        )
        windows_df = slots_df.filter(col(first_measure) > 0).select(
            self.window_end(col("_slot")).alias("window_end"),
            *keys,
            first_measure,
            *[get(name, col("_slot")).alias(name) for name in other_measures],
        )
        has_partial_block = self.only and len(self.only) % self.width
        return (
            windows_df.filter(col("window_end") <= self.only.last_end())
            if has_partial_block
            else windows_df
        )

    def window_end(self, slot: Column) -> Column:
        return from_interval_index(
            col("_block") * self.width + slot + self.origin, self.settings.slide_s
        )


def _array_of(expressions: Sequence[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")
