"""Streaming tag counts: per window, per pane, as running totals, and approximated in bounded memory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, window

from tagtide.functions.clock import TEN_MINUTES
from tagtide.functions.text import tags
from tagtide.operators.messages import arrival_period, explode_tags
from tagtide.operators.sketches import FrequentTags
from tagtide.operators.windows import WindowRange, sliding_sums
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable, DatedTable
from tagtide.sinks.state import StateTable
from tagtide.streaming.job import StreamJob, WatermarkJob
from tagtide.streaming.sliding import SlidingJob

PANE_SCHEMA = "pane_start timestamp, lang string, tag string, n bigint"
TOTAL_SCHEMA = (
    "lang string, tag string, n bigint, first_seen timestamp, last_seen timestamp"
)
SUMMARY_SCHEMA = (
    "period_start timestamp, lang string, tag string, n bigint, slack bigint"
)


class WindowCounts(SlidingJob):
    """Writes per-language tag counts for each complete window to ``counts``."""

    name = "lang_tag_window_counts"

    @cached_property
    def counts(self) -> BatchTable:
        return BatchTable(
            self.folder / "counts",
            self.keyed_schema("window_end", "tag string, n bigint"),
        )

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        counts = sliding_sums(
            panes,
            [*self.keys, "tag"],
            {"n": col("n")},
            self.settings,
            "pane_start",
            only=windows,
        )
        self.counts.write(counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class ArrivalClockCounts(WindowCounts):
    """Counts tags across all languages in processing-time windows, so no row is late and the job is order-independent.

    Spark records each batch's timestamp in the checkpoint, so a replayed batch is assigned to the same windows.
    """

    name = "arrival_clock_counts_stream"
    keys = ()

    def transform(self, stream: DataFrame) -> DataFrame:
        return super().transform(stream.withColumn(self.time, current_timestamp()))

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy("tag")
            .agg(
                F.sum("n").alias("window_total"),
                count("*").alias("windows"),
                F.max("n").alias("peak_n"),
            )
        )


class PaneCountsStore(WatermarkJob):
    """Writes each pane's per-language counts to ``panes``, partitioned by UTC date, once the watermark passes it."""

    name = "pane_counts_store"

    @cached_property
    def panes(self) -> DatedTable:
        return DatedTable(self.folder / "panes", PANE_SCHEMA, "pane_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        watermarked_df = stream.withWatermark(
            "received_at", f"{self.lateness_s} seconds"
        )
        tags_df = explode_tags(
            watermarked_df, "received_at", "lang", prefix=self.settings.prefix
        )
        return tags_df.groupBy(
            window("received_at", f"{self.settings.slide_s} seconds"), "lang", "tag"
        ).count()

    def from_state(self, state: DataFrame) -> DataFrame:
        return state.select("key.window", "key.lang", "key.tag", "value.count")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        panes = batch.select(
            col("window.start").alias("pane_start"),
            "lang",
            "tag",
            col("count").alias("n"),
        )
        self.panes.write(panes, batch_id)

    def result(self) -> DataFrame:
        return self.panes.read().drop("date")


class RunningTagTotals(StreamJob):
    """Upserts each batch's counts into the running ``totals`` per language and tag. Order-independent."""

    name = "running_tag_totals_stream"

    @cached_property
    def totals(self) -> StateTable:
        return StateTable(self.folder / "totals", TOTAL_SCHEMA, _merge_totals)

    def transform(self, stream: DataFrame) -> DataFrame:
        time_cols = [
            col("received_at").alias(name) for name in ("first_seen", "last_seen")
        ]
        return explode_tags(
            stream, "lang", lit(1).alias("n"), *time_cols, prefix=self.settings.prefix
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class ApproxLangBoards(StreamJob):
    """Approximates ten-minute leaderboards per language from fixed-size sketches in ``summaries``. Order-independent.

    Each sketch tracks up to ``counters`` tags regardless of tag cardinality. The error of each estimate is strictly
    less than the leaderboard's total count divided by ``counters``.
    """

    name = "approx_lang_boards"
    counters = 200

    @cached_property
    def summaries(self) -> StateTable:
        return StateTable(self.folder / "summaries", SUMMARY_SCHEMA, self._sketch.merge)

    @cached_property
    def _sketch(self) -> FrequentTags:
        return FrequentTags(
            ("period_start", "lang"), max(self.counters, self.settings.k)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            arrival_period(TEN_MINUTES),
            "lang",
            tags("text", self.settings.prefix).alias("tags"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.summaries.upsert(self._sketch.observe(batch), batch_id)

    def result(self) -> DataFrame:
        return self._sketch.boards(self.summaries.read(), self.settings.k)


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "tag").agg(
        F.sum("n").alias("n"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def lang_tag_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Compute sliding-window counts per language and tag, with no top-k limit."""
    return WindowCounts(spark, data_dir, output_dir, settings).run()


def arrival_clock_counts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Aggregate processing-time sliding-window counts per tag, for messages without a usable timestamp."""
    return ArrivalClockCounts(spark, data_dir, output_dir, settings).run()


def pane_counts_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Store counts per pane (one slide interval), so longer windows can be rolled up without rereading message text."""
    return PaneCountsStore(spark, data_dir, output_dir, settings).run()


def running_tag_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Maintain the running count and the first-seen and last-seen timestamps per language and tag."""
    return RunningTagTotals(spark, data_dir, output_dir, settings).run()


def approx_lang_boards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Approximate ten-minute leaderboards per language in bounded memory, for streams with high tag cardinality."""
    return ApproxLangBoards(spark, data_dir, output_dir, settings).run()
