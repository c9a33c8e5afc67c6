"""Streaming leaderboard variants: event-time windows, deduplication, language blocklisting and new-entry alerts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tagtide.functions.clock import shifted
from tagtide.functions.text import tags
from tagtide.operators.messages import invalid_event_time_reason
from tagtide.operators.pages import drop_blocked_languages
from tagtide.operators.timeline import add_rolling_sums
from tagtide.operators.windows import WindowRange
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable
from tagtide.sinks.state import StateTable, make_retention_rule
from tagtide.sources.tables import SCHEMAS, read_table
from tagtide.streaming.job import shared
from tagtide.streaming.sightings import (
    PersistentKeyStateMixin,
    summarize_key_occurrences,
    add_new_key_markers,
)
from tagtide.streaming.sliding import BoardJob, SlidingJob

ALERT_SCHEMA = "window_end timestamp, lang string, tag string, rank int, n bigint"


class EventTimeBoards(BoardJob):
    """Computes per-language leaderboards by event time. 'undated', 'future' and 'late' rows go to ``rejected``.

    Lateness depends only on a row's own event and arrival times, so batch boundaries cannot affect the result.
    """

    name = "event_time_boards_stream"
    time = "created_at"
    lateness_s = 10

    @cached_property
    def rejected(self) -> BatchTable:
        return BatchTable(
            self.folder / "rejected", f"{SCHEMAS['messages']}, reason string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = col("created_at") < shifted("received_at", -self.lateness_s)
        validated_df = stream.withColumn(
            "reason", coalesce(invalid_event_time_reason(), when(is_late, "late"))
        )
        # Keep all columns only for rejected rows to reduce the size of the cached batch.
        rejected = when(col("reason").isNotNull(), struct(validated_df.columns)).alias(
            "rejected"
        )
        return validated_df.select(
            self.time,
            *self.keys,
            tags("text", self.settings.prefix).alias("tags"),
            rejected,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with shared(batch):
            self.rejected.write(
                batch.filter(col("rejected").isNotNull()).select("rejected.*"), batch_id
            )
            super().process(batch.filter(col("rejected").isNull()), batch_id)


class DeduplicatedBoards(PersistentKeyStateMixin, BoardJob):
    """Computes the global leaderboard from each message's first delivery. Deduplication state survives restarts."""

    name = "deduplicated_boards_stream"
    keys = ()

    def transform(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.select(
            "message_id",
            "received_at",
            tags("text", self.settings.prefix).alias("tags"),
        )
        return add_new_key_markers(deliveries, "message_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_new = col("is_new")
        # Duplicates contribute no tags, but their timestamps still advance the job's clock.
        deduplicated_df = summarize_key_occurrences(
            batch, "message_id", ["received_at"]
        ).select(
            when(is_new, col("received_at"))
            .otherwise(col("last_seen"))
            .alias("received_at"),
            when(is_new, col("tags")).alias("tags"),
        )
        super().process(deduplicated_df, batch_id)


class UnblockedBoards(BoardJob):
    """Computes the global leaderboard, excluding messages in languages that are blocked when the job starts."""

    name = "unblocked_board_stream"
    keys = ()

    def transform(self, stream: DataFrame) -> DataFrame:
        return super().transform(
            drop_blocked_languages(
                stream, read_table(self.spark, self.data_dir, "blocked_langs")
            )
        )


class BoardEntryAlerts(SlidingJob):
    """Writes to ``alerts`` when a tag enters a language's leaderboard after being absent for ``quiet_s`` seconds."""

    name = "board_entry_alerts_stream"
    quiet_s = 300

    @cached_property
    def alerts(self) -> BatchTable:
        return BatchTable(self.folder / "alerts", ALERT_SCHEMA)

    @cached_property
    def _recent_boards(self) -> StateTable:
        return StateTable(
            self.folder / "recent_boards",
            ALERT_SCHEMA,
            expire=make_retention_rule(self.quiet_s, "window_end"),
        )

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        self._recent_boards.upsert(
            self.window_boards(panes, self.keys, windows), batch_id
        )
        window_end = col("window_end")
        recent_entries = self._recent_boards.read().filter(
            window_end >= shifted(windows.first_end(), -self.quiet_s)
        )
        slide_s = self.settings.slide_s
        sum_specs = {"listings": (lit(1), -(self.quiet_s // slide_s), 0)}
        rolling_counts = add_rolling_sums(
            recent_entries, ["lang", "tag"], "window_end", slide_s, sum_specs
        )
        new_entries = rolling_counts.filter(
            (col("listings") == 1) & (window_end >= windows.first_end())
        )
        self.alerts.write(new_entries, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def event_time_boards_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Compute per-language leaderboards by event time, rejecting messages that are late or have invalid timestamps."""
    return EventTimeBoards(spark, data_dir, output_dir, settings).run()


def deduplicated_boards_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Compute the global leaderboard, deduplicating redelivered messages."""
    return DeduplicatedBoards(spark, data_dir, output_dir, settings).run()


def unblocked_board_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Compute the global leaderboard, filtering out messages in blocked languages before counting."""
    return UnblockedBoards(spark, data_dir, output_dir, settings).run()


def board_entry_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Emit an alert when a tag enters a language's leaderboard, suppressing repeat alerts caused by flapping."""
    return BoardEntryAlerts(spark, data_dir, output_dir, settings).run()
