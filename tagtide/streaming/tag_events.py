"""Streaming jobs for tag events: first use, activity sessions and repost attribution."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    session_window,
    size,
)

from tagtide.functions.clock import MINUTE, TEN_MINUTES, shifted
from tagtide.functions.text import tags
from tagtide.operators.messages import (
    arrival_minute,
    min_arrival_time,
    collect_timestamp_literal,
    explode_tags,
)
from tagtide.operators.ranking import first_row_per_group
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable
from tagtide.sinks.state import StateTable, make_retention_rule
from tagtide.streaming.job import ROCKSDB_STATE_SETTINGS, WatermarkJob, shared
from tagtide.streaming.sightings import (
    PersistentKeyStateMixin,
    summarize_key_occurrences,
    add_new_key_markers,
)

FIRST_USE_SCHEMA = (
    "tag string, first_seen timestamp, message_id bigint, author_id bigint, lang string"
)
EPISODE_SCHEMA = "tag string, started_at timestamp, last_at timestamp, n bigint"
RECENT_SCHEMA = "message_id bigint, received_at timestamp, repost_of bigint, tags array<string>, batch_id bigint"
CREDIT_SCHEMA = "minute_start timestamp, tag string, credited_n bigint, lost_n bigint"


class FirstTagUses(PersistentKeyStateMixin):
    """Writes the first occurrence of each tag to ``first_uses``. The set of seen tags persists across restarts.

    An occurrence at the stream's latest timestamp stays pending until event time advances, because the next batch may
    contain a message with the same timestamp and a smaller ID.
    """

    name = "first_tag_use_stream"
    follows_clock = True

    _order = ("first_seen", "message_id")

    @cached_property
    def first_uses(self) -> BatchTable:
        return BatchTable(self.folder / "first_uses", FIRST_USE_SCHEMA)

    @cached_property
    def _candidates(self) -> StateTable:
        schema = f"{FIRST_USE_SCHEMA}, is_settled boolean"
        return StateTable(
            self.folder / "candidates",
            schema,
            expire=make_retention_rule(0, "first_seen"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Keep untagged messages, with a null tag, because they also advance event time.
        tag = explode_outer(tags("text", self.settings.prefix)).alias("tag")
        tag_uses = stream.select(
            col("received_at").alias("first_seen"),
            "message_id",
            "author_id",
            "lang",
            tag,
        )
        return add_new_key_markers(tag_uses, "tag")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pending = self._waiting(before=batch_id)
        with shared(summarize_key_occurrences(batch, "tag", self._order)) as summary:
            max_event_time = collect_timestamp_literal(summary, F.max("last_seen"))
            candidates = summary.filter("is_new AND tag IS NOT NULL").union(
                summary.join(pending, "tag", "left_semi")
            )
            earliest_uses = first_row_per_group(
                candidates.select(pending.columns).union(pending), ["tag"], self._order
            )
            is_settled = (
                shifted("first_seen", self.lateness_s) < max_event_time
            ).eqNullSafe(True)
            self._candidates.upsert(
                earliest_uses.withColumn("is_settled", is_settled), batch_id
            )
        self.first_uses.write(
            self._candidates.changes(batch_id).filter("is_settled"), batch_id
        )

    def flush(self, batch_id: int) -> None:
        self.first_uses.write(
            self._waiting(before=self._candidates.next_batch_id()), batch_id
        )

    def result(self) -> DataFrame:
        return self.first_uses.read()

    def _waiting(self, before: int) -> DataFrame:
        return (
            self._candidates.changes(before - 1)
            .filter("NOT is_settled")
            .drop("is_settled")
        )


class TagSessions(WatermarkJob):
    """Writes a tag's session to ``episodes`` once the tag has been inactive for more than ``silence_s`` seconds."""

    name = "tag_sessions_stream"
    silence_s = MINUTE
    # Merge sessions within each partition first, so a hot tag shuffles sessions rather than individual uses.
    spark_defaults = ROCKSDB_STATE_SETTINGS | {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    @cached_property
    def episodes(self) -> BatchTable:
        return BatchTable(self.folder / "episodes", EPISODE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        # The extra second keeps a session open for a use that arrives exactly at the end of the session gap.
        watermarked = stream.withWatermark(
            "received_at", f"{self.lateness_s + 1} seconds"
        )
        tag_uses = explode_tags(watermarked, "received_at", prefix=self.settings.prefix)
        return tag_uses.groupBy(
            session_window("received_at", f"{self.silence_s} seconds"), "tag"
        ).count()

    def from_state(self, state: DataFrame) -> DataFrame:
        return state.select("value.session_window", "value.tag", "value.count")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sessions = batch.select(
            "tag",
            col("session_window.start").alias("started_at"),
            shifted("session_window.end", -self.silence_s).alias("last_at"),
            col("count").alias("n"),
        )
        self.episodes.write(sessions, batch_id)

    def result(self) -> DataFrame:
        return self.episodes.read()


class RepostTagCredit(PersistentKeyStateMixin):
    """Credits a repost with the original message's tags if the original arrived at most ``reach_s`` seconds earlier.

    Messages are deduplicated by ID. ``credits`` stores each batch's partial counts per minute; ``lost_n`` counts the
    credited tags that are missing from the repost's own truncated text.

    A stream-stream join would send all reposts of a viral message to one task. Joining each batch to the ``recent``
    messages lets adaptive query execution split the skewed partition.
    """

    name = "repost_tag_credit_stream"
    reach_s = TEN_MINUTES

    @cached_property
    def credits(self) -> BatchTable:
        return BatchTable(self.folder / "credits", CREDIT_SCHEMA)

    @cached_property
    def _recent(self) -> StateTable:
        return StateTable(
            self.folder / "recent",
            RECENT_SCHEMA,
            expire=make_retention_rule(self.reach_s, "received_at"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        message_tags = tags("text", self.settings.prefix).alias("tags")
        return add_new_key_markers(
            stream.select("message_id", "received_at", "repost_of", message_tags),
            "message_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        summary = summarize_key_occurrences(batch, "message_id", ["received_at"])
        new_messages = summary.filter(
            col("is_new") & (col("repost_of").isNotNull() | (size("tags") > 0))
        )
        self._recent.upsert(
            new_messages.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        recent = self._recent.read()
        batch_start = min_arrival_time(self._recent.changes(batch_id))
        # A repost can arrive one batch before its original, so retry those received at or after this batch's start.
        reposts = recent.filter(
            (col("repost_of") != col("message_id"))
            & (col("received_at") >= batch_start)
        )
        originals = recent.selectExpr(
            "message_id AS repost_of",
            "received_at AS original_at",
            "tags AS original_tags",
            "batch_id AS original_in",
        )
        is_new_match = greatest("batch_id", "original_in") == batch_id
        is_in_window = col("received_at").between(
            col("original_at"), shifted("original_at", self.reach_s)
        )
        repost_has_tag = array_contains("tags", col("tag")).eqNullSafe(True)
        credits = (
            reposts.join(originals, "repost_of")
            .filter(is_new_match & is_in_window)
            .withColumn("tag", explode("original_tags"))
            .groupBy(arrival_minute(), "tag")
            .agg(
                count("*").alias("credited_n"),
                count_if(~repost_has_tag).alias("lost_n"),
            )
        )
        self.credits.write(credits, batch_id)

    def result(self) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("credited_n", "lost_n")]
        return self.credits.read().groupBy("minute_start", "tag").agg(*sums)


def first_tag_use_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Return the first use of each tag, with its message and author."""
    return FirstTagUses(spark, data_dir, output_dir, settings).run()


def tag_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Return each tag's activity sessions, split on inactivity gaps longer than one minute."""
    return TagSessions(spark, data_dir, output_dir, settings).run()


def repost_tag_credit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Return repost counts per minute and original tag, including how many reposts lost the tag to truncation."""
    return RepostTagCredit(spark, data_dir, output_dir, settings).run()
