"""Streaming jobs that consume the receiver's raw lines and tolerate malformed input."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from tagtide.functions.text import tags
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable, DatedTable, write_all
from tagtide.sinks.state import StateTable
from tagtide.sources.feed import decode_lines
from tagtide.sources.tables import SCHEMAS
from tagtide.streaming.job import StreamJob, shared
from tagtide.streaming.sliding import BoardJob

MESSAGE_SCHEMA = (
    "line_id bigint, received_at timestamp, message_id bigint, created_at timestamp, author_id bigint, lang string,"
    " text string"
)
NOTICE_SCHEMA = "line_id bigint, received_at timestamp, kind string, message_id bigint"
ARCHIVE_SCHEMA = (
    "message_id bigint, deleted boolean, deliveries bigint, first_received timestamp,"
    " last struct<received_at:timestamp,line_id:bigint,lang:string,text:string>"
)


class FeedIngest(StreamJob):
    """Routes raw lines to output tables by kind, without deduplication. Order-independent.

    ``messages`` holds typed messages partitioned by UTC arrival date, ``notices`` holds delete and limit notices and
    keep-alives, ``quarantine`` holds invalid lines unmodified, and ``line_counts`` holds counts per batch and kind.
    """

    name = "feed_ingest"
    source = "feed_lines"

    @cached_property
    def messages(self) -> DatedTable:
        return DatedTable(self.folder / "messages", MESSAGE_SCHEMA, "received_at")

    @cached_property
    def notices(self) -> BatchTable:
        return BatchTable(self.folder / "notices", NOTICE_SCHEMA)

    @cached_property
    def quarantine(self) -> BatchTable:
        return BatchTable(self.folder / "quarantine", SCHEMAS["feed_lines"])

    @cached_property
    def line_counts(self) -> BatchTable:
        return BatchTable(
            self.folder / "line_counts", "kind string, lines bigint, until timestamp"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _decode_stream(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        kind = col("kind")
        with shared(batch):
            self.messages.write(batch.filter(kind == "message"), batch_id)
            counts_by_kind = batch.groupBy(kind).agg(
                count("*").alias("lines"), F.max("received_at").alias("until")
            )
            side_outputs = {
                self.notices: batch.filter(kind.isin("delete", "limit", "blank")),
                self.quarantine: batch.filter(kind == "invalid"),
                self.line_counts: counts_by_kind,
            }
            write_all(side_outputs, batch_id)

    def result(self) -> DataFrame:
        lines = self.messages.read().withColumn("kind", lit("message"))
        for side_output in (
            self.notices.read(),
            self.quarantine.read().withColumn("kind", lit("invalid")),
        ):
            lines = lines.unionByName(side_output, allowMissingColumns=True)
        return lines.select(
            "line_id", "kind", "message_id", "created_at", "author_id", "lang", "text"
        )


class FeedToBoards(BoardJob):
    """Computes per-language leaderboards from raw lines. Invalid lines go to ``quarantine``; notices have no effect."""

    name = "feed_to_boards"
    source = "feed_lines"

    @cached_property
    def quarantine(self) -> BatchTable:
        return BatchTable(self.folder / "quarantine", SCHEMAS["feed_lines"])

    def transform(self, stream: DataFrame) -> DataFrame:
        tags_col = tags("text", self.settings.prefix).alias("tags")
        return _decode_stream(stream).select(
            "line_id", "received_at", "line", "kind", "lang", tags_col
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with shared(batch):
            self.quarantine.write(batch.filter(col("kind") == "invalid"), batch_id)
            super().process(batch, batch_id)


class MessageArchive(StreamJob):
    """Upserts decoded lines into ``archive``, which has one current row per message. Order-independent.

    A delete notice replaces the message with a tombstone holding only its ID, so later deliveries cannot restore it.
    """

    name = "message_archive_merge"
    source = "feed_lines"

    @cached_property
    def archive(self) -> StateTable:
        return StateTable(self.folder / "archive", ARCHIVE_SCHEMA, _merge_deliveries)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            decode_lines(stream)
            .filter(col("kind").isin("message", "delete"))
            .select(
                "message_id",
                (col("kind") == "delete").alias("deleted"),
                lit(1).alias("deliveries"),
                col("received_at").alias("first_received"),
                struct("received_at", "line_id", "lang", "text").alias("last"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.archive.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        last_received = col("last.received_at").alias("last_received")
        active_df = self.archive.read().filter(~col("deleted"))
        return active_df.select(
            "message_id",
            "last.lang",
            "last.text",
            "deliveries",
            "first_received",
            last_received,
        )


def _decode_stream(stream: DataFrame) -> DataFrame:
    """Decode lines, retaining the raw text only for invalid ones."""
    return decode_lines(stream).withColumn(
        "line", when(col("kind") == "invalid", col("line"))
    )


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    is_deleted = bool_or("deleted")
    agg_exprs = {
        "deliveries": F.sum("deliveries"),
        "first_received": F.min("first_received"),
        "last": F.max("last"),
    }
    return rows.groupBy("message_id").agg(
        is_deleted.alias("deleted"),
        *[when(~is_deleted, expr).alias(name) for name, expr in agg_exprs.items()]
    )


def feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines into separate tables for typed messages, notices and invalid lines. Return one row per line."""
    return FeedIngest(spark, data_dir, output_dir).run()


def feed_to_boards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Compute per-language leaderboards directly from raw lines."""
    return FeedToBoards(spark, data_dir, output_dir, settings).run()


def message_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current row per message, merging redeliveries and applying delete notices."""
    return MessageArchive(spark, data_dir, output_dir).run()
