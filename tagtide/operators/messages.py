"""Tag extraction, deduplication and timestamp helpers for messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tagtide.functions.clock import MINUTE, floor_time
from tagtide.functions.text import tags
from tagtide.operators.ranking import first_row_per_group


def explode_tags(
    messages: DataFrame, *columns: Column | str, prefix: str = "#"
) -> DataFrame:
    """Return one row of ``columns`` and ``tag`` per tag occurrence. Supports batch and streaming input."""
    return messages.select(*columns, explode(tags("text", prefix)).alias("tag"))


def count_tag_uses(
    messages: DataFrame, *columns: Column | str, prefix: str = "#"
) -> DataFrame:
    """Count the occurrences of each tag as ``n``, grouped by ``columns``."""
    occurrences = explode_tags(messages, *columns, prefix=prefix)
    return occurrences.groupBy(occurrences.columns).agg(count("*").alias("n"))


def arrival_period(span_s: int, name: str = "period_start") -> Column:
    """Return the start of the epoch-aligned period in which a message arrived."""
    return floor_time("received_at", span_s).alias(name)


def arrival_minute() -> Column:
    """Return the arrival time truncated to the minute, as ``minute_start``."""
    return arrival_period(MINUTE, "minute_start")


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the earliest delivery of each message, returning ``message_id, received_at`` and ``columns``.

    ``columns`` are computed before the shuffle, so selecting the tags rather than the text reduces shuffle size.
    """
    return first_row_per_group(
        messages.select("message_id", "received_at", *columns),
        ["message_id"],
        ["received_at"],
    )


def invalid_event_time_reason() -> Column:
    """Return the reason a message's event time is invalid ('undated' or 'future'), or null if it is valid."""
    created_at = col("created_at")
    return when(created_at.isNull(), "undated").when(
        created_at > col("received_at"), "future"
    )


def min_arrival_time(messages: DataFrame) -> Column:
    """Return the earliest ``received_at`` as a scalar subquery."""
    return messages.agg(F.min("received_at")).scalar()


def last_arrival(messages: DataFrame) -> Column:
    """Return the latest ``received_at`` as a scalar subquery."""
    return messages.agg(F.max("received_at")).scalar()


def collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate and return it as a literal, so later steps need not rescan ``df``."""
    return timestamp_micros(
        lit(df.agg(unix_micros(aggregate)).first()[0]).cast("bigint")
    )
