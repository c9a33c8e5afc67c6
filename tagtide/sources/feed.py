"""Decoders for the raw lines that a receiver reads from its connection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, shiftleft, when
from pyspark.sql.types import StructType

from tagtide.functions.strict_json import (
    as_integer,
    as_string,
    once,
    parse,
    allow_duplicate_keys,
)
from tagtide.functions.text import is_blank
from tagtide.sources.tables import SCHEMAS

LINE_SCHEMA = (
    "struct<id:variant, text:variant, lang:variant, created_at:variant, user:struct<id:variant>,"
    " delete:struct<id:variant>, limit:struct<missed:variant>>"
)
_OFFSET_BITS = 48
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind, message_id, created_at, author_id, lang, text`` to a batch or streaming DataFrame of raw lines.

    ``kind`` is the first match of: 'blank' (a keep-alive), 'message' (an integer ``id`` and a string ``text``),
    'delete' (a delete notice for ``message_id``), 'limit' (a notice of withheld messages), otherwise 'invalid'. Fields
    that are missing or have the wrong type are null. For duplicate JSON keys, the last value is used.
    """
    body = col("body")
    message_id = as_integer(body["id"])
    text = as_string(body["text"])
    deleted_id = as_integer(body["delete"]["id"])
    kind = (
        when(is_blank("line"), "blank")
        .when(message_id.isNotNull() & text.isNotNull(), "message")
        .when(deleted_id.isNotNull(), "delete")
        .when(as_integer(body["limit"]["missed"]).isNotNull(), "limit")
        .otherwise("invalid")
    )
    is_message = col("kind") == "message"
    fields = {
        "message_id": when(is_message, message_id).otherwise(deleted_id),
        "created_at": when(
            is_message, _parse_utc_timestamp(as_string(body["created_at"]))
        ),
        "author_id": when(is_message, as_integer(body["user"]["id"])),
        "lang": when(is_message, as_string(body["lang"])),
        "text": when(is_message, text),
    }
    parsed_df = allow_duplicate_keys(lines).withColumn(
        "body", once(parse("line", LINE_SCHEMA))
    )
    return parsed_df.withColumn("kind", kind).withColumns(fields).drop("body")


def lines_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records from a single topic to raw lines, using ``timestamp`` as the arrival time."""
    line_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
    return records.select(
        line_id.alias("line_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("line"),
    )


def messages_from_lines(lines: DataFrame) -> DataFrame:
    """Extract messages from raw lines using the ``messages`` table schema, so that any job can run on a raw feed."""
    return (
        decode_lines(lines)
        .filter(col("kind") == "message")
        .to(StructType.fromDDL(SCHEMAS["messages"]))
    )


def _parse_utc_timestamp(value: Column) -> Column:
    """Parse a timestamp formatted exactly like 2025-01-31T23:59:59Z. Any other format yields null."""
    return regexp_extract(value, _UTC_TIMESTAMP_PATTERN, 0).try_cast("timestamp")
