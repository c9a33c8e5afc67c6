"""Decoders for the leaderboard events in a relay log.

A 'topTags' payload is one list, ``[{"tag": ..., "count": ...}, ...]``. A 'topTagByLangs' payload has one list per
element, ``[{"lang": ..., "topTags": [...]}, ...]``. Lists are kept as sent: never sorted, truncated or deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tagtide.functions.strict_json import (
    as_integer,
    as_string,
    parse,
    allow_duplicate_keys,
)
from tagtide.sources.tables import read_table, repartition_small_scan

GLOBAL_EVENT = "topTags"
LANG_EVENT = "topTagByLangs"
VISIT_EVENT = "browser"

# Sort keys for the order in which a relay applies log rows and the lists within each row.
ROW_ORDER = ("received_at", "log_id")
LIST_ORDER = (*ROW_ORDER, "element_no")

LIST_JSON_SCHEMA = "array<struct<tag:variant, count:variant>>"
LANG_LISTS_JSON_SCHEMA = f"array<struct<lang:variant, topTags:{LIST_JSON_SCHEMA}>>"


def is_board_event() -> Column:
    """Return whether a log row is a global or per-language leaderboard event."""
    return col("event").isin(GLOBAL_EVENT, LANG_EVENT)


def is_readable() -> Column:
    """Return whether a log row's payload is a valid JSON array."""
    return parse("payload", "array<variant>").isNotNull()


def is_global_board() -> Column:
    """Return whether a log row is a global leaderboard with a valid payload."""
    return (col("event") == GLOBAL_EVENT) & is_readable()


def is_empty_global_board() -> Column:
    """Return whether a log row is an empty global leaderboard, without parsing the JSON."""
    is_empty_array = col("payload").rlike(r"\A[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*\z")
    return (col("event") == GLOBAL_EVENT) & coalesce(is_empty_array, lit(False))


def global_board_empty_flag() -> Column:
    """Return the idle-detection flag: whether a valid global leaderboard is empty, or null for any other row."""
    return when(is_global_board(), is_empty_global_board())


def parse_payload_lists() -> Column:
    """Parse a log row's lists into ``array<struct<element_no, lang, raw>>``; null without a valid leaderboard payload.

    The global list is element 0 and has a null language. Use ``entries`` to convert a ``raw`` list to typed values.
    """

    def build_list_struct(element_no: Column, lang: Column, raw: Column) -> Column:
        return struct(
            element_no.alias("element_no"), lang.alias("lang"), raw.alias("raw")
        )

    def wrap_global_list(raw: Column) -> Column:
        return when(
            raw.isNotNull(),
            array(build_list_struct(lit(0), lit(None).cast("string"), raw)),
        )

    global_lists = transform(
        array(parse("payload", LIST_JSON_SCHEMA)), wrap_global_list
    )[0]
    lang_lists = transform(
        parse("payload", LANG_LISTS_JSON_SCHEMA),
        lambda element, index: build_list_struct(
            index + 1, as_string(element["lang"]), element["topTags"]
        ),
    )
    return when(col("event") == GLOBAL_EVENT, global_lists).when(
        col("event") == LANG_EVENT, lang_lists
    )


def entries(raw: Column) -> Column:
    """Convert a raw list to ``array<struct<tag, n>>``. Fields that are null or have the wrong type become null."""
    return transform(
        raw,
        lambda e: struct(
            as_string(e["tag"]).alias("tag"), as_integer(e["count"]).alias("n")
        ),
    )


def decode_lists(log_df: DataFrame) -> DataFrame:
    """Explode the log into one row per list: ``log_id, relay_id, received_at, element_no, lang, raw``.

    ``raw`` is null if an element has no list. Casting its fields is more expensive than parsing, so callers cast only
    the lists and fields they need.
    """
    return allow_duplicate_keys(log_df).select(
        "log_id", "relay_id", "received_at", inline(parse_payload_lists())
    )


def is_global_list() -> Column:
    """Return whether a row from ``decode_lists`` is the global list across all languages."""
    return col("element_no") == 0


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the relay log from ``data_dir`` for use with this module's column expressions."""
    return allow_duplicate_keys(read_table(spark, data_dir, "relay_log"))


def read_board_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leaderboard events from the relay log, repartitioning if needed to decode them on all cores."""
    return repartition_small_scan(read_log(spark, data_dir).filter(is_board_event()))


def read_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leaderboard events from the relay log and apply ``decode_lists``."""
    return decode_lists(read_board_events(spark, data_dir))
