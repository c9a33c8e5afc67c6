"""Relay log audits: published entries, payload validation and job run history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    col,
    count_if,
    exists,
    explode,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tagtide.functions.strict_json import as_integer, as_string, once
from tagtide.operators.idle import IDLE_THRESHOLD, apply_idle_rule
from tagtide.operators.timeline import add_ordered_window_columns, add_time_slices
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import DatedTable
from tagtide.sinks.scratch import job_folder, store
from tagtide.sources import relay

ENTRY_SCHEMA = "log_id bigint, relay_id bigint, received_at timestamp, element_no int, lang string, rank int, tag string, n bigint"


def relay_payload_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every published list into one row per entry, preserving its position in the payload.

    Writes the rows to ``entries``, partitioned by arrival date; a rerun overwrites the dates its log covers.
    """
    raw_entries = relay.read_lists(spark, data_dir).select(
        "*", posexplode("raw").alias("index", "entry")
    )
    entries = raw_entries.withColumns(
        {
            "rank": col("index") + 1,
            "tag": as_string(col("entry.tag")),
            "n": as_integer(col("entry.count")),
        }
    )
    entries_table = DatedTable(
        job_folder(spark, output_dir, "relay-entries") / "entries",
        ENTRY_SCHEMA,
        "received_at",
    )
    entries_table.replace_dates(entries)
    return entries_table.read_current()


def relay_payload_audit(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Validate published messages against the leaderboard rules, returning one row per message and ``fault``."""
    typed_lists = transform(
        relay.parse_payload_lists(),
        lambda element: element.withField("raw", relay.entries(element["raw"])),
    )
    messages = relay.read_board_events(spark, data_dir).select(
        "log_id", "relay_id", once(typed_lists).alias("sent")
    )

    def any_list_matches(predicate: Callable[[Column], Column]) -> Column:
        return exists("sent.raw", predicate)

    checks = {
        "unreadable": col("sent").isNull(),
        "too_long": any_list_matches(lambda entries: size(entries) > settings.k),
        "unsorted": any_list_matches(lambda entries: _has_increase(entries["n"])),
        "repeated_tag": any_list_matches(
            lambda entries: _has_duplicates(entries["tag"])
        ),
        "incomplete_entry": any_list_matches(
            lambda entries: exists(
                entries, lambda e: e["tag"].isNull() | e["n"].isNull()
            )
        ),
        "repeated_lang": _has_duplicates(col("sent.lang")),
    }
    faults = array_compact(
        array(*[when(condition, fault) for fault, condition in checks.items()])
    )
    return messages.select("log_id", "relay_id", explode(faults).alias("fault"))


def first_idle_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relay's first idle stop and the number of global leaderboards it forwarded before then."""
    events = relay.read_log(spark, data_dir).select(
        "relay_id",
        *relay.ROW_ORDER,
        relay.is_global_board().alias("is_board"),
        relay.is_empty_global_board().cast("int").alias("empty"),
    )
    with_empty_counts = _add_running_totals(
        _add_relay_slices(events), relay.ROW_ORDER, empties=col("empty")
    )
    exceeds_idle_threshold = col("empties") - col("empty") > IDLE_THRESHOLD
    first_stop = F.min(
        when(col("is_board") & exceeds_idle_threshold, struct(*relay.ROW_ORDER))
    )
    return with_empty_counts.groupBy("relay_id").agg(
        first_stop["log_id"].alias("stop_log_id"),
        first_stop["received_at"].alias("stopped_at"),
        count_if(col("is_board") & ~exceeds_idle_threshold).alias("forwarded"),
    )


def relay_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each relay's log into job runs: a page visit starts one if none is active, and an idle stop ends it.

    Stops split the log into segments. Each segment with a visit yields one run, from its first visit to its end.
    """
    is_visit = col("event") == relay.VISIT_EVENT
    is_stop = col("stop")
    log = relay.read_log(spark, data_dir).filter(
        col("event").isin(relay.GLOBAL_EVENT, relay.VISIT_EVENT)
    )
    events = log.select(
        "relay_id",
        *relay.ROW_ORDER,
        "event",
        relay.global_board_empty_flag().alias("empty"),
    )
    with_stop_flags = store(
        apply_idle_rule(_add_relay_slices(events), ["relay_id"], relay.ROW_ORDER)
    )
    is_forwarded = col("empty").isNotNull() & ~is_stop
    segments = (
        _add_running_totals(
            with_stop_flags,
            relay.ROW_ORDER,
            stops=is_stop.cast("int"),
            passed_on=is_forwarded.cast("int"),
        )
        .groupBy("relay_id", (col("stops") - is_stop.cast("int")).alias("stretch"))
        .agg(
            F.min(when(is_visit, col("received_at"))).alias("started_at"),
            F.min(when(is_visit, col("slice"))).alias("slice"),
            F.max(when(is_stop, col("received_at"))).alias("stopped_at"),
            count_if(is_visit).alias("visits"),
            (F.max("passed_on") - F.min(when(is_visit, col("passed_on")))).alias(
                "boards"
            ),
        )
    )
    runs = _add_running_totals(
        store(segments.filter(col("visits") > 0)), ["stretch"], run_no=lit(1)
    )
    return runs.select(
        "relay_id", "run_no", "started_at", "stopped_at", "visits", "boards"
    )


def _add_relay_slices(df: DataFrame) -> DataFrame:
    return add_time_slices(df, ["relay_id"], relay.ROW_ORDER)


def _add_running_totals(
    df: DataFrame, order: Sequence[str], **totals: Column
) -> DataFrame:
    """Add running totals per relay. ``df`` must have a ``slice`` column."""
    return add_ordered_window_columns(
        df, ["relay_id"], order, col("slice"), totals=totals
    )


def _has_increase(counts: Column) -> Column:
    """Return whether any count is greater than the previous one."""
    next_counts = F.slice(counts, 2, array_size(counts))
    return array_contains(
        zip_with(counts, next_counts, lambda count, next_count: next_count > count),
        True,
    )


def _has_duplicates(values: Column) -> Column:
    non_null_values = array_compact(values)
    return size(non_null_values) > size(array_distinct(non_null_values))
