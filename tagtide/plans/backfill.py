"""Backfill of the leaderboard history from stored messages."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_seconds, when

from tagtide.folders import Folder
from tagtide.functions.clock import DAY
from tagtide.functions.text import tags
from tagtide.operators.boards import LANG_LEADERBOARD_SCHEMA, build_pane_leaderboards
from tagtide.operators.messages import invalid_event_time_reason, deduplicate_messages
from tagtide.operators.windows import WindowRange, pane_counts
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable, DatedTable
from tagtide.sinks.scratch import job_folder, release, store
from tagtide.sources.tables import read_messages

QUARANTINE_SCHEMA = "message_id bigint, received_at timestamp, created_at timestamp, lang string, text string, reason string"


def board_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Rebuild per-language leaderboards by event time from deduplicated messages, including all late arrivals.

    Writes to ``history``, partitioned by the UTC date of the window end. A rerun overwrites only the dates it
    computes. Messages with an invalid event time are written to ``quarantine``. Returns the history.

    ``dates`` is an inclusive range: only those dates are computed and overwritten, and only messages that arrived on
    them are quarantined. For all other messages, only the ID and arrival time are read, to detect earlier deliveries.
    """
    output_folder = job_folder(spark, output_dir, "board-history")
    deliveries_df = read_messages(spark, data_dir)
    window_range, arrival_in_range = None, lit(True)
    if dates:
        window_range, arrival_in_range = _build_date_filters(dates, settings)
        event_in_range = (col("created_at") >= window_range.start()) & (
            col("created_at") < window_range.last_end()
        )
        first_arrivals_df = deliveries_df.groupBy("message_id").agg(
            F.min("received_at").alias("received_at")
        )
        deliveries_df = deliveries_df.filter(event_in_range | arrival_in_range).join(
            first_arrivals_df, first_arrivals_df.columns, "left_semi"
        )
    invalid_reason = invalid_event_time_reason()
    messages_df = store(
        deduplicate_messages(
            deliveries_df,
            "created_at",
            "lang",
            invalid_reason.alias("reason"),
            tags("text", settings.prefix).alias("tags"),
            when(invalid_reason.isNotNull(), col("text")).alias("text"),
        )
    )
    BatchTable(output_folder / "quarantine", QUARANTINE_SCHEMA).add(
        messages_df.filter(col("reason").isNotNull() & arrival_in_range)
    )

    occurrences_df = messages_df.filter(col("reason").isNull()).select(
        "created_at", "lang", explode("tags").alias("tag")
    )
    leaderboards_df = build_pane_leaderboards(
        pane_counts(occurrences_df, ["lang", "tag"], settings, "created_at"),
        ["lang"],
        settings,
        window_range,
    )
    history = history_table(spark, output_folder.path)
    history.replace_dates(leaderboards_df, regroup=True, within=dates)
    release(messages_df)
    return history.read_current()


def history_table(spark: SparkSession, output_dir: str) -> DatedTable:
    """Return the backfilled history table under ``output_dir``. Use ``read_current`` to read its rows."""
    return DatedTable(
        Folder(spark, output_dir) / "history", LANG_LEADERBOARD_SCHEMA, "window_end"
    )


def _build_date_filters(
    dates: tuple[date, date], settings: BoardSettings
) -> tuple[WindowRange, Column]:
    """Return the windows that end in an inclusive UTC date range, and a predicate for arrivals in that range."""
    first_day, last_day = ((day - date(1970, 1, 1)).days for day in dates)
    start_s = first_day * DAY
    end_s = (last_day + 1) * DAY
    window_range = WindowRange(
        math.ceil(start_s / settings.slide_s),
        math.ceil(end_s / settings.slide_s) - 1,
        settings,
    )
    if not window_range:
        raise ValueError(f"no window ends from {dates[0]} to {dates[1]}")
    start, end = (timestamp_seconds(lit(epoch_s)) for epoch_s in (start_s, end_s))
    return window_range, (col("received_at") >= start) & (col("received_at") < end)
