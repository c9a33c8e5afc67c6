"""Console log output and dashboard pages, computed from stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, transform

from tagtide.functions import lists
from tagtide.functions.clock import shifted
from tagtide.operators.boards import (
    collect_leaderboard_entries,
    build_message_leaderboards,
    count_tags_by_pane,
    build_pane_leaderboards,
)
from tagtide.operators.messages import last_arrival
from tagtide.operators.pages import (
    format_console_lines,
    format_console_text,
    explode_chart_panels,
    get_visible_languages,
)
from tagtide.operators.ranking import rank_tags
from tagtide.operators.windows import sliding_distinct
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable
from tagtide.sinks.scratch import job_folder, store
from tagtide.sources.tables import read_messages, read_table


def console_board_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Format each language's leaderboard as a header and a text line, and also write them as text to ``console``."""
    lines = store(
        format_console_lines(
            build_message_leaderboards(
                read_messages(spark, data_dir), ["lang"], settings
            )
        )
    )
    BatchTable(
        job_folder(spark, output_dir, "console") / "console", "value string", "text"
    ).add(format_console_text(lines))
    return lines


def named_board_grids(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the leaderboards of listed, unblocked languages, padded to a fixed length and with display names."""
    visible_languages = get_visible_languages(
        read_table(spark, data_dir, "languages"),
        read_table(spark, data_dir, "blocked_langs"),
    )
    messages = read_messages(spark, data_dir).join(
        visible_languages, "lang", "left_semi"
    )
    leaderboards = collect_leaderboard_entries(
        build_message_leaderboards(messages, ["lang"], settings), ["window_end", "lang"]
    )
    return leaderboards.join(visible_languages, "lang").select(
        "window_end", "lang", "name", lists.explode_padded(col("entries"), settings.k)
    )


def chart_panel_history(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return every frame the chart page would render, with its axis maximum and each bar as a fraction of it."""
    panes = explode_chart_panels(
        count_tags_by_pane(read_messages(spark, data_dir), ["lang"], settings)
    )
    leaderboards = collect_leaderboard_entries(
        build_pane_leaderboards(panes, ["panel"], settings), ["window_end", "panel"]
    )
    frames = leaderboards.filter(size("entries") == settings.k)
    entries = col("entries")
    bars = frames.select(
        "window_end",
        "panel",
        lists.explode_ranked(entries),
        lists.axis_max(entries).alias("axis_max"),
    )
    return bars.withColumn("bar", col("n") / col("axis_max"))


def messages_to_chart_page(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return each chart panel's latest frame as of the time the last message is published."""
    messages = read_messages(spark, data_dir)
    panes = explode_chart_panels(
        store(count_tags_by_pane(messages, ["lang"], settings))
    )
    distinct_counts = sliding_distinct(
        panes.withColumnRenamed("pane_start", "received_at"),
        ["panel"],
        "tag",
        "tags",
        settings,
    )
    publish_cutoff = shifted(last_arrival(messages), settings.slide_s)
    is_rendered = (col("tags") >= settings.k) & (col("window_end") <= publish_cutoff)
    latest_windows = (
        distinct_counts.filter(is_rendered)
        .groupBy("panel")
        .agg(F.max("window_end").alias("window_end"))
    )
    pane_starts = transform(
        sequence(lit(1), lit(settings.panes).cast("bigint")),
        lambda offset: shifted("window_end", -offset * settings.slide_s),
    )
    latest_panes = panes.join(
        latest_windows.withColumn("pane_start", explode(pane_starts)),
        ["panel", "pane_start"],
    )
    keys = ["panel", "window_end"]
    entries = col("entries")
    frames = collect_leaderboard_entries(
        rank_tags(
            latest_panes.groupBy(*keys, "tag").agg(F.sum("n").alias("n")),
            keys,
            settings.k,
        ),
        keys,
    )
    return frames.select(
        "panel",
        lists.explode_ranked(entries),
        "window_end",
        lists.axis_max(entries).alias("axis_max"),
    )
