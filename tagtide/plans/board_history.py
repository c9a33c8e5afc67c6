"""Changes in per-language leaderboards over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagtide.functions.clock import DAY, HOUR, seconds_between, to_interval_index
from tagtide.operators.boards import (
    compute_leaderboard_changes,
    build_message_leaderboards,
)
from tagtide.operators.timeline import add_ordered_window_columns
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages


def board_diff(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the tags that entered, stayed on or left each language's leaderboard between consecutive windows."""
    return compute_leaderboard_changes(
        build_message_leaderboards(read_messages(spark, data_dir), ["lang"], settings),
        ["lang"],
        settings.slide_s,
    )


def tag_board_spells(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return each tag's consecutive-window streaks on a language's leaderboard, with length, best rank and peak count."""
    leaderboards_df = store(
        build_message_leaderboards(read_messages(spark, data_dir), ["lang"], settings)
    )
    day = to_interval_index("window_end", DAY)
    numbered_df = add_ordered_window_columns(
        leaderboards_df, ["lang", "tag"], ["window_end"], day, totals={"listed": lit(1)}
    )
    # Gaps and islands: the window index minus the running count is constant within a streak and changes after a gap.
    streaks_df = numbered_df.withColumn(
        "missed", to_interval_index("window_end", settings.slide_s) - col("listed")
    )
    return (
        streaks_df.groupBy("lang", "tag", "missed")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("n").alias("peak_n"),
        )
        .drop("missed")
    )


def leader_changes(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return each change in a language's top tag and the seconds until the next change. Empty windows are ignored."""
    leaderboards_df = build_message_leaderboards(
        read_messages(spark, data_dir), ["lang"], settings
    )
    leaders_df = store(leaderboards_df.filter(col("rank") == 1).drop("rank"))
    order = ["window_end"]
    hour = to_interval_index("window_end", HOUR)
    with_previous_df = add_ordered_window_columns(
        leaders_df, ["lang"], order, hour, previous={"previous_tag": col("tag")}
    )
    changes_df = with_previous_df.filter(~col("tag").eqNullSafe(col("previous_tag")))
    intervals_df = add_ordered_window_columns(
        changes_df, ["lang"], order, hour, following={"ousted_at": col("window_end")}
    )
    duration_s = seconds_between("window_end", "ousted_at").alias("held_s")
    return intervals_df.select(
        "lang", "window_end", "tag", "n", "previous_tag", duration_s
    )
