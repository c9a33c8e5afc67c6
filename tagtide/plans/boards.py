"""Leaderboards over stored messages: global, per language, and by other dimensions and measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, inline, lit

from tagtide.functions.clock import DAY, HOUR, MINUTE, TEN_MINUTES, floor_time
from tagtide.functions.text import canonical_tags
from tagtide.operators.boards import (
    merge_leaderboards,
    build_message_leaderboards,
    build_pane_leaderboards,
)
from tagtide.operators.messages import arrival_minute, count_tag_uses, explode_tags
from tagtide.operators.ranking import rank_tags, top_k
from tagtide.operators.windows import pane_counts, sliding_counts, sliding_distinct
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sources.tables import read_messages, read_table

RESOLUTIONS_S = (MINUTE, TEN_MINUTES, HOUR, DAY)
NUM_TOP_LANGUAGES = 4


def global_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the most frequent tags in each sliding window, across all languages."""
    return build_message_leaderboards(read_messages(spark, data_dir), [], settings)


def lang_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the most frequent tags in each sliding window, per message language."""
    return build_message_leaderboards(
        read_messages(spark, data_dir), ["lang"], settings
    )


def country_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Build sliding-window leaderboards per country of origin, excluding messages with a null country."""
    messages_df = read_messages(spark, data_dir).select(
        "received_at", "text", "place.country"
    )
    return build_message_leaderboards(
        messages_df.filter(col("country").isNotNull()), ["country"], settings
    )


def top_four_lang_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Build leaderboards for each window's top four languages by message count, including untagged messages."""
    messages_df = read_messages(spark, data_dir).filter(col("lang").isNotNull())
    lang_counts_df = sliding_counts(messages_df, ["lang"], settings).withColumnRenamed(
        "n", "lang_rows"
    )
    top_langs_df = top_k(
        lang_counts_df,
        ["window_end"],
        [desc("lang_rows"), "lang"],
        NUM_TOP_LANGUAGES,
        rank="lang_rank",
    )
    leaderboards_df = build_message_leaderboards(messages_df, ["lang"], settings).join(
        top_langs_df, ["window_end", "lang"]
    )
    return leaderboards_df.select(
        "window_end", "lang", "lang_rank", "lang_rows", "rank", "tag", "n"
    )


def normalized_tag_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Build per-language leaderboards after normalizing tag case, encoding and trailing punctuation."""
    tag = explode(canonical_tags("text", settings.prefix)).alias("tag")
    occurrences_df = read_messages(spark, data_dir).select("received_at", "lang", tag)
    return build_pane_leaderboards(
        pane_counts(occurrences_df, ["lang", "tag"], settings), ["lang"], settings
    )


def distinct_author_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Build per-language leaderboards ranked by distinct author count, so one account cannot inflate a tag's rank."""
    messages_df = read_messages(spark, data_dir).filter(col("author_id").isNotNull())
    occurrences_df = explode_tags(
        messages_df, "received_at", "lang", "author_id", prefix=settings.prefix
    )
    counts_df = sliding_distinct(
        occurrences_df,
        ["lang", "tag"],
        "author_id",
        "authors",
        settings,
        ranked="tag",
        contenders_only=True,
    )
    return rank_tags(counts_df, ["window_end", "lang"], settings.k, by="authors")


def multi_resolution_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Build per-language leaderboards at one-minute, ten-minute, hourly and daily resolution.

    Message text is scanned once. Coarser resolutions roll up the full per-minute counts rather than the per-minute
    top k, so a tag can rank first for an hour without appearing on any one-minute leaderboard.
    """
    minute_counts_df = count_tag_uses(
        read_messages(spark, data_dir), arrival_minute(), "lang", prefix=settings.prefix
    )
    counts_df = (
        minute_counts_df.withColumn("span_s", explode(lit(list(RESOLUTIONS_S))))
        .groupBy(
            "span_s",
            floor_time("minute_start", col("span_s")).alias("period_start"),
            "lang",
            "tag",
        )
        .agg(F.sum("n").alias("n"))
    )
    return rank_tags(counts_df, ["span_s", "period_start", "lang"], settings.k)


def merge_shard_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Merge the partial leaderboards written by each feed's workers into one per feed, window and language."""
    keys = ["feed_id", "window_end", "lang"]
    entries_df = read_table(spark, data_dir, "shard_boards").select(
        *keys, inline("top_tags").alias("tag", "n")
    )
    return merge_leaderboards(entries_df, keys, settings.k)
