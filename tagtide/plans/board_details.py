"""Leaderboard drill-downs: coverage, languages, authors and messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    row_number,
    sort_array,
    struct,
)

from tagtide.functions.clock import TEN_MINUTES, shifted
from tagtide.functions.lists import to_json_array
from tagtide.functions.text import tags
from tagtide.operators.boards import (
    explode_scopes,
    build_message_leaderboards,
    count_tags_by_pane,
    build_pane_leaderboards,
)
from tagtide.operators.joins import null_safe_join
from tagtide.operators.messages import (
    arrival_period,
    deduplicate_messages,
    explode_tags,
)
from tagtide.operators.ranking import most_frequent, rank_tags, top_k
from tagtide.operators.windows import sliding_sums
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages

EXAMPLES_PER_TAG = 3


def board_totals(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the size, total count and share of all tag occurrences for each global and per-language leaderboard."""
    keys = ["window_end", "scope", "lang"]
    panes_df = explode_scopes(
        count_tags_by_pane(read_messages(spark, data_dir), ["lang"], settings)
    )
    window_totals_df = sliding_sums(
        panes_df, ["scope", "lang"], {"all_n": col("n")}, settings, "pane_start"
    )
    leaderboards_df = build_pane_leaderboards(panes_df, ["scope", "lang"], settings)
    leaderboard_totals_df = leaderboards_df.groupBy(keys).agg(
        F.max("rank").alias("entries"), F.sum("n").alias("board_sum")
    )
    return null_safe_join(leaderboard_totals_df, window_totals_df, keys).select(
        *keys,
        "entries",
        (col("entries") == settings.k).alias("complete"),
        "board_sum",
        (col("board_sum") / col("all_n")).alias("coverage"),
    )


def top_langs_by_tag(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Break down each global leaderboard entry's count by language.

    Entries are joined to the panes of their window, so only leaderboard tags are summed per window and language.
    """
    panes_df = count_tags_by_pane(read_messages(spark, data_dir), ["lang"], settings)
    leaderboards_df = build_pane_leaderboards(panes_df, [], settings)
    pane_starts = [
        shifted("window_end", -offset * settings.slide_s)
        for offset in range(1, settings.panes + 1)
    ]
    entry_panes_df = leaderboards_df.withColumn(
        "pane_start", explode(array(pane_starts))
    )
    lang_counts_df = (
        null_safe_join(
            entry_panes_df,
            panes_df.withColumnRenamed("n", "lang_n"),
            ["pane_start", "tag"],
        )
        .groupBy("window_end", "tag", "lang", "rank", "n")
        .agg(F.sum("lang_n").alias("lang_n"))
    )
    rank_window = Window.partitionBy("window_end", "tag").orderBy(
        desc("lang_n"), asc_nulls_last("lang")
    )
    lang_rank = row_number().over(rank_window).alias("lang_rank")
    return lang_counts_df.select(
        "window_end", "tag", "lang", "rank", "n", lang_rank, "lang_n"
    )


def top_langs_payloads(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Serialize the global leaderboard's language breakdown as one JSON payload per window that has tags.

    The format is ``[{"tag": ..., "topLangs": [{"lang": ..., "count": ...}, ...]}, ...]``, both arrays sorted by rank.
    """
    lang_entry = struct(
        "lang_rank", struct("lang", col("lang_n").alias("count")).alias("share")
    )
    per_tag_df = (
        top_langs_by_tag(spark, data_dir, settings)
        .groupBy("window_end", "rank", "tag")
        .agg(sort_array(collect_list(lang_entry))["share"].alias("topLangs"))
    )
    tag_entries = sort_array(
        collect_list(struct("rank", struct("tag", "topLangs").alias("element")))
    )["element"]
    return per_tag_df.groupBy("window_end").agg(
        to_json_array(tag_entries).alias("payload")
    )


def top_tag_amplification(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return ten-minute global leaderboards with each tag's counts from reposts and from its most active author."""
    messages_df = read_messages(spark, data_dir)
    occurrences_df = explode_tags(
        messages_df,
        arrival_period(TEN_MINUTES),
        "author_id",
        "repost_of",
        prefix=settings.prefix,
    )
    per_author_df = occurrences_df.groupBy("period_start", "tag", "author_id").agg(
        count("*").alias("uses"), count("repost_of").alias("reposted")
    )
    top_author = most_frequent("author_id", "uses")
    per_tag_df = per_author_df.groupBy("period_start", "tag").agg(
        F.sum("uses").alias("n"),
        F.sum("reposted").alias("repost_n"),
        count("author_id").alias("authors"),
        top_author["item"].alias("top_author_id"),
        top_author["n"].alias("top_author_n"),
    )
    return rank_tags(per_tag_df, ["period_start"], settings.k)


def board_example_messages(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the three latest deduplicated messages for each entry of the ten-minute per-language leaderboards.

    Examples are selected by ID and their text is joined afterwards, to avoid shuffling the text of other messages.
    """
    keys = ["period_start", "lang", "tag"]
    messages_df = read_messages(spark, data_dir)
    deduplicated_df = deduplicate_messages(
        messages_df, "lang", tags("text", settings.prefix).alias("tags")
    )
    deduplicated_df = deduplicated_df.select("*", arrival_period(TEN_MINUTES))
    counts_df = (
        deduplicated_df.withColumn("tag", explode("tags"))
        .groupBy(keys)
        .agg(count("*").alias("n"))
    )
    message_tags_df = deduplicated_df.withColumn(
        "tag", explode(array_distinct("tags"))
    ).drop("tags")
    latest_df = top_k(
        message_tags_df,
        keys,
        [desc("received_at"), desc("message_id")],
        EXAMPLES_PER_TAG,
        rank="example_no",
    )
    examples_df = store(
        null_safe_join(
            rank_tags(counts_df, ["period_start", "lang"], settings.k), latest_df, keys
        )
    )
    with_text_df = messages_df.select("message_id", "received_at", "text").join(
        examples_df, ["message_id", "received_at"]
    )
    return with_text_df.select(
        "period_start", "lang", "rank", "tag", "n", "example_no", "message_id", "text"
    ).distinct()


def tag_rank_at_arrival(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return each message's tags with their rank on its language's leaderboard as of the message's first arrival.

    A null rank means the tag was not trending at that time. Including the window in the join key reduces hot-tag skew.
    """
    messages_df = read_messages(spark, data_dir)
    deduplicated_df = deduplicate_messages(
        messages_df, "lang", array_distinct(tags("text", settings.prefix)).alias("tags")
    )
    latest_window_end = arrival_period(settings.slide_s, "window_end")
    message_tags_df = deduplicated_df.select(
        "message_id", "lang", latest_window_end, explode("tags").alias("tag")
    )
    ranked_df = null_safe_join(
        message_tags_df,
        build_message_leaderboards(messages_df, ["lang"], settings),
        ["window_end", "lang", "tag"],
        "left",
    )
    return ranked_df.select("message_id", "tag", "window_end", "rank", "n")
