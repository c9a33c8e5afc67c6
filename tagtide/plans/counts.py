"""Word and tag occurrences and counts, without top-k truncation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, grouping, posexplode, when

from tagtide.functions.clock import shifted
from tagtide.functions.text import words
from tagtide.operators.messages import arrival_minute, count_tag_uses, explode_tags
from tagtide.operators.windows import sliding_counts
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sources.tables import read_messages


def tag_occurrences(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return one row per tag occurrence, with its message and 1-based word position."""
    messages_df = read_messages(spark, data_dir).filter(
        col("text").contains(settings.prefix)
    )
    words_df = messages_df.select(
        "message_id",
        "received_at",
        "lang",
        posexplode(words("text")).alias("index", "tag"),
    )
    return words_df.filter(col("tag").startswith(settings.prefix)).select(
        "message_id", "received_at", "lang", (col("index") + 1).alias("word_no"), "tag"
    )


def lang_word_counts(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Count word occurrences per language and flag the words that are tags."""
    return (
        read_messages(spark, data_dir)
        .select("lang", explode(words("text")).alias("word"))
        .groupBy("lang", "word")
        .agg(count("*").alias("n"))
        .withColumn("is_tag", col("word").startswith(settings.prefix))
    )


def tag_window_counts(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Count each tag's occurrences per sliding window, across all languages."""
    occurrences_df = explode_tags(
        read_messages(spark, data_dir), "received_at", prefix=settings.prefix
    )
    window_start = shifted("window_end", -settings.window_s).alias("window_start")
    return sliding_counts(occurrences_df, ["tag"], settings).select(
        window_start, "window_end", "tag", "n"
    )


def tag_lang_rollup(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return per-minute counts by language and tag, with subtotals per tag and per language and a grand total.

    ``level`` distinguishes total rows ('tag', 'lang', 'all') from detail rows ('lang_tag') whose language is null.
    """
    counts_df = count_tag_uses(
        read_messages(spark, data_dir), arrival_minute(), "lang", prefix=settings.prefix
    )
    grouping_sets = [
        ["minute_start", *dimensions]
        for dimensions in (["lang", "tag"], ["lang"], ["tag"], [])
    ]
    by_lang = grouping("lang") == 0
    by_tag = grouping("tag") == 0
    level = (
        when(by_lang & by_tag, "lang_tag")
        .when(by_lang, "lang")
        .when(by_tag, "tag")
        .otherwise("all")
    )
    totals_df = counts_df.groupingSets(
        grouping_sets, "minute_start", "lang", "tag"
    ).agg(level.alias("level"), F.sum("n").alias("n"))
    return totals_df.select("minute_start", "level", "lang", "tag", "n")
