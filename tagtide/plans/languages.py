"""Differences and overlap in tag usage across languages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    first,
    row_number,
    try_divide,
    when,
)

from tagtide.functions.clock import micros_between
from tagtide.functions.text import tags
from tagtide.operators.boards import build_message_leaderboards
from tagtide.operators.joins import null_safe_join
from tagtide.operators.messages import count_tag_uses, explode_tags
from tagtide.operators.ranking import top_k
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages, read_table

UNDETERMINED = "und"
DISTINCTIVE_MIN_USES = 3


def language_coverage(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return each language's traffic and its visibility on the table page: shown, blocked or unlisted."""
    traffic = store(
        read_messages(spark, data_dir)
        .groupBy("lang")
        .agg(
            count("*").alias("messages"),
            F.sum(array_size(tags("text", settings.prefix))).alias("n"),
        )
    )
    listed = read_table(spark, data_dir, "languages").selectExpr(
        "code AS lang", "name", "true AS is_listed"
    )
    blocked = (
        read_table(spark, data_dir, "blocked_langs")
        .selectExpr("code AS lang", "true AS is_blocked")
        .distinct()
    )
    languages = (
        traffic.join(listed, "lang", "full")
        .join(blocked, "lang", "left")
        .fillna(0, ["messages", "n"])
    )
    visibility = (
        when(col("is_blocked"), "blocked")
        .when(col("is_listed"), "shown")
        .otherwise("unlisted")
    )
    share = try_divide("n", traffic.agg(F.sum("n")).scalar())
    return languages.select(
        "lang",
        "name",
        visibility.alias("visibility"),
        "messages",
        "n",
        share.alias("share"),
    )


def tag_language_spread(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """For tags used in several known languages, return the origin language and the first-seen time in each language."""
    messages = read_messages(spark, data_dir).filter(col("lang") != UNDETERMINED)
    first_arrivals = (
        explode_tags(messages, "received_at", "lang", prefix=settings.prefix)
        .groupBy("tag", "lang")
        .agg(count("*").alias("n"), F.min("received_at").alias("first_seen"))
    )
    tag_window = Window.partitionBy("tag")
    first_seen_window = tag_window.orderBy("first_seen", "lang")
    ranked_arrivals = first_arrivals.select(
        "*",
        row_number().over(first_seen_window).alias("step"),
        first("lang").over(first_seen_window).alias("origin_lang"),
        micros_between(first("first_seen").over(first_seen_window), "first_seen").alias(
            "lag_us"
        ),
        count("*").over(tag_window).alias("langs"),
    )
    return ranked_arrivals.filter(col("langs") > 1).drop("langs")


def distinctive_lang_tags(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the tags most specific to each language.

    ``lift`` is the language's share of the tag's occurrences divided by its share of all tag occurrences.
    """
    counts = count_tag_uses(
        read_messages(spark, data_dir), "lang", prefix=settings.prefix
    )
    candidates = counts.withColumn("tag_n", F.sum("n").over(Window.partitionBy("tag")))
    tag_share = col("n") / col("tag_n")
    order = [tag_share.desc(), desc("n"), "tag"]
    top_tags = top_k(
        candidates.filter(col("n") >= DISTINCTIVE_MIN_USES), ["lang"], order, settings.k
    )
    lang_totals = counts.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    lang_share = col("lang_n") / lang_totals.agg(F.sum("lang_n")).scalar()
    return null_safe_join(top_tags, lang_totals, ["lang"]).select(
        "lang", "rank", "tag", "n", "tag_n", (tag_share / lang_share).alias("lift")
    )


def lang_board_overlap(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Compute the Jaccard similarity of each pair of language leaderboards that share tags in a window.

    The self-join is keyed on window and tag, so language pairs with no shared tag are never generated.
    """
    leaderboards = build_message_leaderboards(
        read_messages(spark, data_dir).filter(col("lang").isNotNull()),
        ["lang"],
        settings,
    )
    with_size = leaderboards.withColumn(
        "size", F.max("rank").over(Window.partitionBy("window_end", "lang"))
    )
    left, right = (
        with_size.selectExpr(
            "window_end", "tag", f"lang AS lang_{side}", f"size AS size_{side}"
        )
        for side in "ab"
    )
    pairs = (
        left.join(right, ["window_end", "tag"])
        .filter(col("lang_a") < col("lang_b"))
        .groupBy("window_end", "lang_a", "lang_b", "size_a", "size_b")
        .agg(count("*").cast("int").alias("shared"))
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return pairs.select(
        "window_end",
        "lang_a",
        "lang_b",
        "shared",
        (col("shared") / union_size).alias("overlap"),
    )
