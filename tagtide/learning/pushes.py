"""Detection of trends amplified by a few accounts, as opposed to organic trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from tagtide.functions.clock import HOUR, MINUTE, to_interval_index
from tagtide.functions.text import tags
from tagtide.operators.joins import null_safe_join
from tagtide.operators.messages import arrival_period, deduplicate_messages
from tagtide.operators.ranking import rank_tags
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages

# Number of most active accounts per tag used for the authorship signal.
CORE_ACCOUNTS = 10
# An account's repeated uses of a tag within one tumbling window of this many seconds count as a burst.
BURST_WINDOW_S = 5 * MINUTE
# Smoothing pseudocount added to each tag's message count, so that low-volume tags cannot score high.
PRIOR_MESSAGES = 10
SIGNAL_WEIGHTS = {"authorship": 0.5, "timing": 0.25, "repetition": 0.25}
PUSHED_SCORE_THRESHOLD = 0.25

_TREND_KEYS = ["hour_start", "tag"]
_LEADING_LETTERS = r"(?<!\S)(?!https?:)\p{L}[\p{L}\p{M}]*"


def pushed_tag_detection(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Score each tag on any language's hourly board for amplification, from 0 to 1, using deduplicated messages.

    ``pushed`` flags tags for review. ``score`` is the weighted mean of three signals, each a share of the tag's
    ``messages`` in that hour:

    * ``authorship``: messages from its most active accounts, in excess of one each plus their share of all tag uses;
    * ``timing``: messages posted in a burst by one account;
    * ``repetition``: messages that duplicate another's wording, excluding reposts.
    """
    tag_uses = store(_extract_tag_uses(read_messages(spark, data_dir), settings.prefix))
    boards = rank_tags(
        tag_uses.groupBy(*_TREND_KEYS, "lang").count(),
        ["hour_start", "lang"],
        settings.k,
        by="count",
    )
    trending_uses = store(tag_uses.join(boards, _TREND_KEYS, "left_semi"))
    tag_totals = trending_uses.groupBy(_TREND_KEYS).agg(
        count("*").alias("messages"),
        (count("wording") - count_distinct("wording")).alias("repetition"),
    )
    author_counts = (
        trending_uses.filter(col("author_id").isNotNull())
        .groupBy(*_TREND_KEYS, "author_id")
        .agg(count("*").alias("n"), count_distinct("spell").alias("spells"))
    )
    posting_stats = author_counts.groupBy(_TREND_KEYS).agg(
        count("*").alias("authors"), F.sum(col("n") - col("spells")).alias("timing")
    )
    signal_counts = (
        tag_totals.join(posting_stats, _TREND_KEYS, "left")
        .join(
            _compute_core_account_excess(author_counts, tag_totals, tag_uses),
            _TREND_KEYS,
            "left",
        )
        .fillna(0)
    )

    signals = signal_counts.withColumns(
        {
            name: col(name) / (col("messages") + PRIOR_MESSAGES)
            for name in SIGNAL_WEIGHTS
        }
    )
    score = sum(col(name) * weight for name, weight in SIGNAL_WEIGHTS.items())
    return signals.select(
        *_TREND_KEYS,
        "messages",
        "authors",
        *SIGNAL_WEIGHTS,
        score.alias("score"),
        (score >= PUSHED_SCORE_THRESHOLD).alias("pushed")
    )


def _extract_tag_uses(messages: DataFrame, prefix: str) -> DataFrame:
    """Return one row per message and tag. ``wording`` hashes a non-repost's words, minus tags, mentions and URLs."""
    normalized_text = lower(
        array_join(regexp_extract_all("text", lit(_LEADING_LETTERS), 0), " ")
    )
    text_hash = when(
        col("repost_of").isNull() & (normalized_text != ""), xxhash64(normalized_text)
    ).alias("wording")
    distinct_tags = array_distinct(tags("text", prefix)).alias("tags")
    return deduplicate_messages(
        messages, "lang", "author_id", text_hash, distinct_tags
    ).select(
        arrival_period(HOUR, "hour_start"),
        explode("tags").alias("tag"),
        "lang",
        "author_id",
        to_interval_index("received_at", BURST_WINDOW_S).alias("spell"),
        "wording",
    )


def _compute_core_account_excess(
    author_counts: DataFrame, tag_totals: DataFrame, tag_uses: DataFrame
) -> DataFrame:
    """Compute ``authorship`` as an excess message count. An account with the same share of every tag adds nothing."""
    author_totals = tag_uses.groupBy("hour_start", "author_id").agg(
        count("*").alias("own_uses")
    )
    hourly_totals = author_totals.groupBy("hour_start").agg(
        F.sum("own_uses").alias("all_uses")
    )
    top_authors = rank_tags(
        author_counts, _TREND_KEYS, CORE_ACCOUNTS, item="author_id"
    ).join(tag_totals, _TREND_KEYS)
    top_author_stats = null_safe_join(
        null_safe_join(top_authors, author_totals, ["hour_start", "author_id"]),
        hourly_totals,
        ["hour_start"],
    )
    expected_count = 1 + col("own_uses") / col("all_uses") * col("messages")
    return top_author_stats.groupBy(_TREND_KEYS).agg(
        F.sum(greatest(col("n") - expected_count, lit(0))).alias("authorship")
    )
