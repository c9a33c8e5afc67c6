"""Tag trend metrics: growth, bursts, lifecycle, time decay and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sqrt,
    struct,
    when,
)

from tagtide.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    TEN_MINUTES,
    micros_between,
    shifted,
    to_interval_index,
)
from tagtide.functions.text import canonicalize_tag
from tagtide.operators.boards import count_tags_by_pane
from tagtide.operators.messages import (
    arrival_minute,
    arrival_period,
    min_arrival_time,
    last_arrival,
    count_tag_uses,
    explode_tags,
)
from tagtide.operators.ranking import most_frequent, rank_tags
from tagtide.operators.timeline import add_rolling_sums
from tagtide.operators.windows import sliding_top_k_candidates, sliding_peaks
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages

BURST_BASELINE_MINUTES = 15
BURST_FACTOR = 3
BURST_MIN_USES = 3


def rising_tags(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Rank tags by their gain over the previous window, so new trends outrank consistently popular tags.

    Each pane is duplicated and shifted forward by one window length to supply the previous counts without a join.
    """
    is_past, n = col("is_past"), col("n")
    effective_pane_start = when(
        is_past, shifted("pane_start", settings.window_s)
    ).otherwise(col("pane_start"))
    panes = (
        count_tags_by_pane(read_messages(spark, data_dir), [], settings)
        .withColumn("is_past", explode(array(lit(False), lit(True))))
        .withColumn("pane_start", effective_pane_start)
    )
    measures = {
        "gain": when(is_past, -n).otherwise(n),
        "n": when(is_past, 0).otherwise(n),
    }
    leaderboards = rank_tags(
        sliding_top_k_candidates(panes, [], measures, settings),
        ["window_end"],
        settings.k,
        by="gain",
    )
    return leaderboards.select(
        "window_end", "rank", "tag", "n", (n - col("gain")).alias("previous_n"), "gain"
    )


def tag_bursts(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Detect minutes in which a tag's count exceeds three times its mean over the previous 15 minutes.

    ``score`` is the excess in Poisson standard deviations. The first 15 minutes have no baseline and are skipped.
    """
    messages = read_messages(spark, data_dir)
    counts = count_tag_uses(messages, arrival_minute(), prefix=settings.prefix)
    with_baseline = add_rolling_sums(
        counts,
        ["tag"],
        "minute_start",
        MINUTE,
        {"prior_n": ("n", -BURST_BASELINE_MINUTES, -1)},
    )
    elapsed_minutes = to_interval_index("minute_start", MINUTE) - to_interval_index(
        min_arrival_time(messages), MINUTE
    )
    candidates = with_baseline.filter(elapsed_minutes >= BURST_BASELINE_MINUTES)
    n, prior_n = col("n"), col("prior_n")
    mean = prior_n / BURST_BASELINE_MINUTES
    bursts = candidates.filter(
        (n >= BURST_MIN_USES) & (n * BURST_BASELINE_MINUTES > prior_n * BURST_FACTOR)
    )
    return bursts.select(
        "minute_start",
        "tag",
        "n",
        "prior_n",
        ((n - mean) / sqrt(mean + 1)).alias("score"),
    )


def tag_lifecycle(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return each tag's total count, first and last occurrence, number of languages and peak window."""
    pane_start = arrival_period(settings.slide_s, "pane_start")
    panes = store(
        explode_tags(
            read_messages(spark, data_dir),
            "received_at",
            "lang",
            prefix=settings.prefix,
        )
        .groupBy(pane_start, "lang", "tag")
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    tag_stats = panes.groupBy("tag").agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        count_distinct(struct("lang")).alias("langs"),
    )
    return tag_stats.join(sliding_peaks(panes, ["tag"], settings), "tag")


def decayed_tag_scores(
    spark: SparkSession,
    data_dir: str,
    settings: BoardSettings = DEFAULTS,
    half_life_s: int = TEN_MINUTES,
) -> DataFrame:
    """Score tags per language by exponential decay instead of a window: weights halve every ``half_life_s`` seconds."""
    messages = read_messages(spark, data_dir)
    half_lives = micros_between("received_at", last_arrival(messages)) / (
        half_life_s * MICROS_PER_SECOND
    )
    occurrences = explode_tags(messages, "received_at", "lang", prefix=settings.prefix)
    weighted = occurrences.withColumn("weight", F.pow(lit(0.5), half_lives))
    return weighted.groupBy("lang", "tag").agg(
        count("*").alias("n"), F.sum("weight").alias("score")
    )


def tag_spelling_variants(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the canonical tags that have multiple spellings, with the most frequent spelling of each."""
    counts = count_tag_uses(
        read_messages(spark, data_dir), prefix=settings.prefix
    ).withColumnRenamed("n", "uses")
    spellings = counts.withColumn(
        "canonical", canonicalize_tag("tag", settings.prefix)
    ).dropna(subset="canonical")
    top_spelling = most_frequent("tag", "uses")
    variant_stats = spellings.groupBy("canonical").agg(
        count("*").alias("spellings"),
        F.sum("uses").alias("n"),
        top_spelling["item"].alias("main_spelling"),
        top_spelling["n"].alias("main_n"),
    )
    return variant_stats.filter(col("spellings") > 1)
