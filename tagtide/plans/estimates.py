"""Approximate metrics based on sketches and sampling, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from tagtide.functions.clock import HOUR, floor_time, micros_between
from tagtide.functions.text import tags
from tagtide.operators.messages import (
    arrival_minute,
    arrival_period,
    deduplicate_messages,
    count_tag_uses,
    explode_tags,
)
from tagtide.operators.ranking import rank_tags
from tagtide.operators.sketches import CountMin
from tagtide.operators.windows import explode_window_ends
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable, DatedTable
from tagtide.sinks.scratch import job_folder, store
from tagtide.sources.tables import read_messages

# HyperLogLog sketches have 2 ** 13 registers: at most 8 KB each, with a standard error of about 1.2%.
HLL_BITS = 13
REACH_SCHEMA = "minute_start timestamp, tag string, n bigint, authors binary"

DELAY_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
# The relative rank error of a quantile is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 2000

SAMPLE_ONE_IN = 10


def approx_distinct_tags(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct tag count per language and sliding window by merging per-pane HyperLogLog sketches."""
    pane_start = arrival_period(settings.slide_s, "pane_start")
    pane_sketches = (
        explode_tags(
            read_messages(spark, data_dir), pane_start, "lang", prefix=settings.prefix
        )
        .groupBy("pane_start", "lang")
        .agg(count("*").alias("n"), hll_sketch_agg("tag", HLL_BITS).alias("tags"))
    )
    return (
        pane_sketches.select(
            explode_window_ends("pane_start", settings), "lang", "n", "tags"
        )
        .groupBy("window_end", "lang")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("tags")).alias("tags_estimate"),
        )
    )


def approx_tag_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Estimate the number of distinct authors per tag and hour.

    Writes one sketch per minute and tag to ``reach``, partitioned by date; a rerun overwrites the dates it covers.
    ``reach_per_period`` can roll that table up to other periods without rereading the messages.
    """
    messages = read_messages(spark, data_dir).filter(col("author_id").isNotNull())
    minute_sketches = (
        explode_tags(messages, arrival_minute(), "author_id", prefix=settings.prefix)
        .groupBy("minute_start", "tag")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("author_id", HLL_BITS).alias("authors"),
        )
    )
    reach_table = DatedTable(
        job_folder(spark, output_dir, "tag-reach") / "reach",
        REACH_SCHEMA,
        "minute_start",
    )
    reach_table.replace_dates(minute_sketches, regroup=True)
    return reach_per_period(reach_table.read_current(), HOUR).withColumnRenamed(
        "period_start", "hour_start"
    )


def reach_per_period(minute_sketches: DataFrame, period_s: int) -> DataFrame:
    """Roll up sketches to ``period_start, tag, n, authors_estimate``. The period must be a whole number of minutes."""
    return minute_sketches.groupBy(
        floor_time("minute_start", period_s).alias("period_start"), "tag"
    ).agg(
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("authors_estimate"),
    )


def approx_tag_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Estimate tag frequencies from a count-min sketch written to ``sketch``. Estimates never undercount."""
    counts = store(
        count_tag_uses(read_messages(spark, data_dir), prefix=settings.prefix)
    )
    count_min = CountMin()
    sketch_table = BatchTable(
        job_folder(spark, output_dir, "tag-frequencies") / "sketch", CountMin.SCHEMA
    )
    return count_min.estimate(sketch_table.add(count_min.build(counts)), counts)


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the creation-to-arrival delay per language, to help choose the allowed lateness."""
    delays = read_messages(spark, data_dir).select(
        "lang", micros_between("created_at", "received_at").alias("delay")
    )
    delay_stats = (
        delays.filter(col("delay") >= 0)
        .groupBy("lang")
        .agg(
            count("*").alias("messages"),
            percentile_approx(
                "delay", list(DELAY_QUANTILES.values()), DELAY_ACCURACY
            ).alias("quantiles"),
            F.max("delay").alias("max_us"),
        )
    )
    # Clamp to the exact maximum: the sketch stores doubles, so a delay of centuries can round to just above it.
    quantiles = [
        least(col("quantiles")[index], "max_us").alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return delay_stats.select("lang", "messages", *quantiles, "max_us")


def sampled_hourly_boards(
    spark: SparkSession,
    data_dir: str,
    settings: BoardSettings = DEFAULTS,
    one_in: int = SAMPLE_ONE_IN,
) -> DataFrame:
    """Estimate the hourly global leaderboard by message count, sampling one in ``one_in`` messages to shed load.

    Sampling hashes the message ID, so all deliveries of a message are kept or dropped together before tokenization.
    """
    sample = read_messages(spark, data_dir).filter(
        pmod(xxhash64("message_id"), lit(one_in)) == 0
    )
    estimates = (
        deduplicate_messages(
            sample, array_distinct(tags("text", settings.prefix)).alias("tags")
        )
        .select(arrival_period(HOUR, "hour_start"), explode("tags").alias("tag"))
        .groupBy("hour_start", "tag")
        .agg((count("*") * one_in).alias("estimate"))
    )
    return rank_tags(estimates, ["hour_start"], settings.k, by="estimate")
