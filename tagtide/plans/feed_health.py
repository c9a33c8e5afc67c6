"""Message feed health metrics: throughput, outages, delays and their effect on the leaderboards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode_outer,
    sequence,
    when,
    zeroifnull,
)

from tagtide.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    to_interval_index,
)
from tagtide.functions.text import tags
from tagtide.operators.idle import apply_idle_rule
from tagtide.operators.messages import arrival_period, explode_tags
from tagtide.operators.ranking import rank_tags
from tagtide.operators.timeline import add_ordered_window_columns
from tagtide.operators.windows import WindowRange, sliding_distinct, sliding_sums
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages

OUTAGE_S = 20


def window_activity(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Count messages, tagged messages, tag occurrences and distinct tags per window, including empty windows."""
    # Count each message on its first tag row (a null tag if it has none), so one pass over the text yields all metrics.
    exploded_tags = posexplode_outer(tags("text", settings.prefix)).alias(
        "index", "tag"
    )
    panes = store(
        read_messages(spark, data_dir)
        .select(arrival_period(settings.slide_s, "received_at"), exploded_tags)
        .groupBy("received_at", "tag")
        .agg(
            count_if(zeroifnull("index") == 0).alias("messages"),
            count("tag").alias("n"),
        )
    )
    has_tag = col("tag").isNotNull()
    measures = {
        "messages": col("messages"),
        "tagged": when(has_tag, col("messages")),
        "n": col("n"),
    }
    distinct_counts = sliding_distinct(
        panes.filter(has_tag), [], "tag", "tags", settings
    ).drop("n")
    return (
        _zero_filled_window_sums(panes, measures, settings)
        .join(distinct_counts, "window_end", "left")
        .fillna(0)
    )


def feed_idle_stops(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return every idle stop that a relay would signal for this feed, with the tag count ``n`` of its window."""
    tag_count = array_size(tags("text", settings.prefix))
    windows = _zero_filled_window_sums(
        read_messages(spark, data_dir), {"n": tag_count}, settings
    )
    leaderboards = windows.withColumns(
        {"empty": col("n") == 0, "slice": to_interval_index("window_end", HOUR)}
    )
    stops = store(apply_idle_rule(leaderboards, [], ["window_end"]).filter("stop"))
    stops = add_ordered_window_columns(
        stops, [], ["window_end"], col("slice"), totals={"stop_no": lit(1)}
    )
    return stops.select("stop_no", "window_end", "n")


def feed_outages(
    spark: SparkSession, data_dir: str, outage_s: int = OUTAGE_S
) -> DataFrame:
    """Find arrival gaps over ``outage_s`` seconds and count the messages created during each but received after it."""
    messages = read_messages(spark, data_dir)
    # An outage cannot fit inside a bucket of outage_s seconds, so only each bucket's first and last arrival are needed.
    buckets = messages.groupBy(
        to_interval_index("received_at", outage_s).alias("span")
    ).agg(
        F.min("received_at").alias("gap_end"),
        F.max("received_at").alias("last_arrival"),
    )
    gaps = add_ordered_window_columns(
        buckets,
        [],
        ["gap_end"],
        to_interval_index("gap_end", DAY),
        previous={"gap_start": col("last_arrival")},
    )
    gaps = gaps.select(
        "gap_start", "gap_end", micros_between("gap_start", "gap_end").alias("gap_us")
    )
    outages = store(gaps.filter(col("gap_us") > outage_s * MICROS_PER_SECOND))

    # Explode each outage into the hours it overlaps to turn the range join into an equi-join.
    outages_by_hour = outages.withColumn(
        "hour",
        explode(
            sequence(
                to_interval_index("gap_start", HOUR), to_interval_index("gap_end", HOUR)
            )
        ),
    )
    created_at = col("created_at")
    is_delayed_by_outage = (
        (to_interval_index(created_at, HOUR) == col("hour"))
        & (created_at > col("gap_start"))
        & (created_at < col("gap_end"))
        & (col("received_at") >= col("gap_end"))
    )
    delayed_messages = messages.join(outages_by_hour, is_delayed_by_outage)
    backlogs = delayed_messages.groupBy("gap_start").agg(
        count_distinct("message_id").alias("backlog")
    )
    return outages.join(backlogs, "gap_start", "left").fillna(0, ["backlog"])


def arrival_vs_event_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Compare each minute's global leaderboard by arrival time and by event time to show the effect of delays.

    A tag ranked on either leaderboard is reported with its full arrival-time and event-time counts.
    """
    messages = read_messages(spark, data_dir).filter(col("created_at").isNotNull())
    time_basis_flags = explode(array(lit(True), lit(False)))
    by_arrival = col("by_arrival")
    timestamp = when(by_arrival, col("received_at")).otherwise(col("created_at"))
    counts = (
        explode_tags(messages, "received_at", "created_at", prefix=settings.prefix)
        .withColumn("by_arrival", time_basis_flags)
        .groupBy(floor_time(timestamp, MINUTE).alias("minute_start"), "tag")
        .agg(
            count_if(by_arrival).alias("arrival_n"),
            count_if(~by_arrival).alias("event_n"),
        )
    )
    candidates = (
        counts.withColumn("by_arrival", time_basis_flags)
        .withColumn("n", when(by_arrival, col("arrival_n")).otherwise(col("event_n")))
        .filter(col("n") > 0)
    )
    leaderboards = rank_tags(candidates, ["minute_start", "by_arrival"], settings.k)
    return leaderboards.groupBy("minute_start", "tag").agg(
        F.max(when(by_arrival, col("rank"))).alias("arrival_rank"),
        F.max(when(~by_arrival, col("rank"))).alias("event_rank"),
        F.max("arrival_n").alias("arrival_n"),
        F.max("event_n").alias("event_n"),
    )


def _zero_filled_window_sums(
    df: DataFrame, measures: Mapping[str, Column], settings: BoardSettings
) -> DataFrame:
    """Sum ``measures`` for every window from the first to the last non-empty one, filling gaps with 0."""
    all_windows = WindowRange.holding(df, "received_at", settings).ends(df.sparkSession)
    return all_windows.join(
        sliding_sums(df, [], measures, settings, "received_at"), "window_end", "left"
    ).fillna(0)
