"""Analysis of the tag co-occurrence graph.

Messages are deduplicated to their first delivery, and a tag counts at most once per message. Two tags share an edge
if they co-occur in at least two messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tagtide.functions.clock import TEN_MINUTES
from tagtide.operators.cooccurrence import (
    holders,
    build_cooccurrence_network,
    count_tag_sets,
)
from tagtide.operators.graph import (
    connected_components,
    find_dense_communities,
    pagerank,
)
from tagtide.operators.joins import null_safe_join, with_group_aggregates
from tagtide.operators.messages import arrival_period, count_tag_uses
from tagtide.operators.ranking import most_frequent, rank_tags
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages

RELATED_PER_TAG = 5
# Two tags are grouped if the Jaccard similarity of their message sets is at least 1 / STORY_ONE_IN.
STORY_ONE_IN = 10


def related_tags(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return each tag's top five co-occurring tags, with the fraction of its messages that each appears in."""
    tag_sets = _read_tag_sets(spark, data_dir, settings)
    # Ties break by UTF-8 order, so later tags in an equivalence class can outrank its first ones only if they also
    # co-occur elsewhere.
    edges = (
        build_cooccurrence_network(tag_sets)
        .anchored_links(RELATED_PER_TAG + 1, ["node"])
        .toDF("tag", "other", "together")
    )
    top_related = rank_tags(
        edges, ["tag"], RELATED_PER_TAG, by="together", item="other"
    )
    confidence = (col("together") / col("held")).alias("confidence")
    return top_related.join(holders(tag_sets), "tag").select(
        "tag", "rank", "other", "together", confidence
    )


def tag_groups(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Group tags into connected components over the edges that meet the Jaccard similarity threshold.

    A group is named after its first tag in UTF-8 order.
    """
    tag_sets = _read_tag_sets(spark, data_dir, settings)
    message_counts = store(holders(tag_sets).toDF("node", "held"))
    # A tag with a strong edge into a block also has one to the block's rarest tag, so those edges preserve connectivity.
    edges = build_cooccurrence_network(tag_sets).anchored_links(
        1, ["held", "node"], message_counts
    )
    for endpoint in ("node", "neighbour"):
        edges = null_safe_join(
            edges, message_counts.toDF(endpoint, f"{endpoint}_held"), [endpoint]
        )
    union_size = col("node_held") + col("neighbour_held") - col("weight")
    strong_edges = edges.filter(col("weight") * STORY_ONE_IN >= union_size).select(
        "node", "neighbour", "weight"
    )
    members = connected_components(strong_edges).toDF("tag", "group_tag")
    return with_group_aggregates(members, ["group_tag"], ["tag"], group_size=count("*"))


def tag_centrality(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Compute each connected tag's PageRank ``score``, to within 1%, and its total edge ``weight``."""
    return pagerank(
        build_cooccurrence_network(_read_tag_sets(spark, data_dir, settings))
    ).withColumnRenamed("node", "tag")


def tag_communities(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Assign each connected tag to a topic: a community with far denser edges internally than to the rest of the graph.

    ``topic`` is the community's tag with the highest message count, ``topic_size`` its number of tags, and
    ``messages`` the number of messages that contain the tag itself.
    """
    tag_sets = _read_tag_sets(spark, data_dir, settings)
    members = store(
        find_dense_communities(build_cooccurrence_network(tag_sets))
        .toDF("tag", "group")
        .join(holders(tag_sets), "tag")
    )
    topic_aggs = {
        "topic": most_frequent("tag", "held")["item"],
        "topic_size": count("*"),
    }
    with_topics = with_group_aggregates(members, ["group"], ["tag"], **topic_aggs)
    return with_topics.select("tag", *topic_aggs, col("held").alias("messages"))


def topic_boards(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Build ten-minute leaderboards per language with one entry per topic, so no single topic can fill a leaderboard.

    ``n`` is the total count of the topic's ``tags`` in that period and language, and ``lead_tag`` is the most frequent
    of them. A tag with no edges is its own topic.
    """
    counts = count_tag_uses(
        read_messages(spark, data_dir),
        arrival_period(TEN_MINUTES),
        "lang",
        prefix=settings.prefix,
    )
    topic_counts = (
        null_safe_join(
            counts, tag_communities(spark, data_dir, settings), ["tag"], "left"
        )
        .groupBy("period_start", "lang", coalesce("topic", "tag").alias("topic"))
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("tags"),
            most_frequent("tag", "n")["item"].alias("lead_tag"),
        )
    )
    return rank_tags(topic_counts, ["period_start", "lang"], settings.k, item="topic")


def _read_tag_sets(
    spark: SparkSession, data_dir: str, settings: BoardSettings
) -> DataFrame:
    return store(count_tag_sets(read_messages(spark, data_dir), settings.prefix))
