"""Analysis of reply threads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from tagtide.functions.text import tags
from tagtide.operators.graph import find_roots
from tagtide.operators.messages import deduplicate_messages
from tagtide.operators.ranking import most_frequent
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages


def reply_thread_tags(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the size, depth and most frequent tag of every thread with at least one reply.

    Messages are deduplicated first. A thread's root is a message that has no parent, or whose parent never arrived.
    Reply cycles have no root and are excluded.
    """
    message_tags = tags("text", settings.prefix).alias("tags")
    messages = store(
        deduplicate_messages(
            read_messages(spark, data_dir), "reply_to", message_tags
        ).drop("received_at")
    )
    reply_edges = messages.selectExpr("message_id AS node", "reply_to AS parent")
    valid_edges = reply_edges.join(
        messages.selectExpr("message_id AS parent"), "parent", "left_semi"
    )
    reply_roots = store(
        find_roots(store(valid_edges)).toDF("message_id", "root_id", "depth")
    )

    threads = reply_roots.groupBy("root_id").agg(
        (count("*") + 1).alias("messages"), F.max("depth").alias("depth")
    )
    members = reply_roots.drop("depth").unionByName(
        threads.selectExpr("root_id AS message_id", "root_id")
    )
    thread_tags = members.join(messages, "message_id").select(
        "root_id", explode("tags").alias("tag")
    )
    top_tag_agg = most_frequent("tag", "count")
    top_tags = (
        thread_tags.groupBy("root_id", "tag")
        .count()
        .groupBy("root_id")
        .agg(top_tag_agg["item"], top_tag_agg["n"])
    )
    return threads.join(top_tags.toDF("root_id", "top_tag", "top_n"), "root_id", "left")
