"""Heartbeat rows that advance a stream's watermark while its source is idle.

Intended for jobs that rely on Spark's watermark. The sliding-window jobs advance their own clock.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtide.functions.clock import shifted


def with_heartbeat(stream: DataFrame, grace_s: int) -> DataFrame:
    """Add one heartbeat row per second, timestamped ``grace_s`` seconds ago, so that even empty windows are published.

    ``grace_s`` must cover the latency between a message's arrival at the receiver and its appearance in the stream. A
    message delayed for longer is missing from the windows published in the meantime.
    """
    rate_df = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    time_cols = [
        name for name in ("received_at", "created_at") if name in stream.columns
    ]
    heartbeats = rate_df.select(
        [shifted(col("timestamp"), -grace_s).alias(name) for name in time_cols]
    )
    return stream.unionByName(heartbeats, allowMissingColumns=True)
