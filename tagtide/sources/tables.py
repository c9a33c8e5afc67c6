"""Schemas and readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtide.folders import Folder

SCHEMAS = {
    # One row per message delivery. Rows with the same message_id and received_at are duplicates.
    "messages": (
        "message_id bigint, received_at timestamp, created_at timestamp, author_id bigint, lang string, text string,"
        " repost_of bigint, reply_to bigint, place struct<country:string,town:string>"
    ),
    # Raw lines from a receiver's connection.
    "feed_lines": "line_id bigint, received_at timestamp, line string",
    # Events received by the dashboard servers ("relays"): published leaderboards and page visits.
    "relay_log": "log_id bigint, relay_id bigint, received_at timestamp, event string, payload string",
    # Partial leaderboards, each covering the tags in one worker's shard.
    "shard_boards": (
        "feed_id bigint, window_end timestamp, lang string, shard int, top_tags array<struct<tag:string,count:bigint>>"
    ),
    # Language display names, and the blocklist of languages hidden from the table page.
    "languages": "code string, status string, name string",
    "blocked_langs": "code string, added_at timestamp",
    # User-requested leaderboard configurations.
    "board_specs": "spec_id bigint, prefix string, k int, window_s int, slide_s int, lang string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``messages`` table from ``data_dir``."""
    return read_table(spark, data_dir, "messages")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream of the existing and new files in ``<name>.<file_format>``.

    By default, each micro-batch reads all new files, so file order does not matter. With ``files_per_batch``, older
    files must contain the records that arrived earlier.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.{file_format}"
    # The file source requires a directory or a glob, so load a single file through a glob that matches only that file.
    return reader.load(
        path if Folder(spark, path).exists() else f"{data_dir}/{{{name}}}.{file_format}"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores before expensive per-row work. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
