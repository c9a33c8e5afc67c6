"""User-defined leaderboards, configured in the ``board_specs`` table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    lit,
    pmod,
    sequence,
    transform,
    try_mod,
    when,
)

from tagtide.functions.clock import to_interval_index, from_interval_index
from tagtide.functions.text import words
from tagtide.operators.joins import null_safe_join, with_group_aggregates
from tagtide.operators.messages import arrival_period
from tagtide.operators.ranking import repartition_by_item_bucket, rank_tags
from tagtide.sinks.batches import BatchTable
from tagtide.sinks.scratch import job_folder, store
from tagtide.sources.tables import SCHEMAS, read_messages, read_table

logger = logging.getLogger(__name__)

SLIDE_GRID_S = 5
REJECTED_SCHEMA = f"{SCHEMAS['board_specs']}, reason string"

_BOARD_CONFIG_COLUMNS = ["prefix", "window_s", "slide_s", "lang"]
_NUM_SALT_BUCKETS = 64


def configured_boards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build leaderboards for all valid specs, each with its own prefix, ``k``, window, slide and language.

    All specs share a single scan of the messages, and those that differ only in ``k`` share one leaderboard. Invalid
    specs are written to ``rejected_specs`` with the rejection reason.
    """
    specs_df = read_table(spark, data_dir, "board_specs").withColumn(
        "reason", _rejection_reason()
    )
    is_valid = col("reason").isNull()
    rejected_table = BatchTable(
        job_folder(spark, output_dir, "configured-boards") / "rejected_specs",
        REJECTED_SCHEMA,
    )
    rejected_table.add(specs_df.filter(~is_valid))
    spec_params = when(
        is_valid, expr("struct(k, left(prefix, 1) AS initial, length(prefix) AS size)")
    )
    rejected_count, max_k, first_chars, prefix_lengths = specs_df.agg(
        count("reason"),
        F.max(spec_params["k"]),
        collect_set(spec_params["initial"]),
        collect_set(spec_params["size"]),
    ).first()
    if rejected_count:
        logger.warning(
            "%d board specs are invalid; see %s",
            rejected_count,
            rejected_table.folder.path,
        )

    valid_df = with_group_aggregates(
        specs_df.filter(is_valid),
        _BOARD_CONFIG_COLUMNS,
        ["spec_id"],
        board=F.min("spec_id"),
        longest=F.max("k"),
    )
    valid_df = store(valid_df)
    configs_df = valid_df.filter("spec_id = board").select(
        "board", "longest", *_BOARD_CONFIG_COLUMNS
    )
    terms_df = _term_counts(read_messages(spark, data_dir), first_chars, prefix_lengths)
    leaderboards_df = rank_tags(
        _window_counts(terms_df, configs_df),
        ["board", "window_end"],
        max_k or 1,
        item="term",
    )
    per_spec_df = null_safe_join(
        leaderboards_df.filter("rank <= longest"),
        valid_df.select("board", "spec_id", "k"),
        ["board"],
    )
    return per_spec_df.filter("rank <= k").select(
        "spec_id", "window_end", "rank", "term", "n"
    )


def _rejection_reason() -> Column:
    """Return the first validation rule a spec fails, or null if it is valid. A null setting fails its rule."""
    window_s = col("window_s")
    slide_s = col("slide_s")
    rules = {
        "prefix must not be empty": F.length("prefix") > 0,
        "k must be at least 1": col("k") >= 1,
        f"slide_s must be a positive multiple of {SLIDE_GRID_S}": (slide_s > 0)
        & (slide_s % SLIDE_GRID_S == 0),
        "window_s must be a positive multiple of slide_s": (window_s > 0)
        & (try_mod(window_s, slide_s) == 0),
    }
    return coalesce(
        *[
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        ]
    )


def _term_counts(
    messages_df: DataFrame, first_chars: list[str], prefix_lengths: list[int]
) -> DataFrame:
    """Count words that start with one of ``first_chars``, per language and ``SLIDE_GRID_S`` interval.

    Returns ``start, message_lang, term, n, prefix``, repeating each count for every prefix of the term whose length is
    in ``prefix_lengths``.
    """
    term = explode(words("text")).alias("term")
    terms_df = messages_df.select(
        arrival_period(SLIDE_GRID_S, "start"), col("lang").alias("message_lang"), term
    )
    counts_df = (
        terms_df.filter(left("term", lit(1)).isin(first_chars))
        .groupBy(terms_df.columns)
        .agg(count("*").alias("n"))
    )
    valid_lengths = F.filter(
        lit(prefix_lengths).cast("array<int>"),
        lambda length: length <= F.length("term"),
    )
    return counts_df.withColumn(
        "prefix", explode(transform(valid_lengths, lambda length: left("term", length)))
    )


def _window_counts(terms_df: DataFrame, configs_df: DataFrame) -> DataFrame:
    """Sum the matching term counts per leaderboard and window, returning ``board, longest, window_end, term, n``."""
    # Most terms share a prefix, so salt the join key to avoid skew and replicate each config to every salt bucket.
    salted_df = terms_df.withColumn(
        "salt", pmod(F.hash("start", "term"), lit(_NUM_SALT_BUCKETS))
    )
    lang_terms_df = salted_df.withColumn(
        "lang", explode(array_distinct(array("message_lang", lit(None))))
    )
    replicated_configs_df = configs_df.withColumn(
        "salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))
    )
    slide_s = col("slide_s")
    pane = col("pane")
    num_panes = col("length")
    block = col("block")
    config_cols = [
        "board",
        "longest",
        "slide_s",
        (col("window_s") / slide_s).cast("bigint").alias("length"),
    ]
    panes_df = (
        null_safe_join(lang_terms_df, replicated_configs_df, ["prefix", "lang", "salt"])
        .groupBy(
            *config_cols, to_interval_index("start", slide_s).alias("pane"), "term"
        )
        .agg(F.sum("n").alias("count"))
    )

    # As in operators.windows, shuffle each pane once per block and explode it into windows only after the shuffle.
    block_indices = sequence(
        floor((pane + 1) / num_panes), floor((pane + num_panes) / num_panes)
    )
    window_indices = sequence(
        greatest(pane + 1, block * num_panes),
        least(pane + 1, block * num_panes) + num_panes - 1,
    )
    return (
        repartition_by_item_bucket(
            panes_df.withColumn("block", explode(block_indices)),
            ["board", "block"],
            "term",
        )
        .withColumn("window", explode(window_indices))
        .groupBy(
            "board",
            "block",
            "part",
            "longest",
            from_interval_index(col("window"), slide_s).alias("window_end"),
            "term",
        )
        .agg(F.sum("count").alias("n"))
        .drop("block", "part")
    )
