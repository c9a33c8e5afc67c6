"""Build leaderboards and convert between one row per entry and one array per leaderboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from tagtide.functions.clock import shifted
from tagtide.operators.messages import explode_tags
from tagtide.operators.ranking import rank_tags
from tagtide.operators.windows import WindowRange, pane_counts, sliding_top_k_candidates
from tagtide.settings import DEFAULTS, BoardSettings

LANG_LEADERBOARD_SCHEMA = (
    "window_end timestamp, lang string, rank int, tag string, n bigint"
)


def count_tags_by_pane(
    messages: DataFrame,
    keys: Sequence[str],
    settings: BoardSettings,
    time_column: str = "received_at",
) -> DataFrame:
    """Return ``pane_start, <keys>, tag, n`` counts for any DataFrame with a ``text`` and a time column."""
    return pane_counts(
        explode_tags(messages, time_column, *keys, prefix=settings.prefix),
        [*keys, "tag"],
        settings,
        time_column,
    )


def build_pane_leaderboards(
    panes: DataFrame,
    keys: Sequence[str],
    settings: BoardSettings,
    window_range: WindowRange | None = None,
) -> DataFrame:
    """Build one leaderboard per window and group from pane counts, as ``window_end, <keys>, rank, tag, n``."""
    counts = sliding_top_k_candidates(
        panes, keys, {"n": col("n")}, settings, window_range
    )
    return rank_tags(counts, ["window_end", *keys], settings.k)


def build_message_leaderboards(
    messages: DataFrame,
    keys: Sequence[str] = (),
    settings: BoardSettings = DEFAULTS,
    time_column: str = "received_at",
) -> DataFrame:
    """Apply ``build_pane_leaderboards`` to the tag counts of any DataFrame with a ``text`` and a time column."""
    return build_pane_leaderboards(
        count_tags_by_pane(messages, keys, settings, time_column), keys, settings
    )


def explode_scopes(counts: DataFrame) -> DataFrame:
    """Emit each row once per ``scope``: 'global' (with ``lang`` set to null) and 'lang'."""
    scoped = counts.withColumn("scope", explode(array(lit("global"), lit("lang"))))
    return scoped.withColumn("lang", when(col("scope") == "lang", col("lang")))


def collect_leaderboard_entries(
    leaderboards: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Group already truncated leaderboards by ``keys``, collecting each into an ``entries`` array in rank order.

    A row with a null rank is a placeholder for a leaderboard that may be empty.
    """
    entry = struct("rank", struct("tag", "n").alias("entry"))
    sorted_entries = sort_array(collect_list(when(col("rank").isNotNull(), entry)))
    return leaderboards.groupBy(*keys).agg(sorted_entries["entry"].alias("entries"))


def build_single_leaderboard(counts: DataFrame, k: int) -> DataFrame:
    """Return exactly one row with the top ``k`` of the ``tag, n`` counts as ``entries``, empty if there are none."""
    top_k = counts.orderBy(desc("n"), "tag").limit(k)
    return collect_leaderboard_entries(top_k.withColumn("rank", -col("n")), [])


def merge_leaderboards(entries: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Merge the ``tag, n`` entries of partial leaderboards into one leaderboard per group.

    This is exact only if the partial leaderboards have disjoint tags, each with its complete count. Counts are
    therefore never summed: a duplicate tag comes from a repeated write, and the larger count is the more recent one.
    """
    valid_entries = entries.filter(col("tag").isNotNull() & col("n").isNotNull())
    return rank_tags(
        valid_entries.groupBy(*keys, "tag").agg(F.max("n").alias("n")), keys, k
    )


def compute_leaderboard_changes(
    leaderboards: DataFrame, keys: Sequence[str], slide_s: int
) -> DataFrame:
    """Compare each leaderboard with the one a slide earlier, giving ``status, old_rank, new_rank, old_n, new_n``.

    Each entry is emitted as the new side of its own window and the old side of the next, which avoids a self-join.
    """
    is_new = col("is_new")
    exploded = leaderboards.withColumn(
        "is_new", explode(array(lit(True), lit(False)))
    ).withColumn(
        "window_end",
        when(is_new, col("window_end")).otherwise(shifted("window_end", slide_s)),
    )
    aggregates = {
        f"{side}_{column}": F.max(when(condition, col(column)))
        for column in ("rank", "n")
        for side, condition in (("old", ~is_new), ("new", is_new))
    }
    changes = exploded.groupBy("window_end", *keys, "tag").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return with_status(changes).select(
        "window_end", *keys, "tag", "status", *aggregates
    )


def with_status(changes: DataFrame) -> DataFrame:
    """Add a ``status`` of 'entered', 'left' or 'stayed', derived from ``old_rank`` and ``new_rank``."""
    status = (
        when(col("old_rank").isNull(), "entered")
        .when(col("new_rank").isNull(), "left")
        .otherwise("stayed")
    )
    return changes.withColumn("status", status)
