"""Dashboard pages, reconstructed from the messages that each relay actually received."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    nullifzero,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from tagtide.folders import Folder
from tagtide.functions import lists
from tagtide.functions.clock import HOUR, ceil_second, to_interval_index
from tagtide.functions.strict_json import as_integer, as_string
from tagtide.operators.boards import with_status
from tagtide.operators.joins import null_safe_join
from tagtide.operators.pages import GLOBAL_PANEL, chart_panel, get_table_panels
from tagtide.operators.ranking import last_row
from tagtide.operators.timeline import (
    add_ordered_window_columns,
    explode_seconds,
    add_time_slices,
)
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import job_folder, store
from tagtide.sinks.state import StateTable
from tagtide.sources.relay import LIST_ORDER, entries, is_global_list, read_lists
from tagtide.sources.tables import read_table


def table_page_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Return each relay's table page: a fixed-size grid for the global panel and for every listed, unblocked language.

    Any list replaces its panel's contents; panels absent from a message are unchanged. The lists are upserted into
    ``table_lists``, so logs can be applied incrementally, in any order and idempotently.
    """
    published_lists = read_lists(spark, data_dir).filter(
        is_global_list() | col("lang").isNotNull()
    )
    # Placeholder rows give relays with no list a blank page. Their sort keys are null, so any real list supersedes them.
    relays = read_table(spark, data_dir, "relay_log").select("relay_id").distinct()
    folder = job_folder(spark, output_dir, "table-page") / "table_lists"
    latest_lists = _upsert_latest(
        folder, published_lists.unionByName(relays, allowMissingColumns=True), "lang"
    )

    panels = get_table_panels(
        read_table(spark, data_dir, "languages"),
        read_table(spark, data_dir, "blocked_langs"),
    )
    layout = panels.agg(collect_list(struct("lang", "name"))).scalar()
    pages = latest_lists.filter(col("lang").isNull()).select(
        "relay_id", layout.alias("layout")
    )
    panel_lists = null_safe_join(
        pages.select("relay_id", inline("layout")),
        latest_lists,
        ["relay_id", "lang"],
        "left",
    )
    return panel_lists.select(
        "relay_id", "lang", "name", lists.explode_padded(col("entries"), settings.k)
    )


def chart_page_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Upsert every panel's latest full list into ``chart_drawings`` and return each relay's chart page."""
    folder = job_folder(spark, output_dir, "chart-page") / "chart_drawings"
    latest_lists = _upsert_latest(
        folder, _read_chart_lists(spark, data_dir, settings.k), "panel"
    )
    entries_col = col("entries")
    return latest_lists.select(
        "relay_id",
        "panel",
        lists.explode_ranked(entries_col),
        lists.axis_max(entries_col).alias("axis_max"),
        "log_id",
    )


def chart_transitions(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Return the bars that enter, move and leave between consecutive frames of each chart panel.

    A duplicate tag is ranked by its first occurrence.
    """
    keys = ["relay_id", "panel"]
    tags = transform("raw.tag", as_string).alias("tags")
    chart_lists = _read_chart_lists(spark, data_dir, settings.k).select(
        *keys, *LIST_ORDER, tags
    )
    frames = add_ordered_window_columns(
        add_time_slices(store(chart_lists), keys, LIST_ORDER),
        keys,
        LIST_ORDER,
        col("slice"),
        totals={"frame": lit(1)},
        previous={"old_tags": col("tags")},
    )
    all_tags = array_compact(array_union("tags", coalesce("old_tags", "tags")))
    changes = frames.withColumn("tag", explode(all_tags)).withColumns(
        {
            "old_rank": nullifzero(array_position("old_tags", col("tag")).cast("int")),
            "new_rank": nullifzero(array_position("tags", col("tag")).cast("int")),
        }
    )
    return with_status(changes).select(
        *keys, "frame", "tag", "status", "old_rank", "new_rank"
    )


def board_sum_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-second time series of published list totals, forward-filled until the next list or the log's end.

    Each relay has one global series and one for every language it has seen.
    """
    keys = ["relay_id", "series"]
    list_totals = read_lists(spark, data_dir).select(
        "relay_id",
        when(is_global_list(), GLOBAL_PANEL).otherwise(col("lang")).alias("series"),
        ceil_second("received_at").alias("since"),
        lists.total(transform("raw.count", as_integer)).alias("value"),
        *LIST_ORDER,
    )
    latest_per_second = store(
        last_row(
            list_totals.filter(col("series").isNotNull()), [*keys, "since"], LIST_ORDER
        ).drop(*LIST_ORDER)
    )
    log_ends = (
        read_table(spark, data_dir, "relay_log")
        .groupBy("relay_id")
        .agg(F.max("received_at").alias("log_end"))
    )
    intervals = add_ordered_window_columns(
        latest_per_second,
        keys,
        ["since"],
        to_interval_index("since", HOUR),
        following={"until": col("since")},
    )
    last_second = coalesce(unix_seconds("until") - 1, unix_seconds("log_end"))
    series = explode_seconds(
        null_safe_join(intervals, log_ends, ["relay_id"]),
        unix_seconds("since"),
        last_second,
        "t",
    )
    return series.select(*keys, "t", "value")


def _read_chart_lists(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Read the lists that a chart ``panel`` renders: those with exactly ``k`` entries."""
    published_lists = read_lists(spark, data_dir).withColumn(
        "panel", chart_panel(is_global_list(), col("lang"))
    )
    return published_lists.filter(col("panel").isNotNull() & (size("raw") == k))


def _upsert_latest(
    folder: Folder, published_lists: DataFrame, panel_col: str
) -> DataFrame:
    """Upsert the latest list per relay and ``panel_col`` into a state table, and return its contents."""
    schema = (
        f"relay_id bigint, {panel_col} string, received_at timestamp, log_id bigint, element_no int,"
        f" entries {lists.LIST_TYPE}"
    )
    keep_latest = partial(last_row, keys=["relay_id", panel_col], order=LIST_ORDER)
    table = StateTable(folder, schema, keep_latest)
    table.upsert(
        keep_latest(published_lists).withColumn("entries", entries(col("raw"))),
        table.next_batch_id(),
    )
    return table.read()
