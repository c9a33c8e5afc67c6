"""Leaderboard output formats: JSON messages, log lines and panels for the two dashboard pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tagtide.functions import lists
from tagtide.operators.boards import collect_leaderboard_entries
from tagtide.operators.windows import WindowRange

# The chart page has one global panel and one panel for each of these language codes.
GLOBAL_PANEL = "glob"
CHART_LANGUAGES = ("en", "th", "ja", "ko", "ar", "de", "fr", "it", "nl")


def chart_panel(is_global: Column, lang: Column) -> Column:
    """Return the chart panel that displays a leaderboard, or null if there is none."""
    return when(is_global, GLOBAL_PANEL).when(lang.isin(*CHART_LANGUAGES), lang)


def explode_chart_panels(counts: DataFrame) -> DataFrame:
    """Emit each row once for every chart ``panel`` it contributes to."""
    exploded = counts.withColumn("is_world", explode(array(lit(True), lit(False))))
    with_panel = exploded.withColumn("panel", chart_panel(col("is_world"), col("lang")))
    return with_panel.filter(col("panel").isNotNull()).drop("is_world")


def drop_blocked_languages(df: DataFrame, blocked: DataFrame) -> DataFrame:
    """Drop batch or streaming rows whose ``lang`` exactly matches a blocked code. Null is never blocked."""
    return df.join(blocked.select(col("code").alias("lang")), "lang", "left_anti")


def get_visible_languages(languages: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return ``lang, name`` for the languages that have a panel on the table page."""
    return drop_blocked_languages(
        languages.select(col("code").alias("lang"), "name"), blocked
    )


def get_table_panels(languages: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return ``lang, name`` for every panel on the table page. Both are null for the global panel."""
    global_panel = languages.sparkSession.sql(
        "SELECT string(NULL) AS lang, string(NULL) AS name"
    )
    return get_visible_languages(languages, blocked).unionByName(global_panel)


def global_messages(boards: DataFrame, windows: WindowRange) -> DataFrame:
    """Build each window's 'topTags' message as ``window_end, entries, payload``.

    The payload is ``[]`` for windows with no leaderboard.
    """
    payload = lists.to_json_array(lists.to_dashboard_entries(col("entries"))).alias(
        "payload"
    )
    per_window = collect_leaderboard_entries(
        _add_missing_windows(boards, windows), ["window_end"]
    )
    return per_window.select("window_end", size("entries").alias("entries"), payload)


def lang_messages(boards: DataFrame, windows: WindowRange) -> DataFrame:
    """Build each window's 'topTagByLangs' message as ``window_end, langs, payload``, with languages in UTF-8 order."""
    element = when(
        size("entries") > 0,
        struct("lang", lists.to_dashboard_entries(col("entries")).alias("topTags")),
    )
    per_lang = collect_leaderboard_entries(
        _add_missing_windows(boards, windows).repartition("window_end"),
        ["window_end", "lang"],
    )
    elements = sort_array(collect_list(element))
    payload = lists.to_json_array(elements).alias("payload")
    return per_lang.groupBy("window_end").agg(size(elements).alias("langs"), payload)


def format_console_lines(boards: DataFrame) -> DataFrame:
    """Format each language's leaderboard as two lines of text, returning ``window_end, lang, header, line``."""
    return collect_leaderboard_entries(boards, ["window_end", "lang"]).select(
        "window_end",
        "lang",
        lists.format_console_header(col("lang")).alias("header"),
        lists.format_console_line(col("entries")).alias("line"),
    )


def format_console_text(lines: DataFrame) -> DataFrame:
    """Prepare ``format_console_lines`` output for a text file. Each header and line form one value to stay adjacent."""
    return lines.sortWithinPartitions("window_end", "lang").select(
        concat_ws("\n", "header", "line").alias("value")
    )


def _add_missing_windows(boards: DataFrame, windows: WindowRange) -> DataFrame:
    return boards.unionByName(
        windows.ends(boards.sparkSession), allowMissingColumns=True
    )
