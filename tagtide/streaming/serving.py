"""Serving tables that hold the latest leaderboard for each language."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tagtide.functions import lists
from tagtide.functions.clock import seconds_between, shifted
from tagtide.operators.boards import (
    collect_leaderboard_entries,
    build_single_leaderboard,
)
from tagtide.operators.joins import null_safe_join
from tagtide.operators.pages import get_table_panels
from tagtide.operators.ranking import last_row, rank_tags
from tagtide.operators.windows import WindowRange
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.state import StateTable
from tagtide.sources.tables import read_table
from tagtide.streaming.sliding import SlidingJob

SERVING_SCHEMA = (
    f"scope string, lang string, window_end timestamp, entries {lists.LIST_TYPE}"
)


class ServingJob(SlidingJob):
    """Upserts the current leaderboards into ``serving``: one 'lang' row per language and one 'global' row.

    Each row holds a full leaderboard and is replaced only by a later window. An idle language keeps its last
    leaderboard, while the global row always reflects the last published window, even if it is empty.
    """

    @cached_property
    def serving(self) -> StateTable:
        return StateTable(
            self.folder / "serving",
            SERVING_SCHEMA,
            lambda df: last_row(df, ["scope", "lang"], ["window_end"]),
        )

    def closing_windows(self) -> int:
        """Stop at the first window containing the last message, so the pages keep their final counts."""
        return 1

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        updates = self._language_lists(panes, windows).unionByName(
            self._world_list(panes, windows), allowMissingColumns=True
        )
        self.serving.upsert(updates, batch_id)

    def _language_lists(self, panes: DataFrame, windows: WindowRange) -> DataFrame:
        """Aggregate only each language's latest non-empty window, since the upsert would overwrite earlier ones."""
        last_nonempty_end = least(
            shifted(F.max("pane_start"), self.settings.window_s), windows.last_end()
        )
        latest_windows = panes.groupBy("lang").agg(
            last_nonempty_end.alias("window_end")
        )
        counts = (
            null_safe_join(panes, latest_windows, ["lang"])
            .filter(col("pane_start") >= shifted("window_end", -self.settings.window_s))
            .groupBy("lang", "window_end", "tag")
            .agg(F.sum("n").alias("n"))
        )
        keys = ["lang", "window_end"]
        return collect_leaderboard_entries(
            rank_tags(counts, keys, self.settings.k), keys
        ).withColumn("scope", lit("lang"))

    def _world_list(self, panes: DataFrame, windows: WindowRange) -> DataFrame:
        last_window = panes.filter(
            col("pane_start") >= shifted(windows.last_end(), -self.settings.window_s)
        )
        board = build_single_leaderboard(
            last_window.groupBy("tag").agg(F.sum("n").alias("n")), self.settings.k
        )
        return board.withColumns(
            {"scope": lit("global"), "window_end": windows.last_end()}
        )


class LatestBoards(ServingJob):
    """Serves each language's latest leaderboard with its age in seconds relative to the last published window."""

    name = "latest_board_upsert"

    def result(self) -> DataFrame:
        boards = self.serving.read()
        age_s = seconds_between(
            "window_end", boards.agg(F.max("window_end")).scalar()
        ).alias("age_s")
        lang_boards = boards.filter(col("scope") == "lang")
        return lang_boards.select(
            "lang", lists.explode_ranked(col("entries")), "window_end", age_s
        )


class TablePage(ServingJob):
    """Serves the table page: a fixed-size grid for the global leaderboard and each listed, unblocked language.

    Language names and the blocklist are applied at read time, so changes to either take effect immediately.
    """

    name = "messages_to_table_page"

    def result(self) -> DataFrame:
        languages, blocked = (
            read_table(self.spark, self.data_dir, name)
            for name in ("languages", "blocked_langs")
        )
        boards = self.serving.read().filter(
            (col("scope") == "global") | col("lang").isNotNull()
        )
        panels = null_safe_join(
            get_table_panels(languages, blocked), boards, ["lang"], "left"
        )
        return panels.select(
            "lang", "name", lists.explode_padded(col("entries"), self.settings.k)
        )


def latest_board_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Upsert each language's latest leaderboard into a serving table. Idle languages keep their previous entries."""
    return LatestBoards(spark, data_dir, output_dir, settings).run()


def messages_to_table_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Build the table page's named grids from the message stream. Idle languages keep their previous entries."""
    return TablePage(spark, data_dir, output_dir, settings).run()
