"""Streaming jobs that publish leaderboards as JSON messages for the dashboards."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.operators.boards import explode_scopes
from tagtide.operators.pages import (
    format_console_lines,
    format_console_text,
    global_messages,
    lang_messages,
)
from tagtide.operators.windows import WindowRange
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable, write_all
from tagtide.sources.relay import GLOBAL_EVENT, LANG_EVENT
from tagtide.streaming.relay import AttachedRelay
from tagtide.streaming.sliding import SlidingJob

SCOPED_BOARD_SCHEMA = (
    "window_end timestamp, scope string, lang string, rank int, tag string, n bigint"
)
GLOBAL_MESSAGE_SCHEMA = "window_end timestamp, entries int, payload string"
LANG_MESSAGE_SCHEMA = "window_end timestamp, langs int, payload string"


class TrendingBoardsApp(SlidingJob):
    """End-to-end job that builds global and per-language leaderboards every slide from one read of the messages.

    Writes the entries to ``boards``, one JSON message per slide to each of ``topTags`` and ``topTagByLangs`` (``[]``
    for an empty window), and two lines of text per language leaderboard to ``console``. Set ``echo`` to a callback
    such as ``print`` to receive those lines as they are published. Setting ``on_idle`` routes the messages through
    ``relay``; the callback runs for each batch in which the relay writes a stop signal.
    """

    name = "trending_boards_app"
    echo: Callable[[str], None] | None = None
    on_idle: Callable[[], None] | None = None

    @cached_property
    def relay(self) -> AttachedRelay:
        return AttachedRelay(self)

    @cached_property
    def boards(self) -> BatchTable:
        return BatchTable(self.folder / "boards", SCOPED_BOARD_SCHEMA)

    @cached_property
    def global_messages(self) -> BatchTable:
        return BatchTable(self.folder / GLOBAL_EVENT, GLOBAL_MESSAGE_SCHEMA)

    @cached_property
    def lang_messages(self) -> BatchTable:
        return BatchTable(self.folder / LANG_EVENT, LANG_MESSAGE_SCHEMA)

    @cached_property
    def console(self) -> BatchTable:
        return BatchTable(self.folder / "console", "value string", "text")

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        self.boards.write(
            self.window_boards(explode_scopes(panes), ["scope", "lang"], windows),
            batch_id,
        )
        boards = self.boards.read_batch(batch_id)
        global_boards = boards.filter(col("scope") == "global")
        lang_boards = boards.filter(col("scope") == "lang")
        outputs = {
            self.global_messages: global_messages(global_boards, windows),
            self.lang_messages: lang_messages(lang_boards, windows),
            self.console: format_console_text(format_console_lines(lang_boards)),
        }
        write_all(outputs, batch_id)
        if self.echo:
            for row in self.console.read_batch(batch_id).toLocalIterator():
                self.echo(row.value)
        if self.has_relay():
            self.relay.receive(
                {GLOBAL_EVENT: self.global_messages, LANG_EVENT: self.lang_messages},
                batch_id,
            )
        if self.on_idle and not self.relay.stops.read_batch(batch_id).isEmpty():
            self.on_idle()

    def has_relay(self) -> bool:
        return self.on_idle is not None

    def result(self) -> DataFrame:
        return self.boards.read()


class GlobalBoardPublisher(SlidingJob):
    """Writes the global leaderboard to ``topTags`` as one JSON message per slide (``[]`` for an empty window)."""

    name = "global_board_publisher"
    keys = ()

    @cached_property
    def messages(self) -> BatchTable:
        return BatchTable(self.folder / GLOBAL_EVENT, GLOBAL_MESSAGE_SCHEMA)

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        self.messages.write(
            global_messages(self.window_boards(panes, self.keys, windows), windows),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.messages.read()


class LangBoardPublisher(SlidingJob):
    """Writes all per-language leaderboards to ``topTagByLangs`` as one nested JSON message per slide."""

    name = "lang_board_publisher"

    @cached_property
    def messages(self) -> BatchTable:
        return BatchTable(self.folder / LANG_EVENT, LANG_MESSAGE_SCHEMA)

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        self.messages.write(
            lang_messages(self.window_boards(panes, self.keys, windows), windows),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.messages.read()


def trending_boards_app(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Run the application on the stored messages and return each slide's global and per-language leaderboards."""
    return TrendingBoardsApp(spark, data_dir, output_dir, settings).run()


def global_board_publisher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Publish the global leaderboard as one JSON message per slide, including empty windows."""
    return GlobalBoardPublisher(spark, data_dir, output_dir, settings).run()


def lang_board_publisher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Publish all per-language leaderboards as one nested JSON message per slide."""
    return LangBoardPublisher(spark, data_dir, output_dir, settings).run()
