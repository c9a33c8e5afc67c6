"""Streaming sliding-window aggregation that publishes each window once, when it is complete.

Spark cannot rank inside a streaming aggregation, emits nothing for an empty window, and would hold one state row per
tag for each of the twelve open windows. These jobs therefore pre-aggregate each batch into pane counts, keep recent
panes in a state table, and aggregate the completed windows with the same operators as the batch queries.
Each window is emitted in the batch that completes it, and a large backlog costs the same as a batch query.
"""

import logging
import math
import threading
from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property
from time import time as real_time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.text import tags
from tagtide.operators.boards import build_pane_leaderboards
from tagtide.operators.windows import WindowRange, pane_counts
from tagtide.session import defaults_applied, local_defaults
from tagtide.sinks.batches import BatchTable
from tagtide.sinks.journal import Journal
from tagtide.sinks.scratch import released_afterwards
from tagtide.sinks.state import StateTable, make_retention_rule
from tagtide.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class SlidingJob(StreamJob):
    """Counts tags by ``keys`` in sliding windows over the event-time column ``time``.

    Incoming rows advance the event-time clock, and a window is complete once the clock is ``lateness_s`` past its end.
    When ``follow`` has caught up and been idle for ``silence_grace_s`` seconds, the clock advances from its current
    position at wall-clock speed, so counts expire and empty leaderboards are published. If no rows have arrived yet,
    it starts from the current time. Each idle advance counts as an extra batch in the job's tables.
    """

    follows_clock = True
    keys: Sequence[str] = ("lang",)
    time = "received_at"
    # Idle timeout. Must cover the gaps between input deliveries, or their rows will be late. None waits indefinitely.
    silence_grace_s: float | None = 5
    # Maximum number of slides per idle advance.
    max_silent_slides = 720

    def __init__(self, *args, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        # The last batch ID processed by this instance, and the latest pane as of that batch.
        self._clock: tuple[int, int | None] | None = None
        # The wall-clock time corresponding to the latest pane.
        self._clock_set_at = real_time()
        self._moves = Journal(self.folder / "silent_moves")
        self._turn = threading.Lock()

    @abstractmethod
    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        """Write the outputs for ``windows`` from their ``pane_start, <keys>, tag, n`` pane counts."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            self.time, *self.keys, tags("text", self.settings.prefix).alias("tags")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._add_panes(self._count_panes(batch), batch_id)

    def start(
        self, stream: DataFrame | None = None, every_s: float | None = None
    ) -> StreamingQuery:
        self._complete_move()
        self._clock_set_at = real_time()
        return super().start(stream, every_s)

    def finish(self) -> None:
        self._complete_move()
        super().finish()

    def keep_following(self, query: StreamingQuery) -> bool:
        if self.silence_grace_s is None or not self._turn.acquire(blocking=False):
            return True
        try:
            idle_slides = int(
                (real_time() - self._clock_set_at - self.silence_grace_s)
                // self.settings.slide_s
            )
            if idle_slides < 1 or not _has_caught_up(query) or self._is_within_batch():
                return True
            if self.has_ended():
                return False
            self._move_clock(min(idle_slides, self.max_silent_slides))
            return not self.has_ended()
        finally:
            self._turn.release()

    def has_ended(self) -> bool:
        """Return whether the job will produce no more output while the source stays idle."""
        return self.last_batch() is not None

    def recent_panes(self) -> DataFrame:
        """Return the retained pane counts. ``tag`` is null for untagged messages and for idle advances (``n`` = 0)."""
        return self._panes.read()

    def flush(self, batch_id: int) -> None:
        latest_pane = self._newest_pane(before=self._panes.next_batch_id())
        if latest_pane is not None and batch_id == self.last_batch():
            self._publish_range(
                self._complete_through(latest_pane) + 1,
                latest_pane + self.closing_windows(),
                batch_id,
            )

    def run(self) -> DataFrame:
        """Run to completion. A new job reads the whole table in its first batch, so that batch also flushes windows."""
        if not self.checkpoint.exists():
            self.end_with(0)
        return super().run()

    def closing_windows(self) -> int:
        """Return how many windows to publish at end of input, counting from the first containing the last message."""
        return self.settings.panes

    def window_boards(
        self, panes: DataFrame, keys: Sequence[str], windows: WindowRange
    ) -> DataFrame:
        """Return the leaderboards for ``windows`` as ``window_end, <keys>, rank, tag, n``."""
        return build_pane_leaderboards(panes, keys, self.settings, windows)

    def keyed_schema(self, time_column: str, value_schema: str) -> str:
        """Build a DDL schema from ``time_column``, the job's key columns and ``value_schema``, in that order."""
        return ", ".join(
            [
                f"{time_column} timestamp",
                *[f"{key} string" for key in self.keys],
                value_schema,
            ]
        )

    @cached_property
    def late_counts(self) -> BatchTable:
        """Counts that arrived after some of their windows were published. Their other windows still include them."""
        return BatchTable(self.folder / "late_counts", self._pane_schema())

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._turn:
            super()._take_batch(batch, batch_id + self._last_move()["moves"])
            self._clock_set_at = real_time()

    def _last_move(self) -> dict:
        return self._moves.read() or {"moves": 0, "is_done": True}

    def _move_clock(self, slides: int) -> None:
        """Advance the clock by ``slides``, journaling first so crash recovery replays it with the same batch ID."""
        advance_count = self._last_move()["moves"] + 1
        batch_id = self._logged_batch("commits") + advance_count
        latest_pane = self._newest_pane(before=batch_id)
        latest_pane = (
            int(self._clock_set_at // self.settings.slide_s)
            if latest_pane is None
            else latest_pane
        )
        self._moves.write(
            {
                "moves": advance_count,
                "is_done": False,
                "batch_id": batch_id,
                "pane": latest_pane + slides,
            }
        )
        self._clock_set_at += slides * self.settings.slide_s
        self._complete_move()

    def _complete_move(self) -> None:
        if not (advance := self._last_move())["is_done"]:
            start_expr = f"timestamp_seconds({advance['pane'] * self.settings.slide_s}) AS pane_start"
            null_exprs = [f"string(NULL) AS {name}" for name in (*self.keys, "tag")]
            with defaults_applied(
                self.spark, local_defaults(self.spark)
            ), released_afterwards():
                self._add_panes(
                    self.spark.range(0, 1, 1, 1).selectExpr(
                        start_expr, *null_exprs, "0L AS n"
                    ),
                    advance["batch_id"],
                )
            self._moves.write(advance | {"is_done": True})

    def _add_panes(self, counts: DataFrame, batch_id: int) -> None:
        previous_pane = self._newest_pane(before=batch_id)
        self._panes.upsert(counts, batch_id)
        affected_windows = WindowRange.holding(
            self._panes.changes(batch_id), "pane_start", self.settings
        )
        latest_pane = previous_pane
        if affected_windows:
            first = (
                affected_windows.first
                if previous_pane is None
                else self._complete_through(previous_pane) + 1
            )
            if affected_windows.first < first:
                self._report_late(
                    WindowRange(affected_windows.first, first - 1, self.settings),
                    batch_id,
                )
            latest_pane = (
                affected_windows.last_pane
                if previous_pane is None
                else max(previous_pane, affected_windows.last_pane)
            )
            last = (
                latest_pane + self.closing_windows()
                if batch_id == self.last_batch()
                else self._complete_through(latest_pane)
            )
            self._publish_range(first, last, batch_id)
        self._clock = (batch_id, latest_pane)

    def _pane_schema(self) -> str:
        return self.keyed_schema("pane_start", "tag string, n bigint")

    @cached_property
    def _panes(self) -> StateTable:
        retention_s = self.settings.window_s + self.settings.slide_s + self.lateness_s
        return StateTable(
            self.folder / "recent_panes",
            self._pane_schema(),
            expire=make_retention_rule(retention_s, "pane_start"),
        )

    def _count_panes(self, batch: DataFrame) -> DataFrame:
        """Count tags per pane. Untagged messages are counted under a null tag because they also advance event time."""
        tag_occurrences = batch.withColumn("tag", explode_outer("tags"))
        return pane_counts(
            tag_occurrences, [*self.keys, "tag"], self.settings, self.time
        )

    def _newest_pane(self, before: int) -> int | None:
        if before == 0:
            return None
        if self._clock and self._clock[0] == before - 1:
            return self._clock[1]
        retained_windows = WindowRange.holding(
            self._panes.read(before), "pane_start", self.settings
        )
        return retained_windows.last_pane if retained_windows else None

    def _complete_through(self, latest_pane: int) -> int:
        return latest_pane - math.ceil(self.lateness_s / self.settings.slide_s)

    def _report_late(self, published: WindowRange, batch_id: int) -> None:
        late_panes = (
            self._panes.changes(batch_id)
            .filter(col("pane_start") < published.last_end())
            .dropna(subset="tag")
        )
        if not late_panes.isEmpty():
            self.late_counts.write(late_panes, batch_id)
            logger.warning(
                "batch %d came too late for some windows; see %s",
                batch_id,
                self.late_counts.folder.path,
            )

    def _publish_range(self, first: int, last: int, batch_id: int) -> None:
        windows = WindowRange(first, last, self.settings)
        if windows:
            in_range = (col("pane_start") >= windows.start()) & (
                col("pane_start") < windows.last_end()
            )
            self.publish(
                self._panes.read().filter(in_range & col("tag").isNotNull()),
                windows,
                batch_id,
            )
            last_end = datetime.fromtimestamp(
                last * self.settings.slide_s, timezone.utc
            )
            logger.info(
                "%s published %d windows, up to %s", self.name, len(windows), last_end
            )


class BoardJob(SlidingJob):
    """Writes the leaderboards for each completed window to ``boards``."""

    @cached_property
    def boards(self) -> BatchTable:
        return BatchTable(
            self.folder / "boards",
            self.keyed_schema("window_end", "rank int, tag string, n bigint"),
        )

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        self.boards.write(self.window_boards(panes, self.keys, windows), batch_id)

    def result(self) -> DataFrame:
        return self.boards.read()


def _has_caught_up(query: StreamingQuery) -> bool:
    """Return whether the query has polled its source and the latest poll found no new data."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
