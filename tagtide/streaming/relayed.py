"""Pipelines that chain publisher, relay and page, with each stage reading the upstream stage's tables."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    struct,
    when,
)

from tagtide.functions import lists
from tagtide.functions.clock import (
    HOUR,
    shifted,
    to_interval_index,
    from_interval_index,
)
from tagtide.operators.idle import NUM_COUNTER_STATES, IDLE_THRESHOLD, advance_counter
from tagtide.operators.joins import null_safe_join
from tagtide.operators.pages import global_messages, get_table_panels
from tagtide.operators.ranking import last_row
from tagtide.operators.timeline import add_ordered_window_columns, run_state_machine
from tagtide.operators.windows import WindowRange, explode_window_ends
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable
from tagtide.sinks.scratch import store
from tagtide.sinks.state import StateTable
from tagtide.sources.relay import GLOBAL_EVENT, decode_lists, entries, is_global_list
from tagtide.sources.tables import read_table
from tagtide.streaming.publishers import GlobalBoardPublisher, TrendingBoardsApp
from tagtide.streaming.relay import AttachedRelay

LIST_SCHEMA = f"lang string, window_end timestamp, entries {lists.LIST_TYPE}"
CHANGE_SCHEMA = (
    "window_end timestamp, lang string, name string, rank int, tag string, n bigint"
)


class RelayedTablePage(TrendingBoardsApp):
    """Runs the application with a downstream relay and a table page fed only by forwarded messages.

    Upserts the page's current leaderboards into ``table_lists`` and writes each changed cell to ``page_changes``. A
    stop signal suppresses one global leaderboard but does not stop the publisher.
    """

    name = "messages_via_relay_to_page"

    @cached_property
    def table_lists(self) -> StateTable:
        get_latest_per_lang = partial(last_row, keys=["lang"], order=["window_end"])
        return StateTable(self.folder / "table_lists", LIST_SCHEMA, get_latest_per_lang)

    @cached_property
    def page_changes(self) -> BatchTable:
        return BatchTable(self.folder / "page_changes", CHANGE_SCHEMA)

    def has_relay(self) -> bool:
        return True

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        super().publish(panes, windows, batch_id)
        forwarded = decode_lists(
            self.relay.forwarded.read_batch(batch_id)
        ).withColumnRenamed("received_at", "window_end")
        valid_boards = forwarded.filter(is_global_list() | col("lang").isNotNull())
        updates = store(
            valid_boards.select(
                "lang", "window_end", entries(col("raw")).alias("entries")
            )
        )
        self.table_lists.upsert(updates, batch_id)
        history = self.table_lists.read(before=batch_id).union(updates)
        with_previous = add_ordered_window_columns(
            history,
            ["lang"],
            ["window_end"],
            to_interval_index("window_end", HOUR),
            previous={"replaced": col("entries")},
        )
        cells = with_previous.select(
            "*", lists.explode_padded(col("entries"), self.settings.k)
        )
        old_entry, new_entry = (
            get(name, col("rank") - 1) for name in ("replaced", "entries")
        )
        changed_cells = cells.filter(
            (col("window_end") >= windows.first_end())
            & ~old_entry.eqNullSafe(new_entry)
        )
        panels = get_table_panels(
            *[
                read_table(self.spark, self.data_dir, name)
                for name in ("languages", "blocked_langs")
            ]
        )
        self.page_changes.write(
            null_safe_join(changed_cells, panels, ["lang"]), batch_id
        )

    def result(self) -> DataFrame:
        withheld_counts = self.relay.verdicts().selectExpr(
            "window_end", "stops AS withheld"
        )
        return self.page_changes.read().join(withheld_counts, "window_end")


class RelayControlledRuns(GlobalBoardPublisher):
    """Publishes global leaderboards in runs. Each relay stop signal ends a run and starts the next with empty windows.

    The job counts as ended if no message has arrived since the last stop signal, and resumes when one does. Each batch
    starts from the relay's last persisted stop signal and idle counter. A backlog can span many runs, so the job
    precomputes the stop signals within a batch instead of waiting for the relay's response to each leaderboard.
    """

    name = "relay_controlled_runs"
    # Advance one slide at a time while idle so the clock cannot overshoot a stop signal.
    max_silent_slides = 1

    @cached_property
    def relay(self) -> AttachedRelay:
        return AttachedRelay(self)

    @cached_property
    def _progress(self) -> StateTable:
        """The last stop signal (``stop``) and the latest message's pane (``newest``), in slides since the epoch."""
        return StateTable(
            self.folder / "progress",
            "stop bigint, newest bigint",
            lambda df: df.selectExpr("max(stop) AS stop", "max(newest) AS newest"),
        )

    def closing_windows(self) -> int:
        """Return enough windows for the leaderboards to empty and the relay to exceed its idle threshold."""
        return self.settings.panes + NUM_COUNTER_STATES

    def has_ended(self) -> bool:
        progress = self._progress.read().first()
        return bool(progress) and _is_between_runs(progress)

    def publish(self, panes: DataFrame, windows: WindowRange, batch_id: int) -> None:
        slide_s = self.settings.slide_s
        message_panes = (
            self.recent_panes()
            .filter("n > 0")
            .select(lit(None), to_interval_index("pane_start", slide_s))
        )
        combined_progress = self._progress.read(before=batch_id).union(message_panes)
        progress = combined_progress.selectExpr(
            "max(stop) AS stop", "max(newest) AS newest"
        ).first()
        if _is_between_runs(progress):
            return
        if progress.stop is not None:
            panes = panes.filter(
                col("pane_start")
                >= from_interval_index(lit(progress.stop).cast("bigint"), slide_s)
            )
        runs = self._plan_runs(panes, windows, batch_id)
        is_final_stop = col("is_stop") & coalesce(
            col("number") > lit(progress.newest), lit(True)
        )
        final_window = runs.agg(F.min(when(is_final_stop, col("number")))).first()[0]
        windows = (
            windows
            if final_window is None
            else WindowRange(windows.first, final_window, self.settings)
        )

        # Assign each pane to the run of the first window that contains it.
        pane_runs = runs.select(
            shifted("window_end", -slide_s).alias("pane_start"), "run"
        )
        boards = self.window_boards(
            panes.join(pane_runs, "pane_start", "left").fillna(0, "run"),
            ["run"],
            windows,
        )
        self.messages.write(
            global_messages(
                boards.join(runs, ["window_end", "run"], "left_semi"), windows
            ),
            batch_id,
        )
        self.relay.receive({GLOBAL_EVENT: self.messages}, batch_id)
        stops = self.relay.stops.read_batch(batch_id)
        new_progress = stops.agg(
            F.max(to_interval_index("received_at", slide_s)),
            lit(progress.newest).cast("bigint"),
        )
        self._progress.upsert(new_progress.toDF("stop", "newest"), batch_id)

    def result(self) -> DataFrame:
        published = decode_lists(self.relay.log.read()).withColumnRenamed(
            "received_at", "window_end"
        )
        run_no = (col("stops") + (col("action") != "stop").cast("int")).alias("run_no")
        boards = self.relay.verdicts().join(published, "window_end")
        return boards.select(
            "window_end", run_no, "action", posexplode_outer(entries(col("raw")))
        ).selectExpr(
            "window_end", "run_no", "action", "pos + 1 AS rank", "col.tag", "col.n"
        )

    def _plan_runs(
        self, panes: DataFrame, windows: WindowRange, batch_id: int
    ) -> DataFrame:
        """Materialize and return ``window_end, number, is_stop, run`` for ``windows``. The current run is 0."""
        pane_windows = (
            panes.select("pane_start")
            .distinct()
            .select("pane_start", explode_window_ends("pane_start", self.settings))
        )
        latest_pane = F.max("pane_start")
        has_new_tags = latest_pane.eqNullSafe(
            shifted("window_end", -self.settings.slide_s)
        )
        window_flags = (
            pane_windows.filter(
                col("window_end").between(windows.first_end(), windows.last_end())
            )
            .unionByName(windows.ends(self.spark), allowMissingColumns=True)
            .groupBy("window_end")
            .agg(
                struct(
                    latest_pane.isNull().alias("is_empty"),
                    has_new_tags.alias("brings_tags"),
                ).alias("board")
            )
            .withColumn("slice", to_interval_index("window_end", HOUR))
        )
        initial_state = self.relay.counters.read(before=batch_id).selectExpr(
            "blanks AS state"
        )
        states = run_state_machine(
            window_flags,
            [],
            ["window_end"],
            "board",
            _advance_run,
            2 * NUM_COUNTER_STATES,
            initial_state,
        )
        decisions = store(
            states.withColumn(
                "is_stop", col("state") % NUM_COUNTER_STATES > IDLE_THRESHOLD
            )
        )
        stop_flag = col("is_stop").cast("int")
        stop_counts = add_ordered_window_columns(
            decisions, [], ["window_end"], col("slice"), totals={"stops": stop_flag}
        )
        window_index = to_interval_index("window_end", self.settings.slide_s).alias(
            "number"
        )
        return store(
            stop_counts.select(
                "window_end",
                window_index,
                "is_stop",
                (col("stops") - stop_flag).alias("run"),
            )
        )


def _is_between_runs(progress: Row) -> bool:
    return progress.stop is not None and (
        progress.newest is None or progress.newest < progress.stop
    )


def _advance_run(state: Column, board: Column) -> Column:
    """Return the next run state.

    The state is the relay's idle counter, offset by ``NUM_COUNTER_STATES`` after a stop until the new run sees a tag.
    """
    counter = state % NUM_COUNTER_STATES
    awaiting_first_tag = (state >= NUM_COUNTER_STATES) & ~board["brings_tags"]
    needs_offset = awaiting_first_tag | (counter > IDLE_THRESHOLD)
    return (
        advance_counter(counter, board["is_empty"] | awaiting_first_tag)
        + needs_offset.cast("int") * NUM_COUNTER_STATES
    )


def messages_via_relay_to_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Stream messages through the publisher and relay, and return every visible cell change on the table page.

    ``withheld`` is the running count of global leaderboards suppressed by the relay as of that window.
    """
    return RelayedTablePage(spark, data_dir, output_dir, settings).run()


def relay_controlled_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Return the global leaderboards of a publisher that is stopped by its relay when idle and restarts empty.

    An empty leaderboard is represented by one row with a null rank.
    """
    return RelayControlledRuns(spark, data_dir, output_dir, settings).run()
