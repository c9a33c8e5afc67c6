"""Dashboard relay jobs that forward leaderboards to viewers and stop idle feeds."""

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_seconds, when

from tagtide.functions.clock import HOUR, to_interval_index
from tagtide.functions.strict_json import allow_duplicate_keys
from tagtide.operators.idle import apply_idle_rule
from tagtide.operators.ranking import last_row
from tagtide.operators.timeline import add_ordered_window_columns, add_time_slices
from tagtide.session import defaults_applied
from tagtide.sinks.batches import BatchTable, write_all
from tagtide.sinks.scratch import store
from tagtide.sinks.state import StateTable
from tagtide.sources.relay import (
    GLOBAL_EVENT,
    ROW_ORDER,
    is_board_event,
    is_empty_global_board,
    is_readable,
)
from tagtide.sources.tables import SCHEMAS
from tagtide.streaming.job import StreamJob, shared

POSITION_SCHEMA = "log_id bigint, relay_id bigint, received_at timestamp"

# Without this, a cached result keeps every shuffle partition, and a small batch would be written as many tiny files.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


class RelayForwarding(StreamJob):
    """Applies the idle rule to each relay's leaderboard messages.

    Writes the messages sent to viewers, unchanged, to ``forwarded``; stop signals to ``stops``; payloads that are not
    JSON arrays to ``quarantine``; and the action for each valid message to ``decisions``. Each relay's idle counter
    persists across batches in ``counters``. Late, out-of-order rows are applied in the batch in which they arrive.
    """

    name = "relay_forwarding"
    source = "relay_log"

    @cached_property
    def forwarded(self) -> BatchTable:
        return BatchTable(self.folder / "forwarded", SCHEMAS["relay_log"])

    @cached_property
    def stops(self) -> BatchTable:
        return BatchTable(self.folder / "stops", POSITION_SCHEMA)

    @cached_property
    def quarantine(self) -> BatchTable:
        return BatchTable(self.folder / "quarantine", SCHEMAS["relay_log"])

    @cached_property
    def decisions(self) -> BatchTable:
        return BatchTable(
            self.folder / "decisions",
            f"{POSITION_SCHEMA}, event string, action string, blanks int",
        )

    @cached_property
    def counters(self) -> StateTable:
        return StateTable(
            self.folder / "counters",
            f"{POSITION_SCHEMA}, batch_id bigint, blanks int",
            lambda df: last_row(df, ["relay_id"], ["batch_id", *ROW_ORDER]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            allow_duplicate_keys(stream)
            .filter(is_board_event())
            .withColumn("readable", is_readable())
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_messages = batch.filter("readable")
        with (
            defaults_applied(batch.sparkSession, _COALESCE_CACHED),
            shared(batch),
            shared(self._decide(valid_messages, batch_id)) as decisions,
        ):
            self.decisions.write(decisions, batch_id)
            # Write the stop signals first so Spark knows their size and can broadcast them, avoiding a payload shuffle.
            self.stops.write(decisions.filter(col("action") == "stop"), batch_id)
            outputs = {
                self.forwarded: valid_messages.join(
                    self.stops.read_batch(batch_id), "log_id", "left_anti"
                ),
                self.quarantine: batch.filter("NOT readable"),
            }
            write_all(outputs, batch_id)
            self.counters.upsert(
                decisions.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
            )

    def result(self) -> DataFrame:
        return self.decisions.read().drop("received_at")

    def _decide(self, messages: DataFrame, batch_id: int) -> DataFrame:
        is_empty = when(col("event") == GLOBAL_EVENT, is_empty_global_board()).alias(
            "empty"
        )
        events = messages.select("relay_id", *ROW_ORDER, "event", is_empty)
        counters = self.counters.read(before=batch_id).select("relay_id", "blanks")
        # Materialize the input: the idle rule reads it three times, and Spark won't reuse a shuffle of a cached batch.
        sliced_events = store(add_time_slices(events, ["relay_id"], ROW_ORDER))
        decisions = apply_idle_rule(sliced_events, ["relay_id"], ROW_ORDER, counters)
        action = when(col("stop"), "stop").otherwise("forward").alias("action")
        return decisions.select("relay_id", *ROW_ORDER, "event", action, "blanks")


class AttachedRelay(RelayForwarding):
    """A relay that consumes a publisher's batches instead of a stream and writes to its ``relay`` subfolder.

    ``log`` stores the published messages with the ``relay_log`` schema, so any query on that table can also run
    against this folder.
    """

    def __init__(self, publisher: StreamJob) -> None:
        super().__init__(
            publisher.spark, publisher.data_dir, (publisher.folder / "relay").path
        )

    @cached_property
    def log(self) -> BatchTable:
        return BatchTable(self.folder / "relay_log.parquet", SCHEMAS["relay_log"])

    def receive(self, tables_by_event: Mapping[str, BatchTable], batch_id: int) -> None:
        """Log and forward one batch from the publisher's ``window_end, payload`` tables, keyed by event name."""
        event_logs = [
            table.read_batch(batch_id).select(
                (2 * unix_seconds("window_end") + int(event != GLOBAL_EVENT)).alias(
                    "log_id"
                ),
                lit(1).cast("bigint").alias("relay_id"),
                col("window_end").alias("received_at"),
                lit(event).alias("event"),
                "payload",
            )
            for event, table in tables_by_event.items()
        ]
        self.log.write(reduce(DataFrame.union, event_logs), batch_id)
        self.process(self.transform(self.log.read_batch(batch_id)), batch_id)

    def verdicts(self) -> DataFrame:
        """Return ``window_end, action, stops`` per global leaderboard; ``stops`` is an inclusive running count."""
        boards = self.decisions.read().filter(col("event") == GLOBAL_EVENT)
        boards = boards.selectExpr("received_at AS window_end", "action")
        stop_flag = expr("int(action = 'stop')")
        return add_ordered_window_columns(
            boards,
            [],
            ["window_end"],
            to_interval_index("window_end", HOUR),
            totals={"stops": stop_flag},
        )


def relay_forwarding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each leaderboard message's action (forward or stop) and the relay's updated empty-leaderboard count."""
    return RelayForwarding(spark, data_dir, output_dir).run()
