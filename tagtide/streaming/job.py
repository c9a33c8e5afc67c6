"""Base classes and lifecycle management for streaming jobs."""

import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.session import defaults_applied, local_defaults
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import job_folder, released_afterwards
from tagtide.sources.tables import stream_table

# Sentinel batch ID for the final flush in ``finish``, higher than any real batch ID.
FINAL_BATCH = 999_999_999

_POLL_INTERVAL_S = 0.2
_STOP_GRACE_S = 20

# Use RocksDB because the default state store lives on the executor heap, which a large backlog can exhaust.
_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint, state and outputs in one folder.

    A job recreated with the same ``output_dir`` resumes from its checkpoint. Spark replays interrupted batches, and
    writes to ``tagtide.sinks`` tables are idempotent per batch, which gives exactly-once output.
    """

    name: str
    source = "messages"
    # Whether output waits for later rows to advance event time, in which case an idle source needs a heartbeat.
    follows_clock = False
    # Allowed lateness, relative to the latest event time in earlier batches. Output is delayed by the same amount.
    lateness_s = 0
    output_mode = "append"
    spark_defaults: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: BoardSettings = DEFAULTS,
        lateness_s: int | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.lateness_s = self.lateness_s if lateness_s is None else lateness_s
        self.folder = job_folder(spark, output_dir, self.name).create()
        self.checkpoint = self.folder / "checkpoint"
        self._claim_folder()

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which also determine the source columns to read."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs for one micro-batch produced by ``transform``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def flush(self, batch_id: int) -> None:
        """Write any buffered output that is waiting for more input. No-op by default."""

    def start(
        self, stream: DataFrame | None = None, every_s: float | None = None
    ) -> StreamingQuery:
        """Start the query on ``stream``, which defaults to the job's source table in the data folder.

        If ``every_s`` is set, the query triggers at that interval until stopped. Otherwise it processes the available
        input and terminates.
        """
        stream = (
            stream_table(self.spark, self.data_dir, self.source)
            if stream is None
            else stream
        )
        trigger = (
            {"availableNow": True}
            if every_s is None
            else {"processingTime": f"{every_s} seconds"}
        )
        with defaults_applied(
            self.spark, {**local_defaults(self.spark), **self.spark_defaults}
        ):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._take_batch)
                .option("checkpointLocation", self.checkpoint.path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame | None = None) -> None:
        """Process the available input and stop, leaving incomplete windows open for the next start."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow(
        self,
        stop_event: threading.Event,
        stream: DataFrame | None = None,
        duration_s: float = math.inf,
    ) -> None:
        """Trigger a batch every slide until ``stop_event`` is set or ``duration_s`` elapses.

        An in-flight batch gets a grace period to complete.
        """
        query = self.start(stream, every_s=self.settings.slide_s)
        try:
            _wait_until(
                query,
                lambda: stop_event.is_set() or not self.keep_following(query),
                duration_s,
            )
            _wait_until(
                query, lambda: not query.status["isTriggerActive"], _STOP_GRACE_S
            )
        finally:
            query.stop()

    def keep_following(self, query: StreamingQuery) -> bool:
        """Hook for work between batches, polled several times a second by ``follow``. Return False to stop."""
        return True

    def finish(self) -> None:
        """Mark the input as permanently ended and flush pending output. The query must already be stopped."""
        if self._is_within_batch():
            raise RuntimeError(
                f"the job in {self.folder.path} stopped within a batch; let it catch up first"
            )
        self.end_with(FINAL_BATCH)
        with released_afterwards():
            self.flush(FINAL_BATCH)

    def run(self) -> DataFrame:
        """Stream the entire source table through the job, finish it and return the result."""
        self.catch_up()
        self.finish()
        return self.result()

    def end_with(self, batch_id: int) -> None:
        """Mark ``batch_id`` as the job's final batch."""
        (self.folder / f"_last_batch={batch_id}").create()

    def last_batch(self) -> int | None:
        """Return the final batch ID, or None if it has not been set."""
        return min(map(int, self.folder.partition_values("_last_batch")), default=None)

    def _is_within_batch(self) -> bool:
        return self._logged_batch("offsets") != self._logged_batch("commits")

    def _logged_batch(self, log_name: str) -> int:
        """Return the latest batch ID in the checkpoint's 'offsets' (started) or 'commits' (completed) log, or -1."""
        return max(
            (
                int(name)
                for name in (self.checkpoint / log_name).names()
                if name.isdigit()
            ),
            default=-1,
        )

    def _claim_folder(self) -> None:
        """Validate and record the job signature in the output folder.

        Reusing state from a different job, window, lateness or prefix would silently corrupt the output.
        """
        timing = f"{self.settings.window_s}s-by-{self.settings.slide_s}s-late-{self.lateness_s}s"
        signature = f"{self.name}-{timing}-prefix-{self.settings.prefix.encode().hex()}"
        conflicts = set(self.folder.partition_values("_job")) - {signature}
        if conflicts:
            raise ValueError(
                f"{self.folder.path} belongs to {conflicts.pop()}, which cannot continue as {signature}"
            )
        (self.folder / f"_job={signature}").create()

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.last_batch() not in (None, batch_id):
            raise RuntimeError(
                f"the job in {self.folder.path} was finished; new input needs a new output folder"
            )
        with released_afterwards():
            self.process(batch, batch_id)


class WatermarkJob(StreamJob):
    """A job whose ``transform`` ends in an aggregation that emits each group once the watermark passes it."""

    follows_clock = True
    spark_defaults = ROCKSDB_STATE_SETTINGS

    @abstractmethod
    def from_state(self, state: DataFrame) -> DataFrame:
        """Convert the state store's ``key`` and ``value`` columns to the output schema of ``transform``."""

    def flush(self, batch_id: int) -> None:
        if (self.checkpoint / "state").exists():
            self.process(
                self.from_state(
                    self.spark.read.format("statestore").load(self.checkpoint.path)
                ),
                batch_id,
            )


@contextmanager
def shared(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of the block so that multiple outputs share one read of the input."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _wait_until(
    query: StreamingQuery, is_done: Callable[[], bool], timeout_s: float
) -> None:
    """Poll until ``is_done`` is true, the query ends or ``timeout_s`` elapses. Query failures are propagated."""
    deadline = time.monotonic() + timeout_s
    while not query.awaitTermination(_POLL_INTERVAL_S):
        if is_done() or time.monotonic() > deadline:
            return
