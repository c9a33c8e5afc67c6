"""Output tables with idempotent writes, keyed by batch ID.

Each batch is written to a hidden staging directory and then renamed to ``batch=<id>``, unless the target exists.
Readers never see a partial batch, and replaying a batch after a failure has no effect. Like Spark's own streaming
checkpoints, this relies on the file system's atomic rename.
"""

import datetime
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tagtide.folders import Folder
from tagtide.functions.clock import utc_date


class _Table:
    def __init__(
        self, folder: Folder, schema: str, file_format: str = "parquet"
    ) -> None:
        self.folder = folder.create()
        self._schema = StructType.fromDDL(schema)
        self._format = file_format

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.read_paths([self.folder.path])

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given directories using this table's schema."""
        return read_folders(self.folder.spark, paths, self._schema, self._format)

    def _stage(self, df: DataFrame, partition_by: str | None = None) -> Folder:
        staging = self.folder / f"_staging-{uuid.uuid4().hex}"
        try:
            df.select(self._schema.names).write.save(
                staging.path, self._format, partitionBy=partition_by
            )
        except Exception:
            staging.remove()
            raise
        return staging


class BatchTable(_Table):
    """A table partitioned as ``batch=<id>``."""

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch. Return True if it was new, or False if it already existed.

        A replayed batch is still computed, because stateful streaming operators commit only when their output is read.
        """
        staging = self._stage(df)
        target = self.batch_folder(batch_id)
        if target.exists():
            staging.remove()
            return False
        staging.move_to(target)
        return True

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` under the next batch ID and return the batch read back from storage."""
        batch_id = max(self.batch_ids(), default=-1) + 1
        self.write(df, batch_id)
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read_paths([self.batch_folder(batch_id).path])

    def batch_ids(self) -> list[int]:
        return _list_batch_ids(self.folder)

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"


class DatedTable(_Table):
    """A table partitioned as ``date=<UTC date of time_col>/batch=<id>``, for date-based reads and retention."""

    def __init__(self, folder: Folder, schema: str, time_col: str) -> None:
        super().__init__(folder, f"{schema}, date date")
        self._time = time_col

    def write(self, df: DataFrame, batch_id: int, regroup: bool = False) -> None:
        """Write a batch to its date partitions, skipping those that already contain it.

        After a shuffle, every task holds a few rows of every date; ``regroup`` rebalances by date to avoid small files.
        """
        dated_df = df.withColumn("date", utc_date(self._time))
        staging = self._stage(
            dated_df.hint("rebalance", "date") if regroup else dated_df, "date"
        )
        for partition in _list_date_partitions(staging):
            target = (self.folder / partition).create() / f"batch={batch_id}"
            if not target.exists():
                (staging / partition).move_to(target)
        staging.remove()

    def replace_dates(
        self,
        df: DataFrame,
        regroup: bool = False,
        within: tuple[datetime.date, datetime.date] | None = None,
    ) -> None:
        """Logically overwrite the date partitions in ``df`` and empty any others in the inclusive range ``within``.

        All remaining partitions are unchanged, and no existing files are deleted.
        """
        latest_batches = self._newest_batches()
        batch_id = max(latest_batches.values(), default=-1) + 1
        self.write(df, batch_id, regroup)
        for partition in latest_batches:
            if within and f"date={within[0]}" <= partition <= f"date={within[1]}":
                (self.folder / partition / f"batch={batch_id}").create()

    def read_current(self) -> DataFrame:
        """Read the latest batch of each date partition, which is the current snapshot after ``replace_dates``."""
        paths = [
            f"{self.folder.path}/{date}/batch={batch_id}"
            for date, batch_id in self._newest_batches().items()
        ]
        return self.read_paths(paths).drop("date")

    def _newest_batches(self) -> dict[str, int]:
        batches = {
            date: _list_batch_ids(self.folder / date)
            for date in _list_date_partitions(self.folder)
        }
        return {date: ids[-1] for date, ids in batches.items() if ids}


def read_folders(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read directories that share a schema. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return (
            spark.range(0)
            .select(
                [lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
            .limit(0)
        )
    return (
        spark.read.schema(schema).format(file_format).load(paths).select(schema.names)
    )


def write_all(
    outputs: Mapping[BatchTable | DatedTable, DataFrame], batch_id: int
) -> None:
    """Write one batch to several tables concurrently to reduce latency for small batches."""
    with ThreadPoolExecutor(len(outputs)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(table.write), df, batch_id
            )
            for table, df in outputs.items()
        ]
    for future in futures:
        future.result()


def _list_date_partitions(folder: Folder) -> list[str]:
    return [f"date={value}" for value in folder.partition_values("date")]


def _list_batch_ids(folder: Folder) -> list[int]:
    return sorted(int(value) for value in folder.partition_values("batch"))
