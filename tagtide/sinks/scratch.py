"""Working space inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tagtide.folders import Folder
from tagtide.session import defaults_applied, is_local

# Shuffle files are not read again once a result is materialized, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar("stored_in_scope", default=None)


def job_folder(spark: SparkSession, output_dir: str | None, label: str) -> Folder:
    """Return ``output_dir`` if given, otherwise a unique directory under the shared scratch root."""
    return Folder(
        spark, output_dir or f"{_shared_root(spark)}/tagtide-{label}-{uuid.uuid4().hex}"
    )


def store(frame: DataFrame, replacing: Iterable[DataFrame] = ()) -> DataFrame:
    """Materialize ``frame`` as a scratch table, then release the scratch tables in ``replacing``.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size statistics, so
    the table is broadcast in a join only when it is small. It is retained until released or the application exits.
    """
    spark = frame.sparkSession
    folder = job_folder(spark, None, "step")
    with defaults_applied(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(folder.path)
    folder.remove_at_exit()
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    if (scope := _SCOPE.get()) is not None:
        scope.append(materialized_df)
    release(*replacing)
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete scratch tables returned by ``store``, which must not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if folder := _FOLDERS.pop(frame, None):
            folder.remove()


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, release every scratch table that the current thread materialized inside the block."""
    materialized_dfs: list[DataFrame] = []
    token = _SCOPE.set(materialized_dfs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        release(*materialized_dfs)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return spark.sparkContext.getCheckpointDir()
