"""SparkSession creation and default configuration for the jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A stream runs the same plans in every micro-batch. These two settings let it reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SETTINGS_LOCK = threading.Lock()
# Number of active contexts using each temporarily applied default, keyed by session ID and config key.
_SETTING_REF_COUNTS: Counter[tuple[int, str]] = Counter()


def build_session(
    app_name: str = "tagtide", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings.

    ``config`` overrides any of them, and the cluster configuration overrides the SQL defaults.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(config or {})})
        .getOrCreate()
    )
    _apply_missing_defaults(spark, {**SQL_DEFAULTS, **local_defaults(spark)})
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all executors share this machine and its disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle partition default for local mode, or an empty dict on a cluster.

    Every state partition commits files in every micro-batch, so Spark's default of 200 is too many for one machine.
    """
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys, unsetting each when the last context using it exits."""
    with _SETTINGS_LOCK:
        acquired_keys = {
            key for key in defaults if _SETTING_REF_COUNTS[id(spark), key]
        }.union(_apply_missing_defaults(spark, defaults))
        _SETTING_REF_COUNTS.update((id(spark), key) for key in acquired_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[id(spark), key] -= 1
                if not _SETTING_REF_COUNTS[id(spark), key]:
                    del _SETTING_REF_COUNTS[id(spark), key]
                    spark.conf.unset(key)


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
