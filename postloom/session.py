"""SparkSession setup with the configuration that the jobs are tuned for.

Every job also runs on an externally created session, and none depends on the session time zone.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A class loader per streaming query would recompile the same generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}
_LOCAL_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_STATIC_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_broadcast_override_lock = threading.Lock()
_broadcast_override_counts: Counter[SparkSession] = Counter()
_broadcast_override_cleanups: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("postloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        _apply_local_mode_defaults(spark)
    return spark


def _apply_local_mode_defaults(spark: SparkSession) -> None:
    """Override Spark defaults that slow down streaming in local mode, preserving explicit settings."""
    defaults = {
        # Streaming opens and commits one state store per partition per micro-batch, and the default is 200.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # The default manager spawns a shell command for each local file rename.
        "spark.sql.streaming.checkpointFileManagerClass": _LOCAL_CHECKPOINT_FILES,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A streaming query copies them at startup."""
    with ExitStack() as cleanup:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                cleanup.callback(spark.conf.unset, key)
        yield


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict broadcast joins to those hinted or chosen by AQE from runtime shuffle statistics.

    Static size estimates use compressed file sizes and ignore rows added by generators, so they can be far too low.
    Contexts may overlap across threads; the session's settings are restored when the last one exits.
    """
    with _broadcast_override_lock:
        if not _broadcast_override_counts[spark]:
            cleanup = _broadcast_override_cleanups[spark] = ExitStack()
            threshold = spark.conf.get(_STATIC_BROADCAST_THRESHOLD_KEY)
            explicit_threshold = spark.conf.get(_STATIC_BROADCAST_THRESHOLD_KEY, None)
            cleanup.enter_context(
                default_settings(spark, {_ADAPTIVE_BROADCAST_THRESHOLD_KEY: threshold})
            )
            if explicit_threshold is None:
                cleanup.callback(spark.conf.unset, _STATIC_BROADCAST_THRESHOLD_KEY)
            else:
                cleanup.callback(
                    spark.conf.set, _STATIC_BROADCAST_THRESHOLD_KEY, explicit_threshold
                )
            spark.conf.set(_STATIC_BROADCAST_THRESHOLD_KEY, "-1")
        _broadcast_override_counts[spark] += 1
    try:
        yield
    finally:
        with _broadcast_override_lock:
            _broadcast_override_counts[spark] -= 1
            if not _broadcast_override_counts[spark]:
                del _broadcast_override_counts[spark]
                _broadcast_override_cleanups.pop(spark).close()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
