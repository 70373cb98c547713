"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet. That cuts the lineage of iterative jobs and survives the loss of any
executor. It also tells Spark their true size, so it broadcasts one only if it really is small.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postloom.session import default_settings
from postloom.storage.files import TempFolder

# Delete a job's shuffle files as soon as it ends, instead of waiting for garbage collection.
EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task falls back to sorting by partition value once this many writers are open. Two values stay below the limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_application_folders: dict[str, TempFolder] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[TempFolder | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return "file://" + tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _create_temp_folder(spark: SparkSession) -> TempFolder:
    return TempFolder(spark, f"{_get_scratch_root(spark)}/postloom-{uuid.uuid4().hex}")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application ends."""
    temp_dir = _scope_folder.get()
    if temp_dir is None:
        app_id = spark.sparkContext.applicationId
        with _application_lock:
            if app_id not in _application_folders:
                _application_folders[app_id] = _create_temp_folder(spark)
            temp_dir = _application_folders[app_id]
    return f"{temp_dir.path}/{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so that long-running streams do not accumulate it."""
    temp_dir = _create_temp_folder(spark)
    token = _scope_folder.set(temp_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_dir.remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write rows to a scratch table and return that table."""
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


def materialize_partitioned(rows: DataFrame, flag_col: str) -> DataFrame:
    """Materialize rows partitioned by a boolean column, so that filters on it use partition pruning."""
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, "table")
    with default_settings(spark, _CONCURRENT_WRITERS_CONF):
        rows.write.partitionBy(flag_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and observe aggregate metrics during the write, e.g. for a convergence check.

    Spark does not allow ``DISTINCT`` aggregates in observed metrics.
    """
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get
