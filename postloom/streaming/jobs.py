"""Streaming job lifecycle helpers and shared ``foreachBatch`` sinks."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postloom.session import default_settings
from postloom.storage.scratch import materialize_and_measure, scratch_scope
from postloom.storage.tables import BatchTable

# Use RocksDB to keep state on disk instead of on the heap, unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
TRIGGER_SECONDS = 2.0
_POLL_SECONDS = 0.05
_GRACE_SECONDS = 60


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming query, with a ``read`` callable that returns its current result.

    The checkpoint is stored inside the output ``folder``, so a job with the same folder always
    resumes and the checkpoint stays in sync with the output.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(
        self, until_drained: bool = False, trigger_seconds: float = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start the query. The ``trigger_seconds`` interval limits the number of batches committed per day."""
        trigger = (
            {"availableNow": True}
            if until_drained
            else {"processingTime": f"{trigger_seconds:f} seconds"}
        )
        with default_settings(self.spark, _STATE_STORE_CONF):
            return (
                self.writer.option(
                    "checkpointLocation", get_checkpoint_path(self.folder)
                )
                .trigger(**trigger)
                .start()
            )

    def run(self, seconds: float | None = None) -> DataFrame:
        """Run for ``seconds``, or until all available input is processed if None, and return the result."""
        with stopping(self.start(until_drained=seconds is None)) as query:
            if seconds is None:
                query.awaitTermination()
            else:
                supervise_queries([query], seconds)
        return self.read()


def get_checkpoint_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/_checkpoint"


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def supervise_queries(queries: Sequence[StreamingQuery], seconds: float) -> None:
    """Monitor the queries for ``seconds``, then wait for in-flight batches. Raise the first failure immediately."""
    deadline = time.monotonic() + seconds
    while time.monotonic() < deadline:
        for query in queries:
            if query.awaitTermination(_POLL_SECONDS):
                return
    for query in queries:
        last_batch_id = _get_last_batch_id(query)
        while (
            time.monotonic() < deadline + _GRACE_SECONDS
            and not query.awaitTermination(_POLL_SECONDS)
        ):
            if (
                query.status["message"].startswith("Waiting")
                or _get_last_batch_id(query) != last_batch_id
            ):
                break


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None


def create_foreach_batch_job(
    stream: DataFrame,
    table: BatchTable,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that calls ``process_batch`` with each micro-batch and its batch ID.

    The last write in ``process_batch`` must commit that batch to ``table``. Spark replays interrupted
    batches, so the call is skipped for those already committed, which gives exactly-once semantics.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.loads(batch_id):
            # The batch must still be consumed so that the query's state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_if_uncommitted
    )
    return StreamJob(stream.sparkSession, writer, table.path, read_result)


def create_incremental_merge_job(
    stream: DataFrame,
    output_dir: str,
    schema: str,
    *,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    time_column: str,
    open_for_us: int,
    reported: str = "true",
    output_mode: str = "append",
) -> StreamJob:
    """Create a job whose results can be read before they are final, which append mode does not support.

    ``summarize`` converts a batch to rows of ``schema``, and ``merge`` combines them with the rows that
    are still open. A row closes once the maximum ``time_column`` is at least ``open_for_us`` past its own.
    It is then stored permanently if it matches the ``reported`` predicate. Late data is written to the
    ``late`` table under ``output_dir``. Only open rows are carried forward, so each batch reads only the
    previous batch's output.
    """
    table = BatchTable(
        stream.sparkSession,
        output_dir,
        f"{schema}, is_open boolean",
        partition_by=["is_open"],
    )
    late_table = BatchTable(stream.sparkSession, f"{output_dir}/late", schema)
    event_time_us = F.unix_micros(time_column)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_rows = table.read_load(batch_id - 1).filter("is_open").drop("is_open")
        new_rows = summarize(batch_df)
        max_event_time_us = (
            open_rows.agg(F.max(event_time_us)).first()[0] if batch_id else None
        )
        if max_event_time_us is not None:
            is_on_time = event_time_us > max_event_time_us - open_for_us
            new_rows, metrics = materialize_and_measure(
                new_rows, n_late=F.count_if(~is_on_time)
            )
            if metrics["n_late"]:
                late_table.commit(batch_id, new_rows.filter(~is_on_time))
            new_rows = new_rows.filter(is_on_time)
        merged, metrics = materialize_and_measure(
            merge(new_rows.unionByName(open_rows)), clock=F.max(event_time_us)
        )
        merged = merged.withColumn(
            "is_open", event_time_us > (metrics["clock"] or 0) - open_for_us
        )
        table.commit(batch_id, merged.filter(f"is_open OR ({reported})"))

    def read_result() -> DataFrame:
        batches = table.loads()
        closed_rows = table.read(batches).filter("NOT is_open")
        open_rows = table.read(batches[-1:]).filter("is_open")
        return closed_rows.unionByName(open_rows.filter(reported)).drop("is_open")

    return create_foreach_batch_job(
        stream, table, process_batch, read_result, output_mode
    )
