"""Applies a text function that needs lookups in stored hash tables of any size.

The function is a generator. At each step it yields one array of hashes per table in that step and receives
their counts. Small tables are memory-mapped by every task and queried locally. For tables too large for one
executor, the hashes are shuffled to the task that maps their shard and the responses are shuffled back.
In that case the generator is replayed from the start each round, advancing one more step each time.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Generator, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom.llm.arrays import to_list_array, lengths_to_offsets, mark_run_starts
from postloom.llm.documents import split_batches
from postloom.llm.hash_arrays import (
    MAX_MAPPED_SHARDS,
    ShardedHashTable,
    unique_with_inverse,
)
from postloom.session import default_settings
from postloom.storage.scratch import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    materialize,
    materialize_and_measure,
    scratch_path,
    scratch_scope,
    write_table,
)

LookupGenerator = Generator[list[np.ndarray], list[np.ndarray], Any]
LookupFunction = Callable[[np.ndarray], np.ndarray]
_MESSAGE_SCHEMA = (
    "piece bigint, step bigint, place bigint, shard bigint, values array<bigint>"
)


def run_lookup_steps(
    generator: LookupGenerator, steps: Sequence[Sequence[LookupFunction]]
) -> Any:
    """Advance the generator through ``steps``. Return its result, or the next step's hashes if it is unfinished."""
    try:
        requests = next(generator)
        for lookup_fns in steps:
            requests = generator.send(
                [
                    lookup_fn(hashes)
                    for lookup_fn, hashes in zip(lookup_fns, requests, strict=True)
                ]
            )
    except StopIteration as stop:
        return stop.value
    return requests


def map_with_lookups(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], LookupGenerator],
    steps: Sequence[Sequence[ShardedHashTable]],
    schema: StructType,
    chunk_bytes: int,
    max_mapped_shards: int = MAX_MAPPED_SHARDS,
    n_waves: int = 1,
) -> DataFrame:
    """Apply ``function`` to chunks of about ``chunk_bytes`` of ``text`` and return the combined output.

    Lookups use a shuffle if any table has more than ``max_mapped_shards`` shards, with identical results.
    The hashes are larger than the source texts. If the output is small, ``n_waves`` divides their peak disk usage.
    """

    def map_with_local_lookups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        readers = [[table.reader() for table in tables] for tables in steps]
        for chunk in split_batches(batches, chunk_bytes):
            yield run_lookup_steps(function(chunk), readers)

    if max(table.n_shards for tables in steps for table in tables) <= max_mapped_shards:
        return df.mapInArrow(map_with_local_lookups, schema)
    # Materialize so that every step and task retry sees the same chunks.
    packed = _pack_batches(df, chunk_bytes).withColumn(
        "wave", F.spark_partition_id() % n_waves
    )
    chunks, metrics = materialize_and_measure(packed, waves=F.collect_set("wave"))
    if len(metrics["waves"]) < 2:
        return _map_with_shuffled_lookups(chunks, function, steps, schema)
    results = []
    for wave in metrics["waves"]:
        path = scratch_path(df.sparkSession, "wave")
        wave_chunks = chunks.where(F.col("wave") == wave)
        with scratch_scope(df.sparkSession), default_settings(
            df.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF
        ):
            results.append(
                write_table(
                    _map_with_shuffled_lookups(wave_chunks, function, steps, schema),
                    path,
                )
            )
    return functools.reduce(DataFrame.union, results)


def _pack_batches(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Serialize each chunk into one compressed Arrow IPC row with a unique ``piece`` ID."""

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(chunk)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_chunks, "rows binary").withColumn(
        "piece", F.monotonically_increasing_id()
    )


def _map_with_shuffled_lookups(
    chunks: DataFrame,
    function: Callable[[pa.RecordBatch], LookupGenerator],
    steps: Sequence[Sequence[ShardedHashTable]],
    schema: StructType,
) -> DataFrame:
    """Run lookups via a shuffle. Each chunk sends one request of distinct hashes per shard to avoid hot-key skew."""
    arrow_schema = to_arrow_schema(schema)

    def replay_steps(n_steps: int, chunk: pa.Table, replies: pa.Table) -> Any:
        resolved_steps = [
            [
                functools.partial(
                    _gather_responses, replies, step, table_idx, table.width
                )
                for table_idx, table in enumerate(tables)
            ]
            for step, tables in enumerate(steps[:n_steps])
        ]
        return run_lookup_steps(
            function(pa.ipc.open_stream(chunk["rows"][0].as_py()).read_next_batch()),
            resolved_steps,
        )

    def make_request_builder(step: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def build_requests(chunk: pa.Table, replies: pa.Table) -> pa.Table:
            requests = []
            for table_idx, (table, hashes) in enumerate(
                zip(steps[step], replay_steps(step, chunk, replies), strict=True)
            ):
                distinct_hashes = unique_with_inverse(hashes)[0]
                shard_starts = np.flatnonzero(
                    mark_run_starts(shards := table.shards_of(distinct_hashes))
                )
                routing_keys = {
                    "piece": chunk["piece"][0].as_py(),
                    "step": step,
                    "place": table_idx,
                    "shard": shards[shard_starts],
                }
                columns = {
                    name: np.full(len(shard_starts), value)
                    for name, value in routing_keys.items()
                }
                values = to_list_array(
                    distinct_hashes.view(np.int64),
                    np.append(shard_starts, len(distinct_hashes)),
                )
                requests.append(pa.table(columns | {"values": values}))
            return pa.concat_tables(requests)

        return build_requests

    def compute_result(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        return pa.table(replay_steps(len(steps), chunk, replies)).cast(arrow_schema)

    replies = chunks.sparkSession.createDataFrame([], _MESSAGE_SCHEMA).limit(0)
    with default_settings(chunks.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
        for step, tables in enumerate(steps):
            cogrouped = chunks.groupBy("piece").cogroup(replies.groupBy("piece"))
            requests = cogrouped.applyInArrow(
                make_request_builder(step), _MESSAGE_SCHEMA
            )
            by_shard = requests.repartition("place", "shard").sortWithinPartitions(
                "place", "shard"
            )
            replies = replies.union(
                materialize(
                    by_shard.mapInArrow(
                        functools.partial(_serve_lookup_requests, tables),
                        _MESSAGE_SCHEMA,
                    )
                )
            )
    return (
        chunks.groupBy("piece")
        .cogroup(replies.groupBy("piece"))
        .applyInArrow(compute_result, schema)
    )


def _serve_lookup_requests(
    tables: Sequence[ShardedHashTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the hashes in shard-sorted requests with their table rows, keeping one shard open at a time."""
    open_shard = functools.lru_cache(1)(
        lambda place, shard: tables[place].open(shard, keep_copy=False)
    )
    for batch in batches:
        table_indices = batch["place"].to_numpy()
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(
            [
                *np.flatnonzero(
                    mark_run_starts(table_indices) | mark_run_starts(shards)
                ).tolist(),
                len(batch),
            ]
        ):
            requests = batch[start:end]
            table = tables[table_indices[start]]
            hashes = requests["values"].flatten().to_numpy().view(np.uint64)
            results = np.zeros((len(hashes), table.width), np.int64)
            present, rows = open_shard(table_indices[start], shards[start]).find(
                hashes << np.uint64(table.shard_bits)
            )
            results[present] = rows
            offsets = (
                lengths_to_offsets(requests["values"].value_lengths().to_numpy())
                * table.width
            )
            yield requests.drop_columns("values").append_column(
                "values", to_list_array(results.ravel(), offsets)
            )


def _gather_responses(
    replies: pa.Table, step: int, place: int, width: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the values for ``hashes``. Sorted by shard, replies hold one row per distinct hash in ascending order."""
    reply_indices = np.flatnonzero(
        (replies["step"].to_numpy() == step) & (replies["place"].to_numpy() == place)
    )
    values = (
        replies["values"]
        .take(reply_indices[np.argsort(replies["shard"].to_numpy()[reply_indices])])
        .combine_chunks()
        .flatten()
    )
    return (
        values.to_numpy()
        .reshape(-1, width)
        .take(unique_with_inverse(hashes)[1], axis=0)
        .T
    )
