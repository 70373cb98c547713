"""Distributed aggregation of counts by key, for cases where one row per key would cost more than the counting.

Each task pre-aggregates its counts and sends one compressed block of keys and counts to each hash table shard.
A hot key is therefore shuffled once per block, and shards stay balanced regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import mark_run_starts, sort_with_indices
from postloom.llm.hash_arrays import ShardedHashTable, hash_rows

BLOCK_SCHEMA = "shard bigint, block binary"


class KeyCounts(NamedTuple):
    """Distinct ``keys`` and their ``counts``, stored as columnar matrices and sorted by ``hashes``."""

    hashes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, counts: Sequence[np.ndarray]) -> KeyCounts:
        hashes, order = sort_with_indices(hash_rows(keys))
        run_ends = np.flatnonzero(np.roll(mark_run_starts(hashes), -1))
        sums = [
            np.diff(column.take(order).cumsum(dtype=np.int64).take(run_ends), prepend=0)
            for column in counts
        ]
        return cls(
            hashes.take(run_ends),
            keys.take(order.take(run_ends), axis=1),
            np.array(sums),
        )

    def blocks(self, table: ShardedHashTable) -> pa.RecordBatch:
        """Serialize to compressed per-shard blocks. Columns are split into byte planes, omitting unused high bytes."""
        columns = [
            np.ascontiguousarray(column, "<i8") for column in (*self.keys, *self.counts)
        ]
        widths = [
            -(-int(column.view("<u8").max(initial=1)).bit_length() // 8)
            for column in columns
        ]
        planes = [
            column.view(np.uint8)[byte::8].copy()
            for column, width in zip(columns, widths, strict=True)
            for byte in range(width)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        bounds = table.shard_bounds(self.hashes)
        shards = np.flatnonzero(np.diff(bounds))
        blocks = []
        for start, end in zip(bounds[shards], bounds[shards + 1], strict=True):
            stream = compressor.compressobj(size=int(end - start) * len(planes))
            compressed = [
                stream.compress(plane[start:end])
                + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for plane in planes
            ]
            blocks.append(b"".join([bytes(widths), *compressed, stream.flush()]))
        return pa.record_batch(
            {"shard": shards, "block": pa.array(blocks, pa.binary())}
        )


def reduce_shards(
    blocks_df: DataFrame,
    table: ShardedHashTable,
    n_keys: int,
    n_counts: int,
    finalize: Callable[[int, KeyCounts], pa.RecordBatch | None],
) -> DataFrame:
    """Call ``finalize`` with the summed counts of every shard, including empty ones. It may return output blocks."""

    def reduce_shard(group: pa.Table) -> pa.Table:
        parts = [
            _unpack_block(block, n_keys + n_counts)
            for block in group["block"].drop_null().to_pylist()
        ]
        columns = np.hstack([np.zeros((n_keys + n_counts, 0), np.int64), *parts])
        del parts
        output_blocks = finalize(
            group["shard"][0].as_py(),
            KeyCounts.summed(columns[:n_keys], columns[n_keys:]),
        )
        return group[:0] if output_blocks is None else pa.table(output_blocks)

    all_shards_df = blocks_df.sparkSession.range(
        table.n_shards, numPartitions=1
    ).withColumn("block", F.lit(None))
    return (
        blocks_df.union(all_shards_df)
        .groupBy("shard")
        .applyInArrow(reduce_shard, BLOCK_SCHEMA)
    )


def _unpack_block(block: bytes, n_columns: int) -> np.ndarray:
    widths = block[:n_columns]
    planes = np.frombuffer(zstandard.decompress(block[n_columns:]), np.uint8).reshape(
        sum(widths), -1
    )
    value_bytes = np.zeros((n_columns, planes.shape[1], 8), np.uint8)
    plane_positions = [
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    ]
    for (column, byte), plane in zip(plane_positions, planes, strict=True):
        value_bytes[column, :, byte] = plane
    return value_bytes.view("<i8")[:, :, 0]
