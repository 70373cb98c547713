"""Test that hash table lookups return the stored rows, or zeros for missing keys."""

from __future__ import annotations

import numpy as np
import pytest

from postloom.llm.arrays import sort_with_indices
from postloom.llm.hash_arrays import ShardedHashTable


@pytest.mark.parametrize(
    ("size", "usual_share"),
    [(0, 1), (1, 1), (3, 0), (50_000, 1), (50_000, 0.9), (50_000, 0)],
)
def test_rows_round_trip_exactly(tmp_path, size, usual_share):
    rng = np.random.default_rng(size)
    table = ShardedHashTable(tmp_path.as_uri(), shard_bits=2, width=2)
    hashes, missing_hashes = np.sort(
        rng.integers(2**64, size=(2, size), dtype=np.uint64)
    )
    columns = np.where(
        rng.random(size) < usual_share, 1, rng.integers(2**40, size=(2, size))
    )
    bounds = table.shard_bounds(hashes)
    for shard_id in range(table.n_shards):
        shard_slice = slice(bounds[shard_id], bounds[shard_id + 1])
        table.write(shard_id, hashes[shard_slice], columns[:, shard_slice])
    assert (
        np.array_equal(table.reader()(hashes[::-1]), columns[:, ::-1])
        and not table.reader()(missing_hashes).any()
    )
    assert (
        sum(table.open(shard_id).uses.sum() for shard_id in range(table.n_shards))
        == size
    )


@pytest.mark.parametrize("highest", [50, 2**20, 2**64])
def test_sorts_hashes_that_differ_only_in_low_bits(highest):
    hashes = np.random.default_rng(1).integers(highest, size=5_000, dtype=np.uint64)
    sorted_hashes, indices = sort_with_indices(hashes)
    assert np.array_equal(sorted_hashes, np.sort(hashes)) and np.array_equal(
        indices, np.argsort(hashes, kind="stable")
    )


def test_translates_hadoop_uri_schemes_for_arrow():
    assert (
        ShardedHashTable("s3a://made-up-bucket/model", 1, 1).shard_uri(0)
        == "s3://made-up-bucket/model/0"
    )
    assert (
        ShardedHashTable("hdfs://made-up-host:8020/model", 1, 1).shard_uri(1)
        == "hdfs://made-up-host:8020/model/1"
    )
