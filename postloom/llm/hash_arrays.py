"""Sharded hash tables that map hashes to rows of counts, stored as sorted arrays in memory-mapped files.

Tables are sharded by the leading bits of the hash, and each shard dictionary-encodes its rows. Most hashes
share the same row, that of a key seen once. These take four bytes each: the next leading bits select a
bucket, and only the following 32 bits are stored. All other hashes are stored in full, along with their
row index. All workers on a machine share the mapped pages.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles

from postloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    sort_with_indices,
)
from postloom.llm.words import combine_hashes, mix_hashes

# Largest table, in shards, that every executor may memory-map in full (about 1 GB).
MAX_MAPPED_SHARDS = 256
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# The most common row is estimated from a sample; a wrong estimate only costs space.
_SAMPLING_STEP = 64
_CACHE_CHUNK_ROWS = 8192


class HashShard(NamedTuple):
    """One shard of a hash table.

    ``rows`` holds the distinct rows and ``uses`` their frequencies. Hashes that map to the first row are
    stored as 32-bit ``tails`` grouped by ``buckets``; the other ``hashes`` have their row index in ``codes``.
    """

    rows: np.ndarray
    uses: np.ndarray
    buckets: np.ndarray
    tails: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, sorted_hashes: np.ndarray, columns: np.ndarray) -> HashShard:
        row_hashes = hash_rows(columns)
        sampled, counts = np.unique(row_hashes[::_SAMPLING_STEP], return_counts=True)
        is_common = row_hashes == (sampled[counts.argmax()] if len(sampled) else 0)
        common_indices = np.flatnonzero(is_common)
        other_indices = np.flatnonzero(~is_common)
        _, first_indices, codes, frequencies = np.unique(
            row_hashes[other_indices], True, True, True
        )
        n_buckets = 2 << max(0, len(common_indices).bit_length() - 5)
        bucket_ids, tails = _split_hashes(sorted_hashes[common_indices], n_buckets)
        return cls(
            rows=columns[
                :, np.append(common_indices[:1], other_indices[first_indices])
            ].T,
            uses=np.append(len(common_indices), frequencies)[: len(sorted_hashes)],
            buckets=lengths_to_offsets(
                np.bincount(bucket_ids, minlength=n_buckets)
            ).astype(np.uint32),
            tails=tails,
            hashes=sorted_hashes[other_indices],
            codes=(codes + 1).astype(np.min_scalar_type(len(frequencies))),
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in this shard, and their rows."""
        codes = np.full(len(hashes), -1)
        if len(self.tails):
            bucket_ids, tails = _split_hashes(hashes, len(self.buckets) - 1)
            positions = self.buckets[bucket_ids].astype(np.int64)
            ends = self.buckets[bucket_ids + 1]
            for bit in reversed(range(int((ends - positions).max()).bit_length())):
                probe = positions + (1 << bit)
                positions = np.where(
                    (probe < ends) & (self.tails.take(probe, mode="clip") <= tails),
                    probe,
                    positions,
                )
            codes[
                (positions < ends) & (self.tails.take(positions, mode="clip") == tails)
            ] = 0
        if len(self.hashes):
            positions = np.minimum(
                np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
            )
            full_matches = np.flatnonzero(self.hashes[positions] == hashes)
            codes[full_matches] = self.codes[positions[full_matches]]
        found_indices = np.flatnonzero(codes >= 0)
        return found_indices, self.rows.take(codes[found_indices], axis=0)


def _split_hashes(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket id (its leading bits) and a tail (the next 32 bits)."""
    leading_bits = hashes >> np.uint64(33 - n_buckets.bit_length())
    return (leading_bits >> np.uint64(32)).view(np.int64), leading_bits.astype(
        np.uint32
    )


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Hash each row of an integer table, given as a matrix of columns."""
    hashes = np.empty(columns.shape[1], np.uint64)
    for start in range(0, len(hashes), _CACHE_CHUNK_ROWS):
        chunk = slice(start, start + _CACHE_CHUNK_ROWS)
        hashes[chunk] = combine_hashes(*mix_hashes(columns[:, chunk].astype(np.uint64)))
    return hashes


@dataclass(frozen=True)
class ShardedHashTable:
    """A table of ``width`` counts per hash, stored as ``2 ** shard_bits`` files under the URI ``folder``."""

    folder: str
    shard_bits: int
    width: int

    @property
    def n_shards(self) -> int:
        return 1 << self.shard_bits

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.shard_bits)).view(np.int64)

    def shard_bounds(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the offsets of the shard boundaries in ``sorted_hashes``."""
        return np.searchsorted(
            self.shards_of(sorted_hashes), np.arange(self.n_shards + 1)
        )

    def shard_uri(self, shard_id: int) -> str:
        """Return the URI of a shard in the form Arrow file systems accept."""
        scheme, _, location = self.folder.partition(":")
        return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}/{shard_id}"

    def write(
        self, shard_id: int, sorted_hashes: np.ndarray, columns: np.ndarray
    ) -> None:
        """Write one shard atomically. The write is idempotent: a retried task produces the same bytes."""
        shard = HashShard.of(sorted_hashes << np.uint64(self.shard_bits), columns)
        batch = pa.record_batch(
            [to_list_array(array.ravel(), [0, array.size]) for array in shard],
            HashShard._fields,
        )
        file_system, path = fs.FileSystem.from_uri(self.shard_uri(shard_id))
        file_system.create_dir(os.path.dirname(path))
        with file_system.open_output_stream(
            temp_path := f"{path}.{uuid.uuid4().hex}"
        ) as file:
            with pa.ipc.new_file(file, batch.schema) as writer:
                writer.write(batch)
        file_system.move(temp_path, path)

    def open(self, shard_id: int, keep_copy: bool = True) -> HashShard:
        """Memory-map a shard. If ``keep_copy`` is false, read a remote shard into memory without a local copy."""
        file_system, path = fs.FileSystem.from_uri(self.shard_uri(shard_id))
        can_map = keep_copy or isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(ensure_local_file(file_system, path))
            if can_map
            else file_system.open_input_file(path)
        ) as file:
            batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
        rows, *other_fields = (column.values.to_numpy() for column in batch.columns)
        return HashShard(rows.reshape(-1, self.width), *other_fields)

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up the count columns for an array of hashes. Missing hashes get zeros."""
        open_cached = functools.lru_cache(MAX_MAPPED_SHARDS)(self.open)

        def look_up(hashes: np.ndarray) -> np.ndarray:
            unique_hashes, inverse = unique_with_inverse(hashes)
            counts = np.zeros((len(unique_hashes), self.width), np.int64)
            bounds = self.shard_bounds(unique_hashes)
            shard_keys = unique_hashes << np.uint64(self.shard_bits)
            for shard_id in np.flatnonzero(np.diff(bounds)).tolist():
                found_indices, rows = open_cached(shard_id).find(
                    shard_keys[bounds[shard_id] : bounds[shard_id + 1]]
                )
                counts[bounds[shard_id] + found_indices] = rows
            return counts.take(inverse, axis=0).T

        return look_up


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the index of each input hash among them."""
    sorted_hashes, sort_indices = sort_with_indices(hashes)
    is_run_start = mark_run_starts(sorted_hashes)
    inverse = np.empty_like(sort_indices)
    inverse[sort_indices] = is_run_start.cumsum() - 1
    return sorted_hashes[is_run_start], inverse


def ensure_local_file(file_system: fs.FileSystem, path: str) -> str:
    """Return a local path to memory-map. A remote file is downloaded once to the executor's SparkFiles directory."""
    if isinstance(file_system, fs.LocalFileSystem):
        return path
    local_path = os.path.join(
        SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(path.encode())
    )
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(
            path,
            temp_path,
            source_filesystem=file_system,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(temp_path, local_path)
    return local_path
