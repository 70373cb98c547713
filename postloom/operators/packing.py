"""Delta and varint encoding of posting lists, which shrinks lists shuffled to many tasks to a few bytes per entry.

``gaps`` holds each item ID's delta from the previous one, shifted left by a flag bit that is set if it is in any hub.
``hubs`` holds the hub bitmasks of the flagged items only. Both are varints: seven bits per byte, lowest bits first.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_AT_ONCE = 1 << 18
# Set on every byte of a varint except the last.
_CONTINUATION_BIT = 0x80


def packed_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode lists as ``key``, ``gaps`` and ``hubs``. ``item`` arrays must be non-empty, non-negative and ascending."""
    for batch in batches:
        chunk_ids = (
            batch["item"].value_lengths().to_numpy().cumsum() // _ENTRIES_AT_ONCE
        )
        for row_indices in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            yield _pack_lists(batch.take(row_indices))


def unpack_lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed lists into flat arrays of item IDs and hub bitmasks, plus the length of each list."""
    gaps, lengths = _decode_varints(table["gaps"])
    hub_masks = np.zeros(len(gaps), np.int64)
    hub_masks[gaps & 1 == 1] = _decode_varints(table["hubs"])[0]
    prefix_sums = np.append(0, gaps >> 1).cumsum()
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[lengths.cumsum() - lengths], lengths),
        hub_masks,
        lengths,
    )


def _pack_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
    items, masks = (
        batch[name].flatten().to_numpy().astype(np.int64) for name in ("item", "hubs")
    )
    offsets = np.append(0, batch["item"].value_lengths().to_numpy().cumsum())
    gaps = np.diff(items, prepend=0)
    mask_idx = np.flatnonzero(masks)
    gaps[offsets[:-1]] = items[offsets[:-1]]
    columns = _encode_varints(gaps << 1 | (masks != 0), offsets), _encode_varints(
        masks[mask_idx], np.searchsorted(mask_idx, offsets)
    )
    return pa.record_batch([batch["key"], *columns], ["key", "gaps", "hubs"])


def _encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode ``numbers`` into a binary array with one row per pair of consecutive ``offsets``."""
    numbers = numbers.view(np.uint64)
    widths = (
        np.searchsorted(1 << np.arange(7, 64, 7, dtype=np.uint64), numbers, "right") + 1
    )
    starts = np.append(0, widths.cumsum())
    shifts = 7 * (np.arange(starts[-1]) - np.repeat(starts[:-1], widths))
    data = (np.repeat(numbers, widths) >> shifts.view(np.uint64)).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    data[starts[1:] - 1] ^= _CONTINUATION_BIT
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_varints(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_encode_varints`` into a flat array of numbers and the count per row."""
    data = np.frombuffer(b"".join(rows.to_pylist()), np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    numbers = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for offset in range(1, widths.max(initial=0)):
        incomplete = np.flatnonzero(widths > offset)
        numbers[incomplete] = (
            numbers[incomplete] << 7
            | data[ends[incomplete] - offset] ^ _CONTINUATION_BIT
        )
    return numbers, np.diff(
        np.searchsorted(ends, pc.binary_length(rows).to_numpy().cumsum()), prepend=0
    )
