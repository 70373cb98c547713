"""Count the items in each probe's posting lists within a task, emitting only the top-k candidates as rows.

Input rows are sorted by ``probe`` and ``shard``. Each holds ``entries`` from one list: an ``item`` and a bitmask
of the ``hubs`` that also contain it. All rows of a probe share the same ``bar`` (minimum count), ``closed_hubs``
(bitmask of skipped hubs) and ``n_closed`` (number of other skipped lists). ``vetoed`` entries are excluded from
the output.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from postloom.operators.packing import unpack_lists

# Pickle this module by value so the executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_AT_ONCE = 1 << 18


def count_candidates(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``probe``, ``shard``, ``item`` and the item's ``count`` across the scanned lists and the skipped hubs.

    An item is pruned if it would miss the minimum count or its shard's top ``k`` even if every other skipped
    list contained it.
    """
    for table in _rebatch_by_group(batches):
        starts = _find_group_starts(table)
        probes = table.drop_columns("entries").take(starts)
        items, hub_masks, group_ids, codes, counts = _count_items_per_group(
            table, starts
        )
        group_ids, codes, counts = _prune_candidates(
            probes, hub_masks, group_ids, codes, counts, k
        )
        candidates = (
            probes.select(["probe", "shard"])
            .take(group_ids)
            .append_column("item", items.take(codes))
        )
        yield from candidates.append_column("count", pa.array(counts)).to_batches()


def count_block_candidates(
    requests: pa.Table, posting_lists: pa.Table, k: int
) -> pa.Table:
    """Count candidates like ``count_candidates``, for a block of probes sharing one packed copy of ``posting_lists``.

    Each row of ``requests`` belongs to one ``shard`` of a ``probe`` and holds one of three things: its ``totals``;
    a ``key`` to scan from ``done`` (exclusive) to ``until`` (inclusive), where null means unbounded; or a ``veto``,
    an item to exclude from the output. Rows with no totals row for their probe and shard are ignored.
    """
    probe_codes = (
        pc.index_in(requests["probe"], pc.unique(requests["probe"]))
        .to_numpy()
        .astype(np.int64)
    )
    shards = requests["shard"].to_numpy()
    group_keys = probe_codes * (shards.max(initial=0) + 1) + shards
    has_totals = requests["totals"].is_valid().to_numpy()
    totals_idx = np.flatnonzero(has_totals)[np.argsort(group_keys[has_totals])]
    probes = requests.select(["probe", "shard", "totals"]).take(totals_idx).flatten()
    probes = probes.rename_columns(
        [name.removeprefix("totals.") for name in probes.column_names]
    )
    read_idx = np.flatnonzero(~has_totals & np.isin(group_keys, group_keys[totals_idx]))
    read_idx = read_idx[np.argsort(group_keys[read_idx])]
    group_ids = np.searchsorted(group_keys[totals_idx], group_keys[read_idx])
    items, hub_masks, packed, starts, sizes = _encode_read_ranges(
        requests.select(["key", "done", "until", "veto"]).take(read_idx), posting_lists
    )
    n_shards = probes["n_shards"].to_numpy()
    shards = shards[totals_idx]
    n_bits = len(items).bit_length() + 1

    results = []
    chunk_ids = (np.bincount(group_ids, sizes).cumsum() // _ENTRIES_AT_ONCE)[group_ids]
    for chunk in np.split(
        np.arange(len(group_ids)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        read_sizes = sizes[chunk]
        entries = packed[
            np.arange(read_sizes.sum())
            + np.repeat(starts[chunk] - read_sizes.cumsum() + read_sizes, read_sizes)
        ]
        entry_groups = np.repeat(group_ids[chunk], read_sizes)
        if n_shards[group_ids[chunk]].max(initial=1) > 1:
            # A probe's shards may span several blocks, so shard by item ID rather than by the block-local code.
            in_shard = (
                items[entries >> 1] % n_shards[entry_groups] == shards[entry_groups]
            )
            entries = entries[in_shard]
            entry_groups = entry_groups[in_shard]
        results.append(
            _prune_candidates(
                probes,
                hub_masks,
                *_count_runs(entry_groups << n_bits | entries, n_bits),
                k,
            )
        )
    group_ids, codes, counts = map(np.concatenate, zip(*results, strict=True))
    candidates = probes.select(["probe", "shard"]).take(group_ids)
    return candidates.append_column(
        "item", [pa.array(items[codes], requests["veto"].type)]
    ).append_column("count", [counts])


def _prune_candidates(
    probes: pa.Table,
    hub_masks: np.ndarray,
    group_ids: np.ndarray,
    codes: np.ndarray,
    counts: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the skipped hubs to the counts, and return the group IDs, codes and counts that can still qualify."""
    min_counts, skipped_hubs, n_skipped = (
        probes[name].to_numpy() for name in ("bar", "closed_hubs", "n_closed")
    )
    counts = counts + np.bitwise_count(
        (hub_masks[codes] & skipped_hubs[group_ids]).view(np.uint64)
    )
    # A single sort key orders a group's items by count descending, then by item ascending.
    sort_keys = codes - counts * len(hub_masks)
    max_gain = n_skipped[group_ids]
    is_candidate = (
        sort_keys - max_gain * len(hub_masks)
        <= _kth_smallest_per_group(sort_keys, group_ids, k)
    ) & (counts + max_gain >= min_counts[group_ids])
    return group_ids[is_candidate], codes[is_candidate], counts[is_candidate]


def _encode_read_ranges(
    reads: pa.Table, posting_lists: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted items, their hub masks, the packed entries and exclusions, and each read's start and size.

    See ``_count_runs`` for the bit layout.
    """
    entry_items, entry_hub_masks, lengths = unpack_lists(posting_lists)
    all_items = pa.chunked_array(
        [pa.array(entry_items, reads["veto"].type), *reads["veto"].chunks]
    )
    items = pc.unique(all_items).drop_null().sort()
    codes, excluded_codes = np.split(
        pc.index_in(all_items, items).fill_null(-1).to_numpy().astype(np.int64),
        [len(entry_items)],
    )
    items, hub_masks = items.to_numpy(), np.zeros(len(items), np.int64)
    hub_masks[codes] = entry_hub_masks

    keys = pc.unique(posting_lists["key"])
    n_bits = len(items).bit_length()
    key_codes = pc.index_in(posting_lists["key"], keys).to_numpy().astype(np.int64)
    postings = np.sort(np.repeat(key_codes << n_bits, lengths) | codes)
    # A key with no posting list maps to an empty range past the last list.
    key_prefixes = (
        pc.index_in(reads["key"], keys).fill_null(len(keys)).to_numpy().astype(np.int64)
        << n_bits
    )
    bounds = reads["done"].fill_null(-1), reads["until"].fill_null(
        int(items.max(initial=0))
    )
    starts, ends = (
        np.searchsorted(
            postings, key_prefixes + np.searchsorted(items, bound.to_numpy(), "right")
        )
        for bound in bounds
    )
    sizes = np.where(excluded_codes < 0, np.maximum(ends - starts, 0), 1)
    starts = np.where(
        excluded_codes < 0, starts, len(entry_items) + np.arange(len(reads))
    )
    return (
        items,
        hub_masks,
        np.append((postings & (1 << n_bits) - 1) << 1, excluded_codes << 1 | 1),
        starts,
        sizes,
    )


def _count_runs(
    packed: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group ID, code and count of each item that is not excluded from its group.

    The low ``n_bits`` of a packed value hold the item code and an exclusion flag. The higher bits hold the group ID.
    """
    # The flag is the lowest bit, so an exclusion sorts to the end of its item's run.
    packed = np.sort(packed)
    run_ends = np.flatnonzero(np.diff(packed >> 1, append=-1))
    packed = packed[run_ends]
    counts = np.diff(run_ends, prepend=-1)
    is_allowed = packed & 1 == 0
    packed = packed[is_allowed]
    return packed >> n_bits, (packed & (1 << n_bits) - 1) >> 1, counts[is_allowed]


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the rows on group boundaries, buffering at most one batch and one group at a time."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        if last_start := _find_group_starts(table)[-1]:
            yield table[:last_start]
        pending = table[last_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_group_starts(table: pa.Table) -> np.ndarray:
    is_boundary = pc.or_(
        *(
            pc.not_equal(table[name][1:], table[name][:-1])
            for name in ("probe", "shard")
        )
    )
    return np.append(0, np.flatnonzero(is_boundary.to_numpy()) + 1)


def _count_items_per_group(
    table: pa.Table, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted items and their hub masks, then the group IDs, codes (indices into the items) and counts."""
    entries = table["entries"].combine_chunks()
    entry_items, entry_hub_masks = entries.flatten().flatten()
    encoded = entry_items.dictionary_encode()
    lengths = entries.value_lengths().to_numpy()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    codes = np.argsort(order)[encoded.indices.to_numpy()]
    is_excluded = np.repeat(table["vetoed"].to_numpy(), lengths)
    hub_masks = np.zeros(len(order), np.int64)
    hub_masks[codes[~is_excluded]] = entry_hub_masks.to_numpy()[~is_excluded]

    group_ids = np.repeat(np.arange(len(starts)), np.add.reduceat(lengths, starts))
    n_bits = len(order).bit_length() + 1
    return (
        encoded.dictionary.take(order),
        hub_masks,
        *_count_runs(group_ids << n_bits | codes << 1 | is_excluded, n_bits),
    )


def _kth_smallest_per_group(
    values: np.ndarray, group_ids: np.ndarray, k: int
) -> np.ndarray:
    """For each value, return the ``k``-th smallest in its group, or the maximum if the group has fewer than ``k``.

    ``group_ids`` must be sorted in ascending order.
    """
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sizes = np.diff(starts, append=len(group_ids))
    group_offsets = group_ids * (2 * np.abs(values).max(initial=0) + 1)
    sorted_values = np.sort(values + group_offsets) - group_offsets
    return np.repeat(sorted_values[starts + np.minimum(sizes, k) - 1], sizes)
