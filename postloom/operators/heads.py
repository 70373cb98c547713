"""Bound each probe's inner products within a task, using only the highest-weight postings of its keys.

These postings are a key's *head*. The key's ``tail`` is an upper bound on the weights outside the head, or 0 if
there are none. Together they give a lower and an upper bound on every item's score (Fagin, Lotem and Naor, 2001).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCTS_AT_ONCE = 1 << 17


def select_top_k_candidates(
    probes: pa.Table, heads: pa.Table, k: int, max_uncertain: int, tolerance: float
) -> pa.Table:
    """Return ``probe``, ``item``, ``key`` and ``weight`` rows for the items that could be in a probe's top ``k``.

    The row with a null key holds the partial score from the heads. Each other row holds the probe's weight for
    a key whose tail may contain the item. A probe that the heads cannot resolve gets a single row with a null
    item. This happens if an item outside all heads could reach the top ``k``, or if more than ``max_uncertain``
    candidates have an incomplete score.
    """
    probes = probes.filter(
        pc.is_in(probes["key"], heads["key"].combine_chunks())
    ).sort_by("probe")
    head_items = pc.list_flatten(heads["item"])
    probe_ids = pc.unique(probes["probe"])
    item_ids = pc.unique(head_items)
    keys = heads["key"].combine_chunks()
    probe_idx, key_idx, item_idx = (
        pc.index_in(values, ids).to_numpy().astype(np.int64)
        for values, ids in (
            (probes["probe"], probe_ids),
            (probes["key"], keys),
            (head_items, item_ids),
        )
    )
    head_weights = pc.list_flatten(heads["held"]).to_numpy()
    lengths = pc.list_value_length(heads["held"]).to_numpy()
    starts = (lengths.cumsum() - lengths)[key_idx]
    sizes = lengths[key_idx]
    weights = probes["weight"].to_numpy()
    tail_bounds = weights * heads["tail"].to_numpy()[key_idx]
    n_items = max(len(item_ids), 1)
    unseen_bounds = np.bincount(probe_idx, tail_bounds)

    candidates, unresolved_probes = [], []
    batch_ids = (np.bincount(probe_idx, sizes).cumsum() // _PRODUCTS_AT_ONCE)[probe_idx]
    for batch in np.split(
        np.arange(len(probe_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        head_sizes = sizes[batch]
        entries = _concat_ranges(starts[batch], head_sizes)
        pair_ids, inverse = np.unique(
            np.repeat(probe_idx[batch] * n_items, head_sizes) + item_idx[entries],
            return_inverse=True,
        )
        lower_bounds = np.bincount(
            inverse, np.repeat(weights[batch], head_sizes) * head_weights[entries]
        ).astype(float)
        pair_probes = pair_ids // n_items
        bound_gaps = unseen_bounds[pair_probes] - np.bincount(
            inverse, np.repeat(tail_bounds[batch], head_sizes)
        )
        group_starts = np.flatnonzero(np.diff(pair_probes, prepend=-1))
        n_pairs = np.diff(group_starts, append=len(pair_ids))
        batch_unseen_bounds = unseen_bounds[pair_probes[group_starts]]
        thresholds = (
            _kth_largest_per_group(lower_bounds, group_starts, n_pairs, k) - tolerance
        )
        is_candidate = lower_bounds + bound_gaps >= np.repeat(thresholds, n_pairs)
        n_uncertain = np.add.reduceat(
            is_candidate & (bound_gaps > tolerance), group_starts, dtype=np.int64
        )
        is_resolved = (batch_unseen_bounds == 0) | (
            batch_unseen_bounds < thresholds
        ) & (n_uncertain <= max_uncertain)
        is_candidate &= np.repeat(is_resolved, n_pairs)
        candidates.append((pair_ids[is_candidate], lower_bounds[is_candidate]))
        unresolved_probes.append(pair_probes[group_starts[~is_resolved]])
    pair_ids, lower_bounds = map(np.concatenate, zip(*candidates, strict=True))
    pair_probes, pair_items = np.divmod(pair_ids, n_items)

    tail_rows = np.flatnonzero(tail_bounds > 0)
    n_tails = np.bincount(probe_idx[tail_rows], minlength=len(probe_ids))
    lookup_rows = tail_rows[
        _concat_ranges((n_tails.cumsum() - n_tails)[pair_probes], n_tails[pair_probes])
    ]
    lookup_items = np.repeat(pair_items, n_tails[pair_probes])
    head_pair_ids = np.repeat(np.arange(len(keys)) * n_items, lengths) + item_idx
    is_missing = ~pc.is_in(
        pa.array(key_idx[lookup_rows] * n_items + lookup_items), pa.array(head_pair_ids)
    ).to_numpy(zero_copy_only=False)
    lookup_rows = lookup_rows[is_missing]
    lookup_items = lookup_items[is_missing]
    lookups = (
        probes.select(["probe", "key", "weight"])
        .take(lookup_rows)
        .add_column(1, "item", item_ids.take(lookup_items))
    )
    partial_scores = pa.table(
        {
            "probe": probe_ids.take(pair_probes),
            "item": item_ids.take(pair_items),
            "weight": lower_bounds,
        }
    )
    unresolved = pa.table({"probe": probe_ids.take(np.concatenate(unresolved_probes))})
    return pa.concat_tables(
        [lookups, partial_scores, unresolved], promote_options="default"
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)


def _kth_largest_per_group(
    scores: np.ndarray, group_starts: np.ndarray, group_sizes: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k``-th largest of each contiguous group of positive scores, or -1 if it has fewer than ``k``."""
    remaining = scores.copy()
    for _ in range(k - 1):
        max_idx = np.flatnonzero(
            remaining
            == np.repeat(np.maximum.reduceat(remaining, group_starts), group_sizes)
        )
        remaining[max_idx[np.searchsorted(max_idx, group_starts)]] = -1
    return np.maximum.reduceat(remaining, group_starts)
