"""Set similarity join between a block of probe sets and a block of indexed sets, within a single task.

Candidate pairs are represented only as matrix cells. A prefix filter counts matches within the prefix length
each probe requires, and full sets are compared only for rows and columns that still contain a candidate.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from postloom.llm.arrays import slice_by_weight, lengths_to_offsets, concat_ranges

# Approximate number of cells a matrix multiplication computes in the time it takes to enumerate one pair.
_CELLS_PER_PAIR = 200
_COLUMN_BATCH_SIZE = 1_024
_PAIR_BATCH_SIZE = 1 << 20


def find_similar_pairs_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return ``node``, ``other`` and ``similarity`` for each ``probing`` set and similar indexed set in a greater ``group``.

    Each set has a ``size``, ``shared`` shingles (rarest first), a base prefix length ``plain`` and a required number
    of prefix ``matches``. A group is a (size, ``cluster``) pair, and both sets' clusters are included in the output.
    """
    ids, sizes, base_prefix_lengths, min_matches = (
        tile[name].to_numpy() for name in ("set_id", "size", "plain", "matches")
    )
    shared = tile["shared"].combine_chunks()
    is_probe = tile["probing"].to_numpy()
    shingles = shared.flatten().to_numpy()
    lengths = shared.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    group_fields = np.column_stack(tile["group"].combine_chunks().flatten())
    groups = np.unique(group_fields, axis=0, return_inverse=True)[1].ravel()
    numerator, denominator = threshold.as_integer_ratio()

    def count_overlap(
        rows: np.ndarray, columns: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        sides = (
            (
                shingles[concat_ranges(starts[sets], prefix_lengths[sets])],
                prefix_lengths[sets],
            )
            for sets in (rows, columns)
        )
        return compute_intersection_sizes(*next(sides), *next(sides))

    def meets_threshold(
        rows: np.ndarray, columns: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return (denominator + numerator) * overlap >= numerator * np.add.outer(
            sizes[rows], sizes[columns]
        )

    probes = np.flatnonzero(is_probe)
    indexed = np.flatnonzero(~is_probe)
    is_candidate = np.less.outer(groups[probes], groups[indexed])
    for required in np.unique(min_matches[probes]).tolist():
        probe_mask, prefix_lengths = min_matches[probes] == required, np.minimum(
            base_prefix_lengths + required - 1, lengths
        )
        prefix_overlap = count_overlap(probes[probe_mask], indexed, prefix_lengths)
        suffix_lengths = lengths - prefix_lengths
        # Any remaining overlap lies in the suffix of the set whose prefix ends first, which gives an upper bound.
        max_overlap = prefix_overlap + np.maximum.outer(
            suffix_lengths[probes[probe_mask]], suffix_lengths[indexed]
        )
        is_candidate[probe_mask] &= (prefix_overlap >= required) & meets_threshold(
            probes[probe_mask], indexed, max_overlap
        )

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    probes, indexed = probes[rows], indexed[columns]
    overlap = count_overlap(probes, indexed, lengths)
    left, right = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & meets_threshold(probes, indexed, overlap)
    )
    overlap, left, right = overlap[left, right], probes[left], indexed[right]
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    pairs = {"node": ids[left], "other": ids[right], "similarity": similarity}
    return pa.table(
        pairs
        | {"cluster": group_fields[left, 1], "other_cluster": group_fields[right, 1]}
    )


def compute_intersection_sizes(
    left_values: np.ndarray,
    left_sizes: np.ndarray,
    right_values: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of every left set with every right set. Each side is flattened values plus set sizes.

    Frequent values are counted by matrix multiplication, and the rest through an inverted index.
    """
    counts = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    values, codes = np.unique(
        np.concatenate((left_values, right_values)), return_inverse=True
    )
    inverted_indexes = []
    for side_codes, sizes in (
        (codes[: len(left_values)], left_sizes),
        (codes[len(left_values) :], right_sizes),
    ):
        postings = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(side_codes)]
        n_postings = np.bincount(side_codes, minlength=len(values))
        inverted_indexes.append((postings, lengths_to_offsets(n_postings), n_postings))
    (rows, row_starts, n_rows), (columns, column_starts, n_columns) = inverted_indexes
    n_pairs = n_rows * n_columns
    is_dense = n_pairs * _CELLS_PER_PAIR > counts.size

    dense = np.flatnonzero(is_dense)
    for start in range(0, len(dense), _COLUMN_BATCH_SIZE):
        batch = dense[start : start + _COLUMN_BATCH_SIZE]
        left, right = matrices = [
            np.zeros((n_sets, len(batch)), np.float32) for n_sets in counts.shape
        ]
        for matrix, (postings, starts, n_postings) in zip(
            matrices, inverted_indexes, strict=True
        ):
            matrix[
                postings[concat_ranges(starts[batch], n_postings[batch])],
                np.repeat(np.arange(len(batch)), n_postings[batch]),
            ] = 1
        counts += (left @ right.T).astype(np.int64)

    sparse = np.flatnonzero(~is_dense & (n_pairs > 0))
    for batch_slice in slice_by_weight(n_pairs[sparse], _PAIR_BATCH_SIZE):
        batch = sparse[batch_slice]
        row_codes = np.repeat(batch, n_rows[batch])
        cells = np.repeat(
            rows[concat_ranges(row_starts[batch], n_rows[batch])] * len(right_sizes),
            n_columns[row_codes],
        )
        cells += columns[concat_ranges(column_starts[row_codes], n_columns[row_codes])]
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts
