"""Tests that per-task candidate counts match a ``Counter`` reference regardless of batch boundaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from postloom.operators.tallies import count_candidates
from tests.support import make_arrow_table

SCHEMA = (
    "probe string, shard bigint, bar bigint, closed_hubs bigint, n_closed bigint, "
    "entries array<struct<item: string, hubs: bigint>>, vetoed boolean"
)
ITEMS = [*map(str, range(30)), "", "é", "\uffff", "\U0001f600"]
SIGN_BIT = -(2**63)


def reference_candidates(
    rows: list[dict], hub_masks: dict[str, int], k: int
) -> list[tuple]:
    """Compute the expected candidates for a single (probe, shard) group."""
    probe, shard, threshold, closed_hubs, n_closed = list(rows[0].values())[:5]
    counts = Counter(entry["item"] for row in rows for entry in row["entries"])
    for item in counts:
        counts[item] += ((hub_masks[item] & closed_hubs) % 2**64).bit_count()
    excluded_items = {
        entry["item"] for row in rows if row["vetoed"] for entry in row["entries"]
    }
    ranked = sorted(
        (-count, item) for item, count in counts.items() if item not in excluded_items
    )
    return [
        (probe, shard, item, counts[item])
        for negated_count, item in ranked
        if (negated_count - n_closed, item) <= ranked[:k][-1]
        and counts[item] + n_closed >= threshold
    ]


@pytest.mark.parametrize(("batch_rows", "k"), [(1, 3), (7, 1), (10_000, 4)])
def test_count_candidates_matches_reference(spark, batch_rows, k):
    rng = random.Random(batch_rows)
    hub_masks = {item: rng.choice([0, 1, 3, SIGN_BIT, SIGN_BIT + 2]) for item in ITEMS}
    rows, expected = [], []
    for i in range(120):
        group = {"probe": str(i // 2), "shard": i % 2, "bar": rng.randrange(4)}
        group |= {"closed_hubs": rng.choice([0, 2, -1]), "n_closed": rng.randrange(3)}
        group_rows = []
        for is_excluded in rng.choices(
            [False, False, False, True], k=rng.randint(1, 6)
        ):
            items = rng.sample(ITEMS, rng.choice([0, 1, 12]))
            entries = [
                {"item": item, "hubs": 0 if is_excluded else hub_masks[item]}
                for item in items
            ]
            group_rows.append(group | {"entries": entries, "vetoed": is_excluded})
        rows += group_rows
        expected += reference_candidates(group_rows, hub_masks, k)
    result_batches = count_candidates(
        make_arrow_table(SCHEMA, rows).to_batches(batch_rows), k
    )
    assert sorted(
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    ) == sorted(expected)
