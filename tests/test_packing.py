"""Packed lists round-trip their items and hub bitmasks using only a few bytes per entry."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from postloom.operators import packing

SIGN_BIT = -(2**63)


def packed(
    items: list[list[int]], hub_masks: list[list[int]], batch_rows: int = 1_000
) -> pa.Table:
    table = pa.table({"key": range(len(items)), "item": items, "hubs": hub_masks})
    return pa.Table.from_batches(packing.packed_lists(table.to_batches(batch_rows)))


@pytest.mark.parametrize(
    ("batch_rows", "at_once"), [(1, 1_000), (7, 1_000), (1_000, 5)]
)
def test_lists_round_trip_across_batch_and_chunk_boundaries(
    monkeypatch, batch_rows, at_once
):
    monkeypatch.setattr(packing, "_ENTRIES_AT_ONCE", at_once)
    rng = random.Random(batch_rows)
    boundary_values = sorted(
        {2**power + offset for power in range(41) for offset in (-1, 0)}
    )
    items = [[value] for value in boundary_values] + [
        sorted(rng.sample(boundary_values, size)) for size in range(1, 40)
    ]
    mask_values = [0, 0, 0, 1, 127, 128, 2**56, 2**63 - 1, SIGN_BIT, -1]
    hub_masks = [rng.choices(mask_values, k=len(item_list)) for item_list in items]
    actual = [
        column.tolist()
        for column in packing.unpack_lists(packed(items, hub_masks, batch_rows))
    ]
    assert actual == [
        sum(items, []),
        sum(hub_masks, []),
        [len(item_list) for item_list in items],
    ]


def test_unpacks_empty_block():
    assert [
        len(column) for column in packing.unpack_lists(packed([[1]], [[0]])[:0])
    ] == [0, 0, 0]


def test_items_are_delta_encoded_and_zero_hub_masks_are_omitted():
    table = packed([list(range(10**9, 10**9 + 5_000, 50))], [[0] * 100])
    assert [len(table[name][0].as_py()) for name in ("gaps", "hubs")] == [5 + 99, 0]
