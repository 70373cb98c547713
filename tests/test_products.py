"""When weights decay quickly, the highest-weighted items for a probe's keys determine its top dot products."""

from __future__ import annotations

import random

import pytest

from postloom.operators import products
from tests.support import sorted_rows


@pytest.mark.parametrize(
    ("shard_entries", "sent_to_shards"), [(100, [{100}]), (400, [])]
)
def test_only_probes_unresolved_by_list_prefixes_are_sent_to_shards(
    spark, monkeypatch, shard_entries, sent_to_shards
):
    sent_probe_ids = []
    original_fn = products.hopeful_shards

    def spy_on_shard_selection(probes, *args):
        sent_probe_ids.append({row.probe for row in probes.collect()})
        return original_fn(probes, *args)

    monkeypatch.setattr(products, "hopeful_shards", spy_on_shard_selection)
    rng = random.Random(7)
    weights_by_key = {
        key: {item: 1 / n**2 for n, item in enumerate(rng.sample(range(120), 90), 1)}
        for key in range(12)
    }
    # All items have the same weight for this key, so a short prefix of its list cannot determine the top k.
    weights_by_key[-1] = dict.fromkeys(range(120), 0.5)
    weights_by_key[12] = {7: 0.25}
    probes = [
        {key: float(rng.randint(1, 3)) for key in rng.sample(range(13), 4)}
        for _ in range(100)
    ]
    probes += [{-1: 1.0}, {12: 2.0}, {999: 1.0}]
    expected = []
    for probe_id, probe in enumerate(probes):
        dot_products = (
            sum(
                weight * weights_by_key.get(key, {}).get(item, 0)
                for key, weight in probe.items()
            )
            for item in range(120)
        )
        scores = sorted(
            (-round(score, 9), item) for item, score in enumerate(dot_products) if score
        )
        expected += [
            (probe_id, item, -neg_score, rank)
            for rank, (neg_score, item) in enumerate(scores[:3], 1)
        ]
    probes_df = spark.createDataFrame(
        [
            (probe_id, *entry)
            for probe_id, probe in enumerate(probes)
            for entry in probe.items()
        ]
    )
    items_df = spark.createDataFrame(
        [
            (item, key, weight)
            for key in weights_by_key
            for item, weight in weights_by_key[key].items()
        ]
    )
    assert sorted_rows(
        products.find_top_dot_products(probes_df, items_df, 3, shard_entries)
    ) == sorted(expected)
    assert sent_probe_ids == sent_to_shards
