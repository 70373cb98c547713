"""Test on synthetic vectors that the multi-index finds the same triplets as brute force while scanning less data."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postloom.llm.hard_negatives import mine_hard_negatives
from postloom.llm.multi_index import (
    Codebooks,
    MultiIndex,
    RangeQuery,
    IndexShard,
    multi_sequence,
)
from tests.support import make_df, sorted_rows

SCHEMA = "vec_id bigint, label string, embedding array<double>"
INVALID_ROWS = [
    (None, "a", [1, 2]),
    (801, None, [1, 2]),
    (802, "a", None),
    (803, "a", []),
    (804, "b", [None, 1]),
    (805, "b", [math.nan, 1]),
    (806, "a", [1, -math.inf]),
    (807, "b", [1, 2, 3, 4, 5, 6, 7]),
]


def make_embeddings_df(spark, rows):
    return make_df(
        spark,
        SCHEMA,
        [dict(zip(("vec_id", "label", "embedding"), row, strict=True)) for row in rows],
    )


def reference_triplets(rows, anchor_step: int = 1, k: int = 5) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_step == 0
    ):
        ranked = sorted(
            (-np.dot(anchor_vector, vector), vec_id, label == anchor_label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][:k]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label
            ]
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 4 * positive_score <= 5 * score <= 5 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(hard_negatives[:k], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(triplets)


def make_clustered_vectors(size: int, dim: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(size)
    centroids = rng.normal(0, 20, (8, dim))
    return np.floor(
        centroids[rng.integers(8, size=size)] + rng.normal(0, noise_std, (size, dim))
    )


@pytest.mark.parametrize(
    ("width", "spread", "tile_values"), [(9, 4, 400), (16, 60, 1 << 20), (1, 3, 50)]
)
def test_triplets_match_brute_force_with_many_duplicate_vectors(
    spark, width, spread, tile_values
):
    vectors = make_clustered_vectors(900, width, spread)
    vectors[::3] = vectors[0]
    labels = (
        np.random.default_rng(1)
        .choice([*"aaaabbc", *map(str, range(30))], 900)
        .tolist()
    )
    rows = list(zip(range(-450, 450), labels, vectors.tolist(), strict=True))
    is_anchor = F.col("vec_id") % 5 == 0
    actual = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        is_anchor,
        sample_rows=300,
        tile_values=tile_values,
    )
    assert sorted_rows(actual) == reference_triplets(rows, 5) != []


def test_ignores_invalid_rows_duplicate_ids_and_extra_columns(spark):
    rows = [
        (1, "a", [5, 0]),
        (2, "a", [5, 1]),
        (3, "a", [0, 0]),
        (4, "a", [-5, 0]),
        (5, "b", [4, 9]),
        (6, "b", [0, 1]),
    ]
    df = make_embeddings_df(spark, [*rows, rows[4], (2, "a", [4, 9]), *INVALID_ROWS])
    df = df.selectExpr(
        "*",
        *(f"1 AS {name}" for name in ("id", "vector", "cell", "score", "is_anchor")),
    )
    assert sorted_rows(mine_hard_negatives(df)) == reference_triplets(rows)


@pytest.mark.parametrize("rows", [[], INVALID_ROWS[:-1], [(1, "a", [1, 2])]], ids=len)
def test_returns_no_triplets_without_valid_pairs(spark, rows):
    assert mine_hard_negatives(make_embeddings_df(spark, rows)).collect() == []


def test_splits_skewed_cell_and_prunes_distant_shards(spark):
    vectors = make_clustered_vectors(3_000, 8, 1)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(
        spark, zip(range(3_000), "1" * 3_000, vectors.tolist(), strict=True)
    )
    df = df.selectExpr("vec_id AS id", "bigint(label) AS label", "embedding AS vector")
    index = MultiIndex(df, 8, tile_values=800)
    assert (
        index.rows.groupBy("shard")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()[0]
        < 150
    )
    max_score = (vectors @ vectors[1]).max()
    query = RangeQuery(
        1, 1, vectors[1], np.array([0.9 * max_score]), np.array([max_score])
    )
    assert 0 < len(index.cells.shards_for(query, index.codebooks, home_only=False)) < 15


def test_search_terminates_early_with_exact_top_k():
    vectors = make_clustered_vectors(20_000, 8, 2)
    codebooks = Codebooks.fitted(vectors[:2_000], 32)
    table = pa.Table.from_struct_array(
        codebooks.encode(arrow_vectors := pa.array(list(vectors)))
    )
    for name, values in {
        "id": np.arange(20_000),
        "label": np.zeros(20_000, int),
        "vector": arrow_vectors,
    }.items():
        table = table.append_column(name, pa.array(values))
    shard = IndexShard(table, codebooks)
    scores = vectors @ vectors[0]
    _, ids, _ = shard.best(
        RangeQuery(-1, 0, vectors[0], np.array([-math.inf]), np.array([math.inf])),
        5,
        same_label=True,
    )
    assert (
        ids.tolist() == np.argsort(-scores, kind="stable")[:5].tolist()
        and shard.n_scored < 4_000
    )


def test_batched_search_keeps_floating_point_ties_at_range_boundary():
    vectors = np.tile(np.random.default_rng(5).normal(size=(301, 33)), (3, 1))
    codebooks = Codebooks.fitted(vectors, 6)
    table = pa.Table.from_struct_array(
        codebooks.encode(arrow_vectors := pa.array(list(vectors)))
    )
    for name, values in {
        "id": np.arange(903),
        "label": np.zeros(903, int),
        "vector": arrow_vectors,
    }.items():
        table = table.append_column(name, pa.array(values))
    # Each range covers a single score, shared by one vector and its two duplicates.
    scores = [np.einsum("ij,j->i", vectors[[i + 1]], vectors[i]) for i in range(150)]
    queries = [
        RangeQuery(i, 0, vectors[i], score, score) for i, score in enumerate(scores)
    ]
    actual = {
        query.id: ids.tolist()
        for query, _, ids, _ in IndexShard(table, codebooks).search(
            queries, 5, same_label=True
        )
    }
    assert actual == {i: [i + 1, i + 302, i + 603] for i in range(150)}


def test_multi_sequence_yields_each_pair_once_by_descending_sum():
    left_scores = [9, 4, 4, -1]
    right_scores = [5, 5, 0]
    sums, *indices = zip(*multi_sequence(left_scores, right_scores), strict=True)
    assert list(sums) == sorted(
        map(sum, itertools.product(left_scores, right_scores)), reverse=True
    )
    assert len(set(zip(*indices, strict=True))) == 12
