"""Tests that source weights meet their targets and that sampled rows match the weights."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postloom.llm.mixing import mix_sources
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import rows_of, sorted_rows

MAX_LENGTH = 20


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = ["web"] * 1_500 + ["books"] * 200 + ["code"] * 60 + [None] * 30
    rows = [
        (doc_id, "word " * rng.randint(1, MAX_LENGTH)) for doc_id in range(len(sources))
    ]
    return make_documents_df(spark, rows, source=sources)


def test_weights_match_target_entropy_and_rows_fill_quotas(docs):
    mixture = mix_sources(docs, budget=12_000, entropy=0.9, max_epochs=100)
    sources = rows_of(mixture.sources)
    total = sum(n_tokens**mixture.exponent for _, n_tokens, *_ in sources)
    assert all(
        weight == pytest.approx(n_tokens**mixture.exponent / total)
        for _, n_tokens, weight, _ in sources
    )
    assert -sum(
        weight * math.log(weight) for *_, weight, _ in sources
    ) == pytest.approx(0.9 * math.log(4))

    sampled_tokens, epochs_by_doc = Counter(), {}
    for source, doc_id, text, epoch in sorted_rows(
        mixture.rows.select("source", "doc_id", "text", "epoch")
    ):
        sampled_tokens[source] += len(tokenize_words(text))
        epochs_by_doc.setdefault((source, doc_id), []).append(epoch)
    for source, n_tokens, _, quota in sources:
        assert abs(sampled_tokens[source] - quota) <= MAX_LENGTH / 2
        epoch_lists = [
            epochs
            for (doc_source, _), epochs in epochs_by_doc.items()
            if doc_source == source
        ]
        assert all(
            epochs == list(range(len(epochs)))
            and len(epochs) - quota // n_tokens in (0, 1)
            for epochs in epoch_lists
        )


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    sources = rows_of(mix_sources(docs, entropy=1.0, max_epochs=2).sources)
    assert max(quota / n_tokens for _, n_tokens, _, quota in sources) == pytest.approx(
        2, abs=0.01
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(docs):
    def sample_rows(df, seed: int) -> list[tuple]:
        return sorted_rows(
            mix_sources(df, budget=5_000, tokens=F.length("text"), seed=seed).rows
        )

    assert (
        sample_rows(docs, 1)
        == sample_rows(docs.repartition(5), 1)
        != sample_rows(docs, 2)
    )


def test_single_source_keeps_each_row_with_words_exactly_once(spark):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    mixed_df = mix_sources(docs).rows
    assert mixed_df.columns == [*docs.columns, "epoch", "shuffle_key"]
    assert sorted_rows(mixed_df.select("doc_id", "text")) == sorted_rows(
        [row for row in EDGE_CASE_ROWS if tokenize_words(row[1])]
    )


def test_sampling_matches_sequential_scan_of_permuted_blocks(spark, docs):
    mixture = mix_sources(
        docs.selectExpr("*", "'old' AS epoch", "'old' AS shuffle_key"), seed=3
    )
    expected = []
    for source, n_tokens, _, quota in rows_of(mixture.sources):
        source_df = docs.filter(
            F.col("source").eqNullSafe(source) & F.col("text").rlike(r"\S")
        )
        row_hash = F.xxhash64(F.struct("doc_id", F.xxhash64("text")), F.lit(3))
        block_order = F.xxhash64(
            F.struct("source"),
            F.pmod(row_hash, F.lit(math.ceil(source_df.count() ** 0.5))),
            F.lit(3),
        )
        full_epochs, remaining = divmod(quota, n_tokens)
        for _, group in itertools.groupby(
            sorted_rows(source_df.select(block_order, row_hash, "doc_id", "text"))
        ):
            group = list(group)
            group_tokens = sum(len(tokenize_words(text)) for *_, text in group)
            expected += [
                (doc_id, epoch)
                for _, _, doc_id, _ in group
                for epoch in range(full_epochs + (group_tokens < 2 * remaining))
            ]
            remaining -= group_tokens
    assert sorted_rows(mixture.rows.select("doc_id", "epoch")) == sorted_rows(expected)
    assert mixture.rows.columns == [*docs.columns, "epoch", "shuffle_key"]
    assert all(0 <= key <= 1 for (key,) in rows_of(mixture.rows.select("shuffle_key")))
