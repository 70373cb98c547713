"""Temperature-based sampling of data sources within a token budget.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 preserves
the corpus distribution and 0 weights all sources equally. Bisection finds the highest exponent that meets
the target entropy, subject to a lower bound imposed by the epoch limit.

Each source is repeated for its full epochs, and the rest of its quota is sampled from shuffled blocks of documents.
The result is deterministic for a given input and seed. A null source is treated as a regular group, rows with
no tokens are dropped, and duplicate rows (same id and text) are included or excluded together.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.llm.documents import row_key, unique_column_name, word_count
from postloom.operators.joins import broadcast_if_small, join_lookup_table
from postloom.storage.scratch import materialize

_BISECTION_STEPS = 50


class Mixture(NamedTuple):
    """The fitted ``exponent``, per-source statistics in ``sources`` and the mixed corpus in ``rows``.

    ``sources`` has the columns ``source``, ``n_tokens``, ``weight`` and ``quota`` (in tokens).
    """

    exponent: float
    sources: DataFrame
    rows: DataFrame


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    entropy: float = 0.95,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens (default: the corpus size), stratified by the ``source`` column.

    ``entropy`` is the target entropy of the weights, as a fraction of the maximum for the number of sources.
    No source is repeated more than ``max_epochs`` times; the budget is capped if necessary. ``tokens`` is the
    token count per row and defaults to the word count. Each source is within half a document of its quota.

    The output keeps the input columns and adds or overwrites ``epoch`` (zero-based) and ``shuffle_key``. Sorting
    by that key shuffles blocks across all sources and epochs, spreading each source evenly over the run.
    """
    if not 0 <= entropy <= 1 or max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "entropy must be from 0 to 1, max_epochs positive and budget not negative"
        )
    doc_sizes = docs.select(
        _source_group_key().alias("group"),
        _sampling_hash(seed).alias("draw"),
        _token_count(tokens).alias("n_tokens"),
    )
    doc_sizes = materialize(doc_sizes).filter("n_tokens > 0")
    source_stats = materialize(
        doc_sizes.groupBy("group").agg(
            F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")
        )
    )
    # Group sources by size to keep the collected result small: N tokens give fewer than sqrt(2N) distinct sizes.
    histogram = source_stats.groupBy("n_tokens").count().orderBy("n_tokens").toArrow()
    source_sizes, counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    total_tokens = float(source_sizes @ counts)
    budget = min(total_tokens if budget is None else budget, max_epochs * total_tokens)
    exponent = _fit_exponent(source_sizes, counts, budget, entropy, max_epochs)
    weight = F.pow("n_tokens", F.lit(exponent)) / F.lit(
        float(source_sizes**exponent @ counts) or 1.0
    )
    source_stats = source_stats.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    )
    sampled_df = _apply_sampling_plan(
        docs.filter(_has_tokens(tokens)),
        _build_sampling_plan(doc_sizes, source_stats, seed),
        seed,
    )
    return Mixture(
        exponent,
        source_stats.select("group.source", "n_tokens", "weight", "quota"),
        sampled_df,
    )


def _source_group_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(row_key(), F.lit(seed))


def _token_count(tokens: Column | None) -> Column:
    return word_count("text") if tokens is None else tokens.cast("bigint")


def _has_tokens(tokens: Column | None) -> Column:
    return F.col("text").rlike(r"\S") if tokens is None else tokens > 0


def _fit_exponent(
    source_sizes: np.ndarray,
    counts: np.ndarray,
    budget: float,
    entropy: float,
    max_epochs: float,
) -> float:
    """Return the highest exponent that meets the entropy target, increased if needed to respect ``max_epochs``.

    Bisection works because both the entropy and the smallest source's epoch count decrease as the exponent grows.
    """
    if counts.sum() < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return source_sizes**exponent / (source_sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        return -(counts * compute_weights(exponent)) @ np.log(
            compute_weights(exponent)
        ) < entropy * math.log(counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return compute_weights(exponent)[0] * budget <= max_epochs * source_sizes[0]

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_epoch_limit),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _block_rank(group: Column, row_hash: Column, n_blocks: Column, seed: int) -> Column:
    """Return the sort key of a row's block in the shuffled block order of its source."""
    return F.xxhash64(group, F.pmod(row_hash, n_blocks), F.lit(seed))


def _build_sampling_plan(
    doc_sizes: DataFrame, source_stats: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff for its partial epoch.

    The cutoff is the rank of the boundary block (``turn``) and the last row hash sampled from it (``draw``).
    A source of n rows has about sqrt(n) blocks of sqrt(n) rows, which keeps both cumulative-sum windows small.
    """
    quotas = source_stats.selectExpr(
        "group",
        "ceil(sqrt(n_rows)) AS n_blocks",
        "int(quota div n_tokens) AS epochs",
        "quota % n_tokens AS remainder",
    )
    block_rank = _block_rank(F.col("group"), F.col("draw"), F.col("n_blocks"), seed)
    ranked_df = join_lookup_table(doc_sizes, quotas, "group").withColumn(
        "turn", block_rank
    )
    blocks = ranked_df.groupBy("group", "remainder", "turn").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    remaining_tokens = F.col("remainder") - _preceding_token_sum("turn")
    boundary_blocks = (
        blocks.withColumn("left", remaining_tokens)
        .filter("left >= 0 AND left < n_tokens")
        .select("group", "turn", "left")
    )
    boundary_blocks = materialize(boundary_blocks)
    boundary_rows = ranked_df.join(boundary_blocks, ["group", "turn"]).groupBy(
        "group", "left", "draw"
    )
    boundary_rows = boundary_rows.agg(F.sum("n_tokens").alias("n_tokens"))
    selected_df = boundary_rows.withColumn(
        "before", _preceding_token_sum("draw")
    ).filter("2 * before + n_tokens < 2 * left")
    hash_cutoffs = selected_df.groupBy("group").agg(F.max("draw").alias("draw"))
    return materialize(
        quotas.join(boundary_blocks, "group")
        .join(hash_cutoffs, "group", "left")
        .drop("remainder", "left")
    )


def _preceding_token_sum(order_col: str) -> Column:
    return F.sum("n_tokens").over(
        Window.partitionBy("group").orderBy(order_col)
    ) - F.col("n_tokens")


def _apply_sampling_plan(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    plan_col = unique_column_name(docs, "plan")
    joined_df = docs.join(
        broadcast_if_small(plan.select(F.struct("*").alias(plan_col))),
        _source_group_key() == F.col(plan_col)["group"],
    )
    source_plan = F.col(plan_col)
    block_rank = _block_rank(
        _source_group_key(), _sampling_hash(seed), source_plan["n_blocks"], seed
    )
    in_remainder = (block_rank < source_plan["turn"]) | (
        (block_rank == source_plan["turn"])
        & (_sampling_hash(seed) <= source_plan["draw"])
    )
    n_copies = source_plan["epochs"] + F.when(in_remainder, 1).otherwise(0)
    exploded_df = joined_df.withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    jitter = F.xxhash64(block_rank, "epoch") / 2.0**64 + 0.5
    return exploded_df.withColumn(
        "shuffle_key", (F.col("epoch") + jitter) / n_copies
    ).drop(plan_col)
