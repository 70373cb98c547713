"""Mines (anchor, positive, hard negative) triplets for contrastive training.

A hard negative has a different label from the anchor and scores slightly below one of its positives. Candidates
scoring above the positive are more often mislabeled than hard, and those far below provide no training signal.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.multi_index import SAMPLE_ROWS, TILE_VALUES, MultiIndex
from postloom.llm.vectors import filter_valid_vectors
from postloom.operators.ranking import max_row_per_key
from postloom.storage.scratch import materialize


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | None = None,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_share: float = 0.8,
    sample_rows: int = SAMPLE_ROWS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` needs an integer ``vec_id``, an ``embedding`` and a ``label``. Other columns are only used by
    ``is_anchor``, which defaults to all rows. Candidates are scored by inner product with the anchor and ranked
    in descending order, with ties broken by the smaller id. An anchor's positives are the top ``n_positives``
    other rows with the same label. Each positive gets the top ``n_negatives`` rows with a different label that
    score between ``min_share`` times its score and its score, so a positive scoring below zero gets none.

    The search is exact, as are scores of integer vectors up to 2**50. Rows with a null id or label are
    dropped, as are rows whose vector is null, empty, not of the most common dimension, or contains a null or
    non-finite value. Duplicate ids are resolved by keeping the greatest row by label and vector. Empty input
    yields no triplets.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= min_share <= 1:
        raise ValueError(
            "n_positives and n_negatives must be at least 1, and min_share from 0 to 1"
        )
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        "label",
        F.col("embedding").cast("array<double>").alias("vector"),
        (F.lit(True) if is_anchor is None else is_anchor).alias("is_anchor"),
    )
    vectors, dimension = filter_valid_vectors(
        vectors.dropna(subset=["id", "label"]), "vector"
    )
    vectors = max_row_per_key(vectors, ["id"], ["label", "vector", "is_anchor"])
    vectors = materialize(vectors.withColumn("label", F.xxhash64("label")))
    index = MultiIndex(vectors.drop("is_anchor"), dimension, sample_rows, tile_values)
    anchors = vectors.filter("is_anchor")

    positives = materialize(
        _find_positives(index, anchors, n_positives).filter("score >= 0")
    )
    numerator, denominator = (
        Fraction(min_share).limit_denominator(1_000).as_integer_ratio()
    )
    upper_bounds = F.sort_array(F.collect_list("score"), asc=False)
    score_ranges = positives.groupBy(F.col("query_id").alias("id")).agg(
        upper_bounds.alias("highs")
    )
    score_ranges = score_ranges.withColumn(
        "lows", F.transform("highs", lambda score: score * numerator / denominator)
    )
    negatives = index.search(
        anchors.join(score_ranges, "id"), n_negatives, same_label=False
    )
    ranked_positives = positives.selectExpr(
        "query_id", "rank - 1 AS window", "id AS positive_id", "score AS positive_score"
    )
    return negatives.join(ranked_positives, ["query_id", "window"]).selectExpr(
        "query_id AS anchor_id",
        "positive_id",
        "int(rank) AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _find_positives(index: MultiIndex, anchors: DataFrame, k: int) -> DataFrame:
    """Find each anchor's top ``k`` positives, using its k-th score in the home shard as a bound to prune shards."""
    unbounded = anchors.withColumns(
        {"lows": F.lit([-math.inf]), "highs": F.lit([math.inf])}
    )
    home_matches = index.search(unbounded, k, same_label=True, home_only=True)
    thresholds = home_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    bounded = unbounded.join(thresholds, "id", "left").withColumn(
        "lows", F.array(F.coalesce("bar", F.lit(-math.inf)))
    )
    return index.search(bounded, k, same_label=True)
