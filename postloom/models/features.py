"""Shared model utilities: the holdout split and co-occurrence statistics for words and hashtags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.values import evaluate_once, poisson_llr
from postloom.operators.joins import join_lookup_table
from postloom.operators.terms import count_by
from postloom.storage.scratch import materialize, materialize_and_measure


def is_held_out() -> Column:
    """Return true for the 20% of posts held out from training: those whose id ends in 0 or 1."""
    return F.expr("right(post_id, 1) IN ('0', '1')")


def explode_plain_words(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``word``: a normalized token that is not a hashtag, mention or URL."""
    return _normalize_plain_tokens(
        posts.select(*keep_cols, F.explode(text.extract_tokens()).alias("token")),
        *keep_cols,
    )


def extract_hashtag_contexts(
    posts: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """Return one row per co-occurring ``hashtag`` and ``word`` in a text.

    The context is the whole text by default, or the tokens within ``max_distance`` of each hashtag occurrence.
    """
    tokens = F.array_distinct(text.extract_tokens())
    context_sql = "tokens"
    if max_distance is not None:
        tokens = text.extract_tokens()
        context_sql = f"slice(tokens, greatest(place + 1 - {max_distance:d}, 1), least(place, {max_distance:d}) + 1 + {max_distance:d})"
    pairs = (
        posts.filter("contains(text, '#')")
        .select(evaluate_once(tokens).alias("tokens"))
        .select("tokens", F.posexplode("tokens").alias("place", "hashtag"))
        .filter(text.is_hashtag("hashtag"))
        .selectExpr("hashtag", f"explode({context_sql}) AS token")
    )
    return _normalize_plain_tokens(pairs, "hashtag")


def find_associations(pairs: DataFrame) -> DataFrame:
    """Find the value pairs of two columns that co-occur at least twice and more often than expected by chance.

    ``n`` and ``expected`` are the observed and expected co-occurrence counts, and ``surprise`` is their
    Poisson log-likelihood ratio. ``n_<column>`` is the marginal count of each value.
    """
    left_col, right_col = pairs.columns
    counts, metrics = materialize_and_measure(
        count_by(pairs, left_col, right_col), total=F.sum("n")
    )
    repeated = counts.filter("n >= 2")
    for column in (left_col, right_col):
        repeated = join_lookup_table(
            repeated,
            counts.groupBy(column).agg(F.sum("n").alias(f"n_{column}")),
            column,
        )
    return _filter_above_expected(repeated, left_col, right_col, metrics["total"] or 1)


def find_symmetric_associations(pairs: DataFrame) -> DataFrame:
    """Like ``find_associations``, but for unordered pairs of distinct values. The smaller value comes first."""
    left_col, right_col = pairs.columns
    ordered = pairs.select(
        F.least(left_col, right_col).alias(left_col),
        F.greatest(left_col, right_col).alias(right_col),
    )
    counts, metrics = materialize_and_measure(
        count_by(ordered, left_col, right_col), total=F.sum("n")
    )
    marginals = materialize(
        counts.selectExpr(f"stack(2, {left_col}, n, {right_col}, n) AS (value, n)")
        .groupBy("value")
        .sum("n")
    )
    repeated = counts.filter("n >= 2")
    for column in (left_col, right_col):
        repeated = repeated.join(marginals.toDF(column, f"n_{column}"), column)
    return _filter_above_expected(
        repeated, left_col, right_col, 2 * (metrics["total"] or 1)
    )


def _filter_above_expected(
    counts: DataFrame, left_col: str, right_col: str, total: int
) -> DataFrame:
    return (
        counts.withColumn(
            "expected", F.expr(f"double(n_{left_col}) * n_{right_col} / {total}D")
        )
        .withColumn("surprise", poisson_llr("n", "expected"))
        .filter("surprise > 0")
    )


def _normalize_plain_tokens(tokens: DataFrame, *keep_cols: str) -> DataFrame:
    plain_tokens = tokens.filter(text.is_plain_token("token"))
    return plain_tokens.select(
        *keep_cols, evaluate_once(text.folded("token")).alias("word")
    ).filter("word != ''")
