"""Influence and audience metrics: PageRank, personalized PageRank, and two-hop reach."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.blocks import BlockGraph, EdgeMessages
from postloom.graph.follows import get_follow_edges
from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.operators.profiles import find_users_by_name
from postloom.operators.sketches import hll_estimate
from postloom.storage.scratch import materialize, materialize_and_measure

DAMPING = 0.85


def _build_transition_edges(accounts: DataFrame, damping: float) -> DataFrame:
    """Return the follow edges, excluding self-follows, with the damped transition probability as ``share``."""
    edges = materialize(get_follow_edges(accounts, self_follows=False))
    transition_probs = edges.groupBy("user_id").agg(
        (damping / F.count("*")).alias("share")
    )
    return materialize(join_lookup_table(edges, transition_probs, "user_id"))


def pagerank(
    accounts: DataFrame, damping: float = DAMPING, tolerance: float = 0.009
) -> DataFrame:
    """Compute every account's PageRank ``score`` to within a relative error of ``tolerance``.

    Teleportation and dangling-node mass are distributed uniformly, so they only scale the result.
    It is enough to solve ``x = 1 + A x``, where ``A`` is the damped transition matrix, and normalize
    once. Every account starts with a mass of 1 and pushes its residual (``pending``) only when that
    exceeds a threshold, so progressively fewer edges carry mass. Once no residual exceeds
    ``tolerance``, every account is within that fraction of its converged value.
    """
    # With a threshold equal to the tolerance, small late residuals would trigger extra iterations.
    push_threshold = tolerance / 4

    def compute_contributions(block: np.ndarray) -> np.ndarray:
        return np.where(
            block["pending"] > push_threshold, block["pending"] * block["share"], 0.0
        )

    def update_mass(block: np.ndarray, messages: EdgeMessages) -> None:
        incoming_mass = np.bincount(messages.node, messages.value, len(block))
        block["mass"] += incoming_mass
        block["pending"] = incoming_mass + np.where(
            block["pending"] > push_threshold, 0.0, block["pending"]
        )
        block["active"] = block["pending"] > tolerance

    edges, metrics = materialize_and_measure(
        get_follow_edges(accounts, self_follows=False), n=F.count("*")
    )
    endpoints = edges.selectExpr(
        "stack(2, user_id, 1L, friend_id, 0L) AS (node, n_friends)"
    )
    grouped_by_node = endpoints.union(accounts.selectExpr("user_id", "0L")).groupBy(
        "node"
    )
    nodes = materialize(
        grouped_by_node.agg(
            (damping / F.greatest(F.sum("n_friends"), F.lit(1))).alias("share")
        )
    )
    with BlockGraph(nodes.select("node"), edges, metrics["n"]) as graph:
        initial_state = graph.numbered(nodes).selectExpr(
            "*", "1D AS mass", "1D AS pending", "true AS active"
        )
        state, _ = graph.iterate(initial_state, compute_contributions, update_mass)
    total_mass = state.agg(F.sum("mass")).first()[0] or 1
    return graph.named(state).select(
        F.col("node").alias("user_id"), (F.col("mass") / total_mass).alias("score")
    )


def recommend_by_personalized_pagerank(
    accounts: DataFrame,
    screen_name: str,
    k: int = 20,
    steps: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Return the top ``k`` accounts by personalized PageRank, excluding the user and accounts they already follow.

    Any mass that does not propagate to a friend teleports back to the named user.
    """
    sources, metrics = materialize_and_measure(
        find_users_by_name(accounts, screen_name), n=F.count("*")
    )
    n_sources = metrics["n"] or 1
    edges = SaltedRows(
        _build_transition_edges(accounts, damping), "user_id", "friend_id"
    )
    scores = sources.withColumn("score", F.lit(1 / n_sources))
    for _ in range(steps):
        propagated = (
            edges.join(scores)
            .groupBy("friend_id")
            .agg(F.expr("sum(score * share)"))
            .toDF("user_id", "score")
        )
        propagated, metrics = materialize_and_measure(propagated, total=F.sum("score"))
        scores = propagated.unionByName(
            sources.withColumn(
                "score", F.lit((1 - (metrics["total"] or 0)) / n_sources)
            )
        )
    friends = edges.rows.join(sources, "user_id", "left_semi").selectExpr(
        "friend_id AS user_id"
    )
    return (
        scores.join(sources.unionByName(friends), "user_id", "left_anti")
        .filter("score > 0")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .orderBy(F.round("score", 12).desc(), "user_id")
        .limit(k)
    )


def estimate_two_hop_reach(accounts: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Return each followed account's exact ``n_followers`` and estimated ``reach``, including followers of followers.

    Each edge carries a HyperLogLog sketch of the follower's own followers instead of the full set.
    Sketches of small sets are compact and nearly exact; large ones have a relative error of about 1.6%.
    """
    edges = materialize(get_follow_edges(accounts, self_follows=False))
    # Add each account to its own sketch so that it is counted exactly once and can be subtracted afterwards.
    follower_sketches = materialize(
        edges.union(
            edges.selectExpr("explode(array(user_id, friend_id)) AS id").select(
                "id", "id"
            )
        )
        .groupBy(F.col("friend_id").alias("user_id"))
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), lg_registers).alias("sketch"))
    )
    incoming_sketches = (
        SaltedRows(edges, "user_id", "friend_id")
        .join(follower_sketches)
        .selectExpr("friend_id", "sketch", "1 AS follows")
    )
    return (
        follower_sketches.withColumn("follows", F.lit(0))
        .union(incoming_sketches)
        .groupBy("user_id")
        .agg(
            F.sum("follows").alias("n_followers"),
            (hll_estimate(F.hll_union_agg("sketch")) - 1).alias("estimate"),
        )
        .filter("n_followers > 0")
        .selectExpr(
            "user_id", "n_followers", "greatest(estimate, n_followers) AS reach"
        )
    )
