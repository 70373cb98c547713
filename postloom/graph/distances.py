"""Shortest-path distances from a user in the follow graph."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.blocks import BlockGraph, EdgeMessages
from postloom.graph.follows import get_follow_edges
from postloom.operators.joins import SaltedRows
from postloom.operators.profiles import find_users_by_name
from postloom.session import measured_broadcasts
from postloom.storage.scratch import materialize, materialize_and_measure

# BFS typically exhausts a social graph by this depth; only long chains go deeper.
_SINGLE_HOP_DEPTH = 12
# Path doubling is always allowed up to this many joined rows, however small the graph is.
_MIN_DOUBLING_BUDGET = 1_000_000


def follow_distances(accounts: DataFrame, screen_name: str) -> DataFrame:
    """Return the minimum ``hops`` from any user with this screen name to every reachable account.

    Uses breadth-first search (BFS). The first levels run on a ``BlockGraph`` to avoid shuffling the edges
    at each level. Deeper levels use path doubling, so a chain of n accounts does not need n iterations:
    given the last ``stride`` levels, walks of exactly ``stride`` edges reach all of the next ``stride``
    levels at once. Walks into unvisited accounts are self-joined to double the stride, as long as the
    join output is no larger than the graph (or ``_MIN_DOUBLING_BUDGET``, if greater).
    """
    walks, metrics = materialize_and_measure(
        get_follow_edges(accounts, self_follows=False), n=F.count("*")
    )
    max_join_rows = max(metrics["n"], _MIN_DOUBLING_BUDGET)
    visited, frontier_size = _search_initial_levels(
        walks, metrics["n"], find_users_by_name(accounts, screen_name)
    )
    if not frontier_size:
        return visited
    # Each level is materialized once. Walks ending at a visited account are dropped, so the set keeps shrinking.
    levels = [visited]
    depth = _SINGLE_HOP_DEPTH
    stride = 1
    frontier = visited.filter(f"hops > {depth - stride}")
    discovered = visited
    with measured_broadcasts(accounts.sparkSession):
        while True:
            walks = materialize(_drop_walks_to_visited(walks, discovered))
            candidates = SaltedRows(walks, "user_id", "friend_id").join(frontier)
            candidates = candidates.selectExpr(
                "friend_id AS user_id", f"hops + {stride} AS hops"
            )
            discovered = candidates.groupBy("user_id").agg(F.min("hops").alias("hops"))
            discovered, metrics = materialize_and_measure(
                discovered, deepest=F.max("hops")
            )
            levels.append(discovered)
            depth += stride
            if (metrics["deepest"] or 0) < depth:
                return reduce(DataFrame.union, levels)
            if _count_doubled_walks(walks) <= max_join_rows:
                walks, stride, frontier = (
                    _double_walks(walks),
                    2 * stride,
                    materialize(frontier.union(discovered)),
                )
            else:
                frontier = discovered


def _search_initial_levels(
    edges: DataFrame, n_edges: int, sources: DataFrame
) -> tuple[DataFrame, int]:
    """Return the accounts within ``_SINGLE_HOP_DEPTH`` hops and the size of the BFS frontier at that depth."""

    def expand_frontier(block: np.ndarray, messages: EdgeMessages) -> None:
        block["depth"] += 1
        block["active"] = (
            np.bincount(messages.node[messages.value], minlength=len(block)) > 0
        ) & (block["hops"] < 0)
        block["hops"] = np.where(block["active"], block["depth"], block["hops"])

    endpoints = edges.selectExpr(
        "explode(array(user_id, friend_id)) AS node", "-1 AS hops"
    )
    nodes = materialize(
        endpoints.union(sources.selectExpr("user_id", "0"))
        .groupBy("node")
        .agg(F.max("hops").alias("hops"))
    )
    with BlockGraph(nodes.select("node"), edges, n_edges) as graph:
        initial_state = graph.numbered(nodes).selectExpr(
            "*", "0 AS depth", "hops = 0 AS active"
        )
        state, frontier_size = graph.iterate(
            initial_state,
            lambda block: block["active"],
            expand_frontier,
            _SINGLE_HOP_DEPTH,
        )
    return (
        materialize(
            graph.named(state.filter("hops >= 0")).selectExpr("node AS user_id", "hops")
        ),
        frontier_size,
    )


def _drop_walks_to_visited(walks: DataFrame, visited: DataFrame) -> DataFrame:
    remaining_walks = walks.join(
        visited.selectExpr("user_id AS friend_id"), "friend_id", "left_anti"
    )
    return remaining_walks.select("user_id", "friend_id")


def _count_doubled_walks(walks: DataFrame) -> float:
    """Compute the row count of the walks' self-join from node degrees, without running the join."""
    endpoints = walks.selectExpr(
        "stack(2, friend_id, 1D, 0D, user_id, 0D, 1D) AS (account, arriving, leaving)"
    )
    degree_products = endpoints.groupBy("account").agg(
        (F.sum("arriving") * F.sum("leaving")).alias("n")
    )
    return degree_products.agg(F.sum("n")).first()[0] or 0


def _double_walks(walks: DataFrame) -> DataFrame:
    joined = walks.toDF("user_id", "middle").join(
        walks.toDF("middle", "friend_id"), "middle"
    )
    return (
        joined.select("user_id", "friend_id").filter("user_id != friend_id").distinct()
    )
