"""Strongly connected components (SCCs) of the follow graph: groups whose members can all reach each other.

A post by any member can propagate to all the others. SCCs also expose follow rings, which avoid reciprocal
follows so as not to look like follow farms and therefore do not appear in the mutual-follow graph.

The algorithm alternates trimming and coloring (Orzan, 2004). Trimming removes nodes that cannot be on a cycle.
Coloring labels each node with its minimum ancestor and minimum descendant. If the two are equal, they identify
its component. An edge whose endpoints differ in either color is not on any cycle and is removed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.blocks import BlockGraph, EdgeMessages
from postloom.graph.follows import get_follow_edges
from postloom.graph.groups import label_clusters
from postloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_few_rows,
    join_lookup_table,
)
from postloom.session import measured_broadcasts
from postloom.storage.scratch import materialize, materialize_and_measure

# Trimming shortens a chain one edge at a time, so repeat it only while it removes this fraction of the edges.
_MIN_TRIM_FRACTION = 0.1
# Enough iterations for colors to propagate across a social graph; only long chains need more.
_BLOCK_GRAPH_ITERATIONS = 24


def find_follow_sccs(accounts: DataFrame) -> DataFrame:
    """Return the ``circle_id`` (smallest id in the SCC) and ``circle_size`` of every user and friend.

    An account that is not on a cycle forms a singleton component. Self-follows and duplicate rows have no effect.
    """
    edges = materialize(
        get_follow_edges(accounts, self_follows=False).toDF("node", "other")
    )
    nodes = (
        accounts.selectExpr("user_id AS node").union(edges.select("other")).distinct()
    )
    with measured_broadcasts(accounts.sparkSession):
        return materialize(
            label_clusters(strongly_connected_components(nodes, edges), "circle")
        )


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``cluster``, the id of a member of its SCC, given edges from ``node`` to ``other``."""
    # Number high-degree nodes first, since they belong to the large components. Ties are ordered
    # pseudorandomly, which splits a chain of small components into progressively shorter segments.
    sorted_nodes = _find_nodes_with_in_and_out_edges(edges).orderBy(
        F.expr("floor(log2(arriving * leaving))").desc(), F.xxhash64("node"), "node"
    )
    node_index = materialize(
        sorted_nodes.select("node", F.monotonically_increasing_id().alias("number"))
    )
    indexed_edges = edges.join(node_index, "node").join(
        node_index.toDF("other", "other_number"), "other"
    )
    edges, n_edges = _trim_edges(
        indexed_edges.selectExpr("number AS node", "other_number AS other")
    )
    resolved_batches = [node_index.selectExpr("number", "number AS first").limit(0)]
    while n_edges:
        colors = _propagate_colors(edges, n_edges)
        resolved_batches.append(
            colors.filter("source = target").select("node", "source")
        )
        unresolved = _find_unresolved_nodes(colors, edges)
        dst_colors = unresolved.withColumnRenamed("node", "other")
        same_color_edges = edges.join(unresolved, "node").join(
            dst_colors, dst_colors.columns
        )
        edges, n_edges = _trim_edges(same_color_edges.select("node", "other"))
    assignments = (
        reduce(DataFrame.union, resolved_batches)
        .join(node_index, "number")
        .join(node_index.toDF("cluster", "first"), "first")
    )
    return nodes.join(materialize(assignments), "node", "left").selectExpr(
        "node", "coalesce(cluster, node) AS cluster"
    )


def _find_nodes_with_in_and_out_edges(edges: DataFrame) -> DataFrame:
    """Return the nodes whose in-degree (``arriving``) and out-degree (``leaving``) are both positive."""
    endpoints = edges.selectExpr(
        "stack(2, node, 0D, 1D, other, 1D, 0D) AS (node, arriving, leaving)"
    )
    return (
        endpoints.groupBy("node")
        .sum("arriving", "leaving")
        .toDF(*endpoints.columns)
        .filter("arriving * leaving > 0")
    )


def _find_unresolved_nodes(colors: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that may belong to an SCC that has not been identified yet.

    The lower of such a component's two colors is a node outside it, so some member has an edge from or toward that
    node in addition to its cycle edge. Color pairs with no such branching node, as in a chain, are pruned immediately.
    """
    candidates = colors.filter("source != target")
    branch_nodes = candidates.join(
        _find_nodes_with_in_and_out_edges(edges), "node"
    ).filter("if(source < target, arriving, leaving) > 1")
    return join_lookup_table(
        candidates,
        branch_nodes.select("source", "target").distinct(),
        ["source", "target"],
    )


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    prev_count = float("inf")
    while True:
        edges, metrics = materialize_and_measure(edges, n=F.count("*"))
        if not 0 < metrics["n"] < (1 - _MIN_TRIM_FRACTION) * prev_count:
            return edges, metrics["n"]
        prev_count = metrics["n"]
        internal_nodes = materialize(
            _find_nodes_with_in_and_out_edges(edges).select("node")
        )
        edges = edges.join(internal_nodes, "node", "left_semi").join(
            internal_nodes.toDF("other"), "other", "left_semi"
        )


def _compute_initial_colors(edges: DataFrame, n_edges: int) -> DataFrame:
    """Run the first coloring iterations, which update the most nodes, on a ``BlockGraph``.

    Return each node's ``colour`` in both directions, with ``fresh`` set if it changed in the last iteration.
    """

    def update_colors(block: np.ndarray, messages: EdgeMessages) -> None:
        for index, (field, direction_mask) in enumerate(
            (("source", messages.inward), ("target", ~messages.inward))
        ):
            min_colors = block[field].copy()
            np.minimum.at(
                min_colors,
                messages.node[direction_mask],
                messages.value[direction_mask, index],
            )
            block[f"new_{field}"], block[field] = min_colors < block[field], min_colors
        block["active"] = block["new_source"] | block["new_target"]

    nodes = materialize(
        edges.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    )
    flag_exprs = (f"true AS {name}" for name in ("new_source", "new_target", "active"))
    with BlockGraph(
        nodes, edges.select("node", "other"), n_edges, both_ways=True
    ) as graph:
        initial_state = graph.numbered(
            nodes.selectExpr("node", "node AS source", "node AS target", *flag_exprs)
        )
        state, _ = graph.iterate(
            initial_state,
            lambda block: np.stack([block["source"], block["target"]], 1),
            update_colors,
            _BLOCK_GRAPH_ITERATIONS,
        )
    unpivot_expr = (
        "stack(2, true, node, source, new_source, false, node, target, new_target)"
    )
    return graph.named(state).selectExpr(
        f"{unpivot_expr} AS (forwards, node, colour, fresh)"
    )


def _propagate_colors(edges: DataFrame, n_edges: int) -> DataFrame:
    """Label each ``node`` with its minimum ancestor (``source``) and minimum descendant (``target``), itself included.

    Forward and backward propagation run together, and only changed colors are sent. Each node also adopts the
    color of its color node (pointer jumping), so a long cycle does not need one iteration per edge.
    Large graphs start on a ``BlockGraph``, where an iteration neither shuffles the edges nor broadcasts the colors.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, node, other, false, other, node) AS (forwards, node, other)"
    )
    if n_edges > MAX_BROADCAST_ROWS:
        state = _compute_initial_colors(edges, n_edges)
    else:
        state = bidirectional_edges.select(
            "forwards", F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        state = state.selectExpr("*", "node AS colour", "true AS fresh")
    while True:
        state, metrics = materialize_and_measure(state, n_fresh=F.count_if("fresh"))
        if not metrics["n_fresh"]:
            break
        messages = bidirectional_edges.join(
            broadcast_if_few_rows(state.filter("fresh"), metrics["n_fresh"]),
            ["forwards", "node"],
        )
        shortcuts = state.filter("colour < node").selectExpr(
            "forwards", "node AS colour", "colour AS further"
        )
        state = (
            state.join(shortcuts, ["forwards", "colour"], "left")
            .selectExpr(
                "forwards",
                "node",
                "coalesce(further, colour) AS offer",
                "colour AS old",
            )
            .union(messages.selectExpr("forwards", "other", "colour", "NULL"))
            .groupBy("forwards", "node")
            .agg(
                F.min("offer").alias("colour"),
                (F.min("offer") < F.min("old")).alias("fresh"),
            )
        )
    pivot_exprs = (
        F.expr(f"max(if(forwards = {is_forward}, colour, NULL))")
        for is_forward in (True, False)
    )
    return materialize(
        state.groupBy("node").agg(*pivot_exprs).toDF("node", "source", "target")
    )
