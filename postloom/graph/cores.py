"""K-core decomposition: a node's core number is the largest k for which it is in a subgraph of minimum degree k.

Unlike a follower count, it only increases with neighbours that are themselves well connected.

Each node's estimate starts at its degree and is lowered to the h-index of its neighbours' estimates until
convergence (Montresor, De Pellegrini and Miorandi, 2013). This can take hundreds of iterations, so it runs on a
``BlockGraph``, where each iteration shuffles only the node values.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.blocks import BlockGraph, EdgeMessages
from postloom.graph.follows import get_contacts
from postloom.graph.groups import connected_components
from postloom.operators.joins import MAX_BROADCAST_ROWS, join_lookup_table
from postloom.session import measured_broadcasts
from postloom.storage.scratch import materialize, materialize_and_measure

ITERATIONS_BEFORE_SHORTCUT = 32
_MAX_DOUBLINGS = 3


def compute_account_core_numbers(
    accounts: DataFrame, patience: int = ITERATIONS_BEFORE_SHORTCUT
) -> DataFrame:
    """Compute ``degree`` and ``core_number`` for every user and friend, treating follows as undirected edges.

    Isolated accounts get 0 for both. Self-follows and duplicate rows are ignored.
    """
    cores = compute_core_numbers(
        get_contacts(accounts).selectExpr("user_id AS node", "other"), patience
    )
    all_nodes = cores.union(accounts.selectExpr("user_id", "0L", "0L"))
    return (
        all_nodes.groupBy("node")
        .agg(F.max("degree"), F.max("core"))
        .toDF("user_id", "degree", "core_number")
    )


def compute_core_numbers(
    symmetric_edges: DataFrame, patience: int = ITERATIONS_BEFORE_SHORTCUT
) -> DataFrame:
    """Return ``node``, ``degree`` and ``core``, given distinct (``node``, ``other``) edges listed in both directions.

    Updates propagate along a chain one hop per iteration, so after ``patience`` iterations whole chains are
    lowered at once. That shortcut costs as much as dozens of iterations, so it runs at increasing intervals.
    """

    def update_cores(block_state: np.ndarray, messages: EdgeMessages) -> None:
        """Lower each estimate to the h-index of its neighbours' estimates.

        ``told`` records the estimate last sent to neighbours, and ``support`` how many had at least that value.
        """
        prev_core = block_state["core"].copy()
        support = np.bincount(
            messages.node[messages.value >= prev_core[messages.node]],
            minlength=len(block_state),
        )
        needs_update = support < prev_core
        edge_mask = needs_update[messages.node]
        # After sorting by node and descending value, the h-index is the number of values at least equal to their rank.
        sort_keys = np.sort(
            messages.node[edge_mask] << 32 | (2**31 - 1 - messages.value[edge_mask])
        )
        nodes = sort_keys >> 32
        values = 2**31 - 1 - (sort_keys & (2**32 - 1))
        counts = np.bincount(nodes, minlength=len(block_state))
        ranks = np.arange(len(sort_keys)) - (counts.cumsum() - counts)[nodes] + 1
        block_state["core"][needs_update] = np.bincount(
            nodes[values >= ranks], minlength=len(block_state)
        )[needs_update]
        block_state["told"], block_state["support"], block_state["active"] = (
            prev_core,
            support,
            needs_update,
        )

    edges, metrics = materialize_and_measure(
        symmetric_edges.filter("node < other").select("node", "other"), n=F.count("*")
    )
    endpoints = edges.select(F.explode(F.array("node", "other")).alias("node"))
    degrees = materialize(endpoints.groupBy("node").agg(F.count("*").alias("degree")))
    with (
        measured_broadcasts(symmetric_edges.sparkSession),
        BlockGraph(
            degrees.select("node"), edges, metrics["n"], both_ways=True
        ) as graph,
    ):
        initial_columns = (
            "int(degree) AS core",
            "0 AS told",
            "0 AS support",
            "true AS active",
        )
        state = graph.numbered(degrees).selectExpr("*", *initial_columns)
        for round_index in itertools.count():
            n_iterations = patience << min(round_index, _MAX_DOUBLINGS)
            state, n_active = graph.iterate(
                state,
                lambda block_state: block_state["core"],
                update_cores,
                n_iterations,
            )
            if not n_active:
                return graph.named(state).selectExpr(
                    "node", "degree", "bigint(core) AS core"
                )
            state = _lower_chain_cores(state, graph.edges)


def _lower_chain_cores(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate core decreases through whole chains of critical nodes in one step.

    A critical node has no surplus support, so its estimate drops as soon as it loses one supporting neighbour.
    Connected critical nodes with the same estimate therefore all drop together.
    """
    critical_nodes = state.filter("support <= told").selectExpr(
        "node", "told", "core < told AS falls"
    )
    critical_nodes, metrics = materialize_and_measure(critical_nodes, n=F.count("*"))
    endpoints = critical_nodes.select("node", "told").hint(
        "broadcast" if metrics["n"] <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    chain_edges = edges.join(endpoints, "node").join(
        endpoints.toDF("other", "told"), ["other", "told"]
    )
    symmetric_edges = chain_edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    chains = materialize(connected_components(critical_nodes, symmetric_edges))
    nodes_to_lower = join_lookup_table(
        chains, chains.filter("falls").select("cluster").distinct(), "cluster"
    )
    with_ceiling = state.join(
        nodes_to_lower.selectExpr("node", "told - 1 AS ceiling"), "node", "left"
    )
    return with_ceiling.withColumn("core", F.least("core", "ceiling")).drop("ceiling")
