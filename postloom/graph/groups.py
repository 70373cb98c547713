"""Connected components and community detection for undirected graphs, such as the mutual-follow graph.

A graph is given as links of ``node``, ``other`` and an integer ``weight``, with one row per direction. Both
algorithms contract it level by level. A level maps each ``node`` to a ``cluster``, and the clusters become
the nodes of the next level. Random choices are hash-based, so the results are deterministic.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.follows import get_mutual_links
from postloom.operators.joins import broadcast_if_few_rows, join_lookup_table
from postloom.session import get_shuffle_partitions
from postloom.storage.scratch import materialize, materialize_and_measure

# Move only a sample of the nodes per step; otherwise neighbors would oscillate between each other's clusters.
_MOVING_PERCENT = 70
_MOVES_PER_SWEEP = 2


def find_mutual_follow_components(accounts: DataFrame) -> DataFrame:
    """Return every user's ``component_id`` (the smallest user id in the component) and ``component_size``."""
    users = accounts.selectExpr("user_id AS node").distinct()
    return label_clusters(
        connected_components(users, _build_mutual_graph(accounts)), "component"
    )


def find_mutual_follow_communities(accounts: DataFrame) -> DataFrame:
    """Return the ``community_id`` (smallest member id) and ``community_size`` of every user with a mutual follow."""
    return label_clusters(
        detect_communities(_build_mutual_graph(accounts)), "community"
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``cluster`` column identifying the connected component of each ``node``. Weights are not required.

    Each level merges every node with its lowest-hash neighbor. This removes a constant fraction
    of the nodes, so even a long chain takes only a logarithmic number of levels (Boegeholz et al.,
    "In-database connected component analysis", 2020).
    """
    levels = []
    links, metrics = materialize_and_measure(
        links.select("node", "other"), n=F.count("*")
    )
    while n_links := metrics["n"]:
        node_key, neighbor_key = (
            f"struct(xxhash64({column}, {len(levels)}) AS hash, {column} AS id)"
            for column in ("node", "other")
        )
        # A leaf always merges into its neighbor, so a star contracts in a single level.
        parent_expr = F.expr(
            f"if(count(*) = 1, min(other), min(least({node_key}, {neighbor_key})).id)"
        )
        parents = materialize(links.groupBy("node").agg(parent_expr.alias("cluster")))
        # One pointer-jumping step contracts chains faster. Two nodes that point to each other must share a cluster.
        grandparents = parents.join(
            broadcast_if_few_rows(parents.toDF("cluster", "next"), n_links), "cluster"
        )
        level = materialize(
            grandparents.selectExpr(
                "node", "if(next = node, least(node, cluster), next) AS cluster"
            )
        )
        levels.append((level, n_links))
        contracted_links = _get_inter_cluster_links(
            links, broadcast_if_few_rows(level, n_links)
        ).selectExpr("one AS node", "two AS other")
        links, metrics = materialize_and_measure(
            contracted_links.distinct(), n=F.count("*")
        )
    return _resolve_final_clusters(nodes.withColumn("cluster", F.col("node")), levels)


def detect_communities(links: DataFrame, tolerance: float = 0.003) -> DataFrame:
    """Assign each linked ``node`` to a ``cluster`` by greedily maximizing modularity.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves: nodes join the neighboring
    cluster with the highest modularity gain. A level ends when a sweep of moves gains less than
    ``tolerance``, and the algorithm stops when an entire level does.
    """
    links, total = _materialize_links(links)
    nodes = _init_singleton_clusters(links.selectExpr("node", "weight AS degree"))
    assignments = nodes.select("node", "cluster")
    inter_cluster_weight = total
    seeds = itertools.count()
    modularity = None
    while inter_cluster_weight:
        with _cache_links_by_neighbor(links, nodes) as cached_links:
            modularity = (
                _compute_modularity(cached_links, nodes, total)
                if modularity is None
                else modularity
            )
            start_modularity, gain = modularity, math.inf
            while gain >= tolerance:
                updated_nodes = nodes
                for _ in range(_MOVES_PER_SWEEP):
                    updated_nodes = materialize(
                        _best_moves(cached_links, updated_nodes, total, next(seeds))
                    )
                gain = (
                    _compute_modularity(cached_links, updated_nodes, total) - modularity
                )
                if gain > 0:
                    nodes, modularity = updated_nodes, modularity + gain
        level = nodes.select("node", "cluster")
        assignments = _compose_levels(assignments, level)
        if modularity - start_modularity < tolerance:
            break
        links, inter_cluster_weight = _aggregate_cluster_links(links, level)
        nodes = _init_singleton_clusters(nodes.selectExpr("cluster AS node", "degree"))
    return assignments


@contextmanager
def _cache_links_by_neighbor(links: DataFrame, nodes: DataFrame) -> Iterator[DataFrame]:
    """Cache the links with each ``node``'s ``degree``, partitioned by ``other`` so joins on it do not reshuffle them."""
    links_with_degree = links.join(
        nodes.select("node", "degree").hint("shuffle_hash"), "node"
    )
    cached = links_with_degree.repartition(
        get_shuffle_partitions(links.sparkSession), "other"
    ).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _compute_modularity(links: DataFrame, nodes: DataFrame, total: int) -> float:
    """Compute modularity. Links contracted at earlier levels are absent from ``links`` but still count in ``total``."""
    level = nodes.select("node", "cluster").hint("shuffle_hash")
    # Every link appears in both directions, so keep one direction and double its weight.
    unique_links = (
        links.filter("node < other")
        .join(level.toDF("other", "two"), "other")
        .join(level, "node")
    )
    cut_loss = unique_links.filter("cluster != two").selectExpr(
        f"2 * weight / {total}D AS loss"
    )
    null_model_loss = (
        nodes.groupBy("cluster")
        .agg(F.expr(f"pow(sum(degree) / {total}D, 2)").alias("loss"))
        .select("loss")
    )
    return 1 - round(cut_loss.union(null_model_loss).agg(F.sum("loss")).first()[0], 9)


def _build_mutual_graph(accounts: DataFrame) -> DataFrame:
    return get_mutual_links(accounts).selectExpr(
        "user_id AS node", "other", "1L AS weight"
    )


def _init_singleton_clusters(degrees: DataFrame) -> DataFrame:
    """Sum ``degree`` per ``node`` and assign each node to its own cluster."""
    nodes = degrees.groupBy("node").agg(F.sum("degree").alias("degree"))
    return materialize(nodes.withColumn("cluster", F.col("node")))


def _materialize_links(links: DataFrame) -> tuple[DataFrame, int]:
    links, metrics = materialize_and_measure(links, total=F.sum("weight"))
    return links, metrics["total"] or 0


def _get_inter_cluster_links(links: DataFrame, level: DataFrame) -> DataFrame:
    """Return the links whose endpoints are in different clusters, with the cluster ids as ``one`` and ``two``."""
    return (
        links.join(level.toDF("node", "one"), "node")
        .join(level.toDF("other", "two"), "other")
        .filter("one != two")
    )


def _aggregate_cluster_links(
    links: DataFrame, level: DataFrame
) -> tuple[DataFrame, int]:
    cluster_links = (
        _get_inter_cluster_links(links, level)
        .groupBy("one", "two")
        .agg(F.sum("weight"))
    )
    return _materialize_links(cluster_links.toDF("node", "other", "weight"))


def _best_moves(links: DataFrame, nodes: DataFrame, total: int, seed: int) -> DataFrame:
    """Move a sample of ``nodes`` to the cluster with the highest modularity gain, and return all nodes.

    Each candidate move carries every input to its gain, so the candidates are shuffled only once.
    """
    volumes = nodes.groupBy("cluster").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = nodes.join(volumes.hint("shuffle_hash"), "cluster")
    sampled_links = links.filter(
        f"pmod(xxhash64(node, {seed}), 100) < {_MOVING_PERCENT}"
    )
    candidate_moves = sampled_links.join(
        nodes_with_volume.selectExpr("node AS other", "cluster", "volume").hint(
            "shuffle_hash"
        ),
        "other",
    )
    gain_expr = f"weight - degree * double(volume - if(own, degree, 0)) / {total}D"
    return (
        candidate_moves.selectExpr(
            "node", "degree", "cluster", "volume", "weight", "false AS own"
        )
        # A node may only join a cluster at least as large as itself, or two large nodes could merge via a small one.
        .filter("volume >= degree")
        .union(
            nodes_with_volume.selectExpr(
                "node", "degree", "cluster", "volume", "0L", "true"
            )
        )
        .repartition("node")
        .groupBy("node", "degree", "cluster", "volume")
        .agg(F.sum("weight").alias("weight"), F.max("own").alias("own"))
        .groupBy("node", "degree")
        .agg(
            F.expr(f"max(struct({gain_expr} AS gain, cluster)).cluster").alias(
                "cluster"
            )
        )
    )


def _compose_levels(level: DataFrame, next_level: DataFrame) -> DataFrame:
    """Map each node through ``level`` and then ``next_level``; clusters missing from the latter are unchanged."""
    joined = level.join(next_level.toDF("cluster", "next"), "cluster", "left")
    return joined.withColumn("cluster", F.coalesce("next", "cluster")).select(
        level.columns
    )


def _resolve_final_clusters(
    assignments: DataFrame, levels: list[tuple[DataFrame, int]]
) -> DataFrame:
    """Map ``assignments`` through ``(level, max row count)`` pairs, joining top-down so each is shuffled only once."""
    if not levels:
        return assignments
    (level, n_rows), *higher_levels = levels
    return _compose_levels(
        assignments,
        broadcast_if_few_rows(_resolve_final_clusters(level, higher_levels), n_rows),
    )


def label_clusters(assignments: DataFrame, prefix: str) -> DataFrame:
    """Return each node as ``user_id``, with its cluster's smallest id (``<prefix>_id``) and size (``<prefix>_size``)."""
    assignments = materialize(assignments)
    labels = assignments.groupBy("cluster").agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return join_lookup_table(assignments, labels, "cluster").selectExpr(
        "node AS user_id", f"{prefix}_id", f"{prefix}_size"
    )
