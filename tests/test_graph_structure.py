"""Check SCCs, core numbers and maximum coverage against reference algorithms, and on long chains and hubs."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from postloom.graph import cores, coverage, cycles, groups
from tests.support import make_accounts_df, rows_of, sorted_rows


def random_follows(seed: int, n_users: int, max_friends: int) -> dict[str, set[str]]:
    """Generate a graph with many small SCCs by linking mostly nearby IDs. Some friends have no account row."""
    rng = random.Random(seed)
    return {
        str(user): {
            str(user + round(rng.gauss(0, 4)))
            for _ in range(rng.randint(0, max_friends))
        }
        for user in range(n_users)
    }


def count_passes(monkeypatch, module) -> list:
    passes = []
    original = module.materialize_and_measure
    monkeypatch.setattr(
        module,
        original.__name__,
        lambda df, **kwargs: passes.append(1) or original(df, **kwargs),
    )
    return passes


def test_sccs_match_mutual_reachability(spark):
    friends, reachable = random_follows(1, 200, 4), {}
    for user in {*friends, *itertools.chain(*friends.values())}:
        reachable[user], frontier = set(), {user}
        while frontier:
            reachable[user] |= frontier
            frontier = {
                friend for node in frontier for friend in friends.get(node, ())
            } - reachable[user]
    sccs = {
        user: [target for target in targets if user in reachable[target]]
        for user, targets in reachable.items()
    }
    expected = sorted((user, min(scc), len(scc)) for user, scc in sccs.items())
    assert (
        sorted_rows(cycles.find_follow_sccs(make_accounts_df(spark, friends)))
        == expected
    )
    assert len({size for *_, size in expected}) > 3


def test_sccs_converge_in_logarithmic_passes_on_long_chain_and_ring_with_hub(
    spark, monkeypatch
):
    passes = count_passes(monkeypatch, cycles)
    ring_df = spark.range(5_000).selectExpr(
        "string(id) AS user_id", "array('star', string((id + 1) % 5000)) AS friends"
    )
    chain_df = spark.range(2_999).selectExpr(
        "'link' || id", "array('link' || (id + 1))"
    )
    result_df = cycles.find_follow_sccs(ring_df.union(chain_df))
    sizes_df = result_df.groupBy("circle_size").agg(F.min("circle_id"), F.count("*"))
    assert sorted_rows(sizes_df) == [(1, "link0", 3_001), (5_000, "0", 5_000)]
    assert len(passes) < 5 * math.log2(5_000)


@pytest.mark.parametrize(
    ("patience", "broadcast_rows"),
    [(3, cores.MAX_BROADCAST_ROWS), (cores.ITERATIONS_BEFORE_SHORTCUT, 0)],
)
def test_core_numbers_match_peeling_algorithm(
    spark, monkeypatch, patience, broadcast_rows
):
    monkeypatch.setattr(cores, "MAX_BROADCAST_ROWS", broadcast_rows)
    friends = random_follows(2, 80, 7) | {"alone": set(), "vain": {"vain"}}
    adjacency = {
        user: set() for user in {*friends, *itertools.chain(*friends.values())}
    }
    for user, friend in (
        (user, friend) for user in friends for friend in friends[user] - {user}
    ):
        adjacency[user].add(friend)
        adjacency[friend].add(user)
    remaining, core, expected = set(adjacency), 0, []
    while remaining:
        degree, user = min(
            (len(adjacency[user] & remaining), user) for user in remaining
        )
        core = max(core, degree)
        expected.append((user, len(adjacency[user]), core))
        remaining.remove(user)
    assert sorted_rows(
        cores.compute_account_core_numbers(make_accounts_df(spark, friends), patience)
    ) == sorted(expected)


def test_core_numbers_converge_in_few_passes_on_long_chain_with_hub(spark, monkeypatch):
    passes = count_passes(monkeypatch, cores)
    friends_expr = "array('star', string(greatest(id - 1, 0)))"
    chain_df = spark.range(5_000).selectExpr(
        "string(id) AS user_id", f"{friends_expr} AS friends"
    )
    result_df = (
        cores.compute_account_core_numbers(chain_df, patience=3)
        .groupBy("degree", "core_number")
        .count()
    )
    assert (
        sorted_rows(result_df) == [(2, 2, 2), (3, 2, 4_998), (5_000, 2, 1)]
        and len(passes) < 10
    )


@pytest.mark.parametrize(
    ("k", "shortlist"), [(8, 3), (50, coverage.MAX_SHORTLIST_SIZE)]
)
def test_max_coverage_matches_naive_greedy_selection(spark, k, shortlist):
    friends, covered, expected = random_follows(3, 70, 6), set(), []
    candidates = set().union(*friends.values())
    followers = {
        account: {user for user in friends if account in friends[user]} - {account}
        for account in candidates
    }
    for rank in range(1, k + 1):
        best = min(
            followers, key=lambda account: (-len(followers[account] - covered), account)
        )
        if newly_covered := followers[best] - covered:
            covered |= newly_covered
            expected.append(
                (rank, best, len(followers[best]), len(newly_covered), len(covered))
            )
    assert (
        rows_of(
            coverage.select_max_coverage_accounts(
                make_accounts_df(spark, friends), k, shortlist
            )
        )
        == expected
    )


def test_max_coverage_counts_each_follower_once_on_skewed_graph(spark):
    followers_df = spark.range(60_000).selectExpr(
        "string(id) AS user_id", "array('star', 'twin', 'own' || id) AS friends"
    )
    mass_follower_df = spark.range(60_000).selectExpr(
        "'collector'", "array('own' || id)"
    )
    assert rows_of(
        coverage.select_max_coverage_accounts(followers_df.union(mass_follower_df))
    ) == [
        (1, "star", 60_000, 60_000, 60_000),
        (2, "own0", 2, 1, 60_001),
    ]


def test_large_star_graph_contracts_to_one_component_in_two_levels(spark, monkeypatch):
    passes = count_passes(monkeypatch, groups)
    edges_df = spark.range(1, 30_000).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (node, other)"
    )
    result_df = groups.connected_components(spark.range(30_000).toDF("node"), edges_df)
    assert result_df.select("cluster").distinct().count() == 1 and len(passes) <= 3
