"""Tests for the shuffle and broadcast volume of graph jobs, which determines whether they fit on a cluster."""

from __future__ import annotations

import pytest

from postloom.graph import (
    blocks,
    cores,
    cycles,
    distances,
    groups,
    influence,
    recommend,
)
from postloom.operators import audience, lookalikes
from postloom.session import measured_broadcasts
from postloom.streaming.follows import _get_or_build_recommendations
from tests import traffic
from tests.support import make_accounts_df, rows_of, sorted_rows


@pytest.fixture
def large(spark):
    return traffic.session_without_broadcast_joins(spark)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "EDGES_PER_BLOCK", 12_000)


def make_layered_friends(n_layers: int, width: int) -> dict[str, list[str]]:
    """Build adjacency lists for a layered graph where each user follows every user in the next layer."""
    layers = [[f"{layer}-{i}" for i in range(width)] for layer in range(n_layers)]
    return {
        user: next_layer
        for current_layer, next_layer in zip(layers, layers[1:], strict=False)
        for user in current_layer
    }


def test_core_number_iterations_do_not_shuffle_edges(large, monkeypatch):
    """Each node links to the next twenty, so the graph is peeled from both ends over successive iterations."""
    monkeypatch.setattr(cores, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(blocks, "EDGES_PER_BLOCK", 1_000)
    accounts_df = make_accounts_df(
        large,
        {
            str(node): map(str, range(node + 1, min(node + 21, 80)))
            for node in range(80)
        },
    )
    with traffic.shuffles(large) as metrics:
        core_numbers = rows_of(
            cores.compute_account_core_numbers(accounts_df, patience=100).select(
                "core_number"
            )
        )
    assert core_numbers == [(20,)] * 80 and metrics.rows < 10 * 1_390


def make_shared_friends_df(spark):
    """Build an accounts DataFrame of 200 users who follow the same 40 accounts."""
    return make_accounts_df(
        spark, {f"{user:03d}": [f"star{i}" for i in range(40)] for user in range(200)}
    )


def test_recommendations_do_not_shuffle_follower_lists_per_user(large):
    with traffic.shuffles(large) as metrics:
        recommendations = sorted_rows(
            recommend.recommend_for_all_users(make_shared_friends_df(large), 1)
        )
    assert recommendations == [
        (f"{user:03d}", "000" if user else "001", 40, 1) for user in range(200)
    ]
    assert metrics.bytes < 2_000_000


def test_approx_recommendations_do_not_shuffle_row_per_lookup_in_medium_lists(large):
    accounts_df = traffic.random_accounts(large, 300, 30)
    with traffic.shuffles(large) as metrics:
        recommendations = rows_of(
            recommend.recommend_for_all_users_approx(accounts_df, 1, short_list=24)
        )
    assert len(recommendations) == 300 and metrics.rows < 300_000


def test_overlapping_contexts_restore_broadcast_conf(spark):
    session = spark.newSession()
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(conf_key, "1m")
    first = measured_broadcasts(session)
    second = measured_broadcasts(session)
    first.__enter__(), second.__enter__(), first.__exit__(None, None, None)
    assert (
        session.conf.get(conf_key) == "-1"
        and session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == "1m"
    )
    second.__exit__(None, None, None)
    assert session.conf.get(conf_key) == "1m"


def test_backtest_does_not_shuffle_follower_lists_per_user(large):
    later_accounts_df = make_accounts_df(
        large, {f"{user:03d}": ["000"] for user in range(1, 200)}
    )
    with traffic.shuffles(large) as metrics:
        results = rows_of(
            recommend.backtest_shared_friends(
                make_shared_friends_df(large), later_accounts_df, [1]
            )
        )
    assert results == [(1, 199, 199, 199, 199)] and metrics.bytes < 2_000_000


def test_precomputed_recommendations_do_not_shuffle_follower_lists_per_name(
    large, tmp_path
):
    with traffic.shuffles(large) as metrics:
        recommendations_df, _ = _get_or_build_recommendations(
            make_shared_friends_df(large), str(tmp_path / "answers"), 1, 1_000
        )
    assert (
        recommendations_df.filter("shared_friends = 40").count() == 200
        and metrics.bytes < 2_000_000
    )


def test_name_signatures_are_not_broadcast_based_on_size_estimate(spark, monkeypatch):
    plans = traffic.capture_materialized_plans(monkeypatch)
    result_df = lookalikes.find_lookalike_accounts(
        make_accounts_df(spark, {"marigold": [], "marigolt": [], "fern": []})
    )
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*plans, traffic.get_physical_plan(result_df)]
    )
    assert rows_of(result_df.select("user_id", "original_id", "n_edits")) == [
        ("marigolt", "marigold", 1)
    ]


def test_scc_labels_are_not_broadcast_for_large_graph(spark, monkeypatch):
    monkeypatch.setattr(cycles, "MAX_BROADCAST_ROWS", 0, raising=False)
    monkeypatch.setattr(blocks, "EDGES_PER_BLOCK", 5)
    plans = traffic.capture_materialized_plans(monkeypatch)
    friends = {"a": "b", "b": "c", "c": "ad", "d": "e", "e": "f", "f": "dg"}
    scc_rows = sorted_rows(cycles.find_follow_sccs(make_accounts_df(spark, friends)))
    assert scc_rows == [
        (user, component[0], len(component))
        for component in ("abc", "def", "g")
        for user in component
    ]
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_edges_are_not_shuffled_per_bfs_level(large, small_blocks):
    accounts_df = make_accounts_df(
        large, {"root": [f"0-{i}" for i in range(50)]} | make_layered_friends(11, 50)
    )
    with traffic.shuffles(large) as metrics:
        hops = dict(rows_of(distances.follow_distances(accounts_df, "root")))
    assert hops == {"root": 0} | {
        f"{layer}-{i}": layer + 1 for layer in range(11) for i in range(50)
    }
    assert metrics.rows < 6 * 25_000


def test_community_detection_shuffles_edges_once_per_move_step(large, monkeypatch):
    calls = []
    original_best_moves = groups._best_moves
    monkeypatch.setattr(
        groups,
        "_best_moves",
        lambda *args: calls.append(args) or original_best_moves(*args),
    )
    edges_df = large.range(14_400).selectExpr(
        "id div 60 AS node", "id div 3600 * 60 + id % 60 AS other", "1L AS weight"
    )
    with traffic.shuffles(large) as metrics:
        sizes = rows_of(
            groups.detect_communities(edges_df.filter("node != other"))
            .groupBy("cluster")
            .count()
            .select("count")
        )
    assert sizes == [(60,)] * 4 and metrics.rows < (1.5 * len(calls) + 4) * 14_160


def test_edges_are_not_shuffled_per_pagerank_iteration(large, small_blocks):
    with traffic.shuffles(large) as metrics:
        scores = rows_of(
            influence.pagerank(traffic.random_accounts(large, 1_000, 25)).select(
                "score"
            )
        )
    assert (
        sum(score for (score,) in scores) == pytest.approx(1)
        and metrics.rows < 6 * 25_000
    )


def test_reach_does_not_shuffle_row_per_hashtag_follower_pair(large):
    accounts_df = large.range(5_000).selectExpr(
        "string(id) AS user_id", "array('author' || id div 50) AS friends"
    )
    posts_df = large.range(5_000).selectExpr(
        "'author' || id % 100 AS author_id", "'#tag' || id div 100 AS text"
    )
    with traffic.shuffles(large) as metrics:
        reach = rows_of(
            audience.compute_hashtag_reach(posts_df, accounts_df).drop("hashtag")
        )
    assert reach == [(100, 5_000)] * 50 and metrics.rows < 100_000


def test_friends_of_friends_are_not_shuffled_per_user(large):
    friends = {
        f"user{user}": [f"via{friend}" for friend in range(40)] for user in range(200)
    }
    friends |= {
        f"via{friend}": [f"{candidate:03d}" for candidate in range(200)]
        for friend in range(40)
    }
    with traffic.shuffles(large) as metrics:
        recommendations = rows_of(
            recommend.recommend_friends_of_friends(
                make_accounts_df(large, friends), 1
            ).drop("user_id")
        )
    assert recommendations == [("000", 40, 1)] * 200 and metrics.bytes < 3_000_000
