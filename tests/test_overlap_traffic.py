"""The overlap search replicates posting lists to many probe blocks, so each list must be cheap to shuffle."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from postloom.graph import recommend
from postloom.operators import overlap
from postloom.streaming.follows import _get_or_build_recommendations
from tests import traffic
from tests.support import make_accounts_df, make_df, rows_of, sorted_rows


@pytest.fixture
def large(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_ENTRIES_PER_BLOCK", 50_000)
    return traffic.session_without_broadcast_joins(spark)


@pytest.fixture
def friends() -> dict[str, set[str]]:
    """Generate 200 users with long random IDs, each following 100 users."""
    rng = random.Random(1)
    users = [rng.randbytes(16).hex() for _ in range(200)]
    return {user: set(rng.sample(users, 100)) for user in users}


def reference_most_similar(
    friends: dict[str, set[str]], user: str, excluded: set[str] = frozenset()
) -> tuple[str, int]:
    candidates = friends.keys() - excluded - {user}
    neg_score, candidate = min(
        (-len(friends[user] & friends[candidate]), candidate)
        for candidate in candidates
    )
    return candidate, -neg_score


def reference_top_k_by_paths(friends: dict[str, set[str]], k: int) -> list[tuple]:
    top_k = []
    for user, followed in friends.items():
        path_counts = Counter(
            candidate
            for friend in followed - {user}
            for candidate in friends.get(friend, set()) - followed - {user}
        )
        ranked = sorted((-n, candidate) for candidate, n in path_counts.items())[:k]
        top_k += [
            (user, candidate, -neg_count, rank)
            for rank, (neg_count, candidate) in enumerate(ranked, 1)
        ]
    return sorted(top_k)


def test_approx_search_shuffles_integer_encoded_ids(large, friends):
    with traffic.shuffles(large) as metrics:
        actual = sorted_rows(
            recommend.recommend_for_all_users_approx(
                make_accounts_df(large, friends), 1, short_list=128
            )
        )
    assert actual == sorted(
        (user, *reference_most_similar(friends, user), 1) for user in friends
    )
    assert metrics.bytes < 10_000_000


def test_short_first_slice_does_not_trigger_index_lookups(spark, monkeypatch):
    lookup_flags = []
    monkeypatch.setattr(
        overlap.OverlapIndex,
        "top",
        lambda index, *_: lookup_flags.append(index.needs_lookups) or empty_df,
    )
    empty_df = spark.range(0).select("id", "id", "id", "id")
    accounts = spark.range(2_100).selectExpr(
        "string(id) AS user_id",
        "string(id) AS screen_name",
        "cast(sequence(1, 66) AS array<string>) AS friends",
    )
    recommend.recommend_for_all_users_approx(accounts)
    assert lookup_flags == [False]


def test_backtest_shuffles_integer_encoded_ids(large, friends):
    later_accounts = make_accounts_df(
        large,
        {
            user: [reference_most_similar(friends, user, friends[user])[0]]
            for user in friends
        },
    )
    with traffic.shuffles(large) as metrics:
        actual = rows_of(
            recommend.backtest_shared_friends(
                make_accounts_df(large, friends), later_accounts, [1]
            )
        )
    assert actual == [(1, 200, 200, 200, 200)]
    assert metrics.bytes < 10_000_000


def test_stored_recommendations_shuffle_integer_encoded_ids(large, friends, tmp_path):
    with traffic.shuffles(large) as metrics:
        recommendations, _ = _get_or_build_recommendations(
            make_accounts_df(large, friends), str(tmp_path / "answers"), 1, 1_000
        )
    assert sorted_rows(recommendations.drop("bucket")) == sorted(
        (user, *reference_most_similar(friends, user), 1) for user in friends
    )
    assert metrics.bytes < 10_000_000


def test_friends_of_friends_shuffles_integer_encoded_ids(large, friends):
    with traffic.shuffles(large) as metrics:
        actual = sorted_rows(
            recommend.recommend_friends_of_friends(make_accounts_df(large, friends), 1)
        )
    expected = []
    for user, followed in friends.items():
        path_counts = Counter(
            candidate
            for friend in followed - {user}
            for candidate in friends[friend] - followed - {user}
        )
        neg_count, candidate = min(
            (-n, candidate) for candidate, n in path_counts.items()
        )
        expected.append((user, candidate, -neg_count, 1))
    assert actual == sorted(expected)
    assert metrics.bytes < 10_000_000


def test_friends_of_friends_looks_up_ids_only_to_encode_and_decode(spark, friends):
    session = traffic.session_without_broadcast_joins(spark)
    with traffic.shuffles(session) as metrics:
        actual = sorted_rows(
            recommend.recommend_friends_of_friends(
                make_accounts_df(session, friends), 1
            )
        )
    assert actual == reference_top_k_by_paths(friends, 1)
    assert metrics.bytes < 2_000_000


def test_each_block_shuffles_under_two_bytes_per_entry(large):
    """Forty probes read the same 20,000 entries, producing 16 blocks or one per core, whichever is greater."""
    rng = random.Random(2)
    posting_lists = {key: rng.sample(range(2_000), 200) for key in range(100)}
    entries = large.createDataFrame(
        [(key, item) for key in posting_lists for item in posting_lists[key]],
        "key long, item long",
    )
    index = overlap.OverlapIndex(entries)
    with traffic.shuffles(large) as metrics:
        actual = sorted_rows(
            index.top(large.range(40 * 100).selectExpr("id div 100", "id % 100"), 1)
        )
    neg_count, item = min(
        (-n, item) for item, n in Counter(sum(posting_lists.values(), [])).items()
    )
    assert actual == [(probe, item, -neg_count, 1) for probe in range(40)]
    assert metrics.bytes < max(16, large.sparkContext.defaultParallelism) * 20_000 * 2


@pytest.mark.parametrize("short_list", [1, 256])
def test_integer_encoding_preserves_id_order_on_every_code_path(
    spark, monkeypatch, short_list
):
    """Setting short_list=1 exercises hubs, lookups, slices and users too large for a single block."""
    monkeypatch.setattr(overlap, "_ENTRIES_PER_SHARD", 100)
    rng = random.Random(3)
    users = [*map(str, range(150)), "007", "é", "\uffff", "\U0001f600"]
    friends = {
        user: set(rng.sample(users, rng.choice([0, 2, 20, 40, 50, 60])))
        for user in users[10:]
    }
    snapshots = [
        {"user_id": user, "friends": [*followed, None, ""]}
        for user, followed in friends.items()
    ]
    snapshots += [
        {"user_id": user, "friends": sorted(followed)[:3] or None}
        for user, followed in friends.items()
    ]
    recommendations = recommend.recommend_friends_of_friends(
        make_df(spark, "accounts", snapshots), 3, short_list
    )
    assert sorted_rows(recommendations) == reference_top_k_by_paths(friends, 3)
