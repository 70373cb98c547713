"""Shared-friend searches scan their large tables only a few times."""

from __future__ import annotations

from postloom.graph import recommend
from postloom.operators.overlap import OverlapIndex
from postloom.storage import scratch
from postloom.storage.scratch import materialize_partitioned
from postloom.streaming.follows import _get_or_build_recommendations
from tests import traffic
from tests.support import make_accounts_df, make_df, sorted_rows

# Synthetic account snapshots. Every user except "e" follows "star", which has the only long posting list.
EDGE_CASE_VISITS = [
    dict(zip(("user_id", "screen_name", "friends"), snapshot, strict=True))
    for snapshot in [
        ("a", "ann", ["star", "x", "x", None, ""]),
        ("a", "ann", ["star", "x", "x", None, ""]),
        ("a", None, ["star", "y"]),
        ("b", "twin", ["star", "x"]),
        ("c", "twin", ["star", "y"]),
        ("d", "", ["star"]),
        ("e", "eve", None),
        ("n", None, ["star", "y"]),
        (None, "nobody", ["star", "x", "y"]),
    ]
]


def make_skewed_follows() -> dict[str, set[str]]:
    """Generate 300 users with 12,000 follow edges in total, including one from each user to the same hub."""
    return {
        user: {*followed, "star"}
        for user, followed in traffic.random_friends(300, 39).items()
    }


def reference_ranking(
    friends: dict[str, set[str]], user: str, excluded: set[str] = frozenset()
) -> list[tuple[str, int]]:
    scores = {
        candidate: len(friends[user] & friends[candidate])
        for candidate in friends.keys() - excluded - {user}
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:20]


def test_filter_on_partition_column_prunes_partitions(spark):
    df = spark.range(1_000).selectExpr("id", "id % 100 = 0 AS rare")
    table = materialize_partitioned(df, "rare")
    with traffic.shuffles(spark) as metrics:
        assert sorted_rows(table.filter("rare")) == [
            (row_id, True) for row_id in range(0, 1_000, 100)
        ]
    assert metrics.rows_read == 10
    assert (
        sorted_rows(materialize_partitioned(df.limit(0), "rare").filter("NOT rare"))
        == []
    )


def test_stored_recommendations_do_not_rescan_resolved_probes(spark, tmp_path):
    session = traffic.session_without_broadcast_joins(spark)
    friends = make_skewed_follows()
    with traffic.shuffles(session) as metrics:
        recommendations, _ = _get_or_build_recommendations(
            make_accounts_df(session, friends), str(tmp_path / "answers"), 20, 1_000
        )
    expected = [
        (user, *pair, rank)
        for user in friends
        for rank, pair in enumerate(reference_ranking(friends, user), 1)
    ]
    assert sorted_rows(recommendations.drop("bucket")) == sorted(expected)
    assert metrics.rows_read < 9 * 12_000


def test_search_by_name_handles_nulls_duplicates_and_hub_only_users(spark):
    search = recommend.SharedFriendSearch(
        make_df(spark, "accounts", EDGE_CASE_VISITS), short_list=2
    )
    expected = [
        ("", "a", 1, 1),
        ("", "b", 1, 2),
        ("ann", "b", 2, 1),
        ("ann", "c", 2, 2),
    ]
    assert sorted_rows(search.for_names(k=2)) == [
        *expected,
        ("twin", "a", 3, 1),
        ("twin", "d", 1, 2),
    ]
    names = make_df(
        spark,
        "screen_name string",
        [{"screen_name": name} for name in ("ann", "ann", "", None, "Twin")],
    )
    assert sorted_rows(search.for_names(names, 2)) == expected


def test_probe_stays_unresolved_while_long_list_item_can_win_tiebreak(spark):
    entries = spark.createDataFrame(
        [("long", "a"), ("long", "b"), ("short", "z")], "key string, item string"
    )
    probes = spark.createDataFrame(
        [("tied", "long"), ("tied", "short"), (None, "short")],
        "probe string, key string",
    )
    assert sorted_rows(OverlapIndex(entries, short_list=1).top(probes, 1)) == [
        (None, "z", 1, 1),
        ("tied", "a", 1, 1),
    ]


def test_backtest_materializes_follow_edges_once(spark, monkeypatch):
    friends = make_skewed_follows()
    row_counts = []
    original_write = scratch.write_table

    def write_and_count(df, path):
        table = original_write(df, path)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(scratch, "write_table", write_and_count)
    later_accounts = make_accounts_df(
        spark, {"00007": [reference_ranking(friends, "00007", friends["00007"])[4][0]]}
    )
    result_df = recommend.backtest_shared_friends(
        make_accounts_df(spark, friends), later_accounts
    )
    assert sorted_rows(result_df) == [
        (1, 1, 1, 0, 0),
        (5, 1, 1, 1, 1),
        (20, 1, 1, 1, 1),
    ]
    assert row_counts.count(12_000) == 1


def test_backtest_counts_users_without_name_or_friends_and_ignores_nulls_and_duplicates(
    spark,
):
    friend_lists = [
        ("a", ["b", "b", "c", "x", "a", None, ""]),
        ("n", ["c", "y"]),
        ("e", ["a"]),
        ("z", ["a"]),
        (None, ["a"]),
    ]
    later_accounts = make_df(
        spark,
        "accounts",
        [{"user_id": user, "friends": followed} for user, followed in friend_lists * 2],
    )
    result_df = recommend.backtest_shared_friends(
        make_df(spark, "accounts", EDGE_CASE_VISITS), later_accounts, [1, 2]
    )
    assert sorted_rows(result_df) == [(1, 3, 4, 1, 1), (2, 3, 4, 3, 2)]
