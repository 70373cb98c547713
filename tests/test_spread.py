"""Hashtag cascades and sequences match reference implementations and scale to long chains and high-volume authors."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from postloom.graph import cascades
from postloom.operators.sequences import mine_hashtag_sequences
from tests.support import make_accounts_df, timestamp_at, make_df, rows_of, sorted_rows

USER_IDS = [str(i) for i in range(60)]


@pytest.fixture(scope="module")
def uses() -> list[tuple[str, str, int]]:
    """Generate (hashtag, author, minute) tuples with many repeated uses and tied timestamps."""
    rng = random.Random(1)
    return [
        (f"#{int(12 * rng.random() ** 2)}", rng.choice(USER_IDS), rng.randrange(25))
        for _ in range(500)
    ]


def make_tagged_posts_df(spark, uses):
    rows = [
        {"text": tag, "author_id": user, "created_at": timestamp_at(minute)}
        for tag, user, minute in uses
    ]
    return make_df(spark, "posts", rows)


def reference_first_uses(uses) -> dict[tuple[str, str], int]:
    return {(tag, user): minute for tag, user, minute in sorted(uses, reverse=True)}


def test_cascades_match_reference_parent_traversal(spark, uses):
    rng = random.Random(2)
    adopted_at = reference_first_uses(uses)
    friends = {user: rng.choices(USER_IDS, k=rng.randrange(9)) for user in USER_IDS[5:]}

    def get_path_to_root(tag: str, user: str) -> list[str]:
        adopters = [
            friend for friend in friends.get(user, ()) if (tag, friend) in adopted_at
        ]
        earlier_adopters = [
            (-adopted_at[tag, friend], friend)
            for friend in adopters
            if adopted_at[tag, friend] < adopted_at[tag, user]
        ]
        return [
            user,
            *(
                get_path_to_root(tag, min(earlier_adopters)[1])
                if earlier_adopters
                else ()
            ),
        ]

    paths = [(tag, get_path_to_root(tag, user)) for tag, user in adopted_at]
    sizes = Counter((tag, path[-1]) for tag, path in paths)
    assert sorted_rows(
        cascades.build_hashtag_cascades(
            make_tagged_posts_df(spark, uses), make_accounts_df(spark, friends)
        )
    ) == sorted(
        (
            tag,
            path[0],
            timestamp_at(adopted_at[tag, path[0]]),
            [*path, None][1],
            path[-1],
            len(path) - 1,
            sizes[tag, path[-1]],
        )
        for tag, path in paths
    )


def test_cascades_scale_to_long_chains(spark):
    users = spark.range(3_000)
    posts = users.selectExpr(
        "string(id) AS author_id",
        "'#relay' AS text",
        "timestamp_seconds(id) AS created_at",
    )
    accounts = users.selectExpr(
        "string(id) AS user_id", "array(string(id - 1)) AS friends"
    )
    cascades_df = cascades.build_hashtag_cascades(posts, accounts)
    assert (
        cascades_df.filter(
            "root_id = '0' AND depth = int(author_id) AND cascade_size = 3000"
        ).count()
        == 3_000
    )
    assert rows_of(
        cascades.summarize_cascades(cascades_df).select("depth", "virality")
    ) == [(2_999, pytest.approx(3_001 / 3))]


def test_large_fan_out_forms_single_flat_cascade(spark):
    users = spark.range(100_000)
    posts = users.selectExpr(
        "string(id) AS author_id",
        "'#news' AS text",
        "timestamp_seconds(id) AS created_at",
    )
    cascades_df = cascades.build_hashtag_cascades(
        posts, users.selectExpr("string(id) AS user_id", "array('0') AS friends")
    )
    summary_df = cascades.summarize_cascades(cascades_df).select(
        "root_id", "cascade_size", "depth", "virality"
    )
    assert rows_of(summary_df) == [
        ("0", 100_000, 1, pytest.approx(2 * 99_999 / 100_000))
    ]


def test_high_volume_author_hashtags_are_not_cross_joined_with_followers_or_friends(
    spark,
):
    """Either join would produce 400 million rows."""
    users = spark.range(20_000)
    posts = users.selectExpr(
        "stack(2, 'star', 1L, string(id), id % 2 * 2) AS (author_id, second)",
        "'#' || id AS text",
    )
    accounts = users.selectExpr(
        "stack(2, 'star', array(string(id)), string(id), array('star')) AS (user_id, friends)"
    )
    cascades_df = cascades.build_hashtag_cascades(
        posts.selectExpr("*", "timestamp_seconds(second) AS created_at"), accounts
    )
    trendsetters = cascades.find_trendsetters(cascades_df)
    assert rows_of(trendsetters.filter("author_id = 'star'")) == [
        ("star", 10_000, 10_000, 10_000, "#1", 2)
    ]
    assert trendsetters.count() == 10_001


def test_sequences_match_brute_force_subsequence_counts(spark, uses):
    support = Counter()
    for user in USER_IDS:
        events = sorted(
            (minute, tag)
            for (tag, author), minute in reference_first_uses(uses).items()
            if author == user
        )
        subsequences = (
            subseq
            for length in range(1, 5)
            for subseq in itertools.combinations(events, length)
        )
        support.update(
            tuple(tag for _, tag in subseq)
            for subseq in subsequences
            if len(dict(subseq)) == len(subseq)
        )
    frequent_sequences = {
        tags: n for tags, n in support.items() if n >= 3 and len(tags) > 1
    }
    expected = [
        (" ".join(tags), len(tags), n, n / support[tags[:-1]])
        for tags, n in frequent_sequences.items()
    ]
    assert sorted_rows(
        mine_hashtag_sequences(make_tagged_posts_df(spark, uses), 0.05, 1, max_length=4)
    ) == sorted(expected)
    assert {length for _, length, *_ in expected} == {2, 3, 4}


def test_infrequent_hashtags_of_high_volume_author_are_pruned_before_pairing(spark):
    """Pairing them would produce more than a billion rows."""
    high_volume_uses = spark.range(50_000).selectExpr(
        "'bulk' AS author_id", "id AS step"
    )
    regular_uses = spark.range(3 * 9_999).selectExpr("string(id div 3)", "id % 3")
    posts = high_volume_uses.union(regular_uses).selectExpr(
        "author_id", "'#' || step AS text", "timestamp_seconds(step) AS created_at"
    )
    assert sorted_rows(mine_hashtag_sequences(posts)) == [
        (sequence, len(sequence.split()), 10_000, 1.0)
        for sequence in ("#0 #1", "#0 #1 #2", "#0 #2", "#1 #2")
    ]
