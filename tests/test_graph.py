from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from postloom.graph import circles, distances, groups, influence, recommend
from postloom.sources.catalog import read_table
from postloom.sources.user_dump import parse_records
from tests.support import make_accounts_df, make_lines_df, rows_of, sorted_rows


def test_shared_friend_counts_ignore_duplicates(spark):
    lines_df = make_lines_df(
        spark,
        '1,ann,[ "#a" ],10,3,en,1,901,[ "10", "11", "12" ]',
        '2,bob,[],5,3,en,1,902,[ "10", "11", "13" ]',
        '3,cy,[ "#b" ],7,2,fr,1,903,[ "12", "12" ]',
        '4,dee,[],1,1,de,1,904,[ "99" ]',
        "5,eve,[],0,0,en,1,905,[]",
        '6,fay,[ "#a", "#b" ],2,1,en,1,10,[ "11" ]',
        '7,,[],3,1,en,1,907,[ "10" ]',
    )
    records_df = parse_records(lines_df)
    assert rows_of(recommend.recommend_by_shared_friends(records_df, "ann")) == [
        ("2", 2),
        ("3", 1),
        ("6", 1),
    ]
    assert rows_of(recommend.recommend_by_shared_friends(records_df, "Ann")) == []
    with pytest.raises(ValueError, match="screen name"):
        recommend.recommend_by_shared_friends(records_df, "")


def test_every_pagerank_score_is_within_one_percent(spark):
    rng = random.Random(1)
    friends = {
        str(user): ["star", *(str(rng.randrange(90)) for _ in range(user % 4))]
        for user in range(80)
    }
    friends |= {
        "star": ["trap1"],
        "trap1": ["trap2"],
        "trap2": ["trap1"],
        "alone": [],
        "vain": ["vain"],
    }
    nodes = sorted({*friends, *itertools.chain(*friends.values())})
    transition_matrix = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    for user, friend_ids in friends.items():
        if neighbours := set(friend_ids) - {user}:
            transition_matrix[nodes.index(user)] = [
                0.85 * (node in neighbours) / len(neighbours) + 0.15 / len(nodes)
                for node in nodes
            ]
    expected = dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 500)[0], strict=True)
    )
    assert dict(
        rows_of(influence.pagerank(make_accounts_df(spark, friends)))
    ) == pytest.approx(expected, rel=0.01)


def test_distances_match_bfs_on_long_chains_with_branches_and_shortcuts(spark):
    friends = {str(i): [str(i + 1)] for i in range(400)}
    for i in range(100, 140):
        friends[str(i)].append(str(i - 1))
    friends["30"] += ["side0"]
    friends["200"] += ["260", "7"]
    friends |= {f"side{i}": [f"side{i + 1}", "35"] for i in range(70)} | {
        "outside": ["0"]
    }

    hops, frontier = {}, {"0"}
    for depth in itertools.count():
        hops |= dict.fromkeys(frontier, depth)
        frontier = {
            friend for user in frontier for friend in friends.get(user, ())
        } - hops.keys()
        if not frontier:
            break
    assert (
        dict(rows_of(distances.follow_distances(make_accounts_df(spark, friends), "0")))
        == hops
    )


def test_components_span_long_chains_and_ignore_one_way_follows(spark):
    ids = [str(i) for i in random.Random(2).sample(range(100, 1_000), 500)]
    chains = [ids[:400], ids[400:498], ids[498:499], ids[499:]]
    friends = {
        user: [*chain[max(i - 1, 0) : i + 2], ids[0]]
        for chain in chains
        for i, user in enumerate(chain)
    }
    expected = sorted(
        (user, min(chain), len(chain)) for chain in chains for user in chain
    )
    assert (
        sorted_rows(
            groups.find_mutual_follow_components(make_accounts_df(spark, friends))
        )
        == expected
    )


def test_similar_accounts_match_brute_force_on_duplicates_and_near_duplicates(spark):
    rng = random.Random(3)
    friend_pools = [
        [str(rng.randrange(40)) for _ in range(size)] for size in (6, 9, 15, 30)
    ]
    friends = {
        f"u{user}": {
            "star",
            *(
                friend
                for friend in rng.choice(friend_pools)
                if rng.random() < rng.choice([0.6, 1, 1])
            ),
        }
        for user in range(120)
    }
    # Only "giant" is too large for any match; "whole" and "half" are exactly at the 0.5 Jaccard threshold.
    friends |= {
        user: set(map(str, range(size)))
        for user, size in {"giant": 5_000, "whole": 800, "half": 400}.items()
    }
    expected = [
        (left, right, len(friends[left] & friends[right]))
        for left, right in itertools.combinations(
            sorted(user for user in friends if len(friends[user]) >= 5), 2
        )
        if 2 * len(friends[left] & friends[right])
        >= len(friends[left] | friends[right])
    ]
    assert (
        sorted_rows(
            circles.find_similar_accounts(make_accounts_df(spark, friends)).drop(
                "similarity"
            )
        )
        == expected
    )


def test_triangle_count_avoids_pairing_hub_followers(spark):
    ring_df = spark.range(50_000).selectExpr(
        "string(id) AS user_id", "array('star', string((id + 1) % 50000)) AS friends"
    )
    counts_df = (
        circles.count_follow_triangles(ring_df).groupBy("degree", "n_triangles").count()
    )
    assert sorted_rows(counts_df) == [(3, 2, 50_000), (50_000, 50_000, 1)]
