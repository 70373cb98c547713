"""Check segment-signature name matching against brute-force pairwise comparison. All names are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest

from postloom.operators.lookalikes import find_lookalike_accounts, find_similar_names
from tests.support import edit_distance, make_df, rows_of, sorted_rows

PROFILE_SCHEMA = (
    "user_id string, screen_name string, followers_count int, last_seen long"
)


def make_mutated_names(seed: int) -> list[str]:
    rng = random.Random(seed)
    names = ["", "abcé😀abcdabcéab", "bcdabca"]
    for _ in range(350):
        name = rng.choice(names)
        position = rng.randint(0, len(name))
        names.append(
            name[:position]
            + rng.choice(["", *"abcdé😀"])
            + name[position + rng.randrange(2) :]
        )
    return sorted(set(names))


@pytest.mark.parametrize(("max_edits", "n_segments"), [(1, 2), (2, 6), (3, 5)])
def test_similar_names_match_brute_force(spark, max_edits, n_segments):
    names = make_mutated_names(max_edits)
    distances = {
        pair: edit_distance(*pair) for pair in itertools.combinations(names, 2)
    }
    expected = [
        (*pair, edits) for pair, edits in distances.items() if edits <= max_edits
    ]
    result_df = find_similar_names(
        make_df(spark, "word string", [{"word": name} for name in names]),
        max_edits,
        n_segments,
    )
    assert (
        sorted((*sorted(pair), edits) for *pair, edits in rows_of(result_df))
        == expected
    )


def test_lookalike_maps_to_most_followed_account_similar_to_its_latest_name(spark):
    snapshots = [
        ("1", "Belo_Rax", 900, 1),
        ("2", "belo_rax", 900, 1),
        ("3", "be1o_rax_", None, 1),
        ("4", "be1o_rax_77", 5, 1),
        ("5", "belo_rex", 1, 1),
        ("5", "renamed", 1, 2),
        ("6", None, 1, 1),
        ("7", "", 1, 1),
    ]
    accounts_df = spark.createDataFrame(snapshots * 2, PROFILE_SCHEMA)
    assert sorted_rows(find_lookalike_accounts(accounts_df)) == [
        ("2", "belo_rax", "1", "Belo_Rax", 0),
        ("3", "be1o_rax_", "1", "Belo_Rax", 2),
    ]


@pytest.mark.parametrize("max_crowd", [0, 3, 1_000])
def test_pattern_and_pairwise_matching_find_same_originals(spark, max_crowd):
    rng = random.Random(4)
    follower_counts = {
        name: rng.randrange(30) for name in make_mutated_names(4) if name
    }
    ranked_names = sorted(
        follower_counts, key=lambda name: (-follower_counts[name], name)
    )
    originals = {
        name: next(other for other in ranked_names if edit_distance(name, other) <= 2)
        for name in follower_counts
    }
    accounts_df = spark.createDataFrame(
        [(name, name, follower_counts[name], 1) for name in follower_counts],
        PROFILE_SCHEMA,
    )
    result_df = find_lookalike_accounts(accounts_df, max_crowd=max_crowd).select(
        "user_id", "original_id", "n_edits"
    )
    assert sorted_rows(result_df) == [
        (*pair, edit_distance(*pair))
        for pair in originals.items()
        if len(set(pair)) > 1
    ]


def test_numbered_names_do_not_cause_join_explosion(spark):
    """All names share one signature, so a self-join on it would produce a hundred million rows."""
    accounts_df = spark.range(10_000, 20_000).selectExpr(
        "string(id) AS user_id",
        "'users' || id AS screen_name",
        "0 AS followers_count",
        "1L AS last_seen",
    )
    actual = dict(
        rows_of(find_lookalike_accounts(accounts_df).select("user_id", "original_id"))
    )
    assert len(actual) == 9_999 and (actual["10203"], actual["19876"]) == (
        "10000",
        "10076",
    )


def test_common_prefix_and_duplicate_names_do_not_cause_join_explosion(spark):
    """Joining on the prefix, or on the name a third of users share, would produce at least a hundred million pairs."""
    accounts_df = spark.range(30_000).selectExpr(
        "string(id) AS user_id",
        "'official_' || left(md5(string(if(id % 3 = 0, 0, id))), 12) AS screen_name",
        "int(id = 300) AS followers_count",
        "1L AS last_seen",
    )
    assert rows_of(
        find_lookalike_accounts(accounts_df, max_edits=1).groupBy("original_id").count()
    ) == [("300", 9_999)]


def test_n_segments_must_exceed_max_edits(spark):
    with pytest.raises(ValueError):
        find_similar_names(make_df(spark, "name string", []), max_edits=2, n_segments=2)
