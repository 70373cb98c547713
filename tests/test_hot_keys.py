"""Force the code paths for large or skewed data with low thresholds and compare them with brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postloom.operators import audience, hashtags, overlap, products, terms
from postloom.operators.joins import SaltedRows, broadcast_if_small
from postloom.operators.overlap import OverlapIndex
from postloom.operators.ranking import with_position
from postloom.streaming.follows import _preaggregate_latest_lists
from tests.support import (
    make_accounts_df,
    make_df,
    make_lexicon_df,
    make_posts_df,
    rows_of,
    sorted_rows,
)


def make_pairs_df(spark, pairs):
    return make_df(
        spark,
        "one string, two string",
        [{"one": left, "two": right} for left, right in pairs],
    )


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    )
    right_df = spark.range(0, 3_000).selectExpr("id div 2 AS key", "id AS value")
    salted = SaltedRows(skewed_df, "key", "id", min_hot_rows=100)
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert sorted_rows(salted.join(right_df, how)) == sorted_rows(
            skewed_df.join(right_df, "key", how)
        )
    expanded_df = salted.expand(right_df)
    assert sorted_rows(expanded_df) == sorted_rows(skewed_df.join(right_df, "key"))
    assert (
        expanded_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    def has_broadcast_hint(df):
        return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()

    small_df, large_df = (
        broadcast_if_small(spark.range(10), max_rows) for max_rows in (10, 9)
    )
    assert has_broadcast_hint(small_df) and not has_broadcast_hint(large_df)
    assert small_df.count() == large_df.count() == 10


@pytest.mark.parametrize("max_inlined_words", [0, 100])
def test_lexicon_hits_match_with_and_without_inlining(spark, max_inlined_words):
    words = ["bad", "it's", "back\\slash", "${spark.master}", "\U0001f620", "two words"]
    texts = ["bad Bad bad, bad", "bad Bad bad, bad", " ".join(words), "fine", "", None]
    lexicon_df = make_lexicon_df(spark, *words, "bad", "", None)
    result_df = terms.with_lexicon_hits(
        make_posts_df(spark, *texts), lexicon_df, max_inlined_words
    )
    hits = [
        hits
        for _, hits in sorted_rows(result_df.select("post_id", F.sort_array("hits")))
    ]
    assert hits == [
        sorted(token for token in (text or "").split() if token in words)
        for text in texts
    ]


def test_positions_are_consecutive_for_group_spanning_partitions(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "if(id % 10 = 0, 'rare', 'hot') AS group", "string(id) AS item"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_rows = sorted_rows(with_position(skewed_df, "group", "item"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for _, group_rows in itertools.groupby(ranked_rows, key=lambda row: row[0]):
        positions = [position for *_, position in group_rows]
        assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    ("seed", "short_list", "k", "pass_cost", "max_hubs"),
    [
        (1, 2, 3, 0, 5),
        (2, 12, 5, 0, 0),
        (3, 1, 1, 0, 64),
        (1, 2, 3, 500, 64),
        (2, 12, 5, 500, 5),
    ],
)
def test_overlap_search_matches_plain_join(
    spark, monkeypatch, seed, short_list, k, pass_cost, max_hubs
):
    """With zero pass cost, posting lists are scanned in slices to the end; otherwise the remainder is read at once."""
    monkeypatch.setattr(overlap, "_ENTRIES_PER_SHARD", 25)
    monkeypatch.setattr(overlap, "_PASS_COST_IN_LISTS", pass_cost)
    rng = random.Random(seed)
    items = [str(i) for i in range(120)]
    posting_lists = {
        f"k{i}": rng.sample(items, max(1, int(100 * rng.random() ** 3)))
        for i in range(40)
    }
    probes = {
        f"p{i}": rng.sample([*posting_lists, "unknown"], rng.randint(1, 9))
        for i in range(150)
    }
    excluded = {
        (probe, item)
        for probe in probes
        for item in rng.sample(items, rng.choice([0, 3, 100]))
    }

    scores = {
        probe: Counter(
            item
            for key in keys
            for item in posting_lists.get(key, ())
            if (probe, item) not in excluded
        )
        for probe, keys in probes.items()
    }
    expected = [
        (probe, item, score, rank)
        for probe, counts in scores.items()
        for rank, (item, score) in enumerate(
            sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:k], 1
        )
    ]
    entries_df = make_pairs_df(
        spark, [(key, item) for key in posting_lists for item in posting_lists[key]]
    )
    index = OverlapIndex(entries_df, short_list, max_hubs)
    probes_df = make_pairs_df(
        spark, [(probe, key) for probe in probes for key in probes[probe]]
    )
    assert sorted_rows(
        index.top(probes_df, k, make_pairs_df(spark, excluded))
    ) == sorted(expected)

    approx_rows = rows_of(
        index.top(probes_df, k, make_pairs_df(spark, excluded), share=0.8)
    )
    assert all(scores[probe][item] == score for probe, item, score, _ in approx_rows)
    for probe in probes:
        assert sum(row[2] for row in approx_rows if row[0] == probe) >= 0.8 * sum(
            r[2] for r in expected if r[0] == probe
        )


def test_lookups_are_sharded_for_probe_with_thousands_of_long_posting_lists(
    spark, monkeypatch
):
    shard_counts = []

    def record_shard_count(
        index, counts_df, closed_df, original=OverlapIndex._add_closed_lists
    ):
        shard_counts.append(counts_df.select("shard").distinct().count())
        return original(index, counts_df, closed_df)

    monkeypatch.setattr(OverlapIndex, "_add_closed_lists", record_shard_count)
    long_lists_df = spark.range(5_000 * 9).selectExpr(
        "id div 9 AS key", "id % 9 AS item"
    )
    entries_df = long_lists_df.union(spark.range(400).selectExpr("-1 - id div 8", "id"))
    top_df = OverlapIndex(entries_df, short_list=8).top(
        entries_df.selectExpr("'heavy'", "key").distinct(), 2
    )
    assert (
        sorted_rows(top_df) == [("heavy", 0, 5_001, 1), ("heavy", 1, 5_001, 2)]
        and shard_counts[0] > 4
    )


def test_overlap_search_avoids_pairing_hub_followers(spark):
    """A plain self-join would produce ten billion rows."""
    follows_df = spark.range(100_000).selectExpr(
        "lpad(id, 6, '0') AS user", "'star' AS friend"
    )
    top_df = OverlapIndex(follows_df.select("friend", "user"), short_list=8).top(
        follows_df, 2, follows_df.select("user", "user")
    )
    assert sorted_rows(top_df.groupBy("item").count()) == [
        ("000000", 99_999),
        ("000001", 99_999),
        ("000002", 2),
    ]


@pytest.mark.parametrize("hub_followers", [0, 6])
def test_reach_through_hubs_is_exact(spark, hub_followers):
    rng = random.Random(4)
    users = [str(i) for i in range(60)]
    friends = {
        user: {users[int(30 * rng.random() ** 2)] for _ in range(rng.randrange(5))}
        for user in users
    }
    tags = {
        user: {f"#{int(40 * rng.random() ** 2)}" for _ in range(rng.randrange(6))}
        for user in users
    }
    posts_df = make_df(
        spark,
        "posts",
        [
            {"author_id": user, "text": " ".join(user_tags)}
            for user, user_tags in tags.items()
        ],
    )

    authors_by_tag = {
        tag: {user for user in users if tag in tags[user]}
        for tag in set().union(*tags.values())
    }
    expected = [
        (
            tag,
            len(authors),
            sum(bool(authors & friend_ids) for friend_ids in friends.values()),
        )
        for tag, authors in authors_by_tag.items()
    ]
    assert sorted_rows(
        audience.compute_hashtag_reach(
            posts_df, make_accounts_df(spark, friends), hub_followers
        )
    ) == sorted(expected)


def test_hashtag_reach_avoids_join_explosion_when_hub_followers_have_distinct_friend_lists(
    spark,
):
    """Joining each of the hub's hashtags to each follower would produce two hundred million rows."""
    accounts_df = spark.range(100_000).selectExpr(
        "string(id) AS user_id",
        "array('star', 'hub' || id % 1000, 'hub' || (1000 + id div 100)) AS friends",
    )
    posts_df = spark.range(2_000).selectExpr(
        "stack(2, 'star', '#star' || id, 'hub' || id, '#hubs') AS (author_id, text)"
    )
    reach_df = (
        audience.compute_hashtag_reach(posts_df, accounts_df)
        .groupBy("n_authors", "reach")
        .count()
    )
    assert sorted_rows(reach_df) == [(1, 100_000, 2_000), (2_000, 100_000, 1)]


def test_hashtag_pair_counts_are_exact_for_posts_with_many_hashtags(spark):
    rng = random.Random(5)
    tag_sets = [
        {f"#{rng.randrange(25)}" for _ in range(size)} for size in [3] * 150 + [14] * 6
    ]
    pair_counts = Counter(
        pair for tags in tag_sets for pair in itertools.combinations(sorted(tags), 2)
    )
    pairs_df = hashtags.find_hashtag_pairs(
        make_posts_df(spark, *map(" ".join, tag_sets)), max_direct_tags=4
    )
    assert sorted_rows(pairs_df.drop("lift")) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 3
    )


@pytest.mark.parametrize("shard_entries", [30, 10_000])
def test_top_dot_products_match_brute_force_and_prune_most_shards(
    spark, monkeypatch, shard_entries
):
    candidate_dfs = []
    original = products.hopeful_shards
    monkeypatch.setattr(
        products,
        "hopeful_shards",
        lambda *args: candidate_dfs.append(original(*args)) or candidate_dfs[0],
    )
    monkeypatch.setattr(products, "_BLOCK_ENTRIES", 100)
    monkeypatch.setattr(products, "_PRODUCTS_AT_ONCE", 500)
    rng = random.Random(6)
    probes, items = (
        [
            {-1: 0.25}
            | {key: float(rng.randint(1, 3)) for key in rng.sample(range(300), 3)}
            for _ in range(size)
        ]
        for size in (100, 200)
    )
    probes += [{-1: 1.0}, {999: 1.0}]
    expected = []
    for probe_id, probe in enumerate(probes):
        products_by_item = [
            sum(probe[key] * item[key] for key in probe.keys() & item) for item in items
        ]
        scores = sorted(
            (-product, item_id) for item_id, product in enumerate(products_by_item)
        )
        expected += [
            (probe_id, item_id, -score, rank)
            for rank, (score, item_id) in enumerate(scores[:3], 1)
            if score
        ]
    inputs = (
        [
            (vector_id, *entry)
            for vector_id, vector in enumerate(vectors)
            for entry in vector.items()
        ]
        for vectors in (probes, items)
    )
    assert sorted_rows(
        products.find_top_dot_products(
            *map(spark.createDataFrame, inputs), 3, shard_entries
        )
    ) == sorted(expected)
    assert all(df.count() < 6 * len(probes) for df in candidate_dfs)


def test_preaggregation_keeps_one_row_per_user_per_partition(spark):
    lines_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 1000 = 0, string(id), 'hot') AS user_id",
        "id % 5 > 0 AS dated",
        "id % 7 AS last_seen",
        "id AS line_id",
    )
    latest_rows = rows_of(_preaggregate_latest_lists(lines_df))
    assert len(latest_rows) == 90 + 3 and max(latest_rows) == tuple(
        lines_df.agg(F.max(F.struct("*"))).first()[0]
    )
