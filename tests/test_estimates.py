"""Check that the approximate reports stay within their error bounds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from postloom.graph import recommend
from postloom.operators import sketches
from postloom.plans import live, sql, trends
from postloom.sources.catalog import read_table
from tests.support import (
    make_accounts_df,
    timestamp_at,
    make_df,
    run_sql,
    rows_of,
    sorted_rows,
)


def test_distinct_counts_are_within_five_percent(spark, data_dir, db):
    exact_counts = run_sql(
        db,
        """SELECT coalesce(day, 'all'), kind, count(DISTINCT value) FROM (
               SELECT strftime(received_at, '%Y-%m-%d') AS day, * FROM (
                   SELECT received_at, 'hashtag' AS kind, hashtag AS value FROM tag_uses
                   UNION ALL SELECT received_at, 'url', token FROM tokens WHERE contains(token, 'http')
                   UNION ALL SELECT received_at, 'author', author_id FROM deliveries))
           GROUP BY kind, ROLLUP (day)""",
    )
    estimates = {
        (period, kind): n
        for period, kind, n in rows_of(trends.distinct_terms_approx(spark, data_dir))
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[period, kind] - n) <= max(0.05 * n, 2)
        for period, kind, n in exact_counts
    )


def test_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    posts_df = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id) AS author_id", "'' AS text"
    )
    posts_df = posts_df.crossJoin(
        make_df(spark, "received_at timestamp", [{"received_at": timestamp_at(0)}])
    )
    baseline_df, shuffled_df = (
        sketches.build_daily_sketches(df)
        for df in (posts_df, posts_df.union(posts_df).repartition(5))
    )
    assert len(baseline_df.first().sketch) < 17_000
    estimates = sorted_rows(sketches.estimate_distinct_counts(baseline_df))
    assert estimates == sorted_rows(sketches.estimate_distinct_counts(shuffled_df))
    assert all(abs(n - 200_000) < 10_000 for *_, n in estimates)


def test_like_quantile_rank_error_is_within_one_percent(spark, data_dir, db):
    likes = dict(
        run_sql(
            db,
            """SELECT hashtag, list(likes) FROM post_tags
               JOIN (SELECT post_id, max(like_count) AS likes FROM posts GROUP BY 1 HAVING likes IS NOT NULL)
               USING (post_id)
               GROUP BY hashtag HAVING count(*) >= 20""",
        )
    )
    actual = rows_of(trends.like_quantiles_approx(spark, data_dir))
    assert {hashtag: n for hashtag, n, *_ in actual} == {
        hashtag: len(values) for hashtag, values in likes.items()
    }
    for hashtag, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in likes[hashtag]
            assert (
                sum(value < estimate for value in likes[hashtag])
                <= (quantile + 0.01) * n
            )
            assert (
                sum(value <= estimate for value in likes[hashtag])
                >= (quantile - 0.01) * n
            )


def test_all_heavy_hitters_are_reported_within_error_bound(spark, data_dir, db):
    tokens = [token for (token,) in run_sql(db, "SELECT token FROM feed_tokens")]
    actual = rows_of(live.heavy_terms_approx_stream(spark, data_dir))
    for kind, predicate in {
        "hashtag": lambda token: token.startswith("#"),
        "url": lambda token: "http" in token,
    }.items():
        exact_counts = Counter(filter(predicate, tokens))
        total = exact_counts.total()
        estimates = {
            term: n
            for row_kind, term, n, row_total in actual
            if (row_kind, row_total) == (kind, total)
        }
        assert {
            term for term, n in exact_counts.items() if n >= 0.005 * total
        } <= estimates.keys()
        assert all(exact_counts[term] >= 0.003 * total for term in estimates)
        assert all(
            abs(exact_counts[term] - n) <= 0.001 * total
            for term, n in estimates.items()
        )


def test_frequent_term_summary_stays_within_size_and_error_bounds(spark):
    summary_df = make_df(spark, "kind string, term string, n bigint, total bigint", [])
    exact_counts = Counter()
    for batch in range(4):
        counts = {"steady": 30, f"flare{batch}": 45} | {
            f"rare{batch}.{i}": 1 + i % 3 for i in range(50)
        }
        exact_counts.update(counts)
        batch_rows = [{"kind": "k", "term": term, "n": n} for term, n in counts.items()]
        batch_df = make_df(spark, "kind string, term string, n bigint", batch_rows)
        table = sketches.merge_frequent_terms(
            summary_df, batch_df, capacity=9
        ).toArrow()
        summary_df, estimates = spark.createDataFrame(table), {
            term: n for _, term, n, _ in rows_of(table)
        }
        assert len(estimates) <= 10 and set(table["total"].to_pylist()) == {
            exact_counts.total()
        }
        assert all(
            0 <= n - estimates.get(term, 0) <= exact_counts.total() / 10
            for term, n in exact_counts.items()
        )


def groups_of_consecutive_ids() -> dict[str, list[str]]:
    rng = random.Random(1)
    friend_pools = [rng.sample(range(40), 8) for _ in range(30)]
    return {
        f"{user:04}": [f"a{i}" for i in rng.sample(friend_pools[user // 100], 6)]
        for user in range(3_000)
    }


def twins_behind_other_followers() -> dict[str, list[str]]:
    other_followers = {f"{user:04}": [f"a{user % 10}"] for user in range(700)}
    return other_followers | {
        f"{user:04}": [f"a{i}" for i in range(10)] for user in range(700, 900)
    }


@pytest.mark.parametrize(
    "graph", [groups_of_consecutive_ids, twins_behind_other_followers]
)
def test_approx_recommendations_meet_score_bound_when_top_candidates_have_high_ids(
    spark, graph
):
    friends = graph()
    adjacency = np.array(
        [[f"a{i}" in friend_ids for i in range(40)] for friend_ids in friends.values()],
        float,
    )
    shared_counts = adjacency @ adjacency.T
    np.fill_diagonal(shared_counts, 0)
    approx_rows = rows_of(
        recommend.recommend_for_all_users_approx(make_accounts_df(spark, friends))
    )
    assert all(
        shared_counts[int(user), int(candidate)] == n
        for user, candidate, n, _ in approx_rows
    )
    assert (
        sum(row[2] for row in approx_rows)
        >= 0.9 * np.sort(shared_counts)[:, -20:].sum()
    )
