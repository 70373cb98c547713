"""Tests that the as-of join and profile history match a per-key lookup regardless of range partition boundaries."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from postloom.operators import history, timelines
from postloom.plans import ingestion
from tests.support import (
    START,
    make_df,
    make_post_line,
    rows_of,
    sorted_rows,
    write_tables,
)

START_MS = int(START.timestamp()) * 1_000


@pytest.fixture(scope="module")
def many_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_as_of_join_matches_latest_version_at_or_before_each_row(many_ranges):
    rng = random.Random(1)
    keys = ["busy"] * 12 + [*"abcdefg", None]
    row_times = [None, *range(40)]
    version_times = [None, *range(5, 40, 3)]
    rows = [
        (rng.choice([*keys, "unseen"]), rng.choice(row_times), i % 500)
        for i in range(600)
    ]
    versions = [
        (rng.choice(keys[10:]), rng.choice(version_times), rng.choice([None, 1, 2]))
        for _ in range(40)
    ]

    def get_version_as_of(key: str | None, time: int | None) -> tuple:
        candidates = [
            version
            for version in versions
            if None not in (key, time, version[1])
            and version[0] == key
            and version[1] <= time
        ]
        return max(
            candidates,
            key=lambda version: (version[1], version[2] or 0),
            default=(None,) * 3,
        )[1:]

    # These column names deliberately collide with the operator's internal columns.
    left_df = many_ranges.createDataFrame(
        rows, "key string, time long, `row.place` long"
    )
    left_df = left_df.withColumn("value", F.expr("map('old', 1)"))
    versions_df = many_ranges.createDataFrame(
        versions, "key string, range long, value long"
    )
    joined_df = timelines.as_of_join(
        left_df, versions_df, "key", F.col("time"), F.col("range"), ["range", "value"]
    )
    assert sorted_rows(joined_df) == sorted_rows(
        [(*row, *get_version_as_of(*row[:2])) for row in rows]
    )


def test_key_skewed_on_both_sides_is_partitioned_by_time(many_ranges, monkeypatch):
    """Joining on the key alone would produce five billion rows."""
    materialized_dfs = []
    original_materialize = timelines.materialize
    monkeypatch.setattr(
        timelines,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    versions_df = many_ranges.range(50_000).selectExpr(
        "'busy' AS user", "10 * id AS since"
    )
    left_df = many_ranges.range(100_000).selectExpr(
        "'busy' AS user", "if(id % 2 = 0, 77, 5 * id) AS at", "id"
    )
    joined_df = timelines.as_of_join(
        left_df, versions_df, "user", F.col("at"), F.col("since"), ["since"]
    )
    assert joined_df.filter("since = at - at % 10").count() == 100_000
    periods_df = timelines.with_validity_end(versions_df, "user", "since", "until")
    assert sorted_rows(periods_df.groupBy(F.expr("until - since")).count()) == [
        (None, 1),
        (10, 49_999),
    ]
    assert all(
        max(n for _, n in rows_of(events_df.groupBy("range").count()))
        < events_df.count() / 6
        for events_df in materialized_dfs
    )


def test_posts_join_whole_profile_version_as_of_creation_and_history_is_persisted(
    spark, tmp_path
):
    def make_snapshot(
        offset_ms: int, screen_name: str | None, followers_count: int | None
    ) -> dict:
        return {
            "user_id": "1",
            "screen_name": screen_name,
            "followers_count": followers_count,
            "last_seen": START_MS + offset_ms,
        }

    tables = {
        "accounts": [
            make_snapshot(0, "ann", 9),
            make_snapshot(0, "bea", None),
            make_snapshot(0, None, 5),
            make_snapshot(2**62, "far", 1),
        ]
        + [{"user_id": "1", "screen_name": "undated"}],
        "user_lines": [{"line_id": 0, "line": f"1,,[],7,1,fr,{START_MS + 2},9,[]"}],
        "posts": [
            {
                "post_id": str(i),
                "author_id": "1",
                "created_at": START + timedelta(microseconds=offset_us),
            }
            for i, offset_us in enumerate((-1, 0, 1_999, 2_000))
        ],
        "feed_lines": [
            {"line_id": i, "line": make_post_line("4", author_id="1")} for i in range(2)
        ],
    }
    history_path = str(tmp_path / "history")
    result_df = ingestion.posts_with_author_profile(
        spark, write_tables(tmp_path, tables), history_path
    )
    result_df = result_df.drop("author_id", "created_at")
    unmatched = (None,) * 4
    first_version = ("bea", None, None, START_MS)
    second_version = (None, 7, "fr", START_MS + 2)
    assert [row[1:] for row in sorted_rows(result_df)] == [
        unmatched,
        first_version,
        first_version,
        second_version,
        unmatched,
    ]
    history_df = history.ProfileHistoryTable(spark, history_path).read()
    validity_df = history_df.select(
        F.col("valid_from") - START_MS, F.col("valid_to") - START_MS
    )
    assert sorted_rows(validity_df) == [(0, 2), (2, 2**62), (2**62, None)]


def test_late_and_duplicate_crawl_loads_write_only_changed_rows(spark, tmp_path):
    def make_crawl_df(*snapshots: tuple[int, int, str]):
        rows = [
            {"user_id": str(user_id), "last_seen": last_seen, "screen_name": name}
            for user_id, last_seen, name in snapshots
        ]
        return make_df(spark, "accounts", rows)

    initial_df = make_crawl_df(
        *(
            (user_id, last_seen, "old")
            for user_id in range(50)
            for last_seen in (10, 30)
        )
    )
    late_df = make_crawl_df(
        (1, 20, "between"),
        (2, 30, "wins the tie"),
        (3, 30, "loses the tie"),
        (99, 5, "new"),
    )
    history_table = history.ProfileHistoryTable(spark, str(tmp_path / "history"))
    for crawl_df in (initial_df, late_df, late_df):
        history_table.load(crawl_df)
    assert sorted_rows(history_table.read()) == sorted_rows(
        history.build_profile_history(late_df, initial_df)
    )
    assert [
        history_table.table.log.read_load(load_id).count() for load_id in range(3)
    ] == [100, 4, 0]


def test_empty_profile_history_preserves_all_posts(spark):
    posts_df = make_df(
        spark, "posts", [{"post_id": "1", "author_id": "1", "created_at": START}] * 2
    )
    result_df = history.with_author_profile(
        posts_df, history.build_profile_history(make_df(spark, "accounts", []))
    )
    assert rows_of(result_df.select("post_id", "last_seen")) == [("1", None)] * 2
