"""Properties of the physical plans that the jobs rely on at scale."""

from __future__ import annotations

import pytest

from postloom.operators.joins import join_lookup_table
from postloom.plans import ingestion, negativity, trends
from postloom.sources.catalog import read_table
from postloom.sources.feed import decode_posts
from postloom.sources.user_dump import parse_records


def get_physical_plan(df, run: bool = False) -> str:
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_trending_hashtags_reads_one_column_and_shuffles_once(spark, data_dir):
    plan = get_physical_plan(trends.trending_hashtags(spark, data_dir))
    assert "ReadSchema: struct<text:string>" in plan
    assert (
        plan.count("Exchange") == 1
        and "partial_count" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_tokens_are_joined_to_broadcast_word_list(spark, data_dir):
    plan = get_physical_plan(negativity.negative_words_hourly(spark, data_dir))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(created_at)" in plan


def test_negative_posts_uses_no_join_and_shuffles_once(spark, data_dir):
    plan = get_physical_plan(negativity.negative_posts(spark, data_dir))
    assert "INSET" in plan and "Join" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "report",
    [trends.hourly_leaderboards, trends.fastest_rising_posts, trends.url_spread],
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, report):
    plan = get_physical_plan(report(spark, data_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_url_spread_reads_posts_once(spark, data_dir):
    assert "ReusedExchange" in get_physical_plan(
        trends.url_spread(spark, data_dir), run=True
    )


def test_raw_lines_are_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(
            decode_posts(read_table(spark, data_dir, "feed_lines")).filter("text != ''")
        ).count("parseJson")
        == 1
    )
    user_ids = parse_records(read_table(spark, data_dir, "user_lines")).select(
        "user_id"
    )
    assert get_physical_plan(user_ids).count("regexp_replace") == 1


@pytest.mark.parametrize(
    "report",
    [ingestion.feed_capture_audit, trends.hashtag_bursts, trends.link_host_counts],
)
def test_plan_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, data_dir, report
):
    plan = get_physical_plan(report(spark, data_dir))
    assert not any(
        node in plan
        for node in ("Python", "SinglePartition", "CartesianProduct", "NestedLoop")
    )


def test_large_lookup_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    skewed_df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "id"
    )
    assert "skew=true" in get_physical_plan(
        join_lookup_table(skewed_df, skewed_df.groupBy("key").count(), "key"), run=True
    )
