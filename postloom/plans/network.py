"""Reports on the follow graph: recommendations, influence and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.graph import (
    cascades,
    circles,
    cores,
    coverage,
    cycles,
    distances,
    follows,
    groups,
    influence,
    recommend,
)
from postloom.operators import erasure, lookalikes, profiles
from postloom.sources.catalog import read_table
from postloom.sources.replay import write_temp_text_files
from postloom.sources.user_dump import parse_records
from postloom.storage.scratch import scratch_path, write_table

# Default screen name for the single-user reports.
EXAMPLE_USER = "quillon_fern"


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def _read_newer_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "user_lines"))


def follow_recommendations(
    spark: SparkSession, data_dir: str, screen_name: str = EXAMPLE_USER
) -> DataFrame:
    """Read the user dump as text files and return the 20 users who share the most friends with the given user."""
    return recommend.recommend_from_dump(
        spark,
        write_temp_text_files(read_table(spark, data_dir, "user_lines")),
        screen_name,
    )


def follow_recommendations_weighted(
    spark: SparkSession, data_dir: str, screen_name: str = EXAMPLE_USER
) -> DataFrame:
    """Recommend 20 users by Adamic-Adar score, which gives more weight to shared friends with few followers."""
    return recommend.recommend_by_adamic_adar(
        _read_accounts(spark, data_dir), screen_name
    )


def follow_recommendations_all(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the exact top 20 recommendations for every user, ranked by shared friends."""
    recommendations = recommend.recommend_for_all_users(_read_accounts(spark, data_dir))
    return write_table(recommendations, out or scratch_path(spark, "recommendations"))


def follow_recommendations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 recommendations per user, whose total shared-friend count is at least 90% of the exact top 20's."""
    return recommend.recommend_for_all_users_approx(_read_accounts(spark, data_dir))


def shared_tag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 users to each new user, based on shared profile hashtags."""
    return recommend.recommend_by_shared_tags(_read_accounts(spark, data_dir))


def accounts_to_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the 20 accounts most followed by their friends, excluding those already followed."""
    return recommend.recommend_friends_of_friends(_read_accounts(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often users later followed the accounts the shared-friends recommender would have suggested."""
    return recommend.backtest_shared_friends(
        _read_accounts(spark, data_dir), _read_newer_crawl(spark, data_dir)
    )


def account_erasure(
    spark: SparkSession,
    data_dir: str,
    screen_name: str = EXAMPLE_USER,
    out: str | None = None,
) -> DataFrame:
    """Write the tables without the users named ``screen_name`` or their posts, and count removed rows per table."""
    tables = {name: read_table(spark, data_dir, name) for name in erasure.TABLES}
    user_ids = profiles.find_users_by_name(tables["accounts"], screen_name)
    return erasure.erase_accounts(
        tables, user_ids, out or scratch_path(spark, "erased")
    )


def personal_pagerank_recommendations(
    spark: SparkSession, data_dir: str, screen_name: str = EXAMPLE_USER
) -> DataFrame:
    """Recommend the top 20 accounts for the given user by personalized PageRank."""
    return influence.recommend_by_personalized_pagerank(
        _read_accounts(spark, data_dir), screen_name
    )


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with highly overlapping friend lists, such as duplicate accounts and follow farms."""
    return circles.find_similar_accounts(_read_accounts(spark, data_dir))


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's observed friends, followers and mutual follows."""
    return follows.compute_follow_counts(_read_accounts(spark, data_dir))


def most_followed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 accounts with the most followers among the crawled users."""
    return follows.get_most_followed_accounts(_read_accounts(spark, data_dir))


def follow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follows added and removed between the stored crawl and the newer dump."""
    return follows.diff_follows(
        _read_accounts(spark, data_dir), _read_newer_crawl(spark, data_dir)
    )


def follow_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per account as a measure of local clustering."""
    return circles.count_follow_triangles(_read_accounts(spark, data_dir))


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence with PageRank."""
    return influence.pagerank(_read_accounts(spark, data_dir))


def mutual_follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual-follow graph."""
    return groups.find_mutual_follow_components(_read_accounts(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the mutual-follow graph."""
    return groups.find_mutual_follow_communities(_read_accounts(spark, data_dir))


def follow_distances(
    spark: SparkSession, data_dir: str, screen_name: str = EXAMPLE_USER
) -> DataFrame:
    """Compute the shortest-path distance, in hops, from the given user to every reachable account."""
    return distances.follow_distances(_read_accounts(spark, data_dir), screen_name)


def two_hop_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's two-hop reach: its followers and their followers."""
    return influence.estimate_two_hop_reach(_read_accounts(spark, data_dir))


def hashtag_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace hashtag cascades through the follow graph: each author's parent, the root and the cascade size."""
    return cascades.build_hashtag_cascades(
        read_table(spark, data_dir, "posts"), _read_accounts(spark, data_dir)
    )


def hashtag_trendsetters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize authors who propagated a hashtag: propagation count, cascades started and largest cascade."""
    return cascades.find_trendsetters(hashtag_cascades(spark, data_dir))


def hashtag_virality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the structure of each cascade that spread, to distinguish broadcasts from viral diffusion."""
    return cascades.summarize_cascades(hashtag_cascades(spark, data_dir))


def follow_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the follow graph."""
    return cycles.find_follow_sccs(_read_accounts(spark, data_dir))


def account_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's k-core number, which cannot be inflated by many poorly connected followers."""
    return cores.compute_account_core_numbers(_read_accounts(spark, data_dir))


def widest_reach_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 accounts that together reach as many users as possible (maximum coverage)."""
    return coverage.select_max_coverage_accounts(_read_accounts(spark, data_dir))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible impersonators: accounts whose name is within edit distance 2 of a better-known account's."""
    return lookalikes.find_lookalike_accounts(_read_accounts(spark, data_dir))
