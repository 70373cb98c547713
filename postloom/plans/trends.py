"""Reports on hashtags, links and likes in the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.functions.times import utc_day
from postloom.operators import (
    audience,
    hashtags,
    likes,
    links,
    periods,
    reposts,
    sequences,
    sketches,
    terms,
)
from postloom.operators.stores import DailyTermCounts
from postloom.sources.catalog import read_table
from postloom.sources.feed import read_posts
from postloom.sources.replay import write_temp_text_files
from postloom.storage.scratch import scratch_path, write_table


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the archived posts, returning one row per token."""
    return terms.explode_tokens(read_table(spark, data_dir, "posts"), "post_id")


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most used hashtags in the archive."""
    return hashtags.trending_hashtags(read_table(spark, data_dir, "posts"))


def hashtags_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uses of each hashtag per hour."""
    return periods.count_hashtags_per_window(read_table(spark, data_dir, "posts"))


def hourly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags, URLs and negative words per hour."""
    return periods.build_window_leaderboards(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "lexicon")
    )


def daily_term_counts_incremental(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally load the archive into a table of daily term counts, skipping days already loaded."""
    posts = read_table(spark, data_dir, "posts")
    lexicon = read_table(spark, data_dir, "lexicon")
    counts = DailyTermCounts(spark, out or scratch_path(spark, "daily_terms"))
    for (day,) in sorted(posts.select(utc_day("received_at")).distinct().collect()):
        counts.load(posts, lexicon, day)
    return counts.read()


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours in which a hashtag's usage exceeds six times its previous-day baseline."""
    return periods.detect_hashtag_bursts(read_table(spark, data_dir, "posts"))


def hashtag_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 hashtags with their previous-day rank."""
    return periods.compute_daily_hashtag_movers(read_table(spark, data_dir, "posts"))


def hashtags_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by distinct author count, after normalizing spelling variants."""
    return hashtags.rank_hashtags_by_authors(read_table(spark, data_dir, "posts"))


def hashtags_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags per profile language."""
    return hashtags.rank_hashtags_by_language(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "accounts")
    )


def hashtags_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 hashtags whose posts receive the most likes."""
    return likes.rank_hashtags_by_likes(read_table(spark, data_dir, "posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and their lift."""
    return hashtags.find_hashtag_pairs(read_table(spark, data_dir, "posts"))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hashtag, count the users who follow at least one author who used it."""
    return audience.compute_hashtag_reach(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "accounts")
    )


def followed_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per user, ranked by how many of the user's friends use them."""
    return audience.rank_followed_hashtags(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "accounts")
    )


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured feed as JSON Lines files and count mentions per URL."""
    return links.count_urls(
        read_posts(
            spark, write_temp_text_files(read_table(spark, data_dir, "feed_lines"))
        )
    )


def distinct_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct URLs in the archive."""
    return links.count_distinct_urls(read_table(spark, data_dir, "posts"))


def link_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link mentions per host."""
    return links.count_links_by_host(read_table(spark, data_dir, "posts"))


def url_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first author of each widely shared URL and the time it reached five authors."""
    return links.compute_url_spread(read_table(spark, data_dir, "posts"))


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reposted texts, each with its original post."""
    return reposts.compute_repost_spread(read_table(spark, data_dir, "posts"))


def top_liked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most liked posts in the archive."""
    return likes.get_top_liked_posts(read_table(spark, data_dir, "posts"))


def fastest_rising_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 posts that gained the most likes in each hour."""
    return likes.get_fastest_rising_posts(read_table(spark, data_dir, "like_readings"))


def like_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of likes per post for each hashtag."""
    return likes.estimate_hashtag_like_quantiles(read_table(spark, data_dir, "posts"))


def distinct_terms_approx(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct hashtag, URL and author counts."""
    daily_sketches = sketches.build_daily_sketches(read_table(spark, data_dir, "posts"))
    return sketches.estimate_distinct_counts(
        write_table(daily_sketches, out or scratch_path(spark, "sketches"))
    )


def hashtag_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two or three hashtags, in the order authors adopt them."""
    return sequences.mine_hashtag_sequences(read_table(spark, data_dir, "posts"))
