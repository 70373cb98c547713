"""Reports that replay stored tables through the streaming jobs.

Each table is replayed in several batches, and the job resumes from its checkpoint for each one. Every report
returns the job's final stored output. Pass a new directory as ``out`` to run a replay as a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.sources.catalog import read_table
from postloom.sources.feed import stream_posts
from postloom.sources.replay import ReplaySource, write_temp_text_files, replay
from postloom.storage import files
from postloom.storage.scratch import scratch_path
from postloom.streaming import (
    follows,
    ingest,
    leaderboards,
    likes,
    mentions,
    service,
    stories,
    windows,
)


def _create_inbox(
    spark: SparkSession, data_dir: str, table: str, order_by: str = "received_at"
) -> ReplaySource:
    return ReplaySource(read_table(spark, data_dir, table), order_by)


def _create_feed_inbox(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Create a source that replays the captured feed as JSON Lines files arriving in a directory."""
    return ReplaySource(
        read_table(spark, data_dir, "feed_lines"), "received_at", as_text=True
    )


def _require_new_output_dir(spark: SparkSession, out: str | None) -> str:
    """Return a new output path. In an existing directory, the job would resume and ingest the replayed rows twice."""
    if out and files.exists(spark, out):
        raise FileExistsError(f"a replay needs a new folder: {out}")
    return out or scratch_path(spark, "stream")


def land_posts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Land the raw feed as complete text files of at most 1,000 lines."""
    lines = _create_inbox(spark, data_dir, "feed_lines")
    return replay(
        ingest.land_lines(lines.stream(), _require_new_output_dir(spark, out)).run,
        lines,
    )


def posts_json_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the feed into a post table partitioned by day."""
    lines = _create_inbox(spark, data_dir, "feed_lines")
    posts = replay(
        ingest.ingest_posts(lines.stream(), _require_new_output_dir(spark, out)).run,
        lines,
    )
    return posts.select("line_id", "received_day", "post_id", "text")


def negative_posts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flag the posts with negative language as they arrive."""
    lines = _create_inbox(spark, data_dir, "feed_lines")
    job = ingest.flag_negative_posts(
        lines.stream(),
        read_table(spark, data_dir, "lexicon"),
        _require_new_output_dir(spark, out),
    )
    return replay(job.run, lines)


def trending_hashtags_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the top 20 hashtags in a JSON Lines file stream."""
    feed, out = _create_feed_inbox(spark, data_dir), _require_new_output_dir(spark, out)
    return replay(
        lambda: service.watch_hashtags(spark, feed.folder, out, seconds=None), feed
    )


def negative_word_counts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain running counts of a CSV lexicon's words in a JSON Lines file stream."""
    feed, out = _create_feed_inbox(spark, data_dir), _require_new_output_dir(spark, out)
    lexicon_path = write_temp_text_files(read_table(spark, data_dir, "lexicon_lines"))
    return replay(
        lambda: service.watch_negative_words(
            spark, feed.folder, lexicon_path, out, seconds=None
        ),
        feed,
    )


def top_url_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the most mentioned URL in the live feed."""
    feed = _create_feed_inbox(spark, data_dir)
    return replay(
        leaderboards.url_leaderboard(
            stream_posts(spark, feed.folder), _require_new_output_dir(spark, out)
        ).run,
        feed,
    )


def top_liked_posts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the top 20 posts by likes."""
    feed = _create_feed_inbox(spark, data_dir)
    return replay(
        leaderboards.liked_post_leaderboard(
            stream_posts(spark, feed.folder), _require_new_output_dir(spark, out)
        ).run,
        feed,
    )


def distinct_post_trends_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the top 20 hashtags by distinct posts, so redelivered posts and repeated tags count only once."""
    feed = _create_feed_inbox(spark, data_dir)
    return replay(
        leaderboards.distinct_post_leaderboard(
            stream_posts(spark, feed.folder), _require_new_output_dir(spark, out)
        ).run,
        feed,
    )


def heavy_terms_approx_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the heavy-hitter hashtags and URLs in the live feed using fixed-size state."""
    feed = _create_feed_inbox(spark, data_dir)
    return replay(
        leaderboards.heavy_hitter_leaderboard(
            stream_posts(spark, feed.folder), _require_new_output_dir(spark, out)
        ).run,
        feed,
    )


def live_leaderboards_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the full live service: land the feed and update the three leaderboards from the landed files."""
    lines, out = _create_inbox(spark, data_dir, "feed_lines"), _require_new_output_dir(
        spark, out
    )
    lexicon = read_table(spark, data_dir, "lexicon")
    return replay(lambda: service.run_live_service(lines.stream(), lexicon, out), lines)


def emerging_stories_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect the hashtags, URLs and words that spike together in each hour of the live feed."""
    lines = _create_inbox(spark, data_dir, "feed_lines")
    return replay(
        stories.detect_emerging_stories(
            lines.stream(), _require_new_output_dir(spark, out)
        ).run,
        lines,
    )


def hashtags_hourly_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit final hourly hashtag counts, with a ten-minute watermark for late posts."""
    posts = _create_inbox(spark, data_dir, "posts")
    return replay(
        windows.hourly_hashtag_counts(
            posts.stream(), _require_new_output_dir(spark, out)
        ).run,
        posts,
    )


def hashtags_sliding_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank the top 20 hashtags over a one-hour window that slides every 15 minutes."""
    posts = _create_inbox(spark, data_dir, "posts")
    return replay(
        windows.sliding_hashtag_boards(
            posts.stream(), _require_new_output_dir(spark, out)
        ).run,
        posts,
    )


def negativity_alerts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit an alert for each hashtag and hour with high negativity."""
    posts = _create_inbox(spark, data_dir, "posts")
    job = windows.negativity_alerts(
        posts.stream(),
        read_table(spark, data_dir, "lexicon"),
        _require_new_output_dir(spark, out),
    )
    return replay(job.run, posts)


def hashtag_episodes_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each hashtag's activity with a 30-minute inactivity gap."""
    posts = _create_inbox(spark, data_dir, "posts")
    return replay(
        windows.hashtag_episodes(
            posts.stream(), _require_new_output_dir(spark, out)
        ).run,
        posts,
    )


def first_hour_likes_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track each post's likes in its first hour, from the streams of posts and like readings."""
    posts = _create_inbox(spark, data_dir, "posts")
    readings = _create_inbox(spark, data_dir, "like_readings", "read_at")
    return replay(
        likes.track_first_hour_likes(
            posts.stream(), readings.stream(), _require_new_output_dir(spark, out)
        ).run,
        posts,
        readings,
    )


def recommendation_requests_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Serve 20 recommendations based on shared friends for each request that names a user."""
    requests = _create_inbox(spark, data_dir, "name_requests", "requested_at")
    job = follows.serve_recommendations(
        requests.stream(),
        read_table(spark, data_dir, "accounts"),
        _require_new_output_dir(spark, out),
    )
    return replay(job.run, requests)


def follower_counts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update follower counts as crawl records arrive."""
    lines = _create_inbox(spark, data_dir, "user_lines", "line_id")
    return replay(
        follows.track_follower_counts(
            lines.stream(), _require_new_output_dir(spark, out)
        ).run,
        lines,
    )


def mentions_after_posts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count the mentions per minute that an account receives in the hour after each of its posts."""
    posts = _create_inbox(spark, data_dir, "posts")
    job = mentions.track_mentions_after_posts(
        posts.stream(),
        read_table(spark, data_dir, "accounts"),
        _require_new_output_dir(spark, out),
    )
    return replay(job.run, posts)
