"""Catalog of input tables. Each is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The decoded archive, one row per delivery, so it may contain duplicate posts.
    "posts": "post_id string, author_id string, text string, created_at timestamp, like_count bigint, "
    "received_at timestamp",
    # The live feed as captured, one row per unparsed line.
    "feed_lines": "line_id bigint, capture_id bigint, received_at timestamp, line string",
    # Like counts polled for a subset of posts.
    "like_readings": "post_id string, read_at timestamp, like_count bigint",
    # Human labels for a subset of posts, one row per annotation.
    "post_labels": "post_id string, is_negative boolean",
    # Crawled profiles, one row per crawler visit. A friend is an account that the user follows.
    "accounts": "user_id string, screen_name string, tags array<string>, followers_count int, friends_count int, "
    "lang string, last_seen bigint, last_post_id string, friends array<string>",
    # A newer crawl as a raw dump, one row per line.
    "user_lines": "line_id bigint, line string",
    # Requests for recommendations.
    "name_requests": "request_id bigint, requested_at timestamp, screen_name string",
    # The current negative-word lexicon, and a newer version as raw CSV lines.
    "lexicon": "word_id bigint, word string",
    "lexicon_lines": "line_id bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )
