"""Streaming counts of the mentions an account receives shortly after posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.times import MINUTE_US, period_index, period_start
from postloom.functions.values import evaluate_once
from postloom.operators.profiles import get_current_profiles, get_top_profile_per_name
from postloom.storage.scratch import materialize
from postloom.storage.tables import BatchTable
from postloom.streaming.jobs import StreamJob, create_foreach_batch_job

_MENTION_SCHEMA = "user_id string, window_start timestamp, n_mentions bigint, n_posts bigint, minutes_since_post bigint"


def track_mentions_after_posts(
    posts: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    lookback_minutes: int = 60,
    watermark_minutes: int = 0,
) -> StreamJob:
    """Append a row for each account and minute in which it was mentioned shortly after posting.

    ``n_mentions`` counts that minute's feed records that mention the account, ignoring case. ``n_posts`` counts the
    account's posts in the preceding ``lookback_minutes`` whole minutes, and ``minutes_since_post`` is the time since
    the latest one. Each name resolves to its top-ranked current profile. Event time is ``received_at``: a minute is
    finalized ``watermark_minutes`` after it ends, and late data is dropped.

    Both sides are aggregated per minute before the stream-stream interval join, so even a very active account has
    one state row per minute, and the watermark evicts rows that can no longer match. The join compares all rows
    that share a key, so the join key includes a time bucket as well as the account.
    """
    watermarked_posts = posts.withWatermark(
        "received_at", f"{watermark_minutes:d} minutes"
    )
    # Filters cannot be pushed down past these generators, so every post advances the watermark on both sides.
    authors = watermarked_posts.select(
        "received_at", evaluate_once(F.col("author_id")).alias("author_id")
    ).dropna()
    names = F.array_distinct(
        F.transform(text.extract_mentions(), lambda name: F.lower(name))
    )
    mentions = watermarked_posts.select(
        "received_at", F.explode_outer(names).alias("name")
    ).filter("name IS NOT NULL")
    user_lookup = materialize(
        get_top_profile_per_name(get_current_profiles(accounts)).select(
            "name", "holder.user_id"
        )
    )
    # A mention's lookback interval falls within its own time bucket and the previous one.
    bucket_us = max(lookback_minutes, 1) * MINUTE_US
    post_counts = _count_per_minute(authors, "author_id", "posted_at", "n_posts")
    post_counts = post_counts.withColumn(
        "posted_in", period_index("posted_at", bucket_us)
    )
    mention_bucket = period_index("mentioned_at", bucket_us)
    interval_condition = f"mentioned_at > posted_at AND mentioned_at <= posted_at + INTERVAL {lookback_minutes:d} MINUTES"
    mention_post_pairs = (
        _count_per_minute(mentions, "name", "mentioned_at", "n_mentions")
        .join(user_lookup, "name")
        .withColumn("sought_in", F.explode(F.array(mention_bucket - 1, mention_bucket)))
        .join(
            post_counts,
            F.expr(
                f"user_id = author_id AND sought_in = posted_in AND {interval_condition}"
            ),
        )
    )
    table = BatchTable(posts.sparkSession, output_dir, _MENTION_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Minutes are finalized in order, so all joined rows for a minute arrive in the same batch.
        minute = period_index("mentioned_at", MINUTE_US)
        mention_stats = batch_df.groupBy(
            "user_id",
            period_start(minute, MINUTE_US).alias("window_start"),
            "n_mentions",
        ).agg(
            F.sum("n_posts").alias("n_posts"),
            F.min(minute - period_index("posted_at", MINUTE_US)).alias(
                "minutes_since_post"
            ),
        )
        table.commit(batch_id, mention_stats)

    return create_foreach_batch_job(
        mention_post_pairs, table, process_batch, table.read
    )


def _count_per_minute(
    events: DataFrame, key_column: str, time_alias: str, count_alias: str
) -> DataFrame:
    counts = events.groupBy(F.window("received_at", "1 minute"), key_column).agg(
        F.count("*").alias(count_alias)
    )
    return counts.select(
        key_column, F.window_time("window").alias(time_alias), count_alias
    )
