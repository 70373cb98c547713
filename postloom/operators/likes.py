"""Like metrics for posts and hashtags. Like counts are cumulative, so each post's maximum count is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.times import utc_hour
from postloom.operators.joins import join_lookup_table
from postloom.operators.ranking import top_counts, top_k_per_group
from postloom.operators.terms import get_post_hashtags


def get_max_likes_per_post(posts: DataFrame) -> DataFrame:
    """Return the maximum ``like_count`` per ``post_id``, ignoring null IDs and counts."""
    valid_posts = posts.filter("post_id IS NOT NULL AND like_count IS NOT NULL")
    return valid_posts.groupBy("post_id").agg(F.max("like_count").alias("like_count"))


def get_top_liked_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` posts with the most likes."""
    return top_counts(get_max_likes_per_post(posts), "post_id", "like_count", k)


def rank_hashtags_by_likes(posts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` hashtags by ``total_likes``, each with its ``n_posts`` and most-liked post."""
    hashtag_likes = join_lookup_table(
        get_post_hashtags(posts), get_max_likes_per_post(posts), "post_id", "left"
    ).fillna({"like_count": 0})
    most_likes_first = F.struct(F.bitwise_not("like_count"), "post_id")
    totals = hashtag_likes.groupBy("hashtag").agg(
        F.count("*").alias("n_posts"),
        F.sum("like_count").alias("total_likes"),
        F.min_by("post_id", most_likes_first).alias("top_post_id"),
    )
    return top_counts(totals, "hashtag", "total_likes", k)


def estimate_hashtag_like_quantiles(
    posts: DataFrame, min_posts: int = 20, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of likes per post for each hashtag.

    The estimates come from mergeable quantile sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    hashtag_likes = join_lookup_table(
        get_post_hashtags(posts), get_max_likes_per_post(posts), "post_id"
    )
    return (
        hashtag_likes.groupBy("hashtag")
        .agg(
            F.count("*").alias("n_posts"),
            F.percentile_approx("like_count", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .filter(f"n_posts >= {min_posts:d}")
        .selectExpr("hashtag", "n_posts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def get_fastest_rising_posts(readings: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` posts per hour by ``gain`` over their previous maximum like count.

    A count that drops and then recovers has no gain. Readings are pre-aggregated to one row per
    post and hour before the window functions run.
    """
    hourly_likes = (
        readings.filter("like_count IS NOT NULL")
        .groupBy("post_id", utc_hour("read_at").alias("window_start"))
        .agg(F.max("like_count").alias("hour_best"))
    )
    running_window = (
        Window.partitionBy("post_id")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    gains = (
        hourly_likes.select(
            "window_start",
            "post_id",
            F.max("hour_best").over(running_window).alias("like_count"),
            F.max("hour_best").over(preceding_window).alias("earlier"),
        )
        .selectExpr(
            "window_start",
            "post_id",
            "like_count",
            "like_count - coalesce(earlier, 0) AS gain",
        )
        .filter("gain > 0")
    )
    return top_k_per_group(gains, ["window_start"], [F.desc("gain"), "post_id"], k)
