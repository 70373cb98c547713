"""Time-windowed trends: hourly and daily counts, leaderboards, bursts and rank changes.

Posts are assigned to windows by event time (``created_at``), regardless of how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.times import HOUR_US, period_index, period_start, utc_day
from postloom.operators.joins import join_lookup_table
from postloom.operators.ranking import top_k_per_group
from postloom.operators.terms import (
    count_by,
    explode_hashtags,
    explode_terms,
    find_lexicon_hits,
)
from postloom.storage.scratch import materialize


def _with_window_start(posts: DataFrame, window_us: int) -> DataFrame:
    start = period_start(period_index("created_at", window_us), window_us)
    return posts.filter("created_at IS NOT NULL").withColumn("window_start", start)


def _with_day(posts: DataFrame) -> DataFrame:
    return posts.filter("created_at IS NOT NULL").withColumn(
        "day", utc_day("created_at")
    )


def count_hashtags_per_window(posts: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Count the occurrences (``n``) of each hashtag (``term``) per ``window_start``."""
    hashtags = explode_hashtags(_with_window_start(posts, window_us), "window_start")
    return count_by(
        hashtags.withColumnRenamed("hashtag", "term"), "window_start", "term"
    )


def count_lexicon_words_per_window(
    posts: DataFrame, lexicon: DataFrame, window_us: int = HOUR_US
) -> DataFrame:
    """Count the occurrences (``n``) of each lexicon word (``term``) per ``window_start``."""
    hits = find_lexicon_hits(
        _with_window_start(posts, window_us), lexicon, "window_start"
    )
    return count_by(hits.withColumnRenamed("word", "term"), "window_start", "term")


def build_window_leaderboards(
    posts: DataFrame, lexicon: DataFrame, k: int = 20, window_us: int = HOUR_US
) -> DataFrame:
    """Return the top ``k`` hashtags, URLs and lexicon words for each window."""
    terms = explode_terms(_with_window_start(posts, window_us), lexicon, "window_start")
    counts = count_by(terms, "window_start", "kind", "term")
    return top_k_per_group(counts, ["window_start", "kind"], [F.desc("n"), "term"], k)


def count_terms_per_day(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each hashtag, URL and lexicon word per ``day``."""
    return count_by(
        explode_terms(_with_day(posts), lexicon, "day"), "day", "kind", "term"
    )


def detect_hashtag_bursts(
    posts: DataFrame, min_count: int = 5, factor: int = 6, lookback_hours: int = 24
) -> DataFrame:
    """Return the hours in which a hashtag's count exceeds ``factor`` times its trailing hourly mean.

    ``previous_n`` is its total count over the lookback period. The window function runs on hourly
    aggregates, so even the hottest hashtag contributes only one row per hour.
    """
    posts_with_hour = posts.filter("created_at IS NOT NULL").withColumn(
        "hour", period_index("created_at", HOUR_US)
    )
    lookback_window = (
        Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-lookback_hours, -1)
    )
    return (
        count_by(explode_hashtags(posts_with_hour, "hour"), "hashtag", "hour")
        .withColumn(
            "previous_n", F.coalesce(F.sum("n").over(lookback_window), F.lit(0))
        )
        .filter(
            f"n >= {min_count:d} AND n * {lookback_hours:d} > previous_n * {factor:d}"
        )
        .select(
            period_start(F.col("hour"), HOUR_US).alias("window_start"),
            "hashtag",
            "n",
            "previous_n",
        )
    )


def compute_daily_hashtag_movers(posts: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's top ``k`` hashtags with their previous-day count and rank, even if outside the top ``k``.

    To avoid sorting a full day, the previous rank is computed by counting the hashtags that ranked at least as high.
    """
    counts = materialize(
        count_by(explode_hashtags(_with_day(posts), "day"), "day", "hashtag")
    )
    prev_counts = counts.selectExpr(
        "date_add(day, 1) AS day", "hashtag AS rival", "n AS rival_n"
    )
    top_hashtags = materialize(
        top_k_per_group(counts, ["day"], [F.desc("n"), "hashtag"], k)
    )
    top_prev_counts = prev_counts.toDF("day", "hashtag", "previous_n").join(
        top_hashtags, ["day", "hashtag"], "left_semi"
    )
    top_by_day = top_prev_counts.groupBy("day").agg(
        F.collect_list(F.struct("hashtag", "previous_n")).alias("standings")
    )
    prev_ranks = (
        join_lookup_table(prev_counts, top_by_day, "day")
        .select("day", "rival", "rival_n", F.inline("standings"))
        .filter("rival_n > previous_n OR (rival_n = previous_n AND rival <= hashtag)")
        .groupBy("day", "hashtag", "previous_n")
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_hashtags.join(prev_ranks, ["day", "hashtag"], "left").selectExpr(
        "day",
        "hashtag",
        "n",
        "rank",
        "coalesce(previous_n, 0) AS previous_n",
        "previous_rank",
    )
