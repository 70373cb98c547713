"""Deployment entry points that run the streaming jobs from input files to persisted leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.sources.feed import POST_SCHEMA, infer_post_schema, stream_posts
from postloom.sources.word_list import read_word_list
from postloom.streaming.ingest import land_lines
from postloom.streaming.jobs import stopping, supervise_queries
from postloom.streaming.leaderboards import (
    UpdateCallback,
    hashtag_leaderboard,
    negative_word_leaderboard,
    term_leaderboards,
)

SHORT_RUN_SECONDS = 60
LONG_RUN_SECONDS = 3_600


def read_post_stream(
    spark: SparkSession, feed_dir: str, sample: str | None = None
) -> DataFrame:
    """Stream posts from a directory, using the declared schema or one inferred from a ``sample`` file."""
    return stream_posts(
        spark, feed_dir, infer_post_schema(spark, sample) if sample else POST_SCHEMA
    )


def watch_hashtags(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    seconds: float | None = SHORT_RUN_SECONDS,
    sample: str | None = None,
    on_update: UpdateCallback | None = None,
) -> DataFrame:
    """Track the top 20 hashtags in a feed directory for ``seconds``, or until all available input is processed if None."""
    return hashtag_leaderboard(
        read_post_stream(spark, feed_dir, sample), output_dir, on_update=on_update
    ).run(seconds)


def watch_negative_words(
    spark: SparkSession,
    feed_dir: str,
    word_list_path: str,
    output_dir: str,
    seconds: float | None = LONG_RUN_SECONDS,
    sample: str | None = None,
    on_update: UpdateCallback | None = None,
) -> DataFrame:
    """Track how often the words of a CSV lexicon occur in a feed directory. See ``watch_hashtags`` for ``seconds``."""
    posts = read_post_stream(spark, feed_dir, sample)
    return negative_word_leaderboard(
        posts, read_word_list(spark, word_list_path), output_dir, on_update=on_update
    ).run(seconds)


def run_live_service(
    lines: DataFrame,
    lexicon: DataFrame,
    output_dir: str,
    seconds: float | None = None,
    on_update: UpdateCallback | None = None,
) -> DataFrame:
    """Land a stream of raw lines in ``output_dir/landed`` and maintain their leaderboards in ``output_dir/boards``.

    Both queries run concurrently for ``seconds``, or until all available input is processed if None. If one
    fails, the other is stopped and the error is raised. Returns the latest leaderboards.
    """
    landing_job = land_lines(lines, f"{output_dir}/landed")
    with stopping(landing_job.start()) as landing_query:
        # The sink's metadata log exists by now, so the reader uses it and sees only committed files.
        posts = stream_posts(lines.sparkSession, landing_job.folder)
        leaderboard_job = term_leaderboards(
            posts, lexicon, f"{output_dir}/boards", on_update=on_update
        )
        with stopping(leaderboard_job.start()) as leaderboard_query:
            if seconds is None:
                landing_query.processAllAvailable()
                leaderboard_query.processAllAvailable()
            else:
                supervise_queries([landing_query, leaderboard_query], seconds)
    return leaderboard_job.read()
