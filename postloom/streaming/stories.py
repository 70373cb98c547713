"""Story detection: cluster the hashtags, URLs and words that burst together in the live feed."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.times import HOUR_US, period_index, period_start
from postloom.functions.values import poisson_llr
from postloom.operators.terms import count_by, explode_tokens
from postloom.sources.feed import decode_posts
from postloom.storage import files
from postloom.storage.scratch import materialize, materialize_and_measure
from postloom.storage.tables import TableBatch, BatchTable
from postloom.streaming.jobs import (
    StreamJob,
    create_foreach_batch_job,
    get_checkpoint_path,
)

_STORY_SCHEMA = (
    "story string, started_at timestamp, window_start timestamp, status string, n_posts bigint, "
    "expected_posts double, hashtags string, urls string, words string"
)
_HISTORY_HOURS = 24
# Exclude the most recent hours from the baseline, or a burst would soon inflate its own expected count.
_NEW_STORY_HOURS = 2
_MIN_POSTS = 5
# Minimum Poisson log-likelihood ratio for a count to qualify as a burst.
_MIN_BURST_SCORE = 9.0
# A term joins a story if at least this fraction of its posts also contain the story's lead term.
_MIN_COOCCURRENCE = 0.3
_REPOST_PREFIX_PATTERN = r"^(RT @\w+: )+"
# Sentinel term added to every post, so its count is the hourly post volume.
_ALL_POSTS_TERM = ""


def detect_emerging_stories(feed_lines: DataFrame, output_dir: str) -> StreamJob:
    """Append one row per story and hour as soon as the hourly window closes.

    A term is bursty when it appears in far more posts than its share over the past day predicts. Co-occurring
    bursty terms form a story, which is named after its lead term: a hashtag if there is one. A story is
    ``new``, then ``growing`` or ``fading`` while its lead term stays bursty, and ``over`` in the following
    hour. Only complete hours are emitted as the watermark advances, so batch boundaries do not matter.
    Texts are deduplicated per hour, including redeliveries and reposts. Reading the result also
    includes the current open hour, computed from the query's state store.
    """
    spark = feed_lines.sparkSession
    stories_table = BatchTable(spark, output_dir, _STORY_SCHEMA)
    history_table = BatchTable(
        spark, f"{output_dir}/history", "hour bigint, term string, n bigint"
    )
    hourly_texts = (
        decode_posts(feed_lines.withWatermark("received_at", "0 seconds"))
        .filter("text IS NOT NULL")
        .groupBy(
            F.window("received_at", "1 hour"),
            F.regexp_replace("text", _REPOST_PREFIX_PATTERN, "").alias("text"),
        )
        .count()
    )
    hour = period_index("window.start", HOUR_US)

    def get_previous_batch(batch_id: int) -> list[TableBatch]:
        return list(islice(stories_table.loads_before(batch_id), 1))

    def read_term_counts(batches: list[TableBatch]) -> DataFrame:
        return history_table.read_load(batches[0].number if batches else -1)

    def compute_stories(
        texts: DataFrame, previous_batches: list[TableBatch]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the term counts to retain and the story rows for the hours in ``texts``, or None if it is empty."""
        posts = texts.select(
            hour.alias("hour"), text.text_digest().alias("post"), "text"
        )
        post_terms, hour_range = materialize_and_measure(
            _extract_distinct_terms(posts), first=F.min("hour"), last=F.max("hour")
        )
        if hour_range["last"] is None:
            return None
        counts = materialize(
            count_by(post_terms, "hour", "term").unionByName(
                read_term_counts(previous_batches)
            )
        )
        term_stats = materialize(
            _with_expected_counts(counts).filter(f"hour >= {hour_range['first']}")
        )
        stories = _link_stories_across_hours(
            _cluster_bursty_terms(post_terms, term_stats),
            stories_table.read(previous_batches),
            term_stats,
        )
        in_hour_range = period_index("window_start", HOUR_US).between(
            hour_range["first"], hour_range["last"]
        )
        return counts.filter(
            f"hour > {hour_range['last'] - _HISTORY_HOURS}"
        ), stories.filter(in_hour_range)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if result := compute_stories(batch_df, get_previous_batch(batch_id)):
            history_table.commit(batch_id, result[0])
            stories_table.commit(batch_id, result[1])

    def read_result() -> DataFrame:
        batches = stories_table.loads()
        if not files.glob(spark, f"{get_checkpoint_path(output_dir)}/commits/[0-9]*"):
            return stories_table.read(batches)
        pending_texts = (
            spark.read.format("statestore")
            .load(get_checkpoint_path(output_dir))
            .select("key.*")
            .toDF("window", "text")
        )
        # The state store may lag the table by one batch, so skip hours that are already committed.
        last_committed_hour = (
            read_term_counts(batches[-1:]).agg(F.max("hour")).first()[0]
        )
        if last_committed_hour is not None:
            pending_texts = pending_texts.filter(hour > last_committed_hour)
        result = compute_stories(pending_texts, batches[-1:])
        return (
            stories_table.read(batches).unionByName(result[1])
            if result
            else stories_table.read(batches)
        )

    return create_foreach_batch_job(
        hourly_texts, stories_table, process_batch, read_result
    )


def _extract_distinct_terms(posts: DataFrame) -> DataFrame:
    """Return the distinct terms of each ``post``: URLs unchanged, hashtags and words case-folded, mentions excluded."""
    tokens = explode_tokens(
        posts.withColumn("text", F.concat(F.lit("@ "), "text")), "hour", "post"
    )
    term = (
        F.when(F.col("token").startswith("@"), _ALL_POSTS_TERM)
        .when(text.is_url("token"), F.col("token"))
        .otherwise(text.folded("token"))
    )
    return tokens.select("hour", "post", term.alias("term")).distinct()


def _with_expected_counts(counts: DataFrame) -> DataFrame:
    """Add an ``expected`` count based on the term's share of posts over the past day."""
    baseline_window = (
        Window.partitionBy("term")
        .orderBy("hour")
        .rangeBetween(-_HISTORY_HOURS, -1 - _NEW_STORY_HOURS)
    )
    with_baseline = materialize(
        counts.withColumn(
            "past_n", F.coalesce(F.sum("n").over(baseline_window), F.lit(0))
        )
    )
    volumes = with_baseline.filter(F.col("term") == _ALL_POSTS_TERM).selectExpr(
        "hour", "n AS volume", "past_n AS past_volume"
    )
    expected_expr = "(past_n + 1) * volume / (past_volume + 1) AS expected"
    return with_baseline.join(volumes, "hour").selectExpr(
        "hour", "term", "n", expected_expr
    )


def _cluster_bursty_terms(post_terms: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Return one row per ``hour`` and ``story``, with its terms sorted by descending burst score."""
    scored_terms = (
        term_stats.filter(f"n >= {_MIN_POSTS} AND n > 2 * expected")
        .withColumn("surprise", poisson_llr("n", "expected"))
        .filter(f"surprise >= {_MIN_BURST_SCORE}")
    )
    kind = F.when(text.is_hashtag("term"), 0).when(text.is_url("term"), 1).otherwise(2)
    sort_key = F.struct(kind.alias("kind"), (-F.col("surprise")).alias("calm"), "term")
    bursty_terms = materialize(
        scored_terms.select("hour", "term", "n", sort_key.alias("flare"))
    )
    term_lead_pairs = (
        post_terms.join(bursty_terms, ["hour", "term"])
        .groupBy("hour", "post")
        .agg(
            F.collect_list(F.struct("flare", "n")).alias("flares"),
            F.min("flare").alias("lead"),
        )
        .select("hour", "lead", F.inline("flares"))
    )
    cluster_members = (
        term_lead_pairs.groupBy("hour", "flare", "n", "lead")
        .count()
        .filter(f"count >= {_MIN_COOCCURRENCE} * n")
        .groupBy("hour", "flare")
        .agg(F.min("lead").alias("lead"))
    )
    term_list_exprs = (
        f"array_join(filter(terms, one -> one.kind = {kind_index}).term, ' ') AS {name}"
        for kind_index, name in enumerate(("hashtags", "urls", "words"))
    )
    return (
        cluster_members.groupBy("hour", "lead")
        .agg(F.sort_array(F.collect_list("flare")).alias("terms"))
        # A single word or URL does not qualify as a story.
        .filter("lead.kind = 0 OR size(terms) > 1")
        .selectExpr("hour", "lead.term AS story", *term_list_exprs)
    )


def _link_stories_across_hours(
    clusters: DataFrame, previous_stories: DataFrame, term_stats: DataFrame
) -> DataFrame:
    """Link each story's consecutive hours, continuing from ``previous_stories``, and add an ``over`` row for the next hour."""
    ongoing = previous_stories.filter("status != 'over'").select(
        period_index("window_start", HOUR_US).alias("hour"),
        "story",
        "started_at",
        F.col("n_posts").alias("told_posts"),
    )
    active = (
        materialize(clusters)
        .unionByName(ongoing, allowMissingColumns=True)
        .withColumn("active", F.lit(True))
    )
    ended = active.selectExpr("hour + 1 AS hour", "story").join(
        active, ["hour", "story"], "left_anti"
    )
    story_window = Window.partitionBy("story").orderBy("hour")
    window_start = period_start(F.col("hour"), HOUR_US)
    return (
        active.unionByName(ended, allowMissingColumns=True)
        .join(term_stats.withColumnRenamed("term", "story"), ["hour", "story"], "left")
        .withColumns(
            {
                "window_start": window_start,
                "n_posts": F.coalesce("n", "told_posts", F.lit(0)),
            }
        )
        .withColumns(
            {
                "continues": F.lag("active").over(story_window),
                "before": F.lag("n_posts").over(story_window),
            }
        )
        .withColumn(
            "start", F.expr("coalesce(started_at, if(continues, NULL, window_start))")
        )
        .withColumn("started_at", F.last("start", ignorenulls=True).over(story_window))
        .selectExpr(
            "story",
            "started_at",
            "window_start",
            "CASE WHEN active IS NULL THEN 'over' WHEN continues IS NULL THEN 'new' "
            "WHEN n_posts > before THEN 'growing' ELSE 'fading' END AS status",
            "n_posts",
            "round(expected, 3) AS expected_posts",
            "hashtags",
            "urls",
            "words",
        )
    )
