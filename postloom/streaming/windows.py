"""Windowed hashtag aggregations over a stream of posts that arrives in ``received_at`` order.

All these jobs evict a window's state once it closes, so they can run indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.times import HOUR_US, MINUTE_US, period_index, utc_hour
from postloom.operators.negativity import with_negative_flag
from postloom.operators.ranking import top_k_per_group
from postloom.operators.terms import explode_hashtags
from postloom.streaming.jobs import StreamJob, create_incremental_merge_job


def hourly_hashtag_counts(
    posts: DataFrame, folder: str, watermark_minutes: int = 10
) -> StreamJob:
    """Append the final hashtag counts for each ``created_at`` hour, ``watermark_minutes`` after it ends.

    The watermark follows ``received_at``, because an author's clock may be far ahead and must not close windows
    early. A query's watermark is the minimum across its inputs, so a second input of heartbeat rows with a null
    term caps it at the receive time. Each post also emits a heartbeat alongside its hashtags, which keeps the
    main input's watermark from lagging behind.
    """
    spark = posts.sparkSession
    closes_at = F.timestamp_micros(
        F.unix_micros(utc_hour("created_at")) + HOUR_US + watermark_minutes * MINUTE_US
    )
    on_time_hashtags = F.coalesce(
        F.when(F.col("received_at") < closes_at, text.extract_hashtags()), F.array()
    )
    hashtag_events = posts.select(
        "created_at",
        "received_at",
        F.explode(F.array_append(on_time_hashtags, None)).alias("term"),
    )
    heartbeats = posts.selectExpr("received_at AS at", "string(NULL) AS term")
    watermark_delay = f"{watermark_minutes:d} minutes"
    counts = (
        hashtag_events.selectExpr(
            "if(term IS NULL, received_at, created_at) AS at", "term"
        )
        .withWatermark("at", watermark_delay)
        .unionByName(heartbeats.withWatermark("at", watermark_delay))
        .groupBy(F.window("at", "1 hour"), "term")
        .agg(F.count("term").alias("n"))
        .filter("n > 0")
        .selectExpr("window.start AS window_start", "term", "n")
    )
    writer = counts.writeStream.format("parquet").option("path", folder)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(counts.schema).parquet(folder)
    )


def sliding_hashtag_boards(
    posts: DataFrame,
    folder: str,
    k: int = 20,
    length_minutes: int = 60,
    slide_minutes: int = 15,
) -> StreamJob:
    """Track the top ``k`` hashtags per sliding window. Open windows are updated with each batch."""
    # Apply the watermark before exploding, so posts without hashtags also advance it.
    hashtag_events = explode_hashtags(
        posts.withWatermark("received_at", "0 seconds"), "received_at"
    )
    window = F.window(
        "received_at", f"{length_minutes:d} minutes", f"{slide_minutes:d} minutes"
    )
    counts = hashtag_events.groupBy(window, "hashtag").agg(F.count("*").alias("n"))

    def select_top_k(df: DataFrame) -> DataFrame:
        latest_counts = df.groupBy("window_start", "hashtag").agg(F.max("n").alias("n"))
        return top_k_per_group(
            latest_counts, ["window_start"], [F.desc("n"), "hashtag"], k
        )

    return create_incremental_merge_job(
        counts,
        folder,
        "window_start timestamp, hashtag string, n bigint, rank bigint",
        summarize=lambda batch_df: batch_df.selectExpr(
            "window.start AS window_start", "hashtag", "n", "0L AS rank"
        ),
        merge=select_top_k,
        time_column="window_start",
        open_for_us=length_minutes * MINUTE_US,
        output_mode="update",
    )


def negativity_alerts(
    posts: DataFrame,
    lexicon: DataFrame,
    folder: str,
    min_rows: int = 5,
    min_percent: int = 40,
) -> StreamJob:
    """Emit an alert for each hashtag and hour with at least ``min_rows`` posts, at least ``min_percent`` of them negative.

    An alert is final once its hour ends. Alerts for the current hour reflect the posts received so far.
    """

    def summarize(batch_df: DataFrame) -> DataFrame:
        labeled_posts = with_negative_flag(
            batch_df.filter("contains(text, '#')"), lexicon
        )
        return labeled_posts.withColumn("window_start", utc_hour("received_at")).select(
            "window_start",
            F.explode(F.array_distinct(text.extract_hashtags())).alias("hashtag"),
            F.lit(1).alias("n_rows"),
            F.col("is_negative").cast("bigint").alias("n_negative"),
        )

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "hashtag").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_negative").alias("n_negative")
        )

    return create_incremental_merge_job(
        posts.select("received_at", "text"),
        folder,
        "window_start timestamp, hashtag string, n_rows bigint, n_negative bigint",
        summarize=summarize,
        merge=merge_counts,
        time_column="window_start",
        open_for_us=HOUR_US,
        reported=f"n_rows >= {min_rows:d} AND n_negative * 100 >= n_rows * {min_percent:d}",
    )


def hashtag_episodes(
    posts: DataFrame, folder: str, gap_minutes: int = 30, min_uses: int = 5
) -> StreamJob:
    """Sessionize each hashtag into episodes of at least ``min_uses`` uses that end after ``gap_minutes`` of inactivity.

    Uses in the same gap-sized time bucket always belong to one episode. They are pre-aggregated into a single span
    before the shuffle, so even the hottest hashtag sends only a few rows to the task that merges them.
    """
    gap_us = gap_minutes * MINUTE_US

    def summarize(batch_df: DataFrame) -> DataFrame:
        return (
            explode_hashtags(batch_df, "received_at")
            .groupBy("hashtag", period_index("received_at", gap_us).alias("slot"))
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                F.count("*").alias("n"),
            )
            .drop("slot")
        )

    def merge_spans(spans: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy("hashtag")
            .orderBy("first_at", "last_at")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        inactivity_us = F.unix_micros("first_at") - F.unix_micros(
            F.max("last_at").over(preceding_window)
        )
        return (
            spans.withColumn("starts", inactivity_us > gap_us)
            .withColumn("episode", F.count_if("starts").over(running_window))
            .groupBy("hashtag", "episode")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n").alias("n"),
            )
            .drop("episode")
        )

    return create_incremental_merge_job(
        posts.select("received_at", "text"),
        folder,
        "hashtag string, first_at timestamp, last_at timestamp, n bigint",
        summarize=summarize,
        merge=merge_spans,
        time_column="last_at",
        open_for_us=gap_us + 1,
        reported=f"n >= {min_uses:d}",
    )
