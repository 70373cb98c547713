"""Join the post stream with the stream of like count readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.times import HOUR_US, period_index
from postloom.storage import files
from postloom.storage.scratch import materialize_and_measure
from postloom.storage.tables import KeyedTable, BatchTable
from postloom.streaming.jobs import StreamJob, create_foreach_batch_job


def track_first_hour_likes(
    posts: DataFrame, readings: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain a table of each post's ``n_readings`` and maximum ``like_count`` in its first hour.

    Either side may arrive first and lateness is unbounded, so a stream-stream join could never evict its
    state. Instead, both sides are appended to a history table partitioned by hour. Each batch reads only its
    own and adjacent partitions, and recomputes only the affected posts. Duplicates in the history do not
    change the result, so the append is safe to retry after a failure.
    """
    spark = posts.sparkSession
    history_path = f"{output_dir}/history"
    stats_table = KeyedTable(
        BatchTable(
            spark,
            output_dir,
            "post_id string, created_at timestamp, n_readings bigint, like_count bigint",
        ),
        ["post_id", "created_at"],
        _get_latest_stats,
    )
    # A null like_count marks an event as a post.
    events = (
        posts.selectExpr("post_id", "created_at AS at", "bigint(NULL) AS like_count")
        .unionByName(
            readings.filter("like_count IS NOT NULL").selectExpr(
                "post_id", "read_at AS at", "like_count"
            )
        )
        .filter("post_id IS NOT NULL AND at IS NOT NULL")
    )

    def read_history(hours: set[int], fallback_df: DataFrame) -> DataFrame:
        paths = [
            path
            for hour in sorted(hours)
            if files.exists(spark, path := f"{history_path}/period={hour}")
        ]
        return (
            spark.read.schema(fallback_df.schema)
            .option("basePath", history_path)
            .parquet(*paths)
            if paths
            else fallback_df
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_with_period = batch_df.distinct().withColumn(
            "period", period_index("at", HOUR_US)
        )
        new_events, metrics = materialize_and_measure(
            events_with_period, hours=F.collect_set("period")
        )
        new_events.hint("rebalance", "period").write.mode("append").partitionBy(
            "period"
        ).parquet(history_path)
        # A reading may belong to a post from the previous hour, and a post may have readings in the next hour.
        post_hours = {hour - offset for hour in metrics["hours"] for offset in (0, 1)}
        history = read_history(
            post_hours | {hour + 1 for hour in post_hours}, new_events
        )
        stats_table.upsert(
            _compute_first_hour_stats(
                history.join(new_events, "post_id", "left_semi"), post_hours
            ),
            batch_id,
        )

    return create_foreach_batch_job(
        events, stats_table.log, process_batch, stats_table.read
    )


def _compute_first_hour_stats(events: DataFrame, post_hours: set[int]) -> DataFrame:
    """Compute first-hour stats for the posts in ``events`` that were created in ``post_hours``.

    A post's first hour spans the end of one clock hour and the start of the next. These parts are computed as
    backward and forward running aggregates within each clock hour, which avoids joining posts to readings.
    """
    is_post = F.isnull("like_count")
    deduplicated_events = (
        events.filter(~is_post | F.col("period").isin(sorted(post_hours)))
        .groupBy("post_id", "at", is_post.alias("is_post"))
        .agg(F.max("like_count").alias("like_count"))
    )
    hour = period_index("at", HOUR_US)
    event_time_us = F.unix_micros("at")
    offset = F.col("is_post").cast("bigint")
    backward_key = F.struct(
        F.lit(False).alias("forwards"),
        hour.alias("hour"),
        (-event_time_us).alias("place"),
    )
    forward_key = F.struct(
        F.lit(True).alias("forwards"),
        (hour + offset).alias("hour"),
        (event_time_us + offset * HOUR_US).alias("place"),
    )
    # The default window frame includes ties, so both bounds of the first hour are inclusive.
    running_window = Window.partitionBy("post_id", "hour", "forwards").orderBy("place")
    return (
        deduplicated_events.select("*", F.inline(F.array(backward_key, forward_key)))
        .withColumns(
            {
                "n": F.count("like_count").over(running_window),
                "highest": F.max("like_count").over(running_window),
            }
        )
        .filter("is_post")
        .groupBy("post_id", F.col("at").alias("created_at"))
        .agg(F.sum("n").alias("n_readings"), F.max("highest").alias("like_count"))
    )


def _get_latest_stats(versions: DataFrame) -> DataFrame:
    """Return the latest stats for each post. Readings are append-only, so the maximum is the latest value."""
    return versions.groupBy("post_id", "created_at").agg(
        F.max("n_readings").alias("n_readings"), F.max("like_count").alias("like_count")
    )
