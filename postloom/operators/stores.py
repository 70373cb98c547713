"""Incrementally loaded tables: the post archive, the user table and the daily term counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.times import is_on_day
from postloom.operators.periods import count_terms_per_day
from postloom.operators.ranking import max_row_per_key
from postloom.sources.catalog import SCHEMAS
from postloom.storage.scratch import materialize_and_measure, scratch_scope
from postloom.storage.tables import KeyedTable, BatchTable


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping each post's latest delivery and its highest like count across all deliveries."""
    latest = F.max(F.struct("received_at", "text", "author_id", "created_at"))
    return (
        deliveries.filter("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(latest.alias("latest"), F.max("like_count").alias("like_count"))
        .select(
            "post_id",
            "latest.author_id",
            "latest.text",
            "latest.created_at",
            "like_count",
            "latest.received_at",
        )
    )


def open_post_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open the archive table, which has one row per post. Upserts are idempotent and order-independent."""
    return KeyedTable(
        BatchTable(spark, path, SCHEMAS["posts"]), ["post_id"], merge_deliveries
    )


def merge_visits(visits: DataFrame) -> DataFrame:
    """Return the latest crawl record for each user as a whole row, so friend lists are replaced rather than merged.

    When timestamps tie, a ``dump`` record takes precedence over a ``stored`` one.
    """
    cleaned = visits.withColumn(
        "friends", F.expr("sort_array(array_distinct(filter(friends, id -> id != '')))")
    )
    with_sort_keys = cleaned.selectExpr(
        "*", "source = 'dump' AS is_dump", "array_join(friends, ',') AS friend_text"
    )
    order_cols = [
        "last_seen",
        "is_dump",
        "screen_name",
        "followers_count",
        "friend_text",
    ]
    other_cols = [
        name for name in visits.columns if name not in ("user_id", *order_cols)
    ]
    return max_row_per_key(with_sort_keys, ["user_id"], order_cols + other_cols).select(
        *visits.columns
    )


def open_user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each user's latest profile, with the ``accounts`` columns plus ``source``."""
    return KeyedTable(
        BatchTable(spark, path, SCHEMAS["accounts"] + ", source string"),
        ["user_id"],
        merge_visits,
    )


class DailyTermCounts:
    """Counts of hashtags, URLs and lexicon words, partitioned by post creation day.

    Each load takes the posts received on one day and rewrites only the affected partitions, so
    late-arriving posts update earlier days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark,
            path,
            "day date, kind string, term string, n bigint",
            partition_by=["day"],
        )

    def load(self, posts: DataFrame, lexicon: DataFrame, received_on: date) -> bool:
        """Load the posts received on a completed day. If that day is already loaded, do nothing and return False."""
        if any(load.label == received_on.isoformat() for load in self.table.loads()):
            return False
        with scratch_scope(posts.sparkSession):
            deliveries = posts.filter(is_on_day("received_at", received_on))
            new_counts, metrics = materialize_and_measure(
                count_terms_per_day(deliveries, lexicon), days=F.collect_set("day")
            )
            existing_counts = self.read().filter(F.col("day").isin(metrics["days"]))
            totals = (
                existing_counts.unionByName(new_counts)
                .groupBy("day", "kind", "term")
                .agg(F.sum("n").alias("n"))
            )
            return self.table.commit(
                self.table.next_number(), totals, received_on.isoformat()
            )

    def read(self) -> DataFrame:
        return self.table.read_latest_partitions()
