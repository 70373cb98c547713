"""Profile history (SCD Type 2) for point-in-time joins between posts and their authors.

Joining posts with current profiles leaks future data: followers gained because of a post would appear to
explain that post's likes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.times import period_index
from postloom.operators.joins import join_lookup_table
from postloom.operators.ranking import max_row_per_key
from postloom.operators.timelines import as_of_join, with_validity_end
from postloom.storage.scratch import materialize, scratch_scope
from postloom.storage.tables import KeyedTable, BatchTable

# Column order sets the tie-break priority for snapshots with the same timestamp.
PROFILE_COLUMNS = ("screen_name", "followers_count", "lang")
_MILLISECOND_US = 1_000
_HISTORY_SCHEMA = "user_id string, screen_name string, followers_count int, lang string, valid_from bigint, valid_to bigint"


def build_profile_history(*crawls: DataFrame) -> DataFrame:
    """Build one profile version per ``user_id`` and snapshot timestamp from any number of crawls.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), both in epoch milliseconds.
    The latest version has a null ``valid_to``. Snapshots without a timestamp are dropped. Among snapshots with
    the same timestamp, the greatest by name, follower count and language is kept, with nulls sorting lowest.
    """
    snapshots = _get_dated_snapshots(*crawls).withColumnRenamed(
        "last_seen", "valid_from"
    )
    versions = max_row_per_key(snapshots, ["user_id", "valid_from"], PROFILE_COLUMNS)
    versions = versions.select("user_id", *PROFILE_COLUMNS, "valid_from")
    return with_validity_end(versions, "user_id", "valid_from", "valid_to")


class ProfileHistoryTable:
    """Incrementally maintained ``build_profile_history`` output. Loads are idempotent and may arrive in any order.

    A load upserts only the new versions and the existing ones that they shorten, regardless of history size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            BatchTable(spark, path, _HISTORY_SCHEMA),
            ["user_id", "valid_from"],
            _merge_versions,
        )

    def load(self, *crawls: DataFrame) -> None:
        with scratch_scope(self.table.log.spark):
            if not self.table.log.loads():
                self.table.upsert(build_profile_history(*crawls))
                return
            snapshots = materialize(_get_dated_snapshots(*crawls))
            existing = materialize(
                join_lookup_table(
                    self.read(),
                    snapshots.select("user_id").distinct(),
                    "user_id",
                    "left_semi",
                )
            )
            rebuilt = build_profile_history(
                existing.withColumnRenamed("valid_from", "last_seen"), snapshots
            )
            self.table.upsert(rebuilt.exceptAll(existing))

    def read(self) -> DataFrame:
        return self.table.read()


def deduplicate_posts(*batches: DataFrame) -> DataFrame:
    """Return the distinct ``post_id``, ``author_id`` and ``created_at`` rows, dropping null post IDs."""
    posts = reduce(
        DataFrame.union,
        (batch.select("post_id", "author_id", "created_at") for batch in batches),
    )
    return posts.filter("post_id IS NOT NULL").distinct()


def with_author_profile(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the author's profile as of ``created_at`` to each post, along with that version's ``last_seen``.

    The added columns are null if the author had not been crawled yet, or if the post has no author or timestamp.
    """
    versions = history.selectExpr(
        "user_id AS author_id", *PROFILE_COLUMNS, "valid_from AS last_seen"
    )
    # Floor post times to milliseconds instead of scaling up crawl times, which could overflow a timestamp.
    created_ms = period_index("created_at", _MILLISECOND_US)
    return as_of_join(
        posts,
        versions,
        "author_id",
        created_ms,
        F.col("last_seen"),
        [*PROFILE_COLUMNS, "last_seen"],
    )


def _get_dated_snapshots(*crawls: DataFrame) -> DataFrame:
    snapshots = reduce(
        DataFrame.union,
        (crawl.select("user_id", "last_seen", *PROFILE_COLUMNS) for crawl in crawls),
    )
    return snapshots.filter("last_seen IS NOT NULL")


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Keep the greatest profile and earliest ``valid_to`` per key, since more crawls can only move them that way."""
    profile = F.max(F.struct(*PROFILE_COLUMNS)).alias("profile")
    valid_to = F.min("valid_to").alias("valid_to")
    merged = versions.groupBy("user_id", "valid_from").agg(profile, valid_to)
    return merged.select("user_id", "profile.*", "valid_from", "valid_to")
