"""Erase accounts, their posts and all records about those posts from every stored table.

The input tables are not modified. Cleaned copies are written to a separate directory, and can replace the
originals once this job has validated them. Each copy is committed atomically, so an interrupted job can be
rerun with the same output directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup_table
from postloom.sources.feed import decode_lines
from postloom.sources.user_dump import parse_lines
from postloom.storage.scratch import materialize
from postloom.storage.tables import BatchTable

TABLES = (
    "accounts",
    "posts",
    "feed_lines",
    "like_readings",
    "post_labels",
    "user_lines",
)
_REPORT_SCHEMA = "table_name string, n_removed bigint, n_kept bigint, n_edited bigint"


def erase_accounts(
    tables: Mapping[str, DataFrame], user_ids: DataFrame, output_dir: str
) -> DataFrame:
    """Write each of ``TABLES`` to ``output_dir`` without the given users, and return row counts per table.

    ``user_ids`` must have a single column. If an erased user authored any delivery of a post, all its
    deliveries are removed. The users are also removed from other accounts' friend lists. Texts that
    mention them and other users' raw friend lists are retained.
    """
    spark = user_ids.sparkSession
    eraser = _AccountEraser(tables, user_ids)
    report = []
    for name in TABLES:
        output_table = BatchTable(
            spark, f"{output_dir.rstrip('/')}/{name}", tables[name].schema
        )
        retained_df = eraser.kept(name, tables[name])
        output_table.commit(0, retained_df)
        committed_df = output_table.read()
        n_kept = committed_df.count()
        if _count_kept_and_edited(eraser.kept(name, committed_df)) != (n_kept, 0):
            raise RuntimeError(
                f"{output_table.path} still holds data of the erased users; was it made for others?"
            )
        n_edited = _count_kept_and_edited(retained_df)[1] if name == "accounts" else 0
        report.append((name, tables[name].count() - n_kept, n_kept, n_edited))
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def _count_kept_and_edited(retained_df: DataFrame) -> tuple[int, int]:
    return tuple(retained_df.selectExpr("count(*)", "count_if(edited)").first())


class _AccountEraser:
    def __init__(self, tables: Mapping[str, DataFrame], user_ids: DataFrame):
        self.users = materialize(user_ids.toDF("user_id").distinct())
        self.authors = self.users.toDF("author_id")
        sources = (tables["posts"], decode_lines(tables["feed_lines"]))
        archived_posts, feed_posts = (
            df.select("author_id", "post_id") for df in sources
        )
        posts_to_erase = archived_posts.union(feed_posts).join(
            self.authors, "author_id", "left_semi"
        )
        self.posts = materialize(posts_to_erase.select("post_id").distinct())

    def kept(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return the rows retained after erasure, with an ``edited`` flag on those that were modified."""
        if table_name == "accounts":
            return self._without_friends(df.join(self.users, "user_id", "left_anti"))
        if table_name == "user_lines":
            records = parse_lines(df).withColumn(
                "user_id", F.when(F.col("is_record"), F.col("user_id"))
            )
            retained_df = records.join(self.users, "user_id", "left_anti")
        else:
            retained_df = (decode_lines(df) if table_name == "feed_lines" else df).join(
                self.posts, "post_id", "left_anti"
            )
            if "author_id" in retained_df.columns:
                retained_df = retained_df.join(self.authors, "author_id", "left_anti")
        return retained_df.select(*df.columns, F.lit(False).alias("edited"))

    def _without_friends(self, accounts: DataFrame) -> DataFrame:
        """Remove erased users from friend lists.

        The join key is a hash of the list. Collisions are harmless, since only erased ids are ever removed.
        """
        accounts = accounts.withColumn("list", F.xxhash64("friends"))
        erased_friends = accounts.select(
            "list", F.explode("friends").alias("user_id")
        ).join(self.users, "user_id")
        erased_ids_by_list = erased_friends.groupBy("list").agg(
            F.collect_set("user_id").alias("gone")
        )
        remaining_friends = F.expr(
            "filter(friends, id -> NOT coalesce(array_contains(gone, id), false))"
        )
        return (
            join_lookup_table(accounts, erased_ids_by_list, "list", "left")
            .withColumn(
                "edited",
                F.coalesce(F.size(remaining_friends) < F.size("friends"), F.lit(False)),
            )
            .withColumn("friends", remaining_friends)
            .drop("list", "gone")
        )
