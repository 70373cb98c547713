"""Match reposts of the form ``RT @name: text`` to the original posts they quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup_table
from postloom.storage.scratch import materialize

_REPOST_PATTERN = r"(?s)^RT @([A-Za-z0-9_]+): (.*)"


def compute_repost_spread(posts: DataFrame) -> DataFrame:
    """Return the repost count, reposter count and time range per ``name`` and ``quoted_text``, most reposted first.

    ``original_id`` is the earliest post by any author that exactly matches the quoted text, or null if there is none.
    """
    valid_posts = posts.filter("post_id IS NOT NULL AND text IS NOT NULL")
    name, quoted_text = (
        F.regexp_extract("text", _REPOST_PATTERN, group) for group in (1, 2)
    )
    repost_stats = materialize(
        valid_posts.filter(F.col("text").startswith("RT @") & (name != ""))
        .groupBy(name.alias("name"), quoted_text.alias("quoted_text"))
        .agg(
            F.count_distinct("post_id").alias("n_reposts"),
            F.count_distinct("author_id").alias("n_reposters"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    # Semi-join on the text hash first to keep posts that are never quoted out of the final shuffle.
    quoted_hashes = repost_stats.selectExpr("xxhash64(quoted_text) AS hash").distinct()
    originals = (
        join_lookup_table(
            valid_posts.withColumn("hash", F.xxhash64("text")),
            quoted_hashes,
            "hash",
            "left_semi",
        )
        .groupBy(F.col("text").alias("quoted_text"))
        .agg(
            F.expr(
                "min(struct(created_at IS NULL AS undated, created_at, post_id)).post_id"
            ).alias("original_id")
        )
    )
    return (
        join_lookup_table(repost_stats, originals, "quoted_text", "left")
        .select(
            "name",
            "quoted_text",
            "original_id",
            "n_reposts",
            "n_reposters",
            "first_at",
            "last_at",
        )
        .orderBy(F.desc("n_reposts"), "name", "quoted_text")
    )
