"""Link-sharing metrics: counts by URL and host, and how fast URLs spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.operators.ranking import top_counts, top_k_per_group
from postloom.operators.terms import count_by, explode_urls


def count_urls(posts: DataFrame, k: int | None = None) -> DataFrame:
    """Count the occurrences ``n`` of each raw ``url`` in descending order, optionally limited to the top ``k``."""
    return top_counts(count_by(explode_urls(posts), "url"), "url", k=k)


def count_distinct_urls(posts: DataFrame) -> DataFrame:
    """Return a single row with the exact distinct URL count, ``n_urls``."""
    return explode_urls(posts).agg(F.count_distinct("url").alias("n_urls"))


def count_links_by_host(posts: DataFrame) -> DataFrame:
    """Count occurrences (``n``), distinct links (``n_urls``) and distinct authors (``n_authors``) per ``host``."""
    links = posts.select("author_id", F.explode(text.links()).alias("link"))
    return (
        links.withColumn("host", text.extract_link_host("link"))
        .groupBy("host")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("link").alias("n_urls"),
            F.count_distinct("author_id").alias("n_authors"),
        )
        .filter("host != ''")
    )


def compute_url_spread(posts: DataFrame) -> DataFrame:
    """For each URL with at least five authors, return the first author and when the first and fifth posted it."""
    valid_posts = posts.filter("author_id IS NOT NULL AND created_at IS NOT NULL")
    post_urls = explode_urls(valid_posts, "author_id", "created_at")
    first_shares = post_urls.groupBy("url", "author_id").agg(
        F.min("created_at").alias("at")
    )
    # Counting the timestamp column instead of rows lets both branches reuse a single scan of the posts.
    author_counts = (
        first_shares.groupBy("url")
        .agg(F.count("at").alias("n_authors"))
        .filter("n_authors >= 5")
    )
    earliest_shares = (
        top_k_per_group(first_shares, ["url"], ["at", "author_id"], 5)
        .groupBy("url")
        .agg(
            F.min_by("author_id", "rank").alias("first_author_id"),
            F.min("at").alias("first_at"),
            F.max("at").alias("fifth_at"),
        )
    )
    return author_counts.join(earliest_shares, "url")
