"""Lexicon-based detection of negative language. A *hit* is a token that exactly matches a lexicon word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.values import evaluate_once, share
from postloom.operators.joins import broadcast_if_small, join_lookup_table
from postloom.operators.profiles import get_current_profiles
from postloom.operators.ranking import top_counts
from postloom.operators.terms import (
    count_by,
    get_post_hashtags,
    with_lexicon_hits,
    find_lexicon_hits,
)


def count_negative_words(
    posts: DataFrame, lexicon: DataFrame, k: int | None = None
) -> DataFrame:
    """Count the hits ``n`` of each matched ``word`` in descending order, optionally limited to the top ``k``."""
    return top_counts(count_by(find_lexicon_hits(posts, lexicon), "word"), "word", k=k)


def find_negative_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the posts with a hit. ``n_hits`` is the maximum across a post's versions, so duplicates have no effect."""
    return (
        with_lexicon_hits(posts.filter("post_id IS NOT NULL"), lexicon)
        .filter("size(hits) > 0")
        .groupBy("post_id")
        .agg(F.max(F.size("hits")).cast("bigint").alias("n_hits"))
    )


def with_negative_flag(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``is_negative``: whether the row's own text has a hit."""
    return with_lexicon_hits(posts, lexicon).select(
        *posts.columns, (F.size("hits") > 0).alias("is_negative")
    )


def count_negative_phrases(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count lexicon words and phrases, ignoring case and punctuation.

    ``n`` counts the occurrences of a ``phrase``, including overlapping ones, and ``n_rows`` the rows that
    contain it. The join key is the phrase's first word; the remaining words are compared after the join.
    """
    phrases = (
        lexicon.select(text.words("word").alias("parts"))
        .filter("size(parts) > 0")
        .selectExpr(
            "lower(parts[0]) AS word",
            "size(parts) AS length",
            "lower(array_join(parts, ' ')) AS phrase",
        )
        .distinct()
    )
    max_length = phrases.agg(F.max("length")).first()[0] or 1
    ngrams = (
        posts.select(text.text_digest().alias("text_key"), "text")
        .select("text_key", evaluate_once(text.words()).alias("parts"))
        .select("text_key", "parts", F.posexplode("parts").alias("position", "part"))
        .selectExpr(
            "text_key",
            "position",
            "lower(part) AS word",
            f"slice(parts, position + 1, {max_length}) AS ahead",
        )
    )
    matches = ngrams.join(broadcast_if_small(phrases), "word").filter(
        "length = 1 OR lower(array_join(slice(ahead, 1, length), ' ')) = phrase"
    )
    # A position matches once per row with the same text, so its count is the number of such rows.
    return (
        count_by(matches, "phrase", "text_key", "position")
        .groupBy("phrase", "text_key")
        .agg(F.sum("n").alias("n"), F.max("n").alias("n_rows"))
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"), F.sum("n_rows").alias("n_rows"))
    )


def compute_hashtag_negativity(
    posts: DataFrame, lexicon: DataFrame, min_posts: int = 10
) -> DataFrame:
    """Compute the count and share of negative posts for each hashtag with at least ``min_posts`` posts."""
    return (
        join_lookup_table(
            get_post_hashtags(posts),
            find_negative_posts(posts, lexicon),
            "post_id",
            "left",
        )
        .groupBy("hashtag")
        .agg(F.count("*").alias("n_posts"), F.count("n_hits").alias("n_negative"))
        .filter(f"n_posts >= {min_posts:d}")
        .withColumn("negative_share", share("n_negative", "n_posts"))
    )


def count_posts_by_author(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count each author's distinct posts (``n_posts``) and those with a hit (``n_negative``)."""
    return (
        with_negative_flag(
            posts.filter("author_id IS NOT NULL AND post_id IS NOT NULL"), lexicon
        )
        .groupBy("author_id", "post_id")
        .agg(F.max("is_negative").alias("is_negative"))
        .groupBy("author_id")
        .agg(
            F.count("*").alias("n_posts"), F.count_if("is_negative").alias("n_negative")
        )
    )


def compute_author_negativity(
    posts: DataFrame, lexicon: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the authors with at least one negative post, with their negative share and current profile."""
    profiles = get_current_profiles(accounts).withColumnRenamed("user_id", "author_id")
    return (
        count_posts_by_author(posts, lexicon)
        .filter("n_negative > 0")
        .join(profiles, "author_id", "left")
        .select("author_id", "screen_name", "followers_count", "n_posts", "n_negative")
        .withColumn("negative_share", share("n_negative", "n_posts"))
    )


def count_negative_mentions(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the distinct posts, negative posts and authors of negative posts for each mentioned ``name``."""
    posts_with_mentions = posts.filter("post_id IS NOT NULL AND contains(text, '@')")
    return (
        with_negative_flag(posts_with_mentions, lexicon)
        .select(
            "post_id",
            "author_id",
            "is_negative",
            F.explode(text.extract_mentions()).alias("name"),
        )
        .groupBy(F.lower("name").alias("name"))
        .agg(
            F.count_distinct("post_id").alias("n_posts"),
            F.expr("count(DISTINCT post_id) FILTER (WHERE is_negative)").alias(
                "n_negative"
            ),
            F.expr("count(DISTINCT author_id) FILTER (WHERE is_negative)").alias(
                "n_negative_authors"
            ),
        )
    )
