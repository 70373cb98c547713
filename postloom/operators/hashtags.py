"""Trending hashtags: overall, by distinct authors, by likes, by language and by co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.operators.ranking import max_row_per_key, top_counts, top_k_per_group
from postloom.operators.terms import count_by, explode_hashtags, get_post_hashtags
from postloom.storage.scratch import materialize, materialize_and_measure

UNKNOWN_LANGUAGE = "und"


def trending_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most used hashtags as ``hashtag`` and ``n``."""
    return top_counts(count_by(explode_hashtags(posts), "hashtag"), "hashtag", k=k)


def rank_hashtags_by_authors(posts: DataFrame) -> DataFrame:
    """Rank tags by distinct authors, so that a single high-volume account cannot create a trend.

    Variants in case, trailing punctuation and Unicode form are normalized to one ``tag``. ``n`` counts
    its uses, ``n_authors`` its distinct authors and ``n_spellings`` its distinct variants.
    """
    spelling_counts = count_by(
        explode_hashtags(posts, "author_id"), "hashtag", "author_id"
    )
    normalized = spelling_counts.withColumn(
        "body", text.extract_tag_body("hashtag")
    ).filter("body != ''")
    counts = normalized.groupBy(text.normalize_nfc("body").alias("tag")).agg(
        F.sum("n").alias("n"),
        F.count_distinct("author_id").alias("n_authors"),
        F.count_distinct("hashtag").alias("n_spellings"),
    )
    return top_counts(counts, "tag", "n_authors")


def rank_hashtags_by_language(
    posts: DataFrame, accounts: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` hashtags per ``lang``, using the language on each author's latest profile."""
    languages = max_row_per_key(
        accounts, ["user_id"], ["last_seen", "lang"]
    ).selectExpr("user_id AS author_id", "lower(lang) AS lang")
    author_counts = count_by(
        explode_hashtags(posts, "author_id"), "author_id", "hashtag"
    )
    counts = (
        join_lookup_table(author_counts, languages, "author_id", "left")
        .groupBy(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "hashtag")
        .agg(F.sum("n").alias("n"))
    )
    return top_k_per_group(counts, ["lang"], [F.desc("n"), "hashtag"], k)


def find_hashtag_pairs(
    posts: DataFrame, min_posts: int = 3, max_direct_tags: int = 256
) -> DataFrame:
    """Find hashtag pairs that co-occur in at least ``min_posts`` posts, with their ``lift``.

    Hashtags in fewer than ``min_posts`` posts cannot be in such a pair and are pruned first. Narrow posts,
    with up to ``max_direct_tags`` remaining hashtags, enumerate all their pairs. Wide posts, with more,
    are also counted exactly, but without enumerating pairs that cannot reach the threshold.
    """
    post_tags = materialize(get_post_hashtags(posts))
    frequent_tags = materialize(
        count_by(post_tags, "hashtag").filter(f"n >= {min_posts:d}")
    )
    post_tags = post_tags.join(frequent_tags, "hashtag", "left_semi")
    tags_per_post, metrics = materialize_and_measure(
        post_tags.groupBy("post_id").count().filter("count > 1"), widest=F.max("count")
    )

    narrow_post_tags = post_tags.join(
        tags_per_post.filter(f"count <= {max_direct_tags:d}"), "post_id", "left_semi"
    )
    # Duplicate texts have the same hashtags, so enumerate pairs only once per distinct tag set.
    tag_sets = narrow_post_tags.groupBy("post_id").agg(
        F.sort_array(F.collect_list("hashtag")).alias("tags")
    )
    pairs = (
        count_by(tag_sets, "tags")
        .select("tags", "n", F.posexplode("tags").alias("place", "hashtag_a"))
        .selectExpr(
            "hashtag_a",
            "explode(slice(tags, place + 2, size(tags) - place - 1)) AS hashtag_b",
            "n",
        )
    )
    if (metrics["widest"] or 0) > max_direct_tags:
        wide_post_tags = materialize(
            post_tags.join(
                tags_per_post.filter(f"count > {max_direct_tags:d}"),
                "post_id",
                "left_semi",
            )
        )
        pairs = pairs.unionByName(
            _count_wide_post_pairs(wide_post_tags, pairs, min_posts)
        )

    n_posts = posts.select("post_id").filter("post_id IS NOT NULL").distinct().count()
    return (
        pairs.groupBy("hashtag_a", "hashtag_b")
        .agg(F.sum("n").alias("n_posts"))
        .filter(f"n_posts >= {min_posts:d}")
        .join(frequent_tags.toDF("hashtag_a", "n_a"), "hashtag_a")
        .join(frequent_tags.toDF("hashtag_b", "n_b"), "hashtag_b")
        .selectExpr(
            "hashtag_a",
            "hashtag_b",
            "n_posts",
            f"n_posts * {n_posts}D / (double(n_a) * n_b) AS lift",
        )
    )


def _count_wide_post_pairs(
    wide_post_tags: DataFrame, narrow_pairs: DataFrame, min_posts: int
) -> DataFrame:
    """Count co-occurrences in wide posts, limited to the pairs that can reach ``min_posts``.

    Hashtags that are each in at least ``min_posts`` wide posts are paired by a self-join. A pair with a rarer
    hashtag must also occur in a narrow post to qualify, so it is in ``narrow_pairs`` and only needs a lookup.
    """
    wide_post_tags = materialize(
        join_lookup_table(
            wide_post_tags, count_by(wide_post_tags, "hashtag"), "hashtag"
        )
    )
    frequent_tags = wide_post_tags.filter(f"n >= {min_posts:d}").select(
        "post_id", "hashtag"
    )
    frequent_pairs = (
        SaltedRows(
            frequent_tags.toDF("post_id", "hashtag_a"),
            "post_id",
            "hashtag_a",
            min_hot_rows=100,
        )
        .expand(frequent_tags.toDF("post_id", "hashtag_b"))
        .filter("hashtag_a < hashtag_b")
    )
    rare_tags = wide_post_tags.filter(f"n < {min_posts:d}").select("post_id", "hashtag")
    candidate_pairs = materialize(
        narrow_pairs.select("hashtag_a", "hashtag_b").distinct()
    )
    first_rare_pairs = candidate_pairs.join(
        rare_tags.toDF("post_id", "hashtag_a"), "hashtag_a"
    ).join(
        wide_post_tags.selectExpr("post_id", "hashtag AS hashtag_b"),
        ["post_id", "hashtag_b"],
        "left_semi",
    )
    only_second_rare_pairs = candidate_pairs.join(
        rare_tags.toDF("post_id", "hashtag_b"), "hashtag_b"
    ).join(
        frequent_tags.toDF("post_id", "hashtag_a"),
        ["post_id", "hashtag_a"],
        "left_semi",
    )
    return count_by(
        frequent_pairs.unionByName(first_rare_pairs).unionByName(
            only_second_rare_pairs
        ),
        "hashtag_a",
        "hashtag_b",
    )
