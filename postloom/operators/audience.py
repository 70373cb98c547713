"""Analyses that join posts with the follow graph: hashtag reach and per-user exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.values import share
from postloom.graph.follows import get_follow_edges
from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.operators.negativity import count_posts_by_author
from postloom.operators.overlap import SHORT_LIST_LENGTH, OverlapIndex
from postloom.operators.terms import explode_hashtags
from postloom.storage.scratch import materialize

# The number of bits in a Spark bitmap.
_USERS_PER_BLOCK = 32_768
# Above this many followers in one block, a bitmap is cheaper than one row per follower.
_HUB_FOLLOWER_THRESHOLD = 64
_HASHTAG_BLOCK_KEYS = ["hashtag", "block"]


def _get_author_hashtags(posts: DataFrame) -> DataFrame:
    return explode_hashtags(
        posts.filter("author_id IS NOT NULL"), "author_id"
    ).distinct()


def rank_followed_hashtags(
    posts: DataFrame,
    accounts: DataFrame,
    k: int = 5,
    short_list_length: int = SHORT_LIST_LENGTH,
) -> DataFrame:
    """Return each user's top ``k`` hashtags, ranked by how many of their friends use them."""
    top_hashtags = OverlapIndex(_get_author_hashtags(posts), short_list_length).top(
        get_follow_edges(accounts, self_follows=False), k
    )
    return top_hashtags.toDF("user_id", "hashtag", "n_friends", "rank")


def compute_negativity_exposure(
    posts: DataFrame, lexicon: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count the total and negative posts written by each user's friends."""
    author_counts = count_posts_by_author(posts, lexicon).withColumnRenamed(
        "author_id", "friend_id"
    )
    friend_post_counts = join_lookup_table(
        get_follow_edges(accounts, self_follows=False), author_counts, "friend_id"
    ).drop("friend_id")
    return (
        friend_post_counts.unionByName(
            accounts.selectExpr("user_id", "0L AS n_posts", "0L AS n_negative")
        )
        .groupBy("user_id")
        .agg(F.sum("n_posts").alias("n_posts"), F.sum("n_negative").alias("n_negative"))
        .withColumn("negative_share", share("n_negative", "n_posts"))
    )


def compute_hashtag_reach(
    posts: DataFrame, accounts: DataFrame, hub_threshold: int = _HUB_FOLLOWER_THRESHOLD
) -> DataFrame:
    """Compute each hashtag's ``n_authors`` and exact ``reach``: the distinct users following any of its authors.

    Users are indexed and split into blocks. If an author has more than ``hub_threshold`` followers in a
    block, they are encoded as one bitmap, and each hashtag's bitmaps are merged per block. The join fan-out
    for a popular author's hashtags therefore scales with the number of blocks rather than followers.
    """
    author_hashtags = materialize(_get_author_hashtags(posts))
    edges = _index_followers(accounts, author_hashtags)
    hubs = materialize(
        edges.groupBy("author_id", "block").count().filter(f"count > {hub_threshold:d}")
    )
    hub_edges, non_hub_edges = (
        edges.join(hubs, ["author_id", "block"], how)
        for how in ("left_semi", "left_anti")
    )
    salted_hashtags = SaltedRows(author_hashtags, "author_id", "hashtag")
    hub_bitmaps = materialize(
        _merge_bitmaps(salted_hashtags.expand(_build_bitmaps(hub_edges, "author_id")))
    )
    # Pack non-hub followers into one small array per author and block, so grouping by hashtag takes one shuffle.
    follower_lists = non_hub_edges.groupBy("author_id", "block").agg(
        F.collect_list(F.col("bit").cast("smallint")).alias("bits")
    )
    non_hub_bits = (
        salted_hashtags.expand(follower_lists)
        .select(*_HASHTAG_BLOCK_KEYS, "bits")
        .repartition(*_HASHTAG_BLOCK_KEYS)
    )
    non_hub_bits = non_hub_bits.select(
        *_HASHTAG_BLOCK_KEYS, F.explode("bits").alias("bit")
    )
    non_hub_bits = non_hub_bits.groupBy(_HASHTAG_BLOCK_KEYS).agg(
        F.collect_set("bit").alias("bits")
    )
    in_bitmap_sql = "getbit(int(conv(hex(substring(bitmap, bit div 8 + 1, 1)), 16, 10)), bit % 8) = 1"
    n_uncovered_sql = (
        f"size(if(bitmap IS NULL, bits, filter(bits, bit -> NOT {in_bitmap_sql})))"
    )
    return (
        author_hashtags.selectExpr("hashtag", "1L AS n_authors", "0L AS n_users")
        .union(hub_bitmaps.selectExpr("hashtag", "0L", "bitmap_count(bitmap)"))
        .union(
            non_hub_bits.join(
                hub_bitmaps.hint("merge"), _HASHTAG_BLOCK_KEYS, "left"
            ).selectExpr("hashtag", "0L", n_uncovered_sql)
        )
        .groupBy("hashtag")
        .agg(F.sum("n_authors").alias("n_authors"), F.sum("n_users").alias("reach"))
    )


def _index_followers(accounts: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the followers of each ``author_id``, encoded as a ``block`` and a ``bit`` position within it."""
    edges = get_follow_edges(accounts).withColumnRenamed("friend_id", "author_id")
    edges = join_lookup_table(
        edges, authors.select("author_id").distinct(), "author_id"
    )
    users = (
        accounts.select("user_id")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    position_exprs = (
        f"number div {_USERS_PER_BLOCK} AS block",
        f"number % {_USERS_PER_BLOCK} AS bit",
    )
    return materialize(
        join_lookup_table(edges, users, "user_id").selectExpr(
            "author_id", *position_exprs
        )
    )


def _build_bitmaps(bits: DataFrame, key_col: str) -> DataFrame:
    return bits.groupBy(key_col, "block").agg(
        F.bitmap_construct_agg("bit").alias("bitmap")
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(_HASHTAG_BLOCK_KEYS).agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    )
