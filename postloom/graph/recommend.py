"""Follow recommendations based on shared friends, friends of friends, and shared profile tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.graph.follows import AccountIdIndex, get_follow_edges
from postloom.operators.joins import join_lookup_table
from postloom.operators.overlap import (
    MEDIUM_LIST_LENGTH,
    SHORT_LIST_LENGTH,
    OverlapIndex,
)
from postloom.operators.profiles import (
    explode_list_column,
    get_named_users,
    find_users_by_name,
)
from postloom.operators.ranking import top_counts
from postloom.session import default_settings
from postloom.sources.user_dump import read_user_dump
from postloom.storage.scratch import EAGER_SHUFFLE_CLEANUP_CONF, materialize

# The approximate search rarely needs much of a long posting list, so it starts with a shorter slice.
_INITIAL_APPROX_SLICE_SIZE = 64


def _get_shared_friend_inputs(
    accounts: DataFrame, screen_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the edges pointing to friends of any user with this screen name, and the eligible candidates."""
    targets = materialize(find_users_by_name(accounts, screen_name))
    target_friends = (
        get_follow_edges(accounts.join(targets, "user_id", "left_semi"))
        .select("friend_id")
        .distinct()
    )
    shared_edges = join_lookup_table(
        explode_list_column(accounts, "friends", "friend_id"),
        target_friends,
        "friend_id",
        "left_semi",
    ).distinct()
    return shared_edges, get_named_users(accounts).join(targets, "user_id", "left_anti")


def recommend_by_shared_friends(
    accounts: DataFrame, screen_name: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` users by number of friends shared with the named user, in descending order.

    The friend lists of users with the same screen name are merged. An unknown name returns no rows.
    """
    shared_edges, candidates = _get_shared_friend_inputs(accounts, screen_name)
    scores = shared_edges.groupBy("user_id").agg(F.count("*").alias("shared_friends"))
    return top_counts(
        scores.join(candidates, "user_id", "left_semi"), "user_id", "shared_friends", k
    )


def recommend_from_dump(
    spark: SparkSession, path: str, screen_name: str, k: int = 20
) -> DataFrame:
    """Run ``recommend_by_shared_friends`` on a raw user dump, parsing it only once."""
    accounts = materialize(
        read_user_dump(spark, path).select("user_id", "screen_name", "friends")
    )
    return recommend_by_shared_friends(accounts, screen_name, k)


def recommend_by_adamic_adar(
    accounts: DataFrame, screen_name: str, k: int = 20
) -> DataFrame:
    """Like ``recommend_by_shared_friends``, but weight a friend with d followers by 1 / ln(d) (Adamic-Adar)."""
    shared_edges, candidates = _get_shared_friend_inputs(accounts, screen_name)
    shared_edges = materialize(shared_edges)
    follower_counts = shared_edges.groupBy("friend_id").count().filter("count > 1")
    return (
        join_lookup_table(shared_edges, follower_counts, "friend_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("shared_friends"),
            F.sum(1 / F.ln("count")).alias("score"),
        )
        .join(candidates, "user_id", "left_semi")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .orderBy(F.round("score", 9).desc(), "user_id")
        .limit(k)
    )


def _build_candidate_index(
    df: DataFrame,
    key: str,
    accounts: DataFrame,
    short_list: int,
    middling: int | None = None,
) -> OverlapIndex:
    """Build an inverted index from ``key`` to each eligible ``user_id``. The rows of ``df`` must be distinct."""
    named_users = get_named_users(accounts)
    eligible_rows = join_lookup_table(df, named_users, "user_id", "left_semi")
    return OverlapIndex(
        eligible_rows.select(key, "user_id"),
        short_list,
        middling=middling,
        names=named_users,
    )


class SharedFriendSearch:
    """An index of a crawl's follower lists, built once to serve recommendations for many users or screen names."""

    def __init__(
        self,
        accounts: DataFrame,
        short_list: int = SHORT_LIST_LENGTH,
        middling: int | None = None,
    ):
        user_names = accounts.filter("screen_name IS NOT NULL").select(
            "screen_name", "user_id"
        )
        self.holders = materialize(user_names.distinct())
        self.index = _build_candidate_index(
            get_follow_edges(accounts), "friend_id", self.holders, short_list, middling
        )
        self.edges = self.index.entries.selectExpr(
            "item AS user_id", "key AS friend_id"
        )

    def for_every_user(self, k: int = 20, min_score_ratio: float = 1.0) -> DataFrame:
        """Return ``user_id``, ``candidate_id``, ``shared_friends`` and ``rank`` for all users with a screen name."""
        self_pairs = get_named_users(self.holders).selectExpr(
            "user_id", "user_id AS item"
        )
        return self.index.top(self.edges, k, self_pairs, min_score_ratio).toDF(
            "user_id", "candidate_id", "shared_friends", "rank"
        )

    def for_names(self, names: DataFrame | None = None, k: int = 20) -> DataFrame:
        """Recommend per ``screen_name``, optionally limited to ``names``. Users with the same name are merged."""
        user_names = (
            self.holders
            if names is None
            else materialize(self.holders.join(names, "screen_name", "left_semi"))
        )
        friends_by_name = (
            self.edges.join(user_names, "user_id")
            .select("screen_name", "friend_id")
            .distinct()
        )
        return self.index.top(friends_by_name, k, user_names).toDF(
            "screen_name", "candidate_id", "shared_friends", "rank"
        )


def recommend_for_all_users(
    accounts: DataFrame, k: int = 20, short_list: int = SHORT_LIST_LENGTH
) -> DataFrame:
    """Return the exact top ``k`` candidates by shared friends for every user with a screen name."""
    return SharedFriendSearch(accounts, short_list).for_every_user(k)


def recommend_for_all_users_approx(
    accounts: DataFrame,
    k: int = 20,
    min_score_ratio: float = 0.9,
    short_list: int = _INITIAL_APPROX_SLICE_SIZE,
) -> DataFrame:
    """Return the approximate top ``k`` candidates by shared friends for every user with a screen name.

    The counts are exact and sum to at least ``min_score_ratio`` of the true top ``k`` total.
    A candidate can be missed only if all of their shared friends are widely followed accounts.
    """
    # Keep the medium-list threshold: a shorter first slice does not make per-candidate lookups cheaper than a list scan.
    return SharedFriendSearch(accounts, short_list, MEDIUM_LIST_LENGTH).for_every_user(
        k, min_score_ratio
    )


def _add_self_edges(users: DataFrame, edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        users.selectExpr("user_id", "user_id AS friend_id").distinct()
    )


def recommend_friends_of_friends(
    accounts: DataFrame, k: int = 20, short_list: int = SHORT_LIST_LENGTH
) -> DataFrame:
    """Return, for every user, the ``k`` accounts most followed by their friends that they do not already follow."""
    with default_settings(accounts.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
        id_index = AccountIdIndex(accounts)
    index = OverlapIndex(id_index.follows_of_others(), short_list, numbered=True)
    edges = index.entries.toDF("user_id", "friend_id")
    recommendations = index.top(edges, k, _add_self_edges(edges, edges)).toDF(
        "user_id", "candidate_id", "n_paths", "rank"
    )
    return id_index.named(recommendations, "user_id", "candidate_id")


def recommend_by_shared_tags(
    accounts: DataFrame,
    k: int = 20,
    cold_start_threshold: int = 5,
    short_list: int = SHORT_LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` candidates by shared profile tags for users with fewer than ``cold_start_threshold`` friends."""
    edges = materialize(get_follow_edges(accounts))
    established_users = materialize(
        edges.groupBy("user_id").count().filter(f"count >= {cold_start_threshold:d}")
    )
    tags = materialize(explode_list_column(accounts, "tags", "tag").distinct())
    index = _build_candidate_index(tags, "tag", accounts, short_list)
    excluded = edges.unionByName(accounts.selectExpr("user_id", "user_id AS friend_id"))
    cold_start_tags, excluded = (
        df.join(established_users, "user_id", "left_anti") for df in (tags, excluded)
    )
    return index.top(cold_start_tags, k, excluded).toDF(
        "user_id", "candidate_id", "shared_tags", "rank"
    )


def find_new_follows(
    edges: DataFrame, accounts: DataFrame, later_accounts: DataFrame
) -> DataFrame:
    """Return the follows in ``later_accounts`` made by users in ``accounts`` that are not in their existing ``edges``."""
    existing_users = later_accounts.join(
        accounts.select("user_id"), "user_id", "left_semi"
    )
    return get_follow_edges(existing_users, self_follows=False).join(
        edges, ["user_id", "friend_id"], "left_anti"
    )


def backtest_shared_friends(
    accounts: DataFrame,
    later_accounts: DataFrame,
    cutoffs: Sequence[int] = (1, 5, 20),
    short_list: int = SHORT_LIST_LENGTH,
) -> DataFrame:
    """For each cutoff ``k``, count the new follows in a later crawl that were in the top ``k`` recommendations."""
    with default_settings(accounts.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
        search = SharedFriendSearch(accounts, short_list)
        # The index has already materialized the edges of named users, so only those of unnamed users are needed.
        unnamed_edges = get_follow_edges(accounts.filter("screen_name IS NULL")).join(
            search.holders, "user_id", "left_anti"
        )
        edges = search.edges.unionByName(materialize(unnamed_edges))
        new_follows = materialize(find_new_follows(edges, accounts, later_accounts))
        query_edges = materialize(
            edges.join(new_follows.select("user_id"), "user_id", "left_semi")
        )
    excluded = _add_self_edges(new_follows, query_edges)
    recommendations = search.index.top(query_edges, max(cutoffs), excluded).toDF(
        "user_id", "friend_id", "score", "rank"
    )
    hits_per_user = (
        new_follows.join(recommendations, ["user_id", "friend_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_new"),
            *(F.count_if(F.col("rank") <= k).alias(f"hits_{k}") for k in cutoffs),
        )
    )
    summary_exprs = [
        F.expr(
            f"""struct({k:d} AS k, count(*) AS n_users, coalesce(sum(n_new), 0) AS n_new,
                       coalesce(sum(hits_{k}), 0) AS n_hits, count_if(hits_{k} > 0) AS n_users_hit)"""
        )
        for k in cutoffs
    ]
    return hits_per_user.agg(F.array(*summary_exprs).alias("summaries")).select(
        F.inline("summaries")
    )
