"""Edges of the follow graph and basic queries over them.

A user's friends are the union of their friend lists across all crawl visits. A friend does not need a profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup_table
from postloom.operators.profiles import get_current_profiles, explode_list_column
from postloom.operators.ranking import write_with_row_numbers, top_counts


def _explode_friends(accounts: DataFrame, self_follows: bool = True) -> DataFrame:
    edges = explode_list_column(accounts, "friends", "friend_id")
    return edges if self_follows else edges.filter("friend_id != user_id")


def get_follow_edges(accounts: DataFrame, self_follows: bool = True) -> DataFrame:
    """Return the distinct ``(user_id, friend_id)`` pairs."""
    return _explode_friends(accounts, self_follows).distinct()


class AccountIdIndex:
    """Maps every user and friend id in a crawl to an integer, preserving id order so that ties break the same way.

    A job that shuffles the edges repeatedly moves far less data if it encodes the ids once and decodes only its result.
    """

    def __init__(self, accounts: DataFrame):
        self.accounts = accounts
        ids = (
            accounts.select("user_id")
            .union(_explode_friends(accounts).select("friend_id"))
            .toDF("id")
        )
        self.numbers = write_with_row_numbers(ids.dropna().distinct(), "id", "number")

    def follows_of_others(self) -> DataFrame:
        """Return integer-encoded ``get_follow_edges`` without self-follows, sorted for compression and aggregation."""
        friend_lists = self._swapped(
            self.accounts.select("user_id", "friends"), "user_id", "id", "number"
        )
        edges = self._swapped(
            _explode_friends(friend_lists), "friend_id", "id", "number"
        ).filter("friend_id != user_id")
        return (
            edges.repartitionByRange(*edges.columns)
            .distinct()
            .sortWithinPartitions(*edges.columns)
        )

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the given integer columns back to account ids."""
        for column in columns:
            df = self._swapped(df, column, "number", "id")
        return df

    def _swapped(
        self, df: DataFrame, column: str, from_col: str, to_col: str
    ) -> DataFrame:
        # Use a hash join: the input is much larger than the index, and sorting it would spill.
        joined = df.withColumnRenamed(column, from_col).join(
            self.numbers.hint("shuffle_hash"), from_col
        )
        return joined.withColumnRenamed(to_col, column).select(df.columns)


def get_contacts(accounts: DataFrame) -> DataFrame:
    """Return each account's neighbors (``other``) with ``follows`` and ``followed`` flags, using a single shuffle."""
    both_directions_expr = """inline(array(struct(user_id, friend_id AS other, true AS follows, false AS followed),
                                struct(friend_id AS user_id, user_id AS other, false AS follows, true AS followed)))"""
    return (
        _explode_friends(accounts, self_follows=False)
        .selectExpr(both_directions_expr)
        .groupBy("user_id", "other")
        .agg(F.max("follows").alias("follows"), F.max("followed").alias("followed"))
    )


def get_mutual_links(accounts: DataFrame) -> DataFrame:
    """Return the ``(user_id, other)`` pairs that follow each other, with one row per direction."""
    return (
        get_contacts(accounts).filter("follows AND followed").select("user_id", "other")
    )


def compute_follow_counts(accounts: DataFrame) -> DataFrame:
    """Return the observed ``n_friends``, ``n_followers`` and ``n_mutual`` of every account."""
    all_users = accounts.selectExpr("user_id", "false AS follows", "false AS followed")
    return (
        get_contacts(accounts)
        .drop("other")
        .unionByName(all_users)
        .groupBy("user_id")
        .agg(
            F.count_if("follows").alias("n_friends"),
            F.count_if("followed").alias("n_followers"),
            F.count_if(F.expr("follows AND followed")).alias("n_mutual"),
        )
    )


def get_most_followed_accounts(accounts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` accounts by observed followers, along with the count reported in their profiles."""
    follower_counts = (
        get_follow_edges(accounts, self_follows=False)
        .groupBy(F.col("friend_id").alias("user_id"))
        .agg(F.count("*").alias("n_followers"))
    )
    top_accounts = top_counts(follower_counts, "user_id", "n_followers", k)
    profiles = get_current_profiles(accounts.join(top_accounts, "user_id", "left_semi"))
    columns = ["user_id", "screen_name", "n_followers", "followers_count"]
    enriched = top_accounts.join(profiles, "user_id", "left").select(*columns)
    return top_counts(enriched, "user_id", "n_followers", k)


def build_friend_lists(records: DataFrame) -> DataFrame:
    """Aggregate a dump to one row per user, with their last screen name and sorted, comma-separated friend ids."""
    return (
        records.select(
            "user_id",
            "line_id",
            "screen_name",
            F.explode_outer("friends").alias("friend_id"),
        )
        .groupBy("user_id")
        .agg(
            F.max_by("screen_name", "line_id").alias("screen_name"),
            F.sort_array(F.collect_set("friend_id")).alias("ids"),
        )
        .selectExpr(
            "user_id",
            "screen_name",
            "array_join(ids, ',') AS friends",
            "bigint(size(ids)) AS n_friends",
        )
    )


def diff_follows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the edges added (``followed``) or removed (``unfollowed``) between two crawls.

    A null friend list means unknown, not empty, so only users with a list in both crawls are compared.
    """
    friend_lists = (
        old.selectExpr("user_id", "friends", "false AS is_new")
        .unionByName(new.selectExpr("user_id", "friends", "true AS is_new"))
        .filter("friends IS NOT NULL")
    )
    common_users = (
        friend_lists.groupBy("user_id")
        .agg((F.min("is_new") != F.max("is_new")).alias("both"))
        .filter("both")
    )
    return (
        join_lookup_table(friend_lists, common_users, "user_id", "left_semi")
        .select("user_id", "is_new", F.explode("friends").alias("friend_id"))
        .filter("friend_id != ''")
        .groupBy("user_id", "friend_id")
        .agg(F.min("is_new").alias("only_new"), F.max("is_new").alias("in_new"))
        .filter("only_new = in_new")
        .selectExpr(
            "user_id", "friend_id", "if(in_new, 'followed', 'unfollowed') AS change"
        )
    )
