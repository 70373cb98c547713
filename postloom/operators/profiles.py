"""User profile queries. The tables hold one snapshot per visit, so a user may have several rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.ranking import max_row_per_key


def get_current_profiles(accounts: DataFrame) -> DataFrame:
    """Return ``screen_name`` and ``followers_count`` from each user's latest snapshot."""
    return max_row_per_key(
        accounts, ["user_id"], ["last_seen", "screen_name", "followers_count"]
    ).drop("last_seen")


def popularity_sort_key() -> Column:
    """Return a sort key that orders profiles by reported follower count descending, nulls last, then by user ID."""
    return F.expr(
        "struct(followers_count IS NULL AS unknown, -bigint(followers_count) AS fewer, user_id, screen_name)"
    )


def get_top_profile_per_name(profiles: DataFrame) -> DataFrame:
    """Return each lowercased screen ``name`` with the ``popularity_sort_key`` of its top profile as ``holder``."""
    named_profiles = profiles.filter("screen_name != ''")
    return named_profiles.groupBy(F.lower("screen_name").alias("name")).agg(
        F.min(popularity_sort_key()).alias("holder")
    )


def get_named_users(accounts: DataFrame) -> DataFrame:
    """Return the users with a screen name in any snapshot. Only these users can be recommended."""
    return accounts.filter("screen_name IS NOT NULL").select("user_id").distinct()


def find_users_by_name(accounts: DataFrame, screen_name: str) -> DataFrame:
    """Return the users with this exact screen name in any snapshot. Names get reused, so several may match."""
    if not screen_name:
        raise ValueError("a screen name is required")
    return (
        accounts.filter(F.col("screen_name") == screen_name)
        .select("user_id")
        .distinct()
    )


def explode_list_column(
    accounts: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    """Explode an array column into one row per ``user_id`` and non-empty element, keeping duplicates."""
    return accounts.select("user_id", F.explode(array_col).alias(output_col)).filter(
        f"{output_col} != ''"
    )
