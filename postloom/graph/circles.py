"""Triangle counting and friend-set similarity on the follow graph."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.follows import get_follow_edges
from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.operators.profiles import explode_list_column
from postloom.storage.scratch import materialize

# Prevents floating-point error from pushing an integer bound above its exact value.
_FLOAT_TOLERANCE = 1e-9
# How many of the largest friend sets to check for being too large to match any other set.
_MAX_CHECKED_SIZE = 64


def count_follow_triangles(accounts: DataFrame) -> DataFrame:
    """Compute each account's ``degree``, ``n_triangles`` and ``clustering`` coefficient, treating follows as undirected.

    Each edge is oriented towards its higher-degree endpoint, and each triangle is found once by intersecting
    the adjacency lists of an edge's endpoints. With m edges, out-degree is at most sqrt(2m), and is close to
    zero for the highest-degree accounts (Suri and Vassilvitskii, 2011).
    """
    edges = materialize(
        explode_list_column(accounts, "friends", "friend_id")
        .filter("friend_id != user_id")
        .selectExpr(
            "least(user_id, friend_id) AS a", "greatest(user_id, friend_id) AS b"
        )
        .distinct()
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS user_id")
    degrees = materialize(
        endpoints.groupBy("user_id").agg(F.count("*").alias("degree"))
    )
    oriented_edges = materialize(
        edges.join(degrees.toDF("a", "degree_a"), "a")
        .join(degrees.toDF("b", "degree_b"), "b")
        .selectExpr(
            "if(degree_a <= degree_b, a, b) AS low",
            "if(degree_a <= degree_b, b, a) AS high",
        )
    )
    adjacency = materialize(
        oriented_edges.groupBy("low").agg(F.collect_list("high").alias("highs"))
    )
    triangles = (
        SaltedRows(oriented_edges, "high", "low")
        .join(adjacency.toDF("high", "beyond"))
        .join(adjacency, "low")
        .selectExpr("low", "high", "explode(array_intersect(highs, beyond)) AS third")
    )
    counts = (
        triangles.selectExpr("explode(array(low, high, third)) AS user_id")
        .groupBy("user_id")
        .count()
    )
    return (
        degrees.join(counts, "user_id", "left")
        .selectExpr("user_id", "degree", "coalesce(count, 0) AS n_triangles")
        .withColumn(
            "clustering",
            F.expr("if(degree = 1, 0D, 2D * n_triangles / degree / (degree - 1))"),
        )
    )


def find_similar_accounts(
    accounts: DataFrame, min_similarity: float = 0.5, min_friends: int = 5
) -> DataFrame:
    """Find all pairs of users whose friend sets have a Jaccard ``similarity`` of at least ``min_similarity``.

    Identical sets are deduplicated before comparison. With each set sorted rarest friend first, similar sets
    must share a friend in their prefixes, and size and positional filters prune most other candidates
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The result is exact.
    """
    edges = _filter_edges_by_set_size(
        materialize(get_follow_edges(accounts)), min_similarity, min_friends
    )
    users = materialize(
        join_lookup_table(edges, edges.groupBy("friend_id").count(), "friend_id")
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, friend_id))).friend_id"
            ).alias("friends")
        )
        .withColumn("set_id", F.unhex(F.md5(F.to_json("friends"))))
    )
    friend_sets = materialize(
        users.select("set_id", "friends").dropDuplicates(["set_id"])
    )
    matches = (
        _find_candidate_pairs(friend_sets, min_similarity)
        .join(friend_sets.toDF("set_a", "friends_a"), "set_a")
        .join(friend_sets.toDF("set_b", "friends_b"), "set_b")
        .withColumn("shared", F.size(F.array_intersect("friends_a", "friends_b")))
        .withColumn("both", F.size("friends_a") + F.size("friends_b"))
        .selectExpr(
            "set_a",
            "set_b",
            "bigint(shared) AS shared_friends",
            "shared / (both - shared) AS similarity",
        )
        .filter(F.col("similarity") >= min_similarity)
        .union(friend_sets.selectExpr("set_id", "set_id", "size(friends)", "1D"))
    )
    members = users.select("set_id", "user_id")
    left_matches = materialize(
        members.toDF("set_a", "one").join(materialize(matches), "set_a")
    )
    return (
        SaltedRows(left_matches, "set_b", "one")
        .expand(members.toDF("set_b", "two"))
        .filter("set_a != set_b OR one < two")
        .selectExpr(
            "least(one, two) AS user_a",
            "greatest(one, two) AS user_b",
            "shared_friends",
            "similarity",
        )
    )


def _filter_edges_by_set_size(
    edges: DataFrame, min_similarity: float, min_friends: int
) -> DataFrame:
    """Keep the edges of users whose friend count allows a match.

    Similar sets must have similar sizes, so an outlier far larger than every other set is pruned
    by its count and never collected into an array.
    """
    sizes = materialize(
        edges.groupBy("user_id").count().filter(f"count >= {min_friends:d}")
    )
    top_sizes = [
        row["count"]
        for row in sizes.orderBy(F.desc("count")).limit(_MAX_CHECKED_SIZE).collect()
    ]
    matchable_sizes = (
        size
        for size, next_size in pairwise(top_sizes)
        if next_size >= min_similarity * size - _FLOAT_TOLERANCE
    )
    max_friends = next(matchable_sizes, min(top_sizes, default=0))
    return edges.join(sizes.filter(f"count <= {max_friends:d}"), "user_id", "left_semi")


def _find_candidate_pairs(friend_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters, with ``set_b`` no larger than ``set_a``."""

    def explode_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        prefix_length = f"size(friends) - int(ceil({min_overlap_ratio!r}D * size(friends) - {_FLOAT_TOLERANCE})) + 1"
        return friend_sets.selectExpr(
            "set_id", "size(friends) AS size", "friends"
        ).selectExpr(
            f"set_id AS set_{side}",
            f"size AS size_{side}",
            f"posexplode(slice(friends, 1, {prefix_length})) AS (place_{side}, friend_id)",
        )

    min_overlap = f"{min_similarity / (1 + min_similarity)!r}D * (size_a + size_b) - {_FLOAT_TOLERANCE}"
    return (
        SaltedRows(explode_prefix("a", min_similarity), "friend_id", "set_a")
        .expand(explode_prefix("b", 2 * min_similarity / (1 + min_similarity)))
        .filter("size_b < size_a OR (size_b = size_a AND set_b < set_a)")
        .filter(f"least(size_a - place_a, size_b - place_b) >= {min_overlap}")
        .select("set_a", "set_b")
        .distinct()
    )
