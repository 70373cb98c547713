"""Infer hashtag diffusion cascades over the follow graph.

An author's parent for a hashtag is the friend who most recently adopted it before them, since that post was
the newest in their timeline. Adoption time strictly increases from parent to child, so the edges form trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graph.follows import get_follow_edges
from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.operators.terms import get_hashtag_adoptions
from postloom.storage.scratch import materialize, materialize_and_measure


def build_hashtag_cascades(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per ``hashtag`` and ``author_id``, with ``adopted_at`` and the author's position in the cascade.

    ``parent_id`` is the friend with the latest strictly earlier adoption (ties go to the smaller id), or
    null for a root. ``depth`` is the distance to ``root_id``, and ``cascade_size`` counts the authors
    with that root. Posts with no author, timestamp or text are excluded.
    """
    adoptions = materialize(get_hashtag_adoptions(posts))
    parents = infer_parents(
        find_exposures(adoptions, get_follow_edges(accounts, self_follows=False))
    )
    nodes = adoptions.join(
        with_root_and_depth(parents), ["hashtag", "author_id"], "left"
    )
    nodes = materialize(
        nodes.withColumn("root_id", F.coalesce("root_id", "author_id")).fillna(
            {"depth": 0}
        )
    )
    sizes = nodes.groupBy("hashtag", "root_id").agg(F.count("*").alias("cascade_size"))
    return join_lookup_table(nodes, sizes, ["hashtag", "root_id"]).select(
        *nodes.columns, "cascade_size"
    )


def find_exposures(adoptions: DataFrame, follows: DataFrame) -> DataFrame:
    """Return ``hashtag``, ``author_id``, ``friend_id`` and ``friend_at`` for each friend who adopted before the author.

    To find the hashtags shared by a follow edge's endpoints, expand the endpoint with fewer hashtags and
    join against the other. This avoids pairing a high-volume poster's hashtags with all their followers or
    friends, or a popular hashtag's authors with each other.
    """
    spread_flags = adoptions.groupBy("hashtag").agg(
        (F.min("adopted_at") < F.max("adopted_at")).alias("spread")
    )
    candidates = materialize(
        join_lookup_table(
            adoptions, spread_flags.filter("spread"), "hashtag", "left_semi"
        )
    )
    candidates = candidates.select("hashtag", "author_id", "adopted_at")
    hashtag_counts = materialize(candidates.groupBy("author_id").count())
    oriented_edges = materialize(
        follows.join(hashtag_counts.toDF("user_id", "n_own"), "user_id")
        .join(hashtag_counts.toDF("friend_id", "n_friend"), "friend_id")
        .withColumn("few_follows", F.expr("n_own <= n_friend"))
        .withColumn("few", F.expr("if(few_follows, user_id, friend_id)"))
        .selectExpr("few", "if(few_follows, friend_id, user_id) AS many", "few_follows")
    )
    edge_hashtags = SaltedRows(oriented_edges, "few", "many").expand(
        candidates.toDF("hashtag", "few", "few_at")
    )
    return (
        edge_hashtags.join(
            candidates.toDF("hashtag", "many", "many_at"), ["hashtag", "many"]
        )
        .filter("if(few_follows, many_at < few_at, few_at < many_at)")
        .selectExpr(
            "hashtag",
            "if(few_follows, few, many) AS author_id",
            "if(few_follows, many, few) AS friend_id",
            "least(few_at, many_at) AS friend_at",
        )
    )


def infer_parents(exposures: DataFrame) -> DataFrame:
    """Select the friend with the latest adoption as ``parent_id`` for each exposed ``hashtag`` and ``author_id``."""
    latest_friend = F.expr(
        "min(struct(-unix_micros(friend_at) AS age, friend_id)).friend_id"
    )
    return exposures.groupBy("hashtag", "author_id").agg(
        latest_friend.alias("parent_id")
    )


def with_root_and_depth(parents: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` to rows of ``hashtag``, ``author_id`` and ``parent_id``.

    Uses pointer jumping: each iteration replaces an author's ancestor pointer with that ancestor's pointer.
    A chain of n authors takes O(log n) iterations, and rows that have reached the root are not rewritten.
    """
    pending = materialize(
        parents.selectExpr(
            "*", "parent_id AS root_id", "1 AS depth", "false AS arrived"
        )
    )
    resolved_dfs = []
    while True:
        pointers = reduce(DataFrame.union, [pending, *resolved_dfs]).selectExpr(
            "hashtag",
            "author_id AS root_id",
            "root_id AS next_id",
            "depth AS steps",
            "arrived AS is_last",
        )
        updated = pending.join(pointers, ["hashtag", "root_id"], "left").selectExpr(
            *parents.columns,
            "coalesce(next_id, root_id) AS root_id",
            "depth + coalesce(steps, 0) AS depth",
            "coalesce(is_last, true) AS arrived",
        )
        updated, metrics = materialize_and_measure(
            updated, n_climbing=F.count_if(~F.col("arrived"))
        )
        resolved_dfs.append(updated.filter("arrived"))
        if not metrics["n_climbing"]:
            return reduce(DataFrame.union, resolved_dfs).drop("arrived")
        pending = updated.filter("NOT arrived")


def find_trendsetters(cascades: DataFrame) -> DataFrame:
    """Return each ``author_id`` that is a parent in a cascade, with their number of children as ``n_passed_on``.

    ``n_started`` counts the multi-author cascades they are the root of, and ``n_reached`` the total of other
    authors in them. ``top_size`` and ``top_hashtag`` describe the largest (ties go to the smaller hashtag),
    and are null if the author started none.
    """
    cascade_nodes = cascades.filter("cascade_size > 1").withColumn(
        "is_root", F.isnull("parent_id")
    )
    largest_cascade = F.expr(
        "min(if(is_root, struct(-cascade_size AS smaller, hashtag), NULL))"
    )
    return cascade_nodes.groupBy(
        F.coalesce("parent_id", "author_id").alias("author_id")
    ).agg(
        F.count("parent_id").alias("n_passed_on"),
        F.count_if("is_root").alias("n_started"),
        F.expr("sum(if(is_root, cascade_size - 1, 0))").alias("n_reached"),
        largest_cascade["hashtag"].alias("top_hashtag"),
        (-largest_cascade["smaller"]).alias("top_size"),
    )


def summarize_cascades(cascades: DataFrame) -> DataFrame:
    """Summarize each multi-author cascade by ``hashtag`` and ``root_id``, to distinguish broadcast from viral spread.

    Returns ``cascade_size``, ``depth``, ``started_at``, ``ended_at`` and structural ``virality``: the mean distance
    between two authors (Goel et al., 2016), which is below 2 for a pure broadcast. Each edge lies on every path
    between its subtree and the rest of the tree, so subtree sizes suffice and author pairs are never enumerated.
    """
    cascade_nodes = materialize(cascades.filter("cascade_size > 1"))
    return (
        cascade_nodes.join(
            compute_subtree_sizes(cascade_nodes), ["hashtag", "author_id"]
        )
        .groupBy("hashtag", "root_id", "cascade_size")
        .agg(
            F.max("depth").alias("depth"),
            F.min("adopted_at").alias("started_at"),
            F.max("adopted_at").alias("ended_at"),
            F.expr(
                "sum(2D * n_below * (cascade_size - n_below)) / cascade_size / (cascade_size - 1) AS virality"
            ),
        )
    )


def compute_subtree_sizes(cascades: DataFrame) -> DataFrame:
    """Compute the subtree size ``n_below`` for each ``hashtag`` and ``author_id``, including the author.

    Uses pointer doubling: each node adds its count over ``d`` levels to the ancestor exactly ``d`` steps up, which
    doubles the levels covered. The number of iterations is therefore logarithmic in the depth.
    """
    sizes = cascades.selectExpr(
        "hashtag", "author_id", "parent_id AS ancestor_id", "1L AS n_below"
    )
    while True:
        sizes, metrics = materialize_and_measure(
            sizes, n_handing=F.count("ancestor_id")
        )
        if not metrics["n_handing"]:
            return sizes.drop("ancestor_id")
        pending = sizes.filter("ancestor_id IS NOT NULL")
        ancestor_pointers = pending.selectExpr(
            "hashtag", "author_id AS ancestor_id", "ancestor_id AS further_id"
        )
        doubled_pointers = pending.join(ancestor_pointers, ["hashtag", "ancestor_id"])
        sizes = (
            doubled_pointers.selectExpr("hashtag", "author_id", "further_id", "0L AS n")
            .union(sizes.selectExpr("hashtag", "author_id", "NULL", "n_below"))
            .union(pending.selectExpr("hashtag", "ancestor_id", "NULL", "n_below"))
            .groupBy("hashtag", "author_id")
            .agg(F.max("further_id").alias("ancestor_id"), F.sum("n").alias("n_below"))
        )
