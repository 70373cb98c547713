"""Topic modelling for the post archive.

Posts are too short for models that treat each text as a mixture of topics. Instead, a topic is a community
in the co-occurrence graph of words and hashtags, so the number of topics need not be known in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.times import utc_day
from postloom.functions.values import evaluate_once
from postloom.graph.groups import detect_communities
from postloom.models.features import (
    extract_hashtag_contexts,
    find_symmetric_associations,
)
from postloom.operators.joins import join_lookup_table
from postloom.operators.ranking import top_k_per_group, with_position
from postloom.operators.stores import merge_deliveries
from postloom.operators.terms import explode_tokens
from postloom.storage.scratch import materialize

# Given the number of term pairs tested, associations with a lower log-likelihood ratio are mostly noise.
_MIN_SURPRISE = 6.0
# Two words co-occur if they are at most this many positions apart.
_COOCCURRENCE_WINDOW = 4


def _extract_term_pairs(texts: DataFrame) -> DataFrame:
    """Pair each hashtag with every word of its text, and each word with the others in its co-occurrence window."""
    normalized_words = F.transform(
        F.filter(text.extract_tokens(), lambda token: text.is_plain_token(token)),
        lambda token: text.folded(token),
    )
    word_pairs = (
        texts.select(evaluate_once(F.array_remove(normalized_words, "")).alias("words"))
        .select("words", F.posexplode("words").alias("place", "word"))
        .selectExpr("word", f"explode(slice(words, place + 2, {_COOCCURRENCE_WINDOW}))")
    )
    return (
        extract_hashtag_contexts(texts)
        .union(word_pairs)
        .toDF("one", "two")
        .filter("one != two")
    )


def learn_topic_terms(posts: DataFrame) -> DataFrame:
    """Return each ``term`` of each ``topic`` with its ``weight``: its weighted degree within the topic.

    Topics are learned from all texts and numbered in descending order of total weight.
    """
    texts = posts.select(F.lower("text").alias("text")).distinct()
    associations = find_symmetric_associations(
        _extract_term_pairs(materialize(texts))
    ).filter(f"surprise >= {_MIN_SURPRISE}")
    symmetrize_sql = "stack(2, one, two, two, one) AS (node, other)"
    edges = materialize(
        associations.selectExpr(symmetrize_sql, "bigint(ceil(surprise)) AS weight")
    )
    communities = materialize(detect_communities(edges))
    term_weights = materialize(
        edges.join(communities, "node")
        .join(communities.toDF("other", "cluster"), ["other", "cluster"], "left_semi")
        .groupBy("cluster", F.col("node").alias("term"))
        .agg(F.sum("weight").alias("weight"))
    )
    sort_keys = term_weights.groupBy("cluster").agg(
        F.struct(-F.sum("weight"), "cluster").alias("standing")
    )
    ranked_clusters = with_position(
        sort_keys.withColumn("chart", F.lit(0)), "chart", "standing"
    )
    return join_lookup_table(term_weights, ranked_clusters, "cluster").selectExpr(
        "int(position) AS topic", "term", "weight"
    )


def assign_topics(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Assign each post the ``topic`` with the highest sum of log term weights, or null if no term matches."""
    merged = materialize(
        merge_deliveries(posts).select("post_id", "created_at", "text")
    )
    post_terms = explode_tokens(merged, "post_id").select(
        "post_id", text.folded("token").alias("term")
    )
    assignments = (
        post_terms.join(terms, "term")
        .groupBy("post_id", "topic")
        .agg(F.round(F.sum(F.log1p("weight")), 9).alias("votes"))
        .groupBy("post_id")
        .agg(F.max(F.struct("votes", "topic"))["topic"].alias("topic"))
    )
    return merged.drop("text").join(assignments, "post_id", "left")


def summarize_topics_by_day(
    posts: DataFrame, n_words: int = 10, n_hashtags: int = 5
) -> DataFrame:
    """Return one row per ``topic`` and ``day``, with ``n_posts`` and the topic's top ``words`` and ``hashtags``.

    Unassigned posts are counted under a null topic, so the counts add up to all posts with a ``created_at``.
    """
    terms = materialize(learn_topic_terms(posts))
    top_terms = top_k_per_group(
        terms.withColumn("is_tag", text.is_hashtag("term")),
        ["topic", "is_tag"],
        [F.desc("weight"), "term"],
        max(n_words, n_hashtags),
    )

    def build_term_list_sql(condition: str, n: int) -> str:
        collect_sql = f"collect_list(struct(rank, term)) FILTER (WHERE {condition} AND rank <= {n:d})"
        return f"array_join(sort_array({collect_sql}).term, ' ')"

    descriptions = top_terms.groupBy("topic").agg(
        F.expr(build_term_list_sql("NOT is_tag", n_words)).alias("words"),
        F.expr(build_term_list_sql("is_tag", n_hashtags)).alias("hashtags"),
    )
    daily_counts = (
        assign_topics(posts, terms)
        .filter("created_at IS NOT NULL")
        .groupBy("topic", utc_day("created_at").alias("day"))
        .agg(F.count("*").alias("n_posts"))
    )
    return daily_counts.join(descriptions, "topic", "left").select(
        "topic", "day", "n_posts", "words", "hashtags"
    )
