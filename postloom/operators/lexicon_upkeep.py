"""Lexicon maintenance: evaluate accuracy, suggest missing words and measure the impact of a new version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.values import share
from postloom.operators.joins import broadcast_if_small, join_lookup_table
from postloom.operators.negativity import find_negative_posts
from postloom.operators.terms import prepare_lexicon_words, explode_tokens
from postloom.storage.scratch import materialize


def get_majority_labels(labels: DataFrame) -> DataFrame:
    """Return each post's ``is_negative`` label by majority vote. Null labels are ignored and tied posts are dropped."""
    return (
        labels.groupBy("post_id")
        .agg(
            F.expr("count_if(is_negative) - count_if(NOT is_negative)").alias("margin")
        )
        .filter("margin != 0")
        .selectExpr("post_id", "margin > 0 AS is_negative")
    )


def evaluate_lexicon(
    posts: DataFrame,
    lexicon: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute the confusion matrix, precision and recall on labeled posts at each ``min_hits`` threshold."""
    labeled_posts = materialize(
        join_lookup_table(
            posts.select("post_id", "text"), get_majority_labels(labels), "post_id"
        )
    )
    scored_posts = (
        labeled_posts.select("post_id", "is_negative")
        .distinct()
        .join(find_negative_posts(labeled_posts, lexicon), "post_id", "left")
        .fillna({"n_hits": 0})
    )
    confusion_matrices = [
        F.expr(f"""struct({min_hits:d} AS min_hits,
                       count_if(is_negative AND n_hits >= {min_hits:d}) AS tp,
                       count_if(NOT is_negative AND n_hits >= {min_hits:d}) AS fp,
                       count_if(is_negative AND n_hits < {min_hits:d}) AS fn,
                       count_if(NOT is_negative AND n_hits < {min_hits:d}) AS tn)""")
        for min_hits in thresholds
    ]
    return (
        scored_posts.agg(F.array(*confusion_matrices).alias("confusions"))
        .select(F.inline("confusions"))
        .withColumns(
            {
                "precision": share("tp", F.expr("tp + fp")),
                "recall": share("tp", F.expr("tp + fn")),
            }
        )
    )


def suggest_lexicon_words(
    posts: DataFrame, lexicon: DataFrame, labels: DataFrame, k: int = 50
) -> DataFrame:
    """Return the ``k`` words missing from the lexicon that best predict a negative label.

    ``score`` is the share of negative posts among the labeled posts containing the word. It is smoothed
    with a pseudocount of two non-negative posts, so that words with little support do not rank highly.
    """
    labeled_posts = join_lookup_table(
        posts.select("post_id", "text"), get_majority_labels(labels), "post_id"
    )
    return (
        explode_tokens(labeled_posts, "post_id", "is_negative")
        .withColumnRenamed("token", "word")
        .filter(text.is_plain_token("word"))
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if("is_negative").alias("n_negative"),
            F.count_if(~F.col("is_negative")).alias("n_harmless"),
        )
        .filter("n_negative >= 2")
        .join(prepare_lexicon_words(lexicon), "word", "left_anti")
        .withColumn("score", F.expr("n_negative / (n_negative + n_harmless + 2)"))
        .orderBy(F.desc("score"), F.desc("n_negative"), "word")
        .limit(k)
    )


def compute_lexicon_change_impact(
    posts: DataFrame, old_lexicon: DataFrame, new_lexicon: DataFrame
) -> DataFrame:
    """For each added or removed word, count the ``n_posts`` containing it and the ``n_flipped`` whose flag changes."""
    membership = (
        old_lexicon.selectExpr("word", "true AS in_old", "false AS in_new")
        .unionByName(
            new_lexicon.selectExpr("word", "false AS in_old", "true AS in_new")
        )
        .filter("word != ''")
        .groupBy("word")
        .agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))
    )
    post_words = explode_tokens(
        posts.filter("post_id IS NOT NULL"), "post_id"
    ).withColumnRenamed("token", "word")
    matches = materialize(
        post_words.join(broadcast_if_small(membership), "word").distinct()
    )
    flag_changes = matches.groupBy("post_id").agg(
        (F.max("in_old") != F.max("in_new")).alias("flips")
    )
    impact = (
        join_lookup_table(matches.filter("in_old != in_new"), flag_changes, "post_id")
        .groupBy("word")
        .agg(F.count("*").alias("n_posts"), F.count_if("flips").alias("n_flipped"))
    )
    changed_words = membership.filter("in_old != in_new").selectExpr(
        "word", "if(in_new, 'added', 'removed') AS change"
    )
    return changed_words.join(impact, "word", "left").fillna(
        {"n_posts": 0, "n_flipped": 0}
    )
