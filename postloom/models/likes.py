"""Predict a post's likes from its author, words and time of day, before any likes are observed."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.times import HOUR_US, period_index
from postloom.models.features import is_held_out
from postloom.operators.profiles import get_current_profiles
from postloom.operators.stores import merge_deliveries
from postloom.storage.scratch import materialize, materialize_and_measure

# Small enough for the normal equation solver, which needs only one pass over the posts.
_N_WORD_BUCKETS = 512
# Smoothing pseudo-count that shrinks each author's mean towards the global mean.
_PRIOR_POSTS = 2
_RIDGE_PENALTY = 300


def predict_held_out_likes(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``predicted_log_likes``, an estimate of ln(1 + likes), for held-out posts with a like count.

    A ridge regression is trained on the remaining posts. Author features use leave-one-out target
    encoding, since leaking a post's own label would make the model rely on them too heavily.
    """
    posts_with_likes = merge_deliveries(posts).filter("like_count IS NOT NULL")
    examples, metrics = materialize_and_measure(
        posts_with_likes.withColumn(
            "label", F.when(~is_held_out(), F.log1p(F.greatest("like_count", F.lit(0))))
        ),
        n=F.count("label"),
        mean=F.avg("label"),
        spread=F.stddev_pop("label"),
    )
    global_mean = metrics["mean"] or 0.0
    if not metrics["spread"]:
        return examples.filter("label IS NULL").select(
            "post_id", "like_count", F.lit(global_mean).alias("predicted_log_likes")
        )

    author_features = _build_author_features(global_mean)
    featurized = (
        _join_author_stats(examples, accounts)
        .withColumns(author_features)
        .withColumn("signals", _build_feature_tokens())
    )
    stages = [
        HashingTF(
            inputCol="signals",
            outputCol="buckets",
            numFeatures=_N_WORD_BUCKETS,
            binary=True,
        ),
        VectorAssembler(inputCols=[*author_features, "buckets"], outputCol="features"),
        LinearRegression(
            solver="normal", regParam=min(_RIDGE_PENALTY / metrics["n"], 1.0)
        ),
    ]
    model = Pipeline(stages=stages).fit(featurized.filter("label IS NOT NULL"))
    return model.transform(featurized.filter("label IS NULL")).selectExpr(
        "post_id", "like_count", "greatest(prediction, 0D) AS predicted_log_likes"
    )


def _join_author_stats(examples: DataFrame, accounts: DataFrame) -> DataFrame:
    author_stats = examples.groupBy("author_id").agg(
        F.count("label").alias("n_known"), F.sum("label").alias("known_sum")
    )
    profiles = get_current_profiles(accounts).selectExpr(
        "user_id AS author_id", "followers_count"
    )
    return examples.join(
        materialize(author_stats.join(profiles, "author_id", "left")),
        "author_id",
        "left",
    )


def _build_author_features(global_mean: float) -> dict:
    """Build features from the author's other posts and follower count. Followers matter most when posts are few."""
    n_other_posts = F.expr(
        "coalesce(n_known, 0) - if(label IS NULL OR n_known IS NULL, 0, 1)"
    )
    residual_sum = (
        F.expr("coalesce(known_sum - coalesce(label, 0), 0)")
        - n_other_posts * global_mean
    )
    prior_weight = _PRIOR_POSTS / (n_other_posts + _PRIOR_POSTS)
    has_follower_count = F.isnotnull("followers_count").cast("double")
    log_followers = F.log1p(F.greatest("followers_count", F.lit(0)))
    return {
        "record": residual_sum / (n_other_posts + _PRIOR_POSTS),
        "doubt": prior_weight,
        "has_audience": has_follower_count,
        "audience": log_followers,
        "has_audience_in_doubt": has_follower_count * prior_weight,
        "audience_in_doubt": log_followers * prior_weight,
    }


def _build_feature_tokens():
    hour_token = F.concat(
        F.lit("<hour "),
        F.pmod(period_index("created_at", HOUR_US), F.lit(24)),
        F.lit(">"),
    )
    return F.array_append(
        F.coalesce(text.words(), F.array()), F.coalesce(hour_token, F.lit("<no time>"))
    )
