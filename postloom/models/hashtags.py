"""Hashtag models: suggestions, nearest neighbours and hourly forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.times import DAY_US, HOUR_US, period_index, period_start
from postloom.models.features import (
    find_associations,
    extract_hashtag_contexts,
    is_held_out,
    explode_plain_words,
)
from postloom.operators.cosine import find_cosine_neighbours
from postloom.operators.products import find_top_dot_products
from postloom.operators.ranking import top_counts
from postloom.operators.terms import count_by, explode_hashtags, get_post_hashtags
from postloom.storage.scratch import materialize, materialize_and_measure

# Smoothing pseudo-count added to each word's total, which shrinks the weights of rare words towards zero.
_PRIOR_USES = 5
# Associations with a lower log-likelihood ratio are mostly noise and are ignored.
_MIN_SURPRISE = 3.0


def suggest_hashtags(
    training_posts: DataFrame, posts: DataFrame, k: int = 3
) -> DataFrame:
    """Suggest ``k`` hashtags per post from its plain words, using associations learned from ``training_posts``.

    Each word adds to the score of the hashtags it co-occurs with more often than by chance. The most common
    hashtags get their share of all uses as a prior, and act as a fallback when the words carry no signal.
    """
    training_posts = materialize(training_posts.select("post_id", "text").distinct())
    weight_sql = f"(n - expected) / (n_word + {_PRIOR_USES}) AS vote"
    associations = find_associations(extract_hashtag_contexts(training_posts)).filter(
        f"surprise >= {_MIN_SURPRISE}"
    )
    post_counts, metrics = materialize_and_measure(
        count_by(get_post_hashtags(training_posts), "hashtag"), total=F.sum("n")
    )
    # The empty word is a bias term: every post gets it, and it carries the priors of the most common hashtags.
    priors = top_counts(post_counts, "hashtag", k=k).select(
        "hashtag", F.lit(""), F.col("n") / (metrics["total"] or 1)
    )
    post_words = (
        explode_plain_words(posts, "post_id")
        .union(posts.select("post_id", F.lit("")))
        .distinct()
    )
    word_weights = associations.selectExpr("hashtag", "word", weight_sql).union(priors)
    suggestions = find_top_dot_products(
        post_words.withColumn("weight", F.lit(1.0)), word_weights, k
    )
    return suggestions.selectExpr("probe AS post_id", "rank", "item AS hashtag")


def suggest_for_untagged_and_held_out(posts: DataFrame, k: int = 3) -> DataFrame:
    """Suggest hashtags for untagged posts, and for held-out posts so that the model can be evaluated."""
    posts = posts.filter("post_id IS NOT NULL").select("post_id", "text")
    training_posts = posts.filter(
        ~is_held_out() & (F.size(text.extract_hashtags()) > 0)
    )
    return suggest_hashtags(
        training_posts,
        materialize(posts.join(training_posts, "post_id", "left_anti")),
        k,
    )


def build_hashtag_word_weights(
    posts: DataFrame, min_uses: int = 5, max_distance: int = 15
) -> DataFrame:
    """Return the ``weight`` of each ``word`` overrepresented within ``max_distance`` tokens of a ``hashtag``.

    Only hashtags with at least ``min_uses`` uses in the deduplicated texts are included.
    """
    texts = materialize(posts.filter("contains(text, '#')").select("text").distinct())
    frequent_tags = materialize(
        count_by(explode_hashtags(texts), "hashtag")
        .filter(f"n >= {min_uses:d}")
        .select("hashtag")
    )
    associations = find_associations(
        extract_hashtag_contexts(texts, max_distance)
    ).join(frequent_tags, "hashtag", "left_semi")
    return associations.select("hashtag", "word", F.sqrt("surprise").alias("weight"))


def find_related_hashtags(
    posts: DataFrame, k: int = 10, min_uses: int = 5
) -> DataFrame:
    """Find each hashtag's ``k`` nearest neighbours by the exact cosine ``similarity`` of their context vectors.

    The vectors hold only plain words, so neighbours do not have to co-occur in any post.
    """
    neighbours = find_cosine_neighbours(build_hashtag_word_weights(posts, min_uses), k)
    return neighbours.toDF("hashtag", "neighbour", "similarity", "rank")


def forecast_last_day(
    posts: DataFrame, half_life_days: float = 14.0, min_consecutive_days: int = 3
) -> DataFrame:
    """Return an hourly ``forecast`` and the actual count ``n`` for the last day received, fitted on earlier days.

    Only hashtags used on each of the preceding ``min_consecutive_days`` days are included. A forecast is
    the hashtag's baseline daily count times that hour's baseline share of all posts. Both are exponentially
    weighted means with a half-life of ``half_life_days``. They exclude the day with the largest weighted
    count, so that a one-off spike does not inflate the forecast.
    """
    day_range = posts.agg(
        F.min(period_index("received_at", DAY_US)),
        F.max(period_index("received_at", DAY_US)),
    ).first()
    first_day, test_day = (day or 0 for day in day_range)
    bucketed_posts = posts.withColumns(
        {
            "day": period_index("received_at", DAY_US),
            "hour": F.pmod(period_index("received_at", HOUR_US), F.lit(24)),
        }
    )
    decay = 0.5 ** (1 / half_life_days)
    weight = F.pow(F.lit(decay), test_day - 1 - F.col("day"))
    total_weight = sum(decay**age for age in range(test_day - first_day))
    peak = F.max(F.struct((F.col("n") * weight).alias("part"), weight.alias("weight")))
    trimmed_sum = F.greatest(F.sum(F.col("n") * weight) - peak["part"], F.lit(0.0))
    baseline = F.round(
        trimmed_sum / F.greatest(total_weight - peak["weight"], F.lit(decay)), 9
    ).alias("usual")

    traffic = (
        count_by(bucketed_posts.filter(f"day < {test_day}"), "day", "hour")
        .groupBy("hour")
        .agg(baseline)
    )
    baseline_by_hour = {row.hour: row.usual for row in traffic.collect()}
    hourly_profile = [baseline_by_hour.get(hour, 0.0) + 1 for hour in range(24)]
    hourly_shares = F.lit([value / sum(hourly_profile) for value in hourly_profile])

    counts = materialize(
        count_by(
            explode_hashtags(bucketed_posts, "day", "hour"), "hashtag", "day", "hour"
        )
    )
    daily_baselines = (
        counts.filter(f"day < {test_day}")
        .groupBy("hashtag", "day")
        .agg(F.sum("n").alias("n"))
        .groupBy("hashtag")
        .agg(
            baseline,
            F.count_if(F.col("day") >= test_day - min_consecutive_days).alias("n_days"),
        )
        .filter(f"n_days = {min_consecutive_days:d}")
    )
    return (
        daily_baselines.select(
            "hashtag", "usual", F.posexplode(hourly_shares).alias("hour", "share")
        )
        .join(counts.filter(f"day = {test_day}"), ["hashtag", "hour"], "left")
        .select(
            "hashtag",
            period_start(F.col("hour") + test_day * 24, HOUR_US).alias("window_start"),
            F.coalesce("n", F.lit(0)).alias("n"),
            (F.col("usual") * F.col("share")).alias("forecast"),
        )
    )
