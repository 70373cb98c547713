"""Check that the models beat naive baselines on held-out data, with no leakage of that data into training."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postloom.models import hashtags, likes, topics
from postloom.models.features import is_held_out
from postloom.sources.catalog import read_table
from tests.support import (
    timestamp_at,
    make_df,
    make_posts_df,
    run_sql,
    rows_of,
    sorted_rows,
)

HOLDOUT_FILTER = "post_id[-1] IN ('0', '1')"


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()
    n_positive = sum(labels)
    return (ranks[list(labels)].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


@pytest.fixture(scope="module")
def posts(spark, data_dir):
    return read_table(spark, data_dir, "posts")


@pytest.fixture(scope="module")
def themed_posts(spark):
    """Build posts for three topics with distinct words and hashtags, plus shared words. No post has two hashtags."""
    rng = random.Random(1)
    rows = []
    for i in range(900):
        topic = "abc"[i % 3]
        words = [f"{topic}word{rng.randrange(12)}" for _ in range(4)]
        words += [f"any{rng.randrange(9)}" for _ in range(3)]
        text = " ".join([*words, f"#{topic}{rng.randrange(4)}"])
        timestamps = {
            "created_at": timestamp_at(i % 2 * 1_440),
            "received_at": timestamp_at(3_000),
        }
        rows.append({"post_id": str(i), "text": text, **timestamps})
    return make_df(spark, "posts", [*rows, {"post_id": "empty"}, {"text": "#a0"}])


def test_like_predictions_beat_mean_baseline_without_leakage(
    spark, data_dir, db, posts
):
    accounts_df = read_table(spark, data_dir, "accounts")
    predictions = sorted_rows(likes.predict_held_out_likes(posts, accounts_df))
    labels_sql = """SELECT post_id, ln(1 + greatest(max(like_count), 0)) AS y
                 FROM posts WHERE like_count IS NOT NULL GROUP BY 1"""
    labels = dict(run_sql(db, f"SELECT * FROM ({labels_sql}) WHERE {HOLDOUT_FILTER}"))
    ((mean,),) = run_sql(
        db, f"SELECT avg(y) FROM ({labels_sql}) WHERE NOT {HOLDOUT_FILTER}"
    )
    assert [post_id for post_id, *_ in predictions] == sorted(labels)
    error = math.dist(
        [predicted for *_, predicted in predictions],
        [labels[post_id] for post_id, *_ in predictions],
    )
    assert error <= 0.8 * math.dist([mean] * len(labels), list(labels.values()))

    perturbed_df = posts.withColumn(
        "like_count", F.col("like_count") + is_held_out().cast("int") * 1_000
    )
    perturbed_predictions = sorted_rows(
        likes.predict_held_out_likes(perturbed_df, accounts_df)
    )
    assert [row[2] for row in perturbed_predictions] == pytest.approx(
        [row[2] for row in predictions]
    )


def test_hashtag_suggestions_beat_popularity_baseline_without_leakage(db, posts):
    suggestions = sorted_rows(hashtags.suggest_for_untagged_and_held_out(posts))
    suggested_tags = defaultdict(set)
    for post_id, _, hashtag in suggestions:
        suggested_tags[post_id].add(hashtag)
    true_tags = dict(
        run_sql(
            db,
            f"SELECT post_id, list(hashtag) FROM post_tags WHERE {HOLDOUT_FILTER} GROUP BY 1",
        )
    )
    popular_tags = run_sql(
        db,
        f"SELECT hashtag FROM post_tags WHERE NOT {HOLDOUT_FILTER} GROUP BY 1 ORDER BY count(*) DESC LIMIT 3",
    )
    assert {len(tags) for tags in suggested_tags.values()} == {3}
    hits = sum(
        bool(suggested_tags[post_id].intersection(tags))
        for post_id, tags in true_tags.items()
    )
    assert hits >= 1.5 * sum(
        any((tag,) in popular_tags for tag in tags) for tags in true_tags.values()
    )

    perturbed_text = F.when(
        is_held_out(), F.regexp_replace("text", r"(?<!\S)#", "#other")
    ).otherwise(F.col("text"))
    assert (
        sorted_rows(
            hashtags.suggest_for_untagged_and_held_out(
                posts.withColumn("text", perturbed_text)
            )
        )
        == suggestions
    )


def test_forecasts_beat_previous_day_and_zero_baselines_without_leakage(db, posts):
    forecasts = sorted_rows(hashtags.forecast_last_day(posts))
    hourly_rows = run_sql(
        db,
        "SELECT hashtag, date_trunc('hour', received_at), count(*) FROM tag_uses GROUP BY ALL",
    )
    counts = Counter({(hashtag, hour): n for hashtag, hour, n in hourly_rows})
    assert all(
        n == counts[hashtag, hour] and forecast >= 0
        for hashtag, hour, n, forecast in forecasts
    )
    error = sum((n - forecast) ** 2 for *_, n, forecast in forecasts)
    assert error <= 0.85 * sum(
        (n - counts[hashtag, hour - timedelta(days=1)]) ** 2
        for hashtag, hour, n, _ in forecasts
    )
    assert error <= 0.85 * sum(n**2 for *_, n, _ in forecasts)

    masked_df = posts.withColumn(
        "text",
        F.when(F.col("received_at") < min(row[1] for row in forecasts), F.col("text")),
    )
    assert [row[3] for row in sorted_rows(hashtags.forecast_last_day(masked_df))] == [
        row[3] for row in forecasts
    ]


def test_topic_model_recovers_synthetic_topics(themed_posts):
    actual = rows_of(topics.summarize_topics_by_day(themed_posts))
    assert [n_posts for _, _, n_posts, *_ in actual] == [150] * 6
    expected_tag_sets = {frozenset(f"#{topic}{n}" for n in range(4)) for topic in "abc"}
    assert {frozenset(tags.split()) for *_, tags in actual} == expected_tag_sets
    assert all(
        word.startswith(tags[1] + "word")
        for *_, words, tags in actual
        for word in words.split()
    )


def test_related_hashtags_share_topic_without_cooccurring(themed_posts):
    neighbours = {
        (hashtag, other)
        for hashtag, other, *_ in rows_of(
            hashtags.find_related_hashtags(themed_posts, k=3)
        )
    }
    index_pairs = [(i, j) for i in range(4) for j in range(4) if i != j]
    assert neighbours == {
        (f"#{topic}{i}", f"#{topic}{j}") for topic in "abc" for i, j in index_pairs
    }


def test_topic_model_recovers_all_topics_and_counts_all_dated_posts(spark):
    """The input has eighty topics with a hashtag, one without, and posts with no topic."""
    rng = random.Random(2)
    texts = ["", None, "lonely"]
    for topic_id in range(81):
        for _ in range(40):
            words = [f"t{topic_id}x{i}" for i in rng.sample(range(6), 4)]
            texts.append(
                " ".join(
                    [
                        *words,
                        f"any{rng.randrange(5)}",
                        f"#t{topic_id}" if topic_id else "",
                    ]
                )
            )
    timestamps = {"created_at": timestamp_at(0), "received_at": timestamp_at(1)}
    rows = [
        {"post_id": str(i), "text": text, **timestamps} for i, text in enumerate(texts)
    ]
    actual = sorted_rows(topics.summarize_topics_by_day(make_df(spark, "posts", rows)))
    assert [(topic, n_posts) for topic, _, n_posts, *_ in actual] == [
        (None, 3),
        *((n, 40) for n in range(1, 82)),
    ]
    assert {tags for *_, tags in actual[1:]} == {
        "",
        *(f"#t{topic_id}" for topic_id in range(1, 81)),
    }


def test_related_hashtags_match_brute_force_cosine_similarity(posts):
    vectors = (
        hashtags.build_hashtag_word_weights(posts)
        .toPandas()
        .pivot(index="hashtag", columns="word")
        .fillna(0)
    )
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for hashtag, cosines in zip(
        vectors.index, (unit_vectors @ unit_vectors.T).round(9), strict=True
    ):
        neighbours = sorted(
            (-cosine, other)
            for other, cosine in zip(vectors.index, cosines)
            if other != hashtag
        )
        expected += [
            (hashtag, other, -neg_cosine, rank)
            for rank, (neg_cosine, other) in enumerate(neighbours[:10], 1)
            if neg_cosine
        ]
    assert sorted_rows(hashtags.find_related_hashtags(posts)) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_suggestions_learn_from_words_far_from_hashtag(spark):
    filler = " ".join(f"filler{i}" for i in range(60))
    training_df = make_posts_df(
        spark, *(f"#tag{i % 9} {filler} clue{i % 9} own{i}" for i in range(90))
    )
    assert rows_of(
        hashtags.suggest_hashtags(training_df, make_posts_df(spark, "clue7"), k=1)
    ) == [("0", 1, "#tag7")]


def test_forecast_uses_history_from_weeks_earlier(spark):
    def compute_forecast_total(old_text: str) -> float:
        rows = [
            {
                "text": old_text if day < 10 else "#a",
                "received_at": timestamp_at(day * 1_440),
            }
            for day in range(30)
        ]
        return (
            hashtags.forecast_last_day(make_df(spark, "posts", rows))
            .agg(F.sum("forecast"))
            .first()[0]
        )

    assert (
        compute_forecast_total("") < compute_forecast_total("#a") == pytest.approx(1)
        and compute_forecast_total("#a #a #a") > 1.2
    )
