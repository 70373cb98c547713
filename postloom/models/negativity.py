"""A classifier for negative posts, trained on human labels.

The model is a logistic regression on a text's words, its lexicon hits and the word preceding each hit.
This lets it learn negative words missing from the lexicon, and phrases in which a lexicon word is harmless.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.operators.joins import join_lookup_table
from postloom.operators.lexicon_upkeep import get_majority_labels
from postloom.operators.terms import with_lexicon_hits
from postloom.storage.scratch import materialize_and_measure

_N_FEATURES = 1 << 17
# Regularization strength, expressed as a number of training examples.
_PRIOR_STRENGTH = 1.0


def train_negativity_model(
    posts: DataFrame, labels: DataFrame, lexicon: DataFrame, path: str
) -> None:
    """Train on the labelled posts and save the model to ``path``, which must not exist yet."""
    labelled_posts = join_lookup_table(
        posts.select("post_id", "text"), get_majority_labels(labels), "post_id"
    ).distinct()
    examples = _with_feature_tokens(labelled_posts, lexicon).selectExpr(
        "signals", "double(is_negative) AS label"
    )
    examples, metrics = materialize_and_measure(
        examples, n=F.count("*"), classes=F.collect_set("label")
    )
    if len(metrics["classes"]) < 2:
        # Training needs both classes, so fall back to the lexicon rule by adding one synthetic example of each.
        class_ids = posts.sparkSession.range(2, numPartitions=1)
        examples = examples.union(
            class_ids.selectExpr("if(id = 1, array('<hit>'), array())", "double(id)")
        )
    stages = [
        HashingTF(
            inputCol="signals",
            outputCol="features",
            numFeatures=_N_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            regParam=_PRIOR_STRENGTH / max(metrics["n"], 2),
            standardization=False,
            maxIter=25,
        ),
    ]
    Pipeline(stages=stages).fit(examples).save(path)


def score_negativity(posts: DataFrame, lexicon: DataFrame, path: str) -> DataFrame:
    """Return each post's ``score`` from the saved model: the highest negative-class probability of its versions."""
    versions = posts.filter("post_id IS NOT NULL").select("post_id", "text")
    scored = PipelineModel.load(path).transform(_with_feature_tokens(versions, lexicon))
    return scored.groupBy("post_id").agg(
        F.max(vector_to_array("probability")[1]).alias("score")
    )


def _with_feature_tokens(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``signals``: the text's words, plus marker tokens in angle brackets for lexicon hits."""
    markers_sql = """CASE WHEN size(hits) = 0 THEN array() ELSE array_compact(concat(
                     array('<hit>', if(size(hits) > 1, '<several hits>', NULL)),
                     transform(tokens, (token, place) -> if(
                         array_contains(hit_words, token), '<hit after ' || lower(get(tokens, place - 1)) || '>', NULL))
                 )) END"""
    return (
        with_lexicon_hits(posts.fillna({"text": ""}), lexicon)
        .withColumns(
            {
                "tokens": F.when(F.size("hits") > 0, text.extract_tokens()),
                "hit_words": F.array_distinct("hits"),
            }
        )
        .withColumn("text", F.lower("text"))
        .withColumn("signals", F.concat(text.words(), F.expr(markers_sql)))
    )
