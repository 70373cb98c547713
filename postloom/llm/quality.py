"""Text quality classifier using gradient-boosted trees on document-level features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import (
    deduplicate_within_rows,
    to_list_array,
    row_sums,
    mark_run_starts,
)
from postloom.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from postloom.llm.documents import make_text_udf
from postloom.llm.words import TokenizedTexts, concat_utf8

MAX_TRAINING_ROWS = 100_000
# Byte classes whose relative frequencies are used as features. The last holds the lead bytes of non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, covering length, character distribution, word lengths and repetition."""
    data, text_starts = concat_utf8(texts)
    words = TokenizedTexts.of_bytes(data, text_starts)
    n_words = np.maximum(words.counts, 1)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    classes_by_text = np.split(byte_classes, text_starts[1:-1])
    class_counts = np.array(
        [
            np.bincount(classes, minlength=len(_BYTE_CLASSES) + 1)
            for classes in classes_by_text
        ]
    )
    lengths = words.ends - words.starts
    ends_in_letter = np.isin(byte_classes[words.ends - 1], (0, 1, len(_BYTE_CLASSES)))
    repeats_previous = ~mark_run_starts(words.hashes)
    repeats_previous[words.offsets[words.offsets < len(lengths)]] = False
    word_features = (
        lengths,
        lengths**2,
        lengths == 1,
        lengths <= 3,
        lengths > 20,
        ends_in_letter,
        byte_classes[words.starts] == 1,
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            class_counts[:, :-1] / np.diff(text_starts)[:, None],
            *(
                row_sums(values, words.offsets) / n_words
                for values in (*word_features, repeats_previous)
            ),
            *(_distinct_shingle_ratio(*words.shingles(size)) for size in (1, 2, 5)),
        ]
    )


def _distinct_shingle_ratio(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(deduplicate_within_rows(shingles, offsets)[1]) / np.maximum(
        np.diff(offsets), 1
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> GradientBoostedTrees:
    """Train a classifier for ``labels.quality`` (1 is good, 0 is junk), joining labels to texts on ``doc_id``.

    At most ``max_rows`` labelled documents are sampled by a hash of the id. Null labels and ids are
    ignored, and multiple labels for one id are averaged. With no training data, every text scores 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    features_udf = make_text_udf(lambda: _compute_feature_array, "array<double>")
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.select(
        "doc_id",
        F.xxhash64("text").alias("tie"),
        "label",
        features_udf("text").alias("row"),
    )
    collected = examples.orderBy("doc_id", "tie").limit(max_rows).toArrow()
    features = collected["row"].combine_chunks().flatten().to_numpy()
    return fit_boosted_trees(
        features.reshape(len(collected), -1) if len(collected) else features,
        collected["label"].to_numpy(),
    )


def _compute_feature_array(texts: pa.Array) -> pa.Array:
    features = compute_text_features(texts)
    return to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )


def quality_score(model: GradientBoostedTrees, text: Column | str = "text") -> Column:
    """Return the predicted probability that a text is good. Null and empty texts are scored like any other."""
    return make_text_udf(
        lambda: lambda texts: pa.array(
            model.probabilities(compute_text_features(texts))
        ),
        "double",
    )(text)


def filter_by_quality(
    docs: DataFrame, model: GradientBoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows with a quality score of at least ``min_score``, keeping all columns."""
    return docs.filter(quality_score(model) >= min_score)
