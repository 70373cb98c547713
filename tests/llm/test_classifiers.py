"""Test language and quality classifiers for held-out accuracy and label leakage."""

from __future__ import annotations

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postloom.llm import language_id, queries
from postloom.llm.boosting import fit_boosted_trees
from postloom.llm.documents import SCHEMAS
from postloom.llm.quality import (
    filter_by_quality,
    compute_text_features,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
    tokenize_words,
    write_corpus,
)
from tests.support import make_df, rows_of, sorted_rows

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ta ro mi ne sul ka",
    "bb": "ta schö ber un ge ne",
    "cc": "да ро ми не ка ло",
}


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


@given(st.text("ab c", min_size=1, max_size=40), st.text("abcd ", max_size=60))
def test_suffix_automaton_finds_longest_matches(sample, text):
    n_phrases = pos = 0
    while pos < len(text):
        ends = [end for end in range(pos + 1, len(text) + 1) if text[pos:end] in sample]
        n_phrases, pos = n_phrases + 1, max(ends, default=pos + 1)
    parser = language_id._PhraseParser(
        language_id.SuffixAutomaton.of("", sample.encode())
    )
    assert parser.count_phrases(
        np.frombuffer(text.encode(), np.uint8)[:, None]
    ).tolist() == [n_phrases]


def test_predicts_language_without_label_leakage(spark, tmp_path):
    rng = random.Random(8)
    languages = rng.choices(list(SYLLABLES), [8, 2, 1], k=300)
    rows = [
        (
            doc_id,
            " ".join(
                "".join(rng.choices(SYLLABLES[language].split(), k=3))
                for _ in range(15)
            ),
        )
        for doc_id, language in enumerate(languages)
    ]
    labels = [
        "wrong" if hash_bucket(doc_id, 4) == 2 else language
        for doc_id, language in enumerate(languages)
    ]
    folder = write_corpus(
        tmp_path, [*rows, *EDGE_CASE_ROWS, (910, "12 + 34 😀")], lang=labels
    )
    actual = sorted_rows(queries.predicted_languages(spark, folder))
    assert len(actual) == len(rows) + len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row[3] <= 1 for row in actual
    )
    assert [row[1:3] for row in actual if row[0] in range(300)] == [
        (hash_bucket(doc_id, 4) == 2, language)
        for doc_id, language in enumerate(languages)
    ]
    assert [row[0] for row in actual if row[2] == "und"] == [None, 901, 902, 903, 910]


def random_language_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def reference_bits_per_byte(text: bytes, sample: bytes, all_samples: bytes) -> float:
    """Compute the bits per byte of a greedy parse using naive substring search."""
    n_phrases = pos = 0
    while pos < len(text):
        end = pos + 1
        while end < len(text) and text[pos : end + 1] in sample:
            end += 1
        n_phrases, pos = n_phrases + 1, end
    phrase_rate = n_phrases / len(text)
    boundary_entropy = -sum(
        p * math.log2(p) for p in (phrase_rate, 1 - phrase_rate) if p
    )
    penalty_bits = math.log2(len(all_samples) / len(sample)) + 8 * sum(
        byte not in sample for byte in text
    )
    return (
        phrase_rate * math.log2(len(sample) + 1)
        + boundary_entropy
        + penalty_bits / len(text)
    )


def test_language_detection_matches_reference_on_long_texts_and_picks_first_on_ties(
    spark,
):
    rng = random.Random(3)
    samples = {
        language: random_language_text(rng, language, 400) + " "
        for language in SYLLABLES
    }
    samples |= {"dd": samples["cc"], "ee": "ja ja ja j"}
    texts = [
        random_language_text(rng, language, n_words)
        for language in SYLLABLES
        for n_words in (1, 37, 900, 2_500)
    ]
    texts += [samples["aa"].strip(), " ".join(["ja"] * 9_000), "t" * 255, "t" * 511]
    model = [
        language_id.SuffixAutomaton.of(language, sample.encode())
        for language, sample in samples.items()
    ]
    docs = make_documents_df(spark, list(enumerate(texts))).coalesce(1)
    all_samples = "".join(samples.values()).encode()
    for text, actual in rows_of(
        docs.select("text", language_id.detect_language(model))
    ):
        costs = [
            (
                reference_bits_per_byte(
                    f"{text} ".encode(), sample.encode(), all_samples
                ),
                name,
            )
            for name, sample in samples.items()
        ]
        (best_cost, best_language), (second_cost, _), *_ = sorted(costs)
        score = max(1 - best_cost / min(second_cost, 8), 0)
        assert actual == pytest.approx(
            {"language": best_language, "score": score, "bits_per_byte": best_cost}
        )
        assert best_language != "dd"


def test_low_resource_languages_cause_no_false_positives(spark):
    rng = random.Random(4)
    languages = [*rng.choices(list(SYLLABLES), k=150), "xx", "yy", "zz"]
    texts = [
        *(random_language_text(rng, language, 20) for language in languages[:-3]),
        "Ja",
        "Ciao",
        "Dank je wel",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)), lang=languages)
    for model_bytes in (language_id.MODEL_BYTES, 6_000):
        model = language_id.train_language_model(docs, model_bytes=model_bytes)
        assert sum(automaton.n_bytes for automaton in model) <= model_bytes
        assert sorted_rows(
            docs.select("doc_id", language_id.detect_language(model)["language"])
        ) == list(enumerate(languages))


def test_language_is_undetermined_without_labels(spark):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    actual = docs.select(
        language_id.detect_language(language_id.train_language_model(docs))["language"]
    )
    assert set(rows_of(actual)) == {("und",)}


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(3_000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.2)).astype(float)
    model = fit_boosted_trees(samples[:2_000], labels[:2_000])
    assert (
        np.mean((model.probabilities(samples[2_000:]) > 0.5) == labels[2_000:]) > 0.97
    )

    logit = model.bias
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        logit += leaves[node - len(features)]
    assert model.probabilities(samples[:1])[0] == pytest.approx(
        1 / (1 + np.exp(-logit))
    )


def test_root_split_maximizes_gain():
    rng = np.random.default_rng(2)
    samples = rng.integers(8, size=(600, 3)).astype(float)
    labels = (
        rng.random(600) < 0.2 + 0.5 * (samples[:, 1] > 4) + 0.02 * samples[:, 0]
    ).astype(float)
    model = fit_boosted_trees(samples, labels, n_trees=1, depth=1, rate=1)
    prior = 1 / (1 + math.exp(-model.bias))

    def leaf_value(mask: np.ndarray) -> float:
        return (labels[mask] - prior).sum() / (mask.sum() * prior * (1 - prior) + 1)

    splits = (
        samples[:, feature] > threshold
        for feature in range(3)
        for threshold in range(8)
    )
    best_split = max(
        splits,
        key=lambda split: sum(
            leaf_value(mask) * (labels[mask] - prior).sum() for mask in (~split, split)
        ),
    )
    assert np.array_equal(
        samples[:, model.features[0, 0]] > model.thresholds[0, 0], best_split
    )
    assert model.leaves[0] == pytest.approx(
        [leaf_value(~best_split), leaf_value(best_split)]
    )


def test_text_features_match_reference():
    texts = [
        random_prose(random.Random(1), 5),
        "Go go GO, 42 times!\n(a) $5",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    for text, actual in zip(texts, compute_text_features(pa.array(texts)), strict=True):
        data = (text or "").encode() + b"\n"
        words, lowercased = data.split(), tokenize_words(text)
        char_classes = rb"""a-z A-Z 0-9 . ,;: !? "'()- #$%&*+/<=>@\[\\\]^_`{|}~ \n \xc0-\xff""".split()
        word_features = [
            (len(word), len(word) ** 2, len(word) == 1, len(word) <= 3, len(word) > 20)
            + (not re.match(rb"[!-@\[-`{-~]", word[-1:]), word[:1].isupper())
            + (pos > 0 and lowercased[pos] == lowercased[pos - 1],)
            for pos, word in enumerate(words)
        ]
        ngrams_by_size = [
            [
                tuple(lowercased[start : start + size])
                for start in range(max(len(words) - size + 1, bool(words)))
            ]
            for size in (1, 2, 5)
        ]
        assert actual.tolist() == pytest.approx(
            [
                math.log1p(len(words)),
                *(
                    len(re.findall(b"[%s]" % char_class, data)) / len(data)
                    for char_class in char_classes
                ),
                *np.mean(word_features or [[0] * 8], axis=0),
                *(len(set(ngrams)) / max(len(ngrams), 1) for ngrams in ngrams_by_size),
            ]
        )


def test_quality_model_is_accurate_despite_flipped_held_out_labels(spark, tmp_path):
    rng = random.Random(9)
    # Corrupt texts on purpose to create synthetic low-quality examples.
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:20] * 30,
    )
    true_labels = [int(rng.random() < 0.7) for _ in range(400)]
    texts = [random_prose(rng, rng.randint(2, 9)) for _ in true_labels]
    rows = list(
        enumerate(
            text if is_clean else rng.choice(corruptions)(text)
            for text, is_clean in zip(texts, true_labels)
        )
    )
    labels = [
        {"doc_id": doc_id, "quality": is_clean ^ (hash_bucket(doc_id, 3) == 1)}
        for doc_id, is_clean in enumerate(true_labels)
    ]
    labels += [
        labels[0],
        {"doc_id": None, "quality": 1},
        {"doc_id": 3, "quality": None},
        {"doc_id": 999, "quality": 0},
    ]
    actual = sorted_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path, rows + EDGE_CASE_ROWS, labels)
        )
    )
    assert len(actual) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in range(400)
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.97


def test_quality_filter_keeps_all_documents_without_labels(spark):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    model = train_quality_model(docs, make_df(spark, SCHEMAS["labels"], []))
    assert sorted_rows(filter_by_quality(docs, model)) == sorted_rows(docs)
