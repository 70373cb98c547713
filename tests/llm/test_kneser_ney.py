"""Test the persisted n-gram model's probabilities against the textbook Kneser-Ney formulas."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from postloom.llm import queries
from postloom.llm.kneser_ney import ngram_score, train_ngram_model, with_ngram_score
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    tokenize_words,
    write_corpus,
)
from tests.support import rows_of, sorted_rows

BEGIN, END = 0, 1


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in reversed(range(1, order)):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate(Counter(ngram_counts.values()))
            for length, ngram_counts in self.counts.items()
        }
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for length, ngram_counts in self.counts.items():
            for ngram, count in ngram_counts.items():
                self.totals[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[length][min(count, 3)]

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[count] for count in range(1, 5)):
            discounts = [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + tokenize_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.set_aside[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str]]:
    """Generate texts with heavily skewed word frequencies, where each word has one likely successor."""
    rng, rows = random.Random(6), []
    for doc_id in range(300):
        word_ids = [0]
        for _ in range(rng.randint(0, 40)):
            word_ids.append(
                (word_ids[-1] * 7 + 3) % 50
                if rng.random() < 0.5
                else int(rng.paretovariate(0.5))
            )
        rows.append((doc_id, " ".join(f"W{word_id}" for word_id in word_ids[1:])))
    return rows


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, corpus, order):
    reference = ReferenceKneserNey([text for _, text in corpus[:250]], order)
    model = train_ngram_model(
        with_clashing_columns(make_documents_df(spark, corpus[:250])), order
    )
    scored = make_documents_df(spark, corpus + EDGE_CASE_ROWS).select(
        "text", ngram_score(model)["score"]
    )
    assert all(
        score == pytest.approx(reference.score(text)) for text, score in rows_of(scored)
    )
    context = reference.grams(corpus[1][1])[2][:-1]
    assert sum(
        reference.probability(context + unigram)
        for unigram in [*reference.counts[1], ("unknown",)]
    ) == pytest.approx(1)


def test_report_fits_on_training_split_and_beats_unigram_baseline_on_held_out_rows(
    spark, corpus, tmp_path
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = corpus + EDGE_CASE_ROWS
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    reference = ReferenceKneserNey(train_texts, 3)
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), END]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), END]]
        baseline_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                baseline_score,
                reference.score(text),
            )
        )
    actual = sorted_rows(
        queries.text_probabilities(spark, write_corpus(tmp_path, rows)).drop(
            "perplexity"
        )
    )
    assert actual == [pytest.approx(row) for row in sorted_rows(expected)]
    assert sum(row[6] for row in actual if row[1]) > 0.9 * sum(
        row[5] for row in actual if row[1]
    )


def test_training_raises_if_output_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        train_ngram_model(make_documents_df(spark, []), folder=str(tmp_path))


@pytest.mark.parametrize("n_rows", [0, 400])
def test_scores_match_reference_when_model_exceeds_memory_map_limit(
    spark, corpus, n_rows
):
    rows = (corpus + EDGE_CASE_ROWS)[:n_rows]
    reference = ReferenceKneserNey([text for _, text in rows[50:]], 3)
    model = train_ngram_model(make_documents_df(spark, rows[50:]), max_mapped_shards=0)
    scored = with_ngram_score(
        with_clashing_columns(make_documents_df(spark, rows)),
        model,
        max_mapped_shards=0,
    )
    actual = sorted_rows(
        scored.select("doc_id", "scored.n_tokens", "`a.b`", "scored.score")
    )
    expected = sorted_rows(
        [
            (doc_id, len(tokenize_words(text)) + 1, "a.b", reference.score(text))
            for doc_id, text in rows
        ]
    )
    assert actual == [pytest.approx(row) for row in expected]
