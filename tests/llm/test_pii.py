"""Tests for PII detection using patterns and context from other mentions of the same entity.

All names, addresses, numbers and secrets in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postloom.llm import pii, queries
from postloom.llm.crf import CrfModel, FeatureGraph
from postloom.llm.pii import PRIOR_MODEL, mask_pii, train_tagger
from postloom.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import rows_of, sorted_rows

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+){3}",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
FRAGMENTS = (
    *"a@. -+(1",
    "b.cc",
    "0255",
    "256",
    "10.0.0.1",
    "4111 1111 1111 1111",
    "5550100",
)
NON_PII_TEXTS = (
    "Dear Customer Service Team,",
    "Its name is README.",
    "We call 2024 a good year. 2024 was long.",
)


def reference_spans(text: str) -> list[tuple[int, int, int]]:
    def is_valid(kind: int, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        if kind == 1:
            return max(map(int, match.split("."))) <= 255
        return (
            True,
            None,
            14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            10 <= len(digits) <= 15,
        )[kind]

    matches = (
        (kind, match)
        for kind, pattern in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text.encode()) == reference_spans(text)


def test_long_non_matching_input_is_scanned_in_linear_time():
    assert pattern_spans(b"a" * 2_000_000 + b" @ " + b"1" * 2_000_000) == []


def test_report_uses_code_point_offsets_and_includes_all_matches(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices((*FRAGMENTS, "é😀 ", " Dr. Ann "), k=30))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (start, kind, end) for start, end, kind in reference_spans(text or "")
        )
        serialized = ",".join(
            f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = [
            sum(kind == span_kind for _, span_kind, _ in spans) for kind in range(4)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = [
        (
            *row,
            ",".join(
                span for span in spans.split(",") if span.split(":")[0] in PATTERN_KINDS
            ),
        )
        for *row, spans, _ in sorted_rows(
            queries.personal_data(spark, write_corpus(tmp_path, rows))
        )
    ]
    assert actual == sorted_rows(expected)


@pytest.mark.parametrize("trained", [False, True])
def test_label_propagates_from_cued_mention_to_distant_mentions_in_same_document(
    spark, trained
):
    rng = random.Random(11)
    filler = random_prose(rng, 30)
    clean_texts = [random_prose(rng, 8) for _ in range(60)]
    cases = {
        f"Ann Lee wrote.\n{filler}\nAsk Dr. Ann Lee, or LEE.": f"<name> wrote.\n{filler}\nAsk Dr. <name>, or <name>.",
        # CRF edges never cross documents, so a name cued in another document is only recognised after training.
        "Ann Lee wrote.": "<name> wrote." if trained else "Ann Lee wrote.",
        "Mail jo.roe@example.org; Roe knows.": "Mail <email>; <name> knows.",
        "Ring +1 202 555 0100, or just 555 0100.": "Ring <phone>, or just <telephone>.",
        "password: hunter22x, yes, hunter22x": "password: <secret>, yes, <secret>",
        "Please contact John Smith today.": "Please contact <name> today.",
        "Frau Moller kam in Mollers neuem Wagen.": "Frau <name> kam in <name> neuem Wagen.",
        "tel 12025550188, locally 5550188": "tel <telephone>, locally <telephone>",
        **{text: text for text in NON_PII_TEXTS},
        **{
            text: text
            for text in [*clean_texts, *(text for _, text in EDGE_CASE_ROWS[:-1])]
        },
    }
    docs = with_clashing_columns(make_documents_df(spark, list(enumerate(cases))))
    tagger = train_tagger(docs) if trained else PRIOR_MODEL
    assert dict(rows_of(docs.select("text", mask_pii(tagger)))) == cases


def make_labeled_text(rng: random.Random) -> tuple[str, set[tuple]]:
    """Generate a text and its PII spans. Half of the entities have no cue, and each kind has a non-PII distractor."""

    def random_word(suffix: str = "") -> str:
        return (
            "".join(rng.choices("abdegilmnoru", k=rng.randint(4, 6))).capitalize()
            + suffix
        )

    def random_digits(count: int) -> str:
        return "".join(rng.choices("0123456789", k=count))

    repeated_name, mentions = random_word(), []
    for cue, neutral_word, kind, entity in (
        ("Dr.", "with", "name", random_word(rng.choice(("ski", "son")))),
        ("tel", "at", "telephone", f"555-{random_digits(4)}"),
        ("account", "into", "account", f"XY9{random_digits(11)}"),
        ("token:", "use", "secret", f"tok_{random_word().lower()}{random_digits(5)}"),
    ):
        mentions.append((rng.choice((cue, neutral_word)), kind, entity))
    mentions += [
        ("near", None, random_word("ton")),
        ("order", None, random_digits(8)),
        ("part", None, f"AB{random_digits(4)}"),
    ]
    if rng.random() < 0.4:
        mentions += [
            ("Mrs", "name", repeated_name),
            ("near", "name", repeated_name),
            ("the", "name", f"{repeated_name}s"),
        ]
    text, spans = "", set()
    for prefix, kind, entity in rng.sample(mentions, len(mentions)):
        text += f"{random_prose(rng, 1)[:-1]} {prefix} {entity}"
        spans.add((kind, len(text) - len(entity), len(text)))
        text += f" {random_prose(rng, 1).lower()}\n"
    return text, {span for span in spans if span[0]}


def precision_and_recall(
    tagger: CrfModel, examples: list[tuple[str, set]]
) -> dict[str, tuple[float, float]]:
    texts, ground_truth = zip(*examples, strict=True)
    tagged = pii._TokenizedBatch.of(pa.array(texts)).spans(tagger).to_pylist()
    predicted = {
        (*span.values(), row) for row, spans in enumerate(tagged) for span in spans
    }
    expected = {
        (*span, row) for row, spans in enumerate(ground_truth) for span in spans
    }
    true_positives, *totals = (
        Counter(span[0] for span in spans)
        for spans in (predicted & expected, predicted, expected)
    )
    return {
        kind: tuple(true_positives[kind] / max(total[kind], 1) for total in totals)
        for kind in pii.LABELS[1:]
    }


def test_tagger_trained_on_long_texts_outperforms_prior_and_linear_chain_crf(
    spark, monkeypatch
):
    rng = random.Random(14)
    long_texts = [
        (doc_id, "".join(make_labeled_text(rng)[0] for _ in range(40)))
        for doc_id in range(10)
    ]
    assert min(len(text) for _, text in long_texts) > 30_000
    docs = make_documents_df(spark, long_texts)
    held_out = [make_labeled_text(rng) for _ in range(300)]
    baseline, trained = (
        precision_and_recall(tagger, held_out)
        for tagger in (PRIOR_MODEL, train_tagger(docs))
    )
    monkeypatch.setattr(pii, "_skip_edges", lambda *_: np.zeros((2, 2, 0), int))
    linear_chain = precision_and_recall(train_tagger(docs), held_out)
    assert all(
        min(trained[kind]) > 0.9 and trained[kind][1] > baseline[kind][1] + 0.15
        for kind in trained
    )
    assert math.prod(trained["name"]) > math.prod(linear_chain["name"]) + 0.15


@pytest.mark.parametrize(
    ("skip_edge", "tolerance"), [([[0], [4]], 0.01), ([[0], [3]], 0.05)]
)
def test_belief_propagation_matches_brute_force_marginals(skip_edge, tolerance):
    rng = np.random.default_rng(2)
    pairwise = rng.normal(0, 0.4, (2, 3, 3))
    model = CrfModel(rng.normal(size=(3, 5)), pairwise + pairwise.transpose(0, 2, 1))
    graph = FeatureGraph(
        np.eye(5), (np.array([[0, 1, 2], [1, 2, 3]]), np.array(skip_edge))
    )
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        edge_scores = (
            model.pairwise[kind][tuple(labels[edges])].sum()
            for kind, edges in enumerate(graph.edges)
        )
        exact[labels, range(5)] += np.exp(
            model.unary[labels, range(5)].sum() + sum(edge_scores)
        )
    assert model.beliefs(graph).nodes == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )
