"""Tests that SpotSigs signatures and matches agree with a reference implementation and use no Python UDFs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from postloom.llm import spot_signatures
from postloom.llm.spot_signatures import COMMON_WORDS, SpotSigs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import rows_of


def signatures(text: str | None, length: int = 2, distance: int = 1) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    if not words:
        return frozenset([text or ""])
    antecedent_indices = [
        index for index, word in enumerate(words) if word in COMMON_WORDS
    ] or range(len(words))

    def build_chain(index: int) -> list[str]:
        content_words = [
            word for word in words[index + 1 : index + 200] if word not in COMMON_WORDS
        ]
        return content_words[distance - 1 :: distance][:length]

    return frozenset(
        [
            ("", *build_chain(-1)),
            *((words[index], *build_chain(index)) for index in antecedent_indices),
        ]
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng, texts = random.Random(12), []
    for _ in range(12):
        lines = random_prose(rng, rng.randint(2, 25)).split("\n")
        texts += [
            "\n".join(
                lines[rng.randint(0, 2) :] + [random_prose(rng, rng.randint(0, 2))]
            )
            for _ in range(6)
        ]
    return texts


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_similarity_equals_jaccard_index_of_signatures(spark, texts, length, distance):
    all_texts = [*texts, *(text for _, text in EDGE_CASE_ROWS)]
    docs = with_clashing_columns(
        make_documents_df(spark, list(enumerate(all_texts)), lang=all_texts[1:])
    )
    compared_df = SpotSigs(chain_length=length, distance=distance).compare(
        docs, "text", ["lang"]
    )
    assert compared_df.columns == [
        *docs.columns,
        "text_fingerprint",
        "lang_fingerprint",
        "lang_likeness",
    ]
    assert not regex.search(
        "Python|Arrow|Pandas",
        compared_df._jdf.queryExecution().executedPlan().toString(),
    )
    same_fingerprint = F.col("text_fingerprint") == F.col("lang_fingerprint")
    for text, other, similarity, is_equal in rows_of(
        compared_df.select("text", "lang", "lang_likeness", same_fingerprint)
    ):
        assert similarity == jaccard(
            signatures(text, length, distance), signatures(other, length, distance)
        )
        assert is_equal == (similarity == 1)


def test_similarity_is_robust_to_navigation_boilerplate(spark, texts):
    docs = make_documents_df(
        spark,
        [(1, texts[0])],
        lang=[f"Home | News | Login\n{texts[0]}\nImprint | Contact"],
    )
    assert SpotSigs().compare(docs, "text", ["lang"]).first().lang_likeness > 0.8


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_partitioning_and_pruning_preserve_all_matches(spark, texts, threshold):
    all_texts = [*texts, None, "", "?"]
    members_df, edges_df = SpotSigs().match(
        make_documents_df(spark, [*enumerate(all_texts), (None, texts[0])]), threshold
    )
    signature_sets = [signatures(text) for text in all_texts]
    assert dict(rows_of(members_df)) == {
        doc_id: signature_sets.index(sigs) for doc_id, sigs in enumerate(signature_sets)
    }
    pairs = combinations(
        sorted({signature_sets.index(sigs) for sigs in signature_sets}), 2
    )
    scored_pairs = [
        (left, right, jaccard(signature_sets[left], signature_sets[right]))
        for left, right in pairs
    ]
    assert sorted(rows_of(edges_df)) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]


def test_empty_input_returns_no_matches(spark):
    assert all(df.isEmpty() for df in SpotSigs().match(make_documents_df(spark, [])))


def test_finds_one_match_per_near_duplicate_without_comparing_all_pairs(
    spark, monkeypatch, texts
):
    candidate_counts = []
    original = spot_signatures._SignatureIndex.verified
    monkeypatch.setattr(
        spot_signatures._SignatureIndex,
        "verified",
        lambda *args: candidate_counts.append(args[1].count()) or original(*args),
    )
    base_text = random_prose(random.Random(1), 12)
    rows = [
        *enumerate([*texts, *(f"{base_text} the own{index}" for index in range(600))]),
        *EDGE_CASE_ROWS,
    ]
    doc_sigs = [
        (doc_id, signatures(text)) for doc_id, text in rows if doc_id is not None
    ]
    matches = {
        (i, j): score
        for i, left in doc_sigs
        for j, right in doc_sigs
        if i != j and (score := jaccard(left, right)) >= 0.8
    }
    actual = rows_of(
        SpotSigs().partners(with_clashing_columns(make_documents_df(spark, rows)))
    )
    assert sorted(doc_id for doc_id, *_ in actual) == sorted(
        {doc_id for doc_id, _ in matches}
    )
    assert all(
        matches[doc_id, match_id] == similarity
        for doc_id, match_id, similarity in actual
    )
    assert sum(candidate_counts) < 2 * len(rows)
