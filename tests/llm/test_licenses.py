"""Test seed-based fuzzy license matching against a brute-force search over all word spans. Typos are synthetic."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postloom.llm import queries
from postloom.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    LicenseScanner,
    scan_licenses,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    tokenize_words,
    write_corpus,
)
from tests.support import edit_distance, rows_of, sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE_LICENSE_WORDS = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_matches(text: str, notice: LicenseNotice) -> list[tuple[int, int]]:
    words = tokenize_words(text, WORD_PATTERN)
    matches = []
    spans = itertools.combinations(range(len(words) + 1), 2)
    for edits, start, end in sorted(
        (edit_distance(" ".join(words[i:j]), notice.phrase), i, j) for i, j in spans
    ):
        if (
            not edits
            or edits <= notice.max_edits
            and all(end <= i or j <= start for i, j, _ in matches)
        ):
            matches.append((start, end, edits))
    return [(start, edits) for start, _, edits in sorted(matches)]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("abAé -", max_size=30), min_size=1, max_size=3),
    st.sampled_from(["ab ab", "aab ba é", "abab", "a b a b"]),
    st.integers(0, 3),
)
def test_finds_all_spans_within_max_edit_distance(texts, phrase, max_edits):
    notice = LicenseNotice("made-up", phrase, max_edits)
    for text, result in zip(
        texts, LicenseScanner([notice]).scan(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [
            (match["first_word"], match["n_edits"]) for match in result["matches"]
        ] == reference_matches(text, notice)


def test_spans_are_code_point_offsets_into_original_text(spark):
    cases = {
        "😀 é under the MIT\n * Licence.": [("mit", "MIT\n * Licence", 1)],
        "GNU Leser General Public License": [
            ("lgpl", "Leser General Public License", 1),
            ("gpl", "General Public License", 0),
        ],
        "Apachelicense; all rihgts reserved!": [
            ("apache", "Apachelicense", 1),
            ("proprietary", "all rihgts reserved", 2),
        ],
        "CC BY-NC 4.0, Mozilla Public License": [
            ("cc-by-nc", "CC BY-NC", 0),
            ("mpl", "Mozilla Public License", 0),
        ],
        "submit licenses to the general public, ending in mit": [],
        "license": [],
        f"{LONG_TEXT * 3} apache--license": [("apache", "apache--license", 0)],
    }
    docs = (
        with_clashing_columns(make_documents_df(spark, list(enumerate(cases))))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert cases == {
        text: [
            (match["label"], text[match["start"] : match["end"]], match["n_edits"])
            for match in matches
        ]
        for text, matches in rows_of(docs.select("text", scan_licenses()["matches"]))
    }


def test_detects_every_notice_with_max_allowed_edits():
    rng = random.Random(1)
    scanner = LicenseScanner(LICENSE_NOTICES)
    for notice in LICENSE_NOTICES * 10:
        chars = list(notice.phrase)
        for pos in rng.sample(
            [pos for pos, char in enumerate(chars) if char.isalpha()], notice.max_edits
        ):
            chars[pos] = rng.choice(["", "q", chars[pos] + "q"])
        (result,) = scanner.scan(
            pa.array([f"before {''.join(chars)} after"])
        ).to_pylist()
        assert notice.label in {match["label"] for match in result["matches"]}


@pytest.mark.parametrize("n_rows", [0, 200])
def test_report_counts_all_exact_matches(spark, tmp_path, n_rows):
    rng = random.Random(2)
    fragments = [
        "MIT",
        "mit License",
        "apache",
        "LICENSE",
        "licence",
        "General Public",
        "é",
        "public license",
    ]
    rows = [
        (doc_id, rng.choice(" _\n").join(rng.choices(fragments, k=12)))
        for doc_id in range(n_rows)
    ]
    rows = rows + EDGE_CASE_ROWS[:n_rows]
    expected = []
    for doc_id, text in rows:
        words = tokenize_words(text, WORD_PATTERN)
        labels_by_pos = {
            i: label
            for label, phrase in BASE_LICENSE_WORDS.items()
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        position_bounds = min(labels_by_pos, default=None), max(
            labels_by_pos, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_pos),
                *position_bounds,
                ",".join(sorted(set(labels_by_pos.values()))),
            )
        )
    actual = sorted_rows(queries.license_notices(spark, write_corpus(tmp_path, rows)))
    assert [row[:6] for row in actual] == sorted_rows(expected)
    for *_, base_labels, labels, score, spans in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(labels) == bool(spans)


def test_rejects_notice_when_max_edits_covers_entire_phrase(spark):
    with pytest.raises(ValueError):
        scan_licenses(notices=[LicenseNotice("short", "ab", 2)])
