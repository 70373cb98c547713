"""Tests that line deduplication removes repeated runs of lines and preserves everything else."""

from __future__ import annotations

import random

import pytest

from postloom.llm import line_dedup, queries
from postloom.llm.line_dedup import (
    MIN_RUN,
    GUARANTEED_RUN,
    RunThreshold,
    dedup_lines,
    find_repeated_runs,
)
from postloom.operators.joins import MIN_HOT_KEY_ROWS
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    random_words,
    with_clashing_columns,
    write_corpus,
)
from tests.support import rows_of, sorted_rows


def meets_min_length(lines: list[str], threshold: RunThreshold) -> bool:
    return (
        len(lines) >= threshold.lines
        or sum(len(line.split()) for line in lines) >= threshold.words
    )


def test_removes_later_occurrences_of_repeated_passage(spark):
    rng = random.Random(1)
    passage, prefix, suffix, single_line = (
        random_prose(rng, n_lines) for n_lines in (9, 3, 2, 1)
    )
    paragraph = " ".join(random_words(rng, 51))
    whitespace_variant = passage.replace("\n", " \r\n\n", 4)
    cases = {
        5: (
            f"{prefix}\n{passage}\n{single_line}",
            f"{prefix}\n{passage}\n{single_line}",
        ),
        6: (f"{passage}\n{suffix}\n{single_line}", f"{suffix}\n{single_line}"),
        7: (f"own start\n{whitespace_variant}\nown end", "own start\nown end"),
        8: (passage, ""),
        9: (f"{paragraph}\nbetween\n{paragraph}", f"{paragraph}\nbetween"),
    }
    deduped_df = dedup_lines(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
        )
    )
    assert sorted_rows(deduped_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, expected, len(expected)) for doc_id, (_, expected) in cases.items()
    ]


def test_finds_all_guaranteed_runs_without_false_positives(spark):
    rng = random.Random(2)
    line_pool = [
        " ".join(random_words(rng, rng.choice((1, 3, 12, 30)))) for _ in range(60)
    ]
    doc_lines = [
        [
            line
            for start in rng.sample(range(55), 3)
            for line in line_pool[start : start + rng.randint(1, 7)]
        ]
        for _ in range(40)
    ]
    runs = find_repeated_runs(
        make_documents_df(spark, list(enumerate(map("\n".join, doc_lines))))
    )
    runs = rows_of(runs.select("key.doc_id", "first_line", "last_line"))
    first_seen = {}
    for doc_id, lines in enumerate(doc_lines):
        deleted = {
            line
            for run_doc_id, first, last in runs
            if run_doc_id == doc_id
            for line in range(first, last + 1)
        }
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                is_duplicate = first_seen.setdefault(
                    tuple(lines[start:end]), (doc_id, start)
                ) != (doc_id, start)
                if is_duplicate and meets_min_length(lines[start:end], GUARANTEED_RUN):
                    assert deleted >= set(range(start, end))
    for doc_id, first, last in runs:
        run = doc_lines[doc_id][first : last + 1]
        assert meets_min_length(run, MIN_RUN) and first_seen[tuple(run)] < (
            doc_id,
            first,
        )


@pytest.mark.parametrize("long_id", [-1, 1_000], ids=["long source", "long copy"])
def test_long_document_is_not_shuffled_in_full_for_each_short_match(
    spark, monkeypatch, long_id
):
    lines = LONG_TEXT.split("\n")
    captured = []
    with_lines = line_dedup._with_lines
    monkeypatch.setattr(
        line_dedup,
        "_with_lines",
        lambda *dfs: captured.append(with_lines(*dfs)) or captured[0],
    )
    excerpts = [
        (doc_id, "\n".join(["opening", *lines[10 * doc_id : 10 * doc_id + 6], "end"]))
        for doc_id in range(400)
    ]
    runs = find_repeated_runs(
        make_documents_df(spark, [(long_id, LONG_TEXT), *excerpts])
    )
    assert sorted_rows(
        runs.select("key.doc_id", "first_line", "last_line", "source_id")
    ) == [
        (
            (doc_id, 1, 6, long_id)
            if long_id < 0
            else (long_id, 10 * doc_id, 10 * doc_id + 5, doc_id)
        )
        for doc_id in range(400)
    ]
    assert (
        captured[0]
        .selectExpr("max(greatest(size(hashes), size(source_hashes)))")
        .first()[0]
        <= 8
    )


def test_hot_key_passage_is_kept_only_in_source_document_after_salting(spark):
    passage = random_prose(random.Random(3), 6)
    duplicate_ids = range(2 * MIN_HOT_KEY_ROWS)
    docs = make_documents_df(
        spark,
        [
            (None, passage),
            *((doc_id, f"own {doc_id}\n{passage}") for doc_id in duplicate_ids),
        ],
    )
    assert dict(rows_of(dedup_lines(docs).select("doc_id", "text"))) == {
        None: passage
    } | {doc_id: f"own {doc_id}" for doc_id in duplicate_ids}


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == docs.columns and sorted_rows(
        deduped_df
    ) == sorted_rows(docs)


def test_heavily_repeated_line_keeps_only_first_occurrence(spark):
    ((text,),) = rows_of(
        dedup_lines(make_documents_df(spark, [(1, "again\n" * 5_000 + "end")])).select(
            "text"
        )
    )
    assert text == "again\nend"


def test_rejects_min_run_longer_than_guaranteed_run(spark):
    with pytest.raises(ValueError):
        find_repeated_runs(
            make_documents_df(spark, []), min_run=GUARANTEED_RUN, sure_run=MIN_RUN
        )


def test_duplicate_is_emptied_even_when_excerpts_precede_original(spark, tmp_path):
    lines = random_prose(random.Random(4), 30).split("\n")
    excerpts = [
        (start, "\n".join([f"a{start}", *lines[start : start + 2], f"b{start}"]))
        for start in range(29)
    ]
    text = "\n".join(lines)
    report_df = queries.deduplicated_lines(
        spark,
        write_corpus(tmp_path, [*excerpts, (100, text), (101, text), (102, None)]),
    )
    assert sorted_rows(report_df.select("doc_id", "text", "n_chars_removed"))[-2:] == [
        (101, "", len(text)),
        (102, None, 0),
    ]


def test_identical_rows_above_run_threshold_keep_text_only_once(spark):
    text = random_prose(random.Random(5), 6)
    docs = with_clashing_columns(
        make_documents_df(spark, [(1, text)] * 3 + [(None, text.upper())] * 2)
    )
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, ""), (None, text.upper()), (1, ""), (1, ""), (1, text)]
    assert sorted_rows(deduped_df.select("doc_id", "text")) == expected
