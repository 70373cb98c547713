"""Tests that each pipeline stage drops the documents it targets and that every report handles empty input."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from postloom.llm import queries
from postloom.llm.documents import TEXT_BATCH_BYTES, read_table
from postloom.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import rows_of

REPORTS = (
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.personal_data,
    queries.mixed_sources,
    queries.predicted_languages,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.token_counts,
    queries.text_probabilities,
    queries.license_notices,
    corpus_pipeline.run,
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    clean = {doc_id: random_prose(rng, rng.randint(6, 14)) for doc_id in range(100)}
    # Synthetic texts, deliberately corrupted.
    low_quality = {
        doc_id: random_prose(rng, 8).replace(" ", "%%% ") for doc_id in range(100, 130)
    }
    benchmark_text = random_prose(rng, 2)
    unique_text = random_prose(rng, 7)
    injected = {
        200: clean[1],
        201: f"{unique_text}\n{clean[2]}",
        202: clean[3]
        .replace("\n", " ", 1)
        .replace(". ", ".  ")
        .replace(" the ", "  the ")
        .replace(" ", "  "),
        203: f"{random_prose(rng, 6)}\n{benchmark_text}",
    }
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean)}
        for doc_id in range(0, 130, 2)
    ]
    rows = list((clean | low_quality | injected).items())
    sources = ["rare" if doc_id < 15 else "web" for doc_id, _ in rows]
    data_dir = write_corpus(
        tmp_path, rows, labels, [{"item_id": 1, "text": benchmark_text}], source=sources
    )

    docs = read_table(spark, data_dir, "documents")
    columns = docs.columns
    remaining = dict(rows)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        previous = remaining
        remaining = dict(rows_of(docs.select("doc_id", "text")))
        dropped_by_stage.append(previous.keys() - remaining.keys())
    assert dropped_by_stage == [set(low_quality), {200}, {202}, {203}]
    assert remaining == clean | {201: unique_text}
    source_counts = dict(
        rows_of(
            corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
            .groupBy("source")
            .count()
        )
    )
    assert source_counts["rare"] > 30 and source_counts["web"] < 70


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    assert docs.columns == [*columns, "epoch", "shuffle_key"]
    assert sorted(rows_of(docs.select("doc_id").dropna())) == [
        (-907,),
        (904,),
        (905,),
        (906,),
        (906,),
    ]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path, [])).collect() == []


def test_text_larger_than_batch_size_is_not_truncated(spark, tmp_path):
    rng = random.Random(15)
    benchmark_text = random_prose(rng, 2)
    # The email address is synthetic.
    text = f"{random_prose(rng, 20_000)}\n{benchmark_text}\nMIT License, jo@example.org"
    assert len(text) > TEXT_BATCH_BYTES
    data_dir = write_corpus(
        tmp_path,
        [(2, text)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
        lang=["en"],
    )
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                REPORTS,
                pool.map(lambda report: report(spark, data_dir).first(), REPORTS),
                strict=True,
            )
        )
    n_words = len(text.split())
    assert (
        results[corpus_pipeline.run].text
        == results[queries.deduplicated_lines].text
        == text
    )
    assert (
        results[queries.near_duplicates].n_shingles > 0.99 * n_words
        and results[queries.token_counts].n_tokens > n_words
    )
    assert (
        results[queries.text_probabilities].n_known == n_words + 1
        and results[queries.benchmark_overlap].n_hit == 20
    )
    assert (
        results[queries.personal_data].n_email
        == results[queries.license_notices].n_base
        == 1
    )
    assert results[queries.predicted_languages].lang_pred == "en"
