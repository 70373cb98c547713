"""Test the prefix-filtered decontamination join against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from postloom.llm import queries
from postloom.llm.decontamination import drop_contaminated, find_contaminated_passages
from postloom.llm.documents import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    with_clashing_columns,
    tokenize_words,
    write_corpus,
)
from tests.support import make_df, sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(
    doc_id: int | None, text: str | None, items: list[dict]
) -> tuple:
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item in items:
        item_words = tokenize_words(item["text"], WORD_PATTERN)
        size = min(len(item_words), 13)
        windows = (
            {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            if item_words
            else ()
        )
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item["item_id"])
    sorted_ids = sorted(map(str, matched_ids - {None}))
    digest = hashlib.sha256(",".join(sorted_ids).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(matched_positions),
        len(sorted_ids),
        digest,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def make_benchmark_items(*texts: str | None) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts, 8)]


def test_benchmark_overlap_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    passages = [
        random_words(rng, count, 40) for count in (1, 2, 3, 5, 12, 13, 14, 30, 60)
    ]
    items = make_benchmark_items(
        *map(" ".join, passages),
        " ".join(passages[-1][5:40]),
        None,
        "",
        "?!",
        "ÉTÉ　été",
    )
    items += [items[4], {"item_id": None, "text": "repeated row"}]
    rows = []
    for doc_id in range(120):
        words = random_words(rng, rng.randint(0, 300), 400)
        for passage in rng.sample(passages, 2):
            pos = rng.randint(0, len(words))
            words[pos:pos] = passage[rng.choice((0, 0, 1, 9)) :]
        rows.append((doc_id, rng.choice((" ", ", ", "_\n")).join(words).upper()))
    rows += EDGE_CASE_ROWS
    actual = queries.benchmark_overlap(
        spark, write_corpus(tmp_path, rows, benchmark=items)
    )
    assert sorted_rows(actual) == sorted_rows(
        [reference_contamination(*row, items) for row in rows]
    )


def test_drops_documents_at_five_percent_contamination(spark):
    item = " ".join(random_words(random.Random(1), 13))
    rows = [(1, item + " pad" * 247), (2, item + " pad" * 248), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    clean_docs = drop_contaminated(
        docs, make_df(spark, SCHEMAS["benchmark"], make_benchmark_items(item))
    )
    assert clean_docs.columns == docs.columns and sorted_rows(
        clean_docs.select("doc_id", "text")
    ) == sorted_rows(rows[1:])


def test_finds_exact_passages_with_small_blocks_and_edited_passages_with_lower_containment(
    spark,
):
    rng = random.Random(2)
    short_item = random_words(rng, 13)
    long_item = random_words(rng, 20)
    docs = make_documents_df(
        spark,
        [
            (1, " ".join(["x", *short_item[:6], "edited", *short_item[7:]])),
            (2, " ".join(["x", "y", *long_item])),
        ],
    )
    benchmark = make_df(
        spark,
        SCHEMAS["benchmark"],
        make_benchmark_items(" ".join(short_item), " ".join(long_item)),
    )

    def find_passages(**options) -> list[tuple]:
        return sorted_rows(
            find_contaminated_passages(docs, benchmark, **options).select(
                "key.doc_id", "item_id", "start", "end"
            )
        )

    assert find_passages(block_bytes=100) == [(2, 9, 2, 22)]
    assert find_passages(containment=0.7) == [(1, 8, 1, 14), (2, 9, 2, 22)]


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 100, "filter_bits": 1}],
    ids=["one block", "many blocks"],
)
def test_scans_corpus_twice_regardless_of_block_and_filter_size(spark, options):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    items = [" ".join(random_words(rng, 20)) for _ in range(40)]
    count_reads = F.pandas_udf(
        lambda texts: rows_read.add(len(texts)) or texts, "string"
    )
    docs = make_documents_df(
        spark, [(1, f"x {items[5]}"), (2, "clean"), (3, items[39])]
    ).withColumn("text", count_reads("text"))
    actual = find_contaminated_passages(
        docs,
        make_df(spark, SCHEMAS["benchmark"], make_benchmark_items(*items)),
        **options,
    )
    assert sorted_rows(actual.select("key.doc_id", "item_id", "start", "end")) == [
        (1, 13, 1, 21),
        (3, 47, 0, 20),
    ]
    assert rows_read.value == 2 * 3
