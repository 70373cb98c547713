"""Detects benchmark contamination in documents using a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document can reach the containment threshold only if it has one of the first few shingles, so only that
prefix is indexed. A prefix match determines where the window would start. If the window fits in the
document at that position, the shingles of the candidate span are verified one by one.

The benchmark stays in Spark, and the corpus is scanned twice regardless of benchmark size: once to count
shingles and once to match prefixes. Bounded-size Bloom filters keep most of the corpus out of the
shuffles. An undersized filter slows the job down but never loses a match.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters. A to Z are lowercased, and words
are compared by 64-bit hash. An item shorter than the window size is treated as a single window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from postloom.llm.bloom import MAX_WORD_BITS, BloomFilter
from postloom.llm.documents import split_batches, row_key, make_text_udf, filter_by_keys
from postloom.llm.words import PUNCTUATION_TABLE, TokenizedTexts, hash_sliding_windows
from postloom.operators.joins import join_lookup_table
from postloom.storage.scratch import materialize, materialize_and_measure

WINDOW_WORDS = 13
MAX_OVERLAP_RATIO = 0.05
# Approximate bytes of benchmark text that a task splits into windows at a time.
BLOCK_BYTES = 1 << 18
_SHINGLE_WORDS = 3
_MATCH_BATCH_SIZE = 50_000


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
    filter_bits: int = MAX_WORD_BITS,
) -> DataFrame:
    """Return matched spans: the document's ``key`` and ``n_words``, ``item_id``, and ``start``/``end`` word offsets.

    A window matches when at least the fraction ``containment`` of its shingles appear at the expected positions.
    A value of 1 requires an exact match, and lower values allow word substitutions. Overlapping windows of the
    same item are merged into one span. Each Bloom filter has at most ``2 ** filter_bits`` 64-bit words.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window must be at least 1, and containment above 0 and at most 1"
        )
    texts = docs.select(row_key().alias("key"), "text")
    windows = _build_benchmark_windows(
        benchmark.select("item_id", "text"), window, block_bytes
    )
    windows, metrics = materialize_and_measure(
        windows, widths=F.collect_set(F.least("length", F.lit(_SHINGLE_WORDS)))
    )
    widths = sorted(metrics["widths"])
    shingle_filter = BloomFilter.of(windows.select(F.explode("shingles")), filter_bits)
    prefixes = materialize(
        _build_window_prefixes(
            windows, _count_corpus_shingles(texts, shingle_filter, widths), containment
        )
    )
    matches = _find_shingle_matches(
        texts, BloomFilter.of(prefixes.select("shingle"), filter_bits), widths, window
    )
    span_expr = "slice(around, int(start - around_from) + 1, size(shingles))"
    n_equal_expr = f"size(filter(zip_with(shingles, {span_expr}, (one, two) -> one = two), equal -> equal))"
    occurrences = (
        matches.join(prefixes, "shingle")
        .withColumn("start", F.col("position") - F.col("place"))
        .filter(
            f"if(start >= 0 AND start + length <= n_words, {n_equal_expr} >= needed, false)"
        )
        .selectExpr("key", "n_words", "window_id", "start", "start + length AS end")
    )
    window_items = windows.select("window_id", "item_id").distinct()
    return _merge_overlapping_matches(
        join_lookup_table(
            materialize(occurrences.distinct()), window_items, "window_id"
        )
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_overlap_ratio: float = MAX_OVERLAP_RATIO,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, matched word count ``n_hit`` and sorted matching ``item_ids``.

    A document is ``contaminated`` if ``n_hit`` is nonzero and at least ``max_overlap_ratio`` of its word count.
    An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``.
    """
    count_words = make_text_udf(
        lambda: lambda texts: pa.array(
            TokenizedTexts.of(texts, PUNCTUATION_TABLE).counts
        ),
        "bigint",
    )
    word_counts = docs.select(
        "doc_id", row_key().alias("key"), count_words("text").alias("n_words")
    )
    hits = materialize(
        _aggregate_hits(find_contaminated_passages(docs, benchmark, window)).drop(
            "n_words"
        )
    )
    return (
        word_counts.join(hits, "key", "left")
        .withColumns(
            {
                "n_hit": F.coalesce("n_hit", F.lit(0)),
                "item_ids": F.coalesce("item_ids", F.array()),
            }
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            "item_ids",
            F.expr(_build_contamination_predicate(max_overlap_ratio)).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_overlap_ratio: float = MAX_OVERLAP_RATIO,
) -> DataFrame:
    """Drop the documents that ``measure_contamination`` flags as contaminated, preserving all columns."""
    hits = _aggregate_hits(find_contaminated_passages(docs, benchmark, window))
    return filter_by_keys(
        docs,
        hits.filter(_build_contamination_predicate(max_overlap_ratio)).select("key"),
        "left_anti",
    )


def _build_contamination_predicate(max_overlap_ratio: float) -> str:
    return f"n_hit > 0 AND n_hit >= {max_overlap_ratio:.12f}BD * n_words"


def _aggregate_hits(passages: DataFrame) -> DataFrame:
    """Return the number of covered words and the matching item ids for each document with matched passages."""
    covered_words_expr = """aggregate(
        stretches,
        struct(0L AS n, 0L AS done),
        (so_far, next) -> struct(
            so_far.n + greatest(next.end - greatest(next.start, so_far.done), 0L), greatest(so_far.done, next.end)
        )
    ).n"""
    return (
        passages.groupBy("key", "n_words")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("stretches"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .selectExpr("key", "n_words", f"{covered_words_expr} AS n_hit", "item_ids")
    )


def _build_benchmark_windows(
    items: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Split items into sliding windows with ``length`` and ``shingles``. Identical windows share a ``window_id``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_bytes):
            words = TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE)
            shingles, offsets = words.shingles(min(_SHINGLE_WORDS, window))
            window_ids, window_offsets = words.shingles(window)
            rows = offsets_to_row_indices(window_offsets)
            lengths = np.minimum(words.counts, window)[rows]
            sizes = np.maximum(lengths - _SHINGLE_WORDS + 1, 1)
            window_shingles = shingles[
                concat_ranges(
                    concat_ranges(offsets[:-1], np.diff(window_offsets)), sizes
                )
            ].view(np.int64)
            columns = [
                batch["item_id"].take(rows),
                window_ids.view(np.int64),
                lengths,
                to_list_array(window_shingles, lengths_to_offsets(sizes)),
            ]
            yield pa.record_batch(
                columns, ["item_id", "window_id", "length", "shingles"]
            )

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(
        extract_windows,
        f"item_id {id_type}, window_id bigint, length bigint, shingles array<bigint>",
    )


def _count_corpus_shingles(
    texts: DataFrame, bloom_filter: BloomFilter, widths: list[int]
) -> DataFrame:
    """Count occurrences of each ``shingle`` that passes the filter, including a few that cross document boundaries."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE)
            for width in widths:
                shingles = hash_sliding_windows(words.hashes, width)
                unique_shingles, counts = np.unique(
                    shingles[bloom_filter.passing(shingles)], return_counts=True
                )
                yield pa.record_batch(
                    {"shingle": unique_shingles.view(np.int64), "n": counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))


def _build_window_prefixes(
    windows: DataFrame, shingle_counts: DataFrame, containment: float
) -> DataFrame:
    """Return one row per prefix ``shingle`` and ``place`` of each distinct window, with the ``needed`` match count.

    Shingles absent from the corpus are the rarest. They count towards the prefix length but are not indexed.
    """
    distinct_windows = materialize(
        windows.drop("item_id").dropDuplicates(["window_id"])
    )
    window_shingles = distinct_windows.selectExpr(
        "window_id", "posexplode(shingles) AS (place, shingle)"
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("n", "shingle", "place"))
    ).alias("seen")
    return (
        join_lookup_table(window_shingles, shingle_counts, "shingle")
        .groupBy("window_id")
        .agg(sorted_by_frequency)
        .join(distinct_windows, "window_id")
        .withColumn(
            "needed", F.ceil(F.size("shingles") * containment - 1e-9).cast("int")
        )
        .selectExpr("*", "inline(slice(seen, 1, greatest(size(seen) - needed + 1, 0)))")
        .drop("seen", "n")
    )


def _find_shingle_matches(
    texts: DataFrame, bloom_filter: BloomFilter, widths: list[int], window: int
) -> DataFrame:
    """Return each ``shingle`` that passes the filter, its ``position`` and its context within a window (``around``)."""
    names = ["key", "n_words", "shingle", "position", "around_from", "around"]

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE)
            for width in widths:
                shingles = hash_sliding_windows(words.hashes, width)
                candidates = bloom_filter.passing(shingles)
                radius = window - width if width == _SHINGLE_WORDS else 0
                shingles = shingles.view(np.int64)
                for start in range(0, len(candidates), _MATCH_BATCH_SIZE):
                    positions = candidates[start : start + _MATCH_BATCH_SIZE]
                    rows = np.searchsorted(words.offsets, positions, "right") - 1
                    doc_starts = words.offsets[rows]
                    context_starts = np.maximum(positions - radius, doc_starts)
                    sizes = (
                        np.minimum(positions + radius + 1, words.offsets[rows + 1])
                        - context_starts
                    )
                    context = to_list_array(
                        shingles[concat_ranges(context_starts, sizes)],
                        lengths_to_offsets(sizes),
                    )
                    match_columns = [
                        shingles[positions],
                        positions - doc_starts,
                        context_starts - doc_starts,
                        context,
                    ]
                    yield pa.record_batch(
                        [batch["key"].take(rows), words.counts[rows], *match_columns],
                        names,
                    )

    types = [
        texts.schema["key"].dataType.simpleString(),
        *["bigint"] * 4,
        "array<bigint>",
    ]
    return texts.mapInArrow(
        find_matches, ", ".join(map(" ".join, zip(names, types, strict=True)))
    )


def _merge_overlapping_matches(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping window matches into spans, per document and benchmark item."""
    window_spec = Window.partitionBy("key", "n_words", "item_id").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", F.col("start") >= prev_max_end)
        .withColumn("stretch", F.count_if("opens").over(window_spec))
        .groupBy("key", "n_words", "item_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )
