"""Deduplicates runs of lines across a corpus using winnowing, keeping the first occurrence.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window, so two copies
of a sufficiently long run share a fingerprint. Each fingerprint is joined to its first occurrence, the
match is extended in both directions, and the later copy is removed. That occurrence may be only a partial
match, so windows that selected a duplicate fingerprint are also joined to their own first occurrences.

Texts are split on line feeds, and lines are compared by 64-bit hash after trimming whitespace. Blank lines
are ignored during matching and removed only inside a run. Occurrences are ordered by ``doc_id`` (nulls
first), then by line number. Among rows with identical ID and text, one is treated as the first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_struct_array,
)
from postloom.llm.documents import (
    row_key,
    make_text_udf,
    unique_column_name,
    filter_by_keys,
)
from postloom.llm.words import TokenizedTexts, concat_utf8, mix_hashes
from postloom.operators.joins import SaltedRows, broadcast_if_small, join_lookup_table
from postloom.storage.scratch import materialize, materialize_and_measure


class RunThreshold(NamedTuple):
    """Minimum run length, met by reaching either the non-blank line count or the word count."""

    lines: int
    words: int


MIN_RUN = RunThreshold(lines=2, words=20)
GUARANTEED_RUN = RunThreshold(lines=4, words=50)
_LINES_SCHEMA = (
    "hashes array<bigint>, numbers array<int>, marks array<struct<fingerprint: bigint, place: int, end: int>>, "
    "windows array<struct<fingerprint: bigint, hash: bigint, place: int, end: int>>"
)
_RUNS_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, first_line int, last_line int, source_id bigint"


def find_repeated_runs(
    docs: DataFrame,
    min_run: RunThreshold = MIN_RUN,
    sure_run: RunThreshold = GUARANTEED_RUN,
) -> DataFrame:
    """Return one row per duplicate run: ``key``, zero-based ``first_line`` and ``last_line``, and ``source_id``.

    Every reported run occurred earlier and meets ``min_run``. Duplicate runs that meet ``sure_run`` are guaranteed
    to be fully covered. Runs within a document may overlap. Rows with the same key are treated as one document.
    """
    return _find_runs(_fingerprint_documents(docs, min_run, sure_run))


def _fingerprint_documents(
    docs: DataFrame, min_run: RunThreshold, sure_run: RunThreshold
) -> DataFrame:
    if (
        min(min_run) < 1
        or min_run.lines > sure_run.lines
        or min_run.words > sure_run.words
    ):
        raise ValueError("min_run must be positive and no longer than sure_run")
    winnow_udf = make_text_udf(
        lambda: lambda texts: _winnow(texts, min_run, sure_run), _LINES_SCHEMA
    )
    return materialize(
        docs.select(row_key().alias("key"), winnow_udf("text").alias("lines")).select(
            "key", "lines.*"
        )
    )


def _find_runs(lines: DataFrame) -> DataFrame:
    return _with_lines(_find_seed_pairs(lines), lines).mapInArrow(
        _extend_seeds, _RUNS_SCHEMA
    )


def _find_seed_pairs(lines: DataFrame) -> DataFrame:
    """Pair each ``key`` with every ``source`` where one of its fingerprints first occurs, and collect match ``seeds``.

    A match cannot extend past the bounds of either document, so it is limited to the lines from ``start``
    to ``end`` and from ``source_start`` to ``source_end``.
    """
    position = F.struct("key", "place", "n_lines")

    def find_duplicates(occurrences: DataFrame, hash_col: str) -> DataFrame:
        first_occurrences = occurrences.groupBy(hash_col).agg(
            F.min(position).alias("first"), F.count("*").alias("n")
        )
        return materialize(first_occurrences.filter("n > 1").drop("n"))

    with_line_counts = lines.withColumn("n_lines", F.size("numbers"))
    fingerprints, windows = (
        with_line_counts.select("key", "n_lines", F.inline(name))
        for name in ("marks", "windows")
    )
    duplicate_fingerprints = find_duplicates(fingerprints, "fingerprint")
    windows = materialize(
        windows.join(duplicate_fingerprints, "fingerprint", "left_semi")
    )
    window_matches = windows.join(find_duplicates(windows, "hash"), "hash").drop("hash")
    matches = fingerprints.join(duplicate_fingerprints, "fingerprint").unionByName(
        window_matches
    )
    later_occurrences = matches.filter(position != F.col("first"))
    seed = F.struct("place", "end", F.col("first.place").alias("source_place"))
    line_shift = F.col("place") - F.col("first.place")
    return later_occurrences.groupBy("key", F.col("first.key").alias("source")).agg(
        F.sort_array(F.collect_set(seed)).alias("seeds"),
        F.greatest(F.min(line_shift), F.lit(0)).alias("start"),
        F.max(F.col("first.n_lines") + line_shift).alias("end"),
        F.greatest(F.min(-line_shift), F.lit(0)).alias("source_start"),
        F.max(F.col("n_lines") - line_shift).alias("source_end"),
    )


def _with_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each pair to the line ranges its matches can span, and make seed positions relative to those ranges.

    Slicing avoids shuffling a long document in full for every short document it matches. The source join is
    salted to handle skew, since the first document in a large duplicate group is the source for all the others.
    """
    distinct_lines = materialize(
        lines.select("key", "hashes", "numbers").dropDuplicates(["key"])
    )
    sources = distinct_lines.selectExpr("key AS source", "hashes AS source_hashes")
    source_slice = F.expr(
        "slice(source_hashes, source_start + 1, source_end - source_start)"
    )
    with_sources = (
        SaltedRows(materialize(pairs), "source", "key")
        .join(sources)
        .withColumn("source_hashes", source_slice)
    )
    relative_seed_sql = (
        "struct(seed.place - start, seed.end - start, seed.source_place - source_start)"
    )
    return with_sources.join(distinct_lines, "key").selectExpr(
        "key",
        "source",
        "source_hashes",
        f"transform(seeds, seed -> {relative_seed_sql}) AS seeds",
        *(
            f"slice({name}, start + 1, end - start) AS {name}"
            for name in ("hashes", "numbers")
        ),
    )


def dedup_lines(
    docs: DataFrame,
    min_run: RunThreshold = MIN_RUN,
    sure_run: RunThreshold = GUARANTEED_RUN,
) -> DataFrame:
    """Return all rows with duplicate runs removed from ``text``, recomputing ``n_chars`` if present.

    Texts without duplicate runs, including nulls, are unchanged. Fully duplicated texts become empty.
    """
    key_col = unique_column_name(docs, "key")
    cuts_col = unique_column_name(docs, "cuts")
    fingerprinted = _fingerprint_documents(docs, min_run, sure_run)
    runs = _find_runs(fingerprinted)
    cuts_by_key = runs.groupBy(F.col("key").alias(key_col)).agg(
        F.collect_set(F.array("first_line", "last_line")).alias(cuts_col)
    )
    with_cuts = docs.join(
        broadcast_if_small(materialize(cuts_by_key)),
        row_key() == F.col(key_col),
        "left",
    )
    with_cuts = _add_duplicate_row_cuts(with_cuts, fingerprinted, cuts_col)
    removed_indices = F.flatten(
        F.transform(cuts_col, lambda run: F.sequence(run[0], run[1]))
    )
    lines = F.split("text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    # Wrap the lines in an array so the split is evaluated once rather than for every retained line.
    deduped_text = F.transform(
        F.array(lines),
        lambda all_lines: F.array_join(
            F.transform(retained_indices, lambda i: all_lines[i]), "\n"
        ),
    )[0]
    with_cuts = with_cuts.withColumn(
        "text", F.when(F.isnull(cuts_col), F.col("text")).otherwise(deduped_text)
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        with_cuts = with_cuts.withColumn(
            "n_chars", F.when(F.isnull(cuts_col), F.col("n_chars")).otherwise(n_chars)
        )
    return with_cuts.drop(key_col, cuts_col)


def _add_duplicate_row_cuts(
    docs: DataFrame, fingerprinted: DataFrame, cuts_col: str
) -> DataFrame:
    """Mark every line for removal in all but one of the rows that have the same ID and text and meet ``sure_run``."""
    duplicate_keys = (
        fingerprinted.filter("size(marks) > 0")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    duplicate_keys, metrics = materialize_and_measure(duplicate_keys, n=F.count("*"))
    if not metrics["n"]:
        return docs
    row_id_col = unique_column_name(docs, "number")
    is_first_col = unique_column_name(docs, "is_first")
    duplicates = materialize(
        filter_by_keys(docs, duplicate_keys, "left_semi").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    first_rows = (
        duplicates.groupBy(row_key())
        .agg(F.min(row_id_col).alias(row_id_col))
        .select(row_id_col, F.lit(True).alias(is_first_col))
    )
    full_range = F.array(F.array(F.lit(0), F.size(F.split("text", "\n")) - 1))
    row_cuts = F.when(F.col(is_first_col), F.col(cuts_col)).otherwise(full_range)
    marked = join_lookup_table(duplicates, first_rows, row_id_col, "left").withColumn(
        cuts_col, row_cuts
    )
    return filter_by_keys(docs, duplicate_keys, "left_anti").union(
        marked.drop(row_id_col, is_first_col)
    )


def _winnow(texts: pa.Array, min_run: RunThreshold, sure_run: RunThreshold) -> pa.Array:
    """Return each text's non-blank line ``hashes`` and ``numbers``, fingerprints (``marks``) and ``windows``."""
    data, text_starts = concat_utf8(texts)
    line_starts = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    words = TokenizedTexts.of_bytes(data, line_starts)
    line_offsets = np.searchsorted(line_starts, text_starts)
    nonblank_lines = np.flatnonzero(words.counts)
    offsets = np.searchsorted(nonblank_lines, line_offsets)
    text_indices = offsets_to_row_indices(offsets)
    bounds = np.column_stack(
        (
            words.starts[words.offsets[nonblank_lines]],
            words.ends[words.offsets[nonblank_lines + 1] - 1],
        )
    )
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds.tolist()],
        np.uint64,
    )

    positions = np.arange(len(nonblank_lines))
    word_offsets = lengths_to_offsets(words.counts[nonblank_lines])
    gram_ends, window_ends = (
        np.minimum(
            positions + threshold.lines,
            np.searchsorted(word_offsets, word_offsets[:-1] + threshold.words),
        )
        for threshold in (min_run, sure_run)
    )
    # From each line, a gram is the shortest run that meets ``min_run`` and a window the shortest that meets ``sure_run``.
    gram_hashes = hashes.copy()
    for shift in range(1, min_run.lines):
        extendable = np.flatnonzero(
            positions + shift < np.minimum(gram_ends, len(positions))
        )
        gram_hashes[extendable] = (
            mix_hashes(gram_hashes[extendable]) + hashes[extendable + shift]
        )
    window_starts = np.flatnonzero(window_ends <= offsets[text_indices + 1])
    min_positions = window_starts.copy()
    for shift in range(1, sure_run.lines):
        candidates = np.minimum(window_starts + shift, window_ends[window_starts] - 1)
        is_new_min = (gram_ends[candidates] <= window_ends[window_starts]) & (
            gram_hashes[candidates] <= gram_hashes[min_positions]
        )
        min_positions[is_new_min] = candidates[is_new_min]
    is_selected = np.zeros(len(positions), bool)
    is_selected[min_positions] = True

    fingerprints = to_struct_array(
        fingerprint=gram_hashes.view(np.int64),
        place=positions - offsets[text_indices],
        end=gram_ends - offsets[text_indices],
    ).filter(pa.array(is_selected))
    # Also emit each window extended by every following line that is too short to complete the next window.
    # Otherwise no window would cover the last lines of a run.
    shifts = np.arange(sure_run.lines)
    window_hashes = hashes.take(window_starts[:, None] + shifts, mode="clip")
    for shift in shifts[1:]:
        window_hashes[:, shift] += mix_hashes(window_hashes[:, shift - 1].copy())
    ends = window_starts[:, None] + shifts + 1
    min_ends = window_ends[window_starts, None]
    max_ends = np.minimum(
        window_ends.take(window_starts + 1, mode="clip") - 1,
        offsets[text_indices[window_starts] + 1],
    )[:, None]
    is_emitted = (ends == min_ends) | (ends > min_ends) & (ends <= max_ends)
    window_indices = np.nonzero(is_emitted)[0]
    starts = window_starts[window_indices]
    base_offsets = offsets[text_indices[starts]]
    window_structs = to_struct_array(
        fingerprint=gram_hashes[min_positions[window_indices]].view(np.int64),
        hash=window_hashes[is_emitted].view(np.int64),
        place=starts - base_offsets,
        end=ends[is_emitted] - base_offsets,
    )
    return to_struct_array(
        hashes=to_list_array(hashes.view(np.int64), offsets),
        numbers=to_list_array(nonblank_lines - line_offsets[text_indices], offsets),
        marks=to_list_array(
            fingerprints, lengths_to_offsets(row_sums(is_selected, offsets))
        ),
        windows=to_list_array(window_structs, np.searchsorted(starts, offsets)),
    )


def _extend_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each document pair's seeds in both directions into maximal matching runs."""
    for batch in batches:
        row_indices, first_lines, last_lines = [], [], []
        columns = (
            batch[name] for name in ("seeds", "hashes", "source_hashes", "numbers")
        )
        for row, (seeds, hashes, source_hashes, line_numbers) in enumerate(
            zip(*columns, strict=True)
        ):
            hashes, source_hashes, line_numbers = (
                values.values.to_numpy()
                for values in (hashes, source_hashes, line_numbers)
            )
            covered_end = 0
            for seed in seeds.as_py():
                start, end, source_start = seed.values()
                if (
                    end > covered_end
                    and start
                    + (
                        n_forward := _common_prefix_length(
                            hashes[start:], source_hashes[source_start:]
                        )
                    )
                    >= end
                ):
                    n_backward = _common_prefix_length(
                        hashes[:start][::-1], source_hashes[:source_start][::-1]
                    )
                    covered_end = start + n_forward
                    row_indices.append(row)
                    first_lines.append(line_numbers[start - n_backward])
                    last_lines.append(line_numbers[covered_end - 1])
        matched_pairs = batch.select(["key", "source"]).take(
            pa.array(row_indices, pa.int64())
        )
        line_bounds = (
            pa.array(values, pa.int32()) for values in (first_lines, last_lines)
        )
        columns = [
            matched_pairs["key"],
            *line_bounds,
            matched_pairs["source"].field("doc_id"),
        ]
        yield pa.record_batch(columns, ["key", "first_line", "last_line", "source_id"])


def _common_prefix_length(one: np.ndarray, two: np.ndarray) -> int:
    """Return the length of the common prefix of two arrays, in time proportional to that length."""
    max_length = min(len(one), len(two))
    length = 0
    chunk_size = 16
    while length < max_length:
        end = min(length + chunk_size, max_length)
        mismatches = np.flatnonzero(one[length:end] != two[length:end])
        if len(mismatches):
            return length + int(mismatches[0])
        length, chunk_size = end, 2 * chunk_size
    return max_length
