"""Find similar names and lookalike accounts with an edit-distance similarity join that avoids comparing all pairs.

Each name is split into segments. ``k`` edits affect at most ``k`` segments, so for some choice of ``k`` segments
all the rest also appear in the other name, each shifted by at most one position per edited segment before it
(based on Li, Deng, Wang and Feng, "Pass-Join", 2011). A signature hashes all the unedited segments together, so
a common prefix such as ``official_`` is not a signature by itself and does not generate candidate pairs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.operators.profiles import get_current_profiles, get_top_profile_per_name
from postloom.session import measured_broadcasts
from postloom.storage.scratch import materialize

# More segments produce more signatures per name, but fewer names per signature.
N_SEGMENTS = 6
MAX_BUCKET_SIZE = 32
_HOT_SIGNATURE_ROWS = 200


def find_lookalike_accounts(
    accounts: DataFrame,
    max_edits: int = 2,
    n_segments: int = N_SEGMENTS,
    max_crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find users whose current ``screen_name`` is within ``max_edits`` of a higher-ranked user's, ignoring case.

    ``original_id`` and ``original_name`` identify the top-ranked match. Users are ranked by reported follower count,
    with nulls last and ties broken by the smaller ID. ``n_edits`` is the edit distance between the two names and
    may be 0. Users without a name are excluded.

    Thousands of numbered names can share a signature. Buckets with more than ``max_crowd`` names skip pairwise
    comparison and find their top-ranked match through wildcard patterns, which gives the same result.
    """
    profiles = materialize(get_current_profiles(accounts))
    with measured_broadcasts(accounts.sparkSession):
        originals = materialize(
            _find_original_accounts(
                materialize(get_top_profile_per_name(profiles)),
                max_edits,
                n_segments,
                max_crowd,
            )
        )
    return (
        profiles.withColumn("name", F.lower("screen_name"))
        .join(originals.hint("merge"), "name")
        .filter("user_id != best.user_id")
        .selectExpr(
            "user_id",
            "screen_name",
            "best.user_id AS original_id",
            "best.screen_name AS original_name",
            "levenshtein(name, lower(best.screen_name)) AS n_edits",
        )
    )


def _find_original_accounts(
    top_profiles: DataFrame, max_edits: int, n_segments: int, max_crowd: int
) -> DataFrame:
    """Return each ``name`` with ``best``, the top-ranked profile among all names within ``max_edits`` of it."""
    index, probes = _build_index_and_probes(
        top_profiles.select("name"), max_edits, n_segments
    )
    hot_signatures = materialize(
        index.groupBy("signature").count().filter(F.col("count") > max_crowd)
    )
    hot_profiles = top_profiles.join(
        probes.join(hot_signatures, "signature", "left_semi").select("name").distinct(),
        "name",
    )
    pairs = _verified(
        index.join(hot_signatures, "signature", "left_anti").join(probes, "signature"),
        max_edits,
    )
    neighbours = pairs.selectExpr("stack(2, name, other, other, name) AS (name, other)")
    candidates = neighbours.join(top_profiles.toDF("other", "holder"), "other").select(
        "name", "holder"
    )
    candidates = candidates.union(top_profiles).union(
        _get_best_holder_by_pattern(hot_profiles, max_edits)
    )
    return candidates.groupBy("name").agg(F.min("holder").alias("best"))


def find_similar_names(
    names: DataFrame, max_edits: int = 2, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return each unordered pair of ``name`` and ``other`` with an edit distance ``n_edits`` from 1 to ``max_edits``.

    ``names`` must have a single column of distinct strings. An edit inserts, deletes or replaces a code point.
    """
    index, probes = _build_index_and_probes(names, max_edits, n_segments)
    return _verified(
        SaltedRows(index, "signature", "other", _HOT_SIGNATURE_ROWS).expand(probes),
        max_edits,
    )


def _build_index_and_probes(
    names: DataFrame, max_edits: int, n_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Build index signatures per ``other``, and probe signatures per ``name`` that match equal or shorter lengths."""
    if not 0 < max_edits < n_segments:
        raise ValueError("max_edits must be at least 1 and less than n_segments")
    length_deltas = [
        deltas
        for deltas in itertools.product((-1, 0, 1), repeat=max_edits)
        if sum(deltas) >= 0
    ]
    index = materialize(
        _generate_signatures(names, n_segments, [(0,) * max_edits]).toDF(
            "other", "signature"
        )
    )
    return index, _generate_signatures(names, n_segments, length_deltas)


def _verified(candidate_pairs: DataFrame, max_edits: int) -> DataFrame:
    ordered_pairs = candidate_pairs.filter(
        "length(other) < length(name) OR other < name"
    ).select("name", "other")
    return (
        ordered_pairs.withColumn("n_edits", F.levenshtein("name", "other", max_edits))
        .filter("n_edits > 0")
        .distinct()
    )


def _get_best_holder_by_pattern(top_profiles: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``name`` with the top-ranked profile (``holder``) for each of its wildcard patterns.

    A pattern has ``max_edits`` wildcards, each matching zero or one character. Two names are within ``max_edits``
    if and only if they share a pattern, so an aggregation replaces the pairwise comparison.
    """
    patterns = materialize(top_profiles).selectExpr(
        "*", "0L AS pattern", "name AS rest"
    )
    for _ in range(max_edits):
        # Even positions insert a wildcard between characters; odd positions replace a character.
        patterns = patterns.withColumn(
            "place", F.expr("explode(sequence(0, 2 * length(rest)))")
        ).selectExpr(
            *top_profiles.columns,
            "xxhash64(pattern, left(rest, place div 2)) AS pattern",
            "substring(rest, (place + 3) div 2) AS rest",
        )
    patterns = patterns.withColumn("pattern", F.xxhash64("pattern", "rest"))
    best_per_pattern = (
        patterns.groupBy("pattern")
        .agg(F.min("holder").alias("holder"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return join_lookup_table(
        patterns.select("name", "pattern"), best_per_pattern, "pattern"
    ).select("name", "holder")


def _generate_signatures(
    names: DataFrame, n_segments: int, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Return each ``name`` with the ``signature`` of every name it could derive from, given per-edit length deltas."""
    n_edited, layouts = len(length_deltas[0]), set()
    for edited_segments, deltas in itertools.product(
        itertools.combinations(range(n_segments), n_edited), length_deltas
    ):
        run_starts = (0, *(segment + 1 for segment in edited_segments))
        shifts = itertools.accumulate(deltas, initial=0)
        runs = zip(run_starts, (*edited_segments, n_segments), shifts, strict=True)
        run_structs = (
            f"struct({first} AS first, {end} AS end, {shift * (first < end)} AS shift)"
            for first, end, shift in runs
        )
        layouts.add(
            f"struct({sum(deltas)} AS growth, array({', '.join(run_structs)}) AS runs)"
        )

    def build_run_sql(run: str) -> str:
        start, end = (
            f"int(size * {run}.{bound} div {n_segments})" for bound in ("first", "end")
        )
        return (
            f"{run}.first, substring(name, {start} + {run}.shift + 1, {end} - {start})"
        )

    hash_args = ", ".join(build_run_sql(f"runs[{i}]") for i in range(n_edited + 1))
    return (
        names.toDF("name")
        .selectExpr("name", f"inline(array({', '.join(sorted(layouts))}))")
        .withColumn("size", F.expr("bigint(length(name)) - growth"))
        .filter("size >= 0")
        .selectExpr("name", f"xxhash64(size, {hash_args}) AS signature")
    )
