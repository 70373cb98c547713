"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a stop word (the anchor) followed by a short chain of content words. Anchors are frequent
in prose and rare in menus or tables, so the signature set represents the main content of a document.
Everything is implemented as Spark SQL expressions, so no Python runs on the executors.

Words are lowercased runs of letters, marks and digits. The start of a text also counts as an anchor. If
a text has no other anchors, every word is used as one. A text with no words, including a null text, gets
a single fallback signature. Signature sets are therefore never empty, and identical texts have identical sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.values import evaluate_once
from postloom.llm.documents import unique_column_name, join_pair_values
from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.session import default_settings
from postloom.storage.scratch import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    materialize,
    materialize_and_measure,
    scratch_path,
    scratch_scope,
    write_table,
)

# Articles, auxiliaries and the most common prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an the is are was were be been has have had can will it this that of to in on at by for from with as and or
    der die das den dem des ein eine einen ist sind war hat und oder zu von mit im auf für als nicht sich
    le la les un une du de est sont et ou à au en dans par pour sur que qui pas
    el los las una del al es son y o con por para se su no lo
    """.split())
# Each probe joins to many entries in its cell, so salting pays off at a lower row count than for a typical join key.
_HOT_KEY_MIN_PROBES = 64
_BATCH_GROWTH_FACTOR = 16


class SignatureMatches(NamedTuple):
    """``members``: each row's ``doc_id`` and ``class_id``, the smallest id with an identical signature set.

    ``links``: ``class_id``, a greater ``other_class_id`` and their similarity (``likeness``) for each matching pair.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class SpotSigs:
    """Extracts and matches signatures made of ``chain_length`` content words, spaced ``distance`` content words apart."""

    anchors: Collection[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signature hashes of a text."""
        text = F.coalesce(text, F.lit(""))
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        hashes = _bind_once(
            words, lambda words: F.when(F.size(words) > 0, self._chains(words))
        )
        return F.sort_array(
            F.array_distinct(F.coalesce(hashes, F.array(F.xxhash64(text))))
        )

    def _chains(self, words: Column) -> Column:
        def hash_chain(anchor: Column, content: Column, start: Column) -> Column:
            offsets = range(
                self.distance - 1, self.distance * self.chain_length, self.distance
            )
            return F.xxhash64(
                anchor, *(F.get(content, start + offset) for offset in offsets)
            )

        def build_chains(content: Column) -> Column:
            anchor_positions = F.array_compact(
                F.transform(words, lambda word, pos: F.when(is_anchor(word), pos))
            )
            # Anchor i is preceded by i other anchors, so the next content word is at index pos - i of `content`.
            anchor_chains = F.transform(
                anchor_positions,
                lambda pos, i: hash_chain(words[pos], content, pos - i),
            )
            fallback_chains = F.transform(
                words, lambda word, pos: hash_chain(word, words, pos + 1)
            )
            start_chain = hash_chain(F.lit(""), content, F.lit(0))
            return F.array_append(
                F.when(F.size(content) < F.size(words), anchor_chains).otherwise(
                    fallback_chains
                ),
                start_chain,
            )

        def is_anchor(word: Column) -> Column:
            return word.isin(sorted(self.anchors))

        return _bind_once(F.filter(words, lambda word: ~is_anchor(word)), build_chains)

    def compare(
        self,
        df: DataFrame,
        text_col: str,
        other_cols: Sequence[str],
        threshold: float = 0.0,
    ) -> DataFrame:
        """Fingerprint several text columns and compare ``text_col`` with each of ``other_cols``.

        Adds or replaces ``<column>_fingerprint`` for every text column, and ``<column>_likeness`` for each
        of ``other_cols``: the Jaccard similarity of the signature sets, or 0 if it is below ``threshold``.
        """
        signature_cols = {
            column: unique_column_name(df, f"{column}_signatures")
            for column in (text_col, *other_cols)
        }
        with_signatures = df.withColumns(
            {
                name: self.signatures(F.col(column))
                for column, name in signature_cols.items()
            }
        )
        new_cols = {
            f"{column}_fingerprint": fingerprint(F.col(name))
            for column, name in signature_cols.items()
        }
        for other in other_cols:
            new_cols[f"{other}_likeness"] = jaccard_similarity(
                F.col(signature_cols[text_col]), F.col(signature_cols[other]), threshold
            )
        return with_signatures.withColumns(new_cols).drop(*signature_cols.values())

    def match(self, docs: DataFrame, threshold: float = 0.8) -> SignatureMatches:
        """Find all documents whose signature sets have a Jaccard similarity of at least ``threshold``.

        Identical sets form one equivalence class. Classes are partitioned by set size, so a match can only be in
        the same or an adjacent partition. Prefix filtering then requires a pair to share one of their rarest
        signatures, early enough for the threshold to be reachable. Rows with a null id are dropped.
        """
        index = _SignatureIndex(docs, self.signatures(F.col("text")), threshold)
        links = index.all_links()
        class_ids = index.classes.select("set_id", "class_id")
        links = links.join(class_ids.toDF("node", "one"), "node").join(
            class_ids.toDF("other", "two"), "other"
        )
        return SignatureMatches(
            index.members.join(index.classes, "digest").select("doc_id", "class_id"),
            links.selectExpr(
                "least(one, two) AS class_id",
                "greatest(one, two) AS other_class_id",
                "likeness",
            ),
        )

    def partners(self, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
        """Return one ``match_id`` and its similarity (``likeness``) for each ``doc_id`` that ``match`` would pair.

        Exact duplicates are preferred. Other classes are first compared with the most central class sharing their
        signatures, and only unmatched ones search further. A large near-duplicate group thus costs one comparison per member.
        """
        spark = docs.sparkSession
        path = scratch_path(spark, "partners")
        with scratch_scope(spark), default_settings(spark, EAGER_SHUFFLE_CLEANUP_CONF):
            index = _SignatureIndex(docs, self.signatures(F.col("text")), threshold)
            central_links = _symmetrize_edges(
                index.verified(index.central_candidates())
            )
            matched_ids = central_links.select("node").union(
                index.classes.filter("class_id < last_id").select("set_id")
            )
            unmatched_prefixes = join_lookup_table(
                index.prefixes,
                matched_ids.toDF("set_id").distinct(),
                "set_id",
                "left_anti",
            )
            links = central_links.union(index.some_links(unmatched_prefixes))
            nearest = F.expr("min(struct(-likeness AS distance, match_id))").alias(
                "nearest"
            )
            links_with_ids = links.join(
                index.classes.selectExpr("set_id AS other", "class_id AS match_id"),
                "other",
            )
            nearest_classes = links_with_ids.groupBy(F.col("node").alias("set_id")).agg(
                nearest
            )
            classes = index.classes.drop("set").join(nearest_classes, "set_id", "left")
            exact_match_sql = "struct(-1D AS distance, if(doc_id = class_id, last_id, class_id) AS match_id)"
            matched = join_lookup_table(
                index.members,
                classes.filter("class_id < last_id OR nearest IS NOT NULL"),
                "digest",
            )
            best = matched.groupBy("doc_id").agg(
                F.expr(
                    f"min(if(class_id < last_id, {exact_match_sql}, nearest))"
                ).alias("best")
            )
            return write_table(
                best.selectExpr(
                    "doc_id", "best.match_id", "-best.distance AS likeness"
                ),
                path,
            )


def fingerprint(signatures: Column) -> Column:
    """Serialize a signature set as a space-separated hex string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity, or 0 if below ``threshold``. Skips the intersection if the sizes rule out a match."""
    sizes = F.size(left), F.size(right)
    jaccard = _bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    thresholded = _bind_once(
        jaccard,
        lambda similarity: F.when(similarity >= threshold, similarity).otherwise(0.0),
    )
    return F.when(
        F.least(*sizes) / F.greatest(*sizes) >= threshold, thresholded
    ).otherwise(0.0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "likeness"
    )


class _SignatureIndex:
    """Prefix index of the rarest signatures by size partition, with the ``classes`` of identical sets and their ``members``."""

    def __init__(self, docs: DataFrame, signatures: Column, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = threshold
        # Floating-point rounding must never exclude a pair that is exactly at the threshold.
        self.share = relaxed_threshold = threshold - 1e-9
        signature_sets = docs.filter("doc_id IS NOT NULL").select(
            "doc_id", evaluate_once(signatures).alias("set")
        )
        self.members, self.classes = _group_identical_sets(signature_sets)
        postings = self.classes.withColumn("size", F.size("set")).selectExpr(
            "set_id", "size", "explode(set) AS signature"
        )
        shared = join_lookup_table(
            postings,
            postings.groupBy("signature").count().filter("count > 1"),
            "signature",
        )
        # Signatures unique to one class would sort first, so ranking from the end only needs the shared ones.
        set_window = Window.partitionBy("set_id")
        ranked = shared.select(
            *postings.columns,
            F.row_number()
            .over(set_window.orderBy(F.desc("count"), "signature"))
            .alias("rest"),
            (F.count("*").over(set_window) / F.col("size")).alias("centrality"),
            F.floor(F.log("size") / -math.log(relaxed_threshold)).alias("partition"),
        )
        self.prefixes = materialize(
            ranked.filter(F.col("rest") >= relaxed_threshold * F.col("size"))
        )
        self.entries = self.prefixes.withColumn(
            "cell", F.xxhash64("signature", "partition")
        )

    def central_candidates(self) -> DataFrame:
        """Return at most one ``other`` class per ``node``, chosen from those with the lowest fraction of unique signatures."""
        most_central = F.max(F.struct("centrality", "set_id", "size", "rest")).alias(
            "central"
        )
        centres = (
            self.entries.groupBy("cell").agg(most_central).select("cell", "central.*")
        )
        candidates = self._in_reach(
            join_lookup_table(
                _build_probes(self.prefixes), _alias_as_other(centres), "cell"
            )
        )
        return candidates.groupBy("node").agg(
            F.mode("other", deterministic=True).alias("other")
        )

    def all_links(self) -> DataFrame:
        """Return every matching pair exactly once."""
        return self.verified(
            self._candidates(*self._sides(self.prefixes)).filter("node < other")
        )

    def some_links(self, prefixes: DataFrame) -> DataFrame:
        """Return at least one link for each ``node`` in ``prefixes`` that has a match.

        Cells are scanned in batches of increasing size, and a class stops searching after the first batch with a match.
        """
        (probes, entries), link_batches, start, end = (
            self._sides(prefixes),
            [],
            0,
            _BATCH_GROWTH_FACTOR,
        )
        while True:
            link_batches.append(
                self.verified(
                    self._candidates(
                        probes, entries.filter(F.col("turn").between(start, end - 1))
                    )
                )
            )
            unmatched = probes.join(
                link_batches[-1].selectExpr("node AS set_id"), "set_id", "left_anti"
            )
            probes, metrics = materialize_and_measure(
                unmatched.filter(F.col("n_entries") > end), n=F.count("*")
            )
            if not metrics["n"]:
                return reduce(DataFrame.union, link_batches)
            start, end = end, end * _BATCH_GROWTH_FACTOR

    def _sides(self, prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return probes and entries, pruning rows with too few remaining signatures to match the other side's smallest set."""
        min_size = F.min("size").alias("other_size")
        can_match = self._suffices(F.col("rest"))
        cell_stats = self.entries.groupBy("cell").agg(
            min_size, F.count("*").alias("n_entries")
        )
        probes = materialize(
            join_lookup_table(_build_probes(prefixes), cell_stats, "cell")
            .filter(can_match)
            .drop("other_size")
        )
        entries = join_lookup_table(
            self.entries, probes.groupBy("cell", "n_entries").agg(min_size), "cell"
        ).filter(can_match)
        return probes, materialize(
            _alias_as_other(entries, "pmod(xxhash64(set_id, cell), n_entries) AS turn")
        )

    def _candidates(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        return self._in_reach(
            SaltedRows(probes, "cell", "set_id", _HOT_KEY_MIN_PROBES).join(entries)
        ).distinct()

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their similarity (``likeness``)."""
        paired = join_pair_values(candidates, self.classes.select("set_id", "set"))
        scored = paired.select(
            "node",
            "other",
            jaccard_similarity(F.col("one"), F.col("two"), self.threshold).alias(
                "likeness"
            ),
        )
        return materialize(scored).filter("likeness > 0")

    def _suffices(self, overlap: Column) -> Column:
        return overlap * (1 + self.share) >= self.share * (
            F.col("size") + F.col("other_size")
        )

    def _in_reach(self, pairs: DataFrame) -> DataFrame:
        """Apply the positional filter: keep pairs that could still reach the threshold if this is their first shared signature."""
        candidates = pairs.filter("set_id != other").filter(
            self._suffices(F.least("rest", "other_rest"))
        )
        return candidates.selectExpr("set_id AS node", "other")


def _group_identical_sets(signature_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``doc_id`` with its ``digest``, and each distinct ``set``. Per-row sets are only stored temporarily."""
    spark = signature_sets.sparkSession
    members_path = scratch_path(spark, "members")
    classes_path = scratch_path(spark, "classes")
    with scratch_scope(spark):
        signature_sets = materialize(
            signature_sets.withColumn(
                "digest", F.struct(F.xxhash64("set"), F.xxhash64(F.lit(1), "set"))
            )
        )
        id_bounds = F.min("doc_id").alias("class_id"), F.max("doc_id").alias("last_id")
        classes = signature_sets.groupBy("digest").agg(
            *id_bounds, F.first("set").alias("set")
        )
        return (
            write_table(signature_sets.select("doc_id", "digest"), members_path),
            write_table(
                classes.withColumn("set_id", F.xxhash64("digest")), classes_path
            ),
        )


def _build_probes(prefixes: DataFrame) -> DataFrame:
    """Build probes for each set's own size partition and the two adjacent ones, the only ones that can hold a match."""
    probes = prefixes.selectExpr(
        "*", "explode(sequence(partition - 1, partition + 1)) AS probed"
    )
    return probes.selectExpr(
        "xxhash64(signature, probed) AS cell", "set_id", "size", "rest"
    )


def _alias_as_other(entries: DataFrame, *extra_exprs: str) -> DataFrame:
    return entries.selectExpr(
        "cell",
        "set_id AS other",
        "size AS other_size",
        "rest AS other_rest",
        *extra_exprs,
    )
