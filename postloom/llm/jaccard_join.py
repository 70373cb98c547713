"""Exact similarity join of documents by the Jaccard index of their word shingles.

Uses adaptive prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
With shingles sorted rarest first, the prefixes of two similar sets share at least one shingle. If both
prefixes are extended by ``m - 1``, they share at least ``m``. Each set uses the ``m`` with the lowest
estimated cost, and only pairs with that many matches are verified.

Candidate pairs are never materialized as rows. Related sets are grouped into blocks, and two blocks with a
common prefix shingle are compared in a tile, to which each set is shuffled once. This avoids a per-pair
shuffle when thousands of texts share a template.

Words are split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its set of
distinct shingles. A document shorter than one shingle uses its whole word sequence as the only shingle; one
with no words has an empty set and matches nothing. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.graph.groups import connected_components
from postloom.llm.arrays import (
    deduplicate_within_rows,
    to_list_array,
    offsets_to_row_indices,
    mark_run_starts,
    to_struct_array,
)
from postloom.llm.documents import (
    split_batches,
    row_key,
    make_text_udf,
    join_pair_values,
    filter_by_keys,
)
from postloom.llm.set_tiles import find_similar_pairs_in_tile
from postloom.llm.words import TokenizedTexts
from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.session import default_settings, get_shuffle_partitions
from postloom.storage.scratch import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    materialize,
    materialize_and_measure,
)

# Target shingles per block, and the minimum weight of a set in shingles. Together they bound both sides of a tile.
_BLOCK_WEIGHT = 1 << 18
_MIN_SET_WEIGHT = 1 << 8
# Small inputs use smaller blocks so that every task gets one, down to this many sets per block.
_MIN_BLOCK_SETS = 64
# Each posting joins with every block that contains its shingle, so hot shingles are salted at a low threshold.
_HOT_POSTINGS_THRESHOLD = 64
_SCREEN_BATCH_BYTES = 4 << 20
_MIN_SCREEN_BUCKETS = 256
_TEXT_BYTES_PER_BUCKET = 16 << 20


class SimilarPairs(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets form one class.

    ``members``: each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id in its class.
    ``links``: ``class_id``, a greater ``other_class_id`` and their ``similarity``, for each pair of similar classes.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets with similarity of at least ``threshold``, and each row's class.

    The number of links is quadratic in the size of a near-duplicate group; ``find_near_duplicate_groups`` avoids this.
    """
    join = _SetSimilarityJoin(docs, threshold, shingle_words)
    links = join.links(
        join.prefixes.selectExpr("*", "struct(1L AS size, set_id AS cluster) AS group")
    )
    doc_ids = join.sets.select("set_id", "first.doc_id")
    links = links.join(doc_ids.toDF("node", "one"), "node").join(
        doc_ids.toDF("other", "two"), "other"
    )
    members = join.label_rows(join.sets)
    return SimilarPairs(
        members.selectExpr("doc_id", "n_shingles", "first.doc_id AS class_id"),
        links.selectExpr(
            "least(one, two) AS class_id",
            "greatest(one, two) AS other_class_id",
            "similarity",
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Rows that share an id are each compared by their own text. Null ids sort last.
    """
    labeled_rows = _assign_duplicate_groups(docs, threshold, shingle_words)
    return labeled_rows.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id from each group of near duplicates, preserving all columns.

    Rows with the same id and text also count as duplicates, and only one of them is kept.
    """
    labeled_rows = _assign_duplicate_groups(docs, threshold, shingle_words)
    key_stats = materialize(
        labeled_rows.groupBy("key").agg(
            F.count("*").alias("n"), F.max("first.key").alias("first")
        )
    )
    unique_docs = filter_by_keys(
        docs, key_stats.filter("key != first OR n > 1").select("key"), "left_anti"
    )
    duplicate_keys = key_stats.filter("key = first AND n > 1").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_struct = F.struct(*(docs[f"`{name}`"] for name in docs.columns))
    rows_by_key = filter_by_keys(docs, duplicate_keys, "left_semi").groupBy(
        row_key().alias("key")
    )
    return unique_docs.union(
        rows_by_key.agg(
            F.min_by(row_struct, F.to_json(row_struct)).alias("row")
        ).select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Label every row with ``first``, the representative row of its connected component.

    An initial pass compares sets with one central set per prefix shingle, which connects groups of near
    duplicates in linear time. The full join then skips pairs that are already connected.
    """
    with default_settings(docs.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
        join = _SetSimilarityJoin(docs, threshold, shingle_words)
        seed_clusters = _find_components(
            join.sets.selectExpr("set_id AS node", "digest", "first"),
            join.central_links(),
        )
        groups = seed_clusters.groupBy("cluster").agg(
            F.struct(F.count("*").alias("size"), "cluster").alias("group")
        )
        groups = join_lookup_table(seed_clusters, groups, "cluster").selectExpr(
            "node AS set_id", "group"
        )
        remaining_links = join.links(join.prefixes.join(groups, "set_id"))
        cluster_links = remaining_links.selectExpr(
            "cluster AS node", "other_cluster AS other"
        )
        members = _find_components(
            seed_clusters.selectExpr("cluster AS node", "digest", "first"),
            cluster_links,
        )
        representatives = members.groupBy("cluster").agg(F.min("first").alias("first"))
        return join.label_rows(
            join_lookup_table(members.drop("first"), representatives, "cluster")
        )


def _find_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    symmetric_links = links.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return materialize(connected_components(nodes, symmetric_links))


class _SetSimilarityJoin:
    """Prefix-filtered self-join. Holds the distinct candidate shingle ``sets`` and their ``prefixes``."""

    def __init__(self, docs: DataFrame, threshold: float, shingle_words: int):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        self.share = Fraction(threshold).limit_denominator(10_000)
        docs = docs.select("doc_id", "text")
        self.rows = _screen_candidates(docs, self.share, shingle_words)
        shingle_set_udf = make_text_udf(
            lambda: lambda texts: _build_set_structs(texts, shingle_words),
            "digest binary, shingles array<bigint>",
        )
        candidates = filter_by_keys(
            docs, self.rows.filter("suspect").select("key"), "left_semi"
        )
        doc_sets = candidates.select(
            row_key().alias("key"), shingle_set_udf("text").alias("set")
        ).select("key", "set.*")
        doc_sets = materialize(doc_sets)
        self.digests = doc_sets.select("key", "digest").distinct()
        unique_sets = doc_sets.groupBy("digest").agg(
            F.min(_id_sort_key()).alias("first"), F.first("shingles").alias("shingles")
        )
        self.sets = materialize(
            unique_sets.select("*", F.monotonically_increasing_id().alias("set_id"))
        )
        self.ordered = materialize(self._ordered())
        self.prefixes = self.ordered.drop("shared")

    def _ordered(self) -> DataFrame:
        """Sort each set's ``shared`` shingles rarest first, and compute its ``prefix`` and required ``matches``.

        ``plain`` is the base prefix length. Shingles unique to one set sort first, so they shorten the
        prefix but do not need to be stored in it.
        """
        set_shingles = self.sets.selectExpr(
            "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        shared_counts = (
            set_shingles.groupBy("shingle")
            .agg((F.count("*") - 1).alias("others"))
            .filter("others > 0")
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("others", "shingle")))
        postings_sql = "aggregate(slice(shared, 1, plain + {m} - 1), 0L, (sum, entry) -> sum + entry.others)".format
        # A longer prefix scans more inverted index postings, n. In return, at most n / m sets can have m matches
        # and need verification. Try every power of two up to the overlap that similar sets are guaranteed to have.
        cost_sql = f"transform(array({postings_sql(m='m')}), n -> n + least(n_listed, n / m) * size)[0]"
        match_counts_sql = "transform(sequence(0, length(bin(needed)) - 1), bits -> shiftleft(1, bits))"
        choices_sql = (
            f"transform({match_counts_sql}, m -> struct({cost_sql} AS cost, m AS m))"
        )
        return (
            join_lookup_table(set_shingles, shared_counts, "shingle")
            .groupBy("set_id", "size")
            .agg(sorted_shingles.alias("shared"))
            .withColumn(
                "needed",
                F.expr(
                    f"int(ceil(size * {self.share.numerator}L / {self.share.denominator}))"
                ),
            )
            .withColumn("plain", F.expr("size(shared) - needed + 1"))
            .filter("plain > 0")
            .withColumn("n_listed", F.expr(postings_sql(m=1)))
            .selectExpr(
                "set_id",
                "bigint(size)",
                "size(shared) AS n_shared",
                "plain",
                f"array_min({choices_sql}).m AS matches",
                "slice(shared.shingle, 1, plain) AS prefix",
                "element_at(shared, -1).shingle AS commonest",
                "shared.shingle AS shared",
            )
        )

    def central_links(self) -> DataFrame:
        """Return the links found by verifying each set against at most one central set.

        The central set of a prefix shingle is the one with the highest fraction of shared shingles.
        """
        postings = _build_postings(self.prefixes)
        central_set = F.expr(
            "max(struct(n_shared / size AS centrality, set_id, size, rest))"
        ).alias("central")
        index = (
            postings.groupBy("shingle")
            .agg(central_set)
            .select("shingle", "central.*")
            .drop("centrality")
        )
        joined = join_lookup_table(
            postings,
            index.toDF("shingle", "other", "other_size", "other_rest"),
            "shingle",
        )
        candidates = joined.filter(
            f"set_id != other AND {self._suffices('least(rest, other_rest)', 'other_size')}"
        )
        most_frequent = F.mode(
            F.struct("other", "other_size"), deterministic=True
        ).alias("best")
        best = (
            candidates.groupBy(F.col("set_id").alias("node"), "size")
            .agg(most_frequent)
            .select("node", "size", "best.*")
        )
        pairs = join_pair_values(best, self.ordered.select("set_id", "shared"))
        return pairs.filter(
            self._suffices("size(array_intersect(one, two))", "other_size")
        ).select("node", "other")

    def links(self, prefixes: DataFrame) -> DataFrame:
        """Return all similar (``node``, ``other``) pairs whose ``group`` differs, with their ``similarity``."""
        threshold = self.share
        tiles = (
            self.visits(prefixes)
            .join(self.ordered.drop("prefix"), "set_id")
            .groupBy("probe_block", "index_block")
        )
        schema = "node bigint, other bigint, similarity double, cluster bigint, other_cluster bigint"
        return materialize(
            tiles.applyInArrow(
                lambda tile: find_similar_pairs_in_tile(tile, threshold), schema
            )
        )

    def visits(self, prefixes: DataFrame) -> DataFrame:
        """Assign each set to the tiles whose opposite block contains one of its prefix shingles.

        The set in the lower-ranked group is on the probe side (``probing``). A shingle's highest-ranked group
        never probes it, so that group's members are not compared with each other. Sets that cannot reach the
        threshold even against the ``smallest`` set on the other side are pruned, such as those that share a
        long passage with thousands of others but have too much other content.
        """
        postings = _build_postings(_assign_blocks(prefixes))
        can_match = self._suffices("rest", "smallest")
        bound_aggs = (
            F.min("group").alias("least"),
            F.max("group").alias("greatest"),
            F.min("size").alias("smallest"),
        )
        cross_group_shingles = (
            postings.groupBy("shingle").agg(*bound_aggs).filter("least < greatest")
        )
        probes = join_lookup_table(postings, cross_group_shingles, "shingle").filter(
            f"group < greatest AND {can_match}"
        )
        probes = materialize(probes.selectExpr(*postings.columns, "true AS probing"))
        index = join_lookup_table(
            postings, probes.groupBy("shingle").agg(*bound_aggs), "shingle"
        )
        index = index.filter(f"group > least AND {can_match}").selectExpr(
            *postings.columns, "false AS probing"
        )
        postings = probes.union(materialize(index))

        other_side = postings.groupBy(
            "shingle",
            (~F.col("probing")).alias("met_by"),
            F.col("block").alias("other_block"),
        )
        return (
            SaltedRows(postings, "shingle", "set_id", _HOT_POSTINGS_THRESHOLD)
            .join(materialize(other_side.agg(*bound_aggs)))
            .filter(
                f"if(probing, met_by AND group < greatest, NOT met_by AND group > least) AND {can_match}"
            )
            .selectExpr(
                "set_id",
                "group",
                "probing",
                "if(probing, block, other_block) AS probe_block",
                "if(probing, other_block, block) AS index_block",
            )
            .distinct()
        )

    def _suffices(self, overlap: str, other_size: str) -> str:
        """Build a SQL predicate for whether ``overlap`` meets the threshold for sets of ``size`` and ``other_size``."""
        numerator, denominator = self.share.as_integer_ratio()
        return f"{denominator + numerator}L * {overlap} >= {numerator} * (size + {other_size})"

    def label_rows(self, representatives: DataFrame) -> DataFrame:
        """Label every input row with the representative (``first``) of its ``digest``, or itself if unmatched."""
        labels = self.digests.join(representatives, "digest").select("key", "first")
        rows = self.rows.join(labels, "key", "left")
        return rows.select(
            "key",
            "key.doc_id",
            "n_shingles",
            F.coalesce("first", _id_sort_key()).alias("first"),
        )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode each base prefix into one row per ``shingle``. ``rest`` counts the shingles from that position on."""
    exploded = prefixes.selectExpr(
        "*", "posexplode(slice(prefix, 1, plain)) AS (place, shingle)"
    )
    return exploded.withColumn("rest", F.expr("n_shared - place")).drop(
        "prefix", "plain", "place"
    )


def _assign_blocks(prefixes: DataFrame) -> DataFrame:
    """Add a ``block`` column, co-locating sets of similar size with the same most common shingle (e.g. a template)."""
    prefixes, metrics = materialize_and_measure(prefixes, n=F.count("*"))
    sets_per_task = max(
        _MIN_BLOCK_SETS, metrics["n"] // get_shuffle_partitions(prefixes.sparkSession)
    )
    weight = F.expr(
        f"shiftleft(1L, length(bin(greatest(n_shared, {_MIN_SET_WEIGHT}) - 1)))"
    )
    sort_cols = "weight", "commonest", "group", "set_id"
    sorted_sets = (
        prefixes.withColumn("weight", weight)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    capacity_sql = f"least({sets_per_task}L, {_BLOCK_WEIGHT} div weight + 1)"
    block_id = F.expr(
        f"xxhash64(weight, monotonically_increasing_id() div {capacity_sql})"
    )
    return materialize(
        sorted_sets.withColumn("block", block_id).drop("weight", "commonest")
    )


def _id_sort_key() -> Column:
    """Return a sort key that orders rows by id, with nulls last."""
    return F.struct(
        F.isnull("key.doc_id").alias("unnamed"),
        F.col("key.doc_id").alias("doc_id"),
        F.col("key"),
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return deduplicate_within_rows(*TokenizedTexts.of(texts).shingles(shingle_words))


def _build_set_structs(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles, offsets = _build_shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    return to_struct_array(
        digest=digests, shingles=to_list_array(shingles.view(np.int64), offsets)
    )


def _screen_candidates(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and a ``suspect`` flag for rows that may have a match.

    A set cannot match if its base prefix contains only shingles that no other row has. Finding that many
    unique shingles within one hash range is enough to prove this, so only that range is shuffled.
    Most of a corpus is filtered out here; the remaining rows go on to the full join.
    """
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(_MIN_SCREEN_BUCKETS, 4 * n_tasks, n_bytes // _TEXT_BYTES_PER_BUCKET)
    max_hash = np.uint64(min(2**64 - 1, int(2**64 * (1 - threshold) * Fraction(5, 3))))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SCREEN_BATCH_BYTES):
            yield _build_screening_blocks(batch, shingle_words, max_hash, n_buckets)

    rows = docs.select(
        row_key().alias("key"), F.xxhash64(row_key()).alias("owner"), "text"
    )
    blocks = rows.mapInArrow(build_blocks, _BLOCK_SCHEMA).repartition(n_tasks, "bucket")
    partial_counts = materialize(
        blocks.groupBy("bucket").applyInArrow(_aggregate_bucket, _SHINGLE_COUNTS_SCHEMA)
    )
    # Rows with the same key hash (owner) have no separate counts, so they remain candidates.
    totals = partial_counts.groupBy("owner").agg(
        F.sum("alone").alias("alone"), F.count("key").alias("n_rows")
    )
    numerator, denominator = threshold.as_integer_ratio()
    candidate_sql = f"n_shingles > 0 AND (n_rows > 1 OR {denominator} * (n_shingles - alone) >= {numerator} * n_shingles) AS suspect"
    rows_with_totals = join_lookup_table(
        partial_counts.filter("key IS NOT NULL").drop("alone"), totals, "owner"
    )
    return materialize(rows_with_totals.selectExpr("key", "n_shingles", candidate_sql))


_SHINGLE_COUNTS_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, owner bigint, n_shingles bigint, alone bigint"
_BLOCK_SCHEMA = (
    f"bucket bigint, rows array<struct<{_SHINGLE_COUNTS_SCHEMA}>>, "
    "alone array<bigint>, owners array<bigint>, repeated array<bigint>"
)


def _build_screening_blocks(
    batch: pa.RecordBatch, shingle_words: int, max_hash: np.uint64, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a batch's rows and its unique (``alone``) and ``repeated`` shingles into one row per bucket.

    A repeated shingle is emitted once per batch, so frequent shingles do not skew their bucket.
    """
    shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
    in_range = shingles <= max_hash
    shingles = shingles[in_range].view(np.int64)
    row_indices = offsets_to_row_indices(offsets)[in_range]
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_singleton = counts[inverse] == 1
    key_hashes = batch["owner"].to_numpy()
    n_singletons = np.bincount(row_indices[is_singleton], minlength=len(batch))
    row_stats = to_struct_array(
        key=batch["key"],
        owner=key_hashes,
        n_shingles=np.diff(offsets),
        alone=n_singletons,
    )

    singletons = shingles[is_singleton]
    repeated = distinct[counts > 1]
    used_buckets = np.unique(np.concatenate((key_hashes, distinct)) % n_buckets)

    def bucketize(
        hashes: np.ndarray, *columns: np.ndarray | pa.Array
    ) -> list[pa.Array]:
        buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
        sort_indices = np.argsort(buckets, kind="stable")
        bounds = np.searchsorted(
            buckets[sort_indices], np.append(used_buckets, n_buckets)
        )
        return [to_list_array(column.take(sort_indices), bounds) for column in columns]

    list_columns = [
        *bucketize(key_hashes, row_stats),
        *bucketize(singletons, singletons, key_hashes[row_indices[is_singleton]]),
        *bucketize(repeated, repeated),
    ]
    return pa.record_batch(
        [used_buckets, *list_columns], ["bucket", "rows", "alone", "owners", "repeated"]
    )


def _aggregate_bucket(blocks: pa.Table) -> pa.Table:
    """Return the bucket's rows, plus a negative ``alone`` correction per owner for shingles also in other batches."""
    rows, singletons, key_hashes, repeated = (
        blocks[name].combine_chunks().flatten()
        for name in ("rows", "alone", "owners", "repeated")
    )
    shingles = np.concatenate((singletons.to_numpy(), repeated.to_numpy()))
    sort_indices = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[sort_indices])
    shared_indices = sort_indices[
        ~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])
    ]
    affected_keys, n_shared = np.unique(
        key_hashes.to_numpy()[shared_indices[shared_indices < len(singletons)]],
        return_counts=True,
    )
    row_stats = pa.Table.from_struct_array(rows)
    return pa.concat_tables(
        [row_stats, pa.table({"owner": affected_keys, "alone": -n_shared})],
        promote_options="default",
    )
