"""Exact top-k overlap search: for each probe, find the items that appear in most of its posting lists.

The typical use case is mutual friends. The probe is a user, the lists are the followers of each of their
friends, and the top items are the users found in most of those lists. A naive join would pair all
followers of a celebrity with each other. This module implements the MaxScore algorithm (Turtle and
Flood, 1995) as a series of joins:

1. Short and medium lists are scanned in full, which is cheaper than a lookup in each. The resulting
   candidates are looked up in the probe's long lists, giving exact scores and a threshold (``bar``):
   the score and item at rank ``k``.
2. All remaining items appear only in long lists. With those sorted by ascending length, an item that first
   appears in the ``i``-th of ``m`` scores at most ``m - i + 1``, the list's upper bound (``ceiling``). A list
   whose upper bound cannot beat the threshold is closed: it is used only for lookups and never scanned.
3. The ``open`` lists are scanned in item order, in geometrically growing slices, and the threshold is updated
   after each pass. Ties go to the smaller item, so a list also closes once it can at best lose a tie. When the
   open lists are too small to justify another pass, they are scanned to the end.

The result matches the naive join, but usually only a prefix of a celebrity's list is scanned. Lookups in it
need no join either: the longest lists (``hubs``) get one bit each, and every item carries a membership bitmask.
Probes are processed in blocks, so a list is shuffled once per block that reads it rather than once per probe.
Items get order-preserving integer IDs for the search, so lists can be delta-encoded in a few bytes per entry.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from postloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    SaltedRows,
    broadcast_if_few_rows,
)
from postloom.operators.packing import packed_lists
from postloom.operators.ranking import (
    write_with_row_numbers,
    top_counts,
    top_k_per_group,
    with_position,
)
from postloom.operators.tallies import count_candidates, count_block_candidates
from postloom.session import default_settings, get_shuffle_partitions
from postloom.storage.scratch import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    materialize,
    materialize_and_measure,
    materialize_partitioned,
)

SHORT_LIST_LENGTH = 256
# The hub bitmask is stored in a 64-bit long.
MAX_HUBS = 64
_SLICE_GROWTH_FACTOR = 8
# Non-hub lists up to this multiple of the short list length are scanned in full.
_MEDIUM_LIST_FACTOR = 32
MEDIUM_LIST_LENGTH = _MEDIUM_LIST_FACTOR * SHORT_LIST_LENGTH
# Approximate limits on the total entries and lists read by the probes of one block.
_ENTRIES_PER_BLOCK = 16_000_000
_LISTS_PER_BLOCK = 250_000
# A probe that reads more than this many shards' worth of entries has its lists split, so no task holds them all.
_MAX_SHARDS_IN_BLOCK = 4
# A probe that scans and looks up more entries than this is sharded across several tasks.
_ENTRIES_PER_SHARD = 500_000
_SHARDS_PER_TASK = 4
# The fixed overhead of a pass is roughly the cost of self-joining this many short lists in every task.
_PASS_COST_IN_LISTS = 8
# Per-probe state in a pass: score threshold, closed hub bitmask, number of other closed lists, and shard count.
_PROBE_COLUMNS = ("probe", "bar", "closed_hubs", "n_closed", "n_shards")
_CLOSED_LIST_AGGS = {
    "closed_hubs": "bit_or(if(open, 0L, bit))",
    "n_closed": "count_if(NOT open AND bit = 0)",
}


class OverlapIndex:
    """Reusable inverted index for top-k overlap searches, built from distinct (key, item) rows.

    Non-hub lists up to length ``middling`` are scanned in full; it defaults to a multiple of ``short_list``.
    Set ``numbered`` if the items are already non-negative integers, which skips all ID mapping joins.
    Otherwise, passing ``names``, a single-column DataFrame containing at least all items, saves a scan of the entries.
    """

    def __init__(
        self,
        entries: DataFrame,
        short_list: int = SHORT_LIST_LENGTH,
        max_hubs: int = MAX_HUBS,
        middling: int | None = None,
        numbered: bool = False,
        names: DataFrame | None = None,
    ):
        if short_list < 1 or not 0 <= max_hubs <= MAX_HUBS:
            raise ValueError(
                f"short_list must be at least 1, and max_hubs from 0 to {MAX_HUBS}"
            )
        self.short_list = short_list
        self.numbered = numbered
        with default_settings(entries.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
            self.entries = materialize(entries.toDF("key", "item"))
            self._prepare(
                max_hubs,
                _MEDIUM_LIST_FACTOR * short_list if middling is None else middling,
                names,
            )

    def _prepare(self, max_hubs: int, middling: int, names: DataFrame | None) -> None:
        lengths = materialize(
            self.entries.groupBy("key").agg(F.count("*").alias("length"))
        )
        top_lists = top_counts(
            lengths.filter(f"length > {self.short_list:d}"),
            "key",
            "length",
            max_hubs + 1,
        ).collect()
        self.longest = top_lists[0].length if top_lists else self.short_list
        self.needs_lookups = (
            len(top_lists) > max_hubs and top_lists[-1].length > middling
        )
        hubs = [row.key for row in top_lists[:max_hubs]]
        is_long = F.expr(f"bit != 0 OR length > {middling:d}")
        self.lengths = lengths.withColumn("bit", _hub_bit(hubs)).withColumn(
            "open", ~is_long
        )
        entries = _with_hub_mask(self.entries, hubs) if self.numbered else self.entries
        long_entries = entries.limit(0)
        short_entries = entries
        if top_lists:
            long_keys, metrics = materialize_and_measure(
                self.lengths.filter("NOT open").select("key"), n=F.count("*")
            )
            long_keys = broadcast_if_few_rows(long_keys, metrics["n"])
            long_entries, short_entries = (
                entries.join(long_keys, "key", how)
                for how in ("left_semi", "left_anti")
            )
        if not self.numbered:
            if names is not None:
                # All hubs are long lists, so short lists cannot affect an item's hub bitmask.
                long_entries = materialize(long_entries)
                entries = long_entries.unionByName(
                    names.toDF("item"), allowMissingColumns=True
                )
            self.items = _assign_item_ids(entries, hubs)
            long_entries = self._with_numbers(long_entries)
            short_entries = self._with_numbers(short_entries)
        self.long_entries = (
            materialize(with_position(long_entries, "key", "item"))
            if top_lists
            else None
        )
        self.short_lists = materialize(_collect_posting_lists(short_entries))

    def _with_numbers(self, entries: DataFrame) -> DataFrame:
        return entries.toDF("key", "name").join(self.items, "name").drop("name")

    def top(
        self,
        probes: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        share: float = 1.0,
    ) -> DataFrame:
        """Return ``probe``, ``item``, ``score`` and ``rank`` for each probe's top ``k`` items.

        ``probes`` holds distinct (probe, key) rows, and ``excluded`` holds (probe, item) pairs to leave out.
        With ``share`` below 1, a probe's search stops early once its scores provably sum to that fraction
        of the best possible total. The returned scores are still exact, but a better item may be missed.
        """
        with default_settings(probes.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
            if self.numbered:
                return self._search(
                    probes,
                    k,
                    None if excluded is None else excluded.toDF("probe", "item"),
                    share,
                )
            if excluded is not None:
                excluded = materialize(
                    excluded.toDF("probe", "name")
                    .join(self.items, "name")
                    .select("probe", "item")
                )
            top_items = self._search(probes, k, excluded, share)
        return top_items.join(self.items, "item").selectExpr(
            "probe", "name AS item", "score", "rank"
        )

    def _search(
        self, probes: DataFrame, k: int, excluded: DataFrame | None, share: float
    ) -> DataFrame:
        """Run the ``top`` search on integer item IDs."""
        lists = materialize_partitioned(
            probes.toDF("probe", "key").join(self.lengths, "key"), "open"
        )
        closed_aggs = (
            F.expr(agg_sql).alias(name) for name, agg_sql in _CLOSED_LIST_AGGS.items()
        )
        open_aggs = map(
            F.expr,
            (
                "0 AS bar",
                "sum(if(open, length, 0)) AS to_read",
                "count_if(open) AS n_open",
            ),
        )
        probe_stats, metrics = materialize_and_measure(
            lists.groupBy("probe")
            .agg(*open_aggs, *closed_aggs)
            .withColumn("n_shards", self._n_shards(F.col("to_read"))),
            work=self._workload(F.col("to_read")),
        )
        reads = lists.filter("open").withColumns(
            {"done": self._no_item(), "until": self._no_item()}
        )
        counts = _count_overlaps(
            reads, self.short_lists, probe_stats, metrics["work"], excluded, k
        )
        scores = self._add_closed_lists(
            counts, lists.filter("NOT open").join(probe_stats, "probe")
        )
        if self.long_entries is None:
            return materialize(_get_top_items(scores, k))
        # Partition by ``settled`` so that the passes over the long lists neither read nor shuffle final results.
        ranked = materialize_partitioned(
            _with_settled_flag(_get_top_items(scores, k), probe_stats, k), "settled"
        )
        unsettled = ranked.filter("NOT settled").selectExpr("probe AS unsettled")
        pending = lists.filter("NOT open").join(
            unsettled, F.expr("probe <=> unsettled"), "left_semi"
        )
        matches = ranked.filter("item IS NOT NULL")
        top_items = self._read_long_lists(
            pending, matches.filter("NOT settled").drop("settled"), excluded, k, share
        )
        return top_items.unionByName(matches.filter("settled").drop("settled"))

    def _no_item(self) -> Column:
        return F.lit(None).cast(self.short_lists.schema["item"].dataType.elementType)

    def _n_shards(self, to_read: Column) -> Column:
        """Estimate a probe's shard count, assuming each scanned entry needs a lookup in every closed list."""
        required = (
            F.floor(
                to_read
                / _ENTRIES_PER_SHARD
                * F.expr("n_closed + bit_count(closed_hubs) + 1")
            )
            + 1
        )
        return F.least(
            required,
            F.lit(_SHARDS_PER_TASK * get_shuffle_partitions(self.entries.sparkSession)),
        )

    def _workload(self, to_read: Column) -> Column:
        """Build an aggregate that counts active, sharded and heavy probes and estimates the blocks they need."""
        n_lists = F.sum(F.when(to_read > 0, F.col("n_open")))
        return F.struct(
            F.count_if(to_read > 0).alias("n_probes"),
            F.count_if(self._n_shards(to_read) > 1).alias("n_spread"),
            F.count_if(_is_heavy_probe(to_read)).alias("n_heavy"),
            F.greatest(
                F.sum(to_read) / _ENTRIES_PER_BLOCK, n_lists / _LISTS_PER_BLOCK
            ).alias("n_blocks"),
        )

    def _read_long_lists(
        self,
        lists: DataFrame,
        top_items: DataFrame,
        excluded: DataFrame | None,
        k: int,
        share: float,
    ) -> DataFrame:
        """Refine ``top_items`` by scanning long lists in slices. A probe is finalized once all its lists are closed."""
        longest_first = Window.partitionBy("probe").orderBy(F.desc("length"), "key")
        null_item = self._no_item()
        pending = lists.withColumns(
            {"ceiling": F.row_number().over(longest_first), "done": null_item}
        )
        settled_dfs, depth = [], self.short_list
        pass_cost = (
            _PASS_COST_IN_LISTS
            * self.short_list**2
            * get_shuffle_partitions(lists.sparkSession)
        )
        while True:
            slices, metrics = materialize_and_measure(
                self._next_slices(pending, top_items, k, depth, share),
                in_full=F.expr("sum(if(open, length, 0))"),
                work=self._workload(F.expr("if(ceiling = 1, to_read, 0)")),
                work_in_full=self._workload(F.expr("if(ceiling = 1, in_full, 0)")),
            )
            if not metrics["in_full"]:
                break
            work = metrics["work"]
            if metrics["in_full"] <= pass_cost:
                full_scan = {
                    "until": null_item,
                    "to_read": F.col("in_full"),
                    "n_shards": self._n_shards(F.col("in_full")),
                }
                slices = slices.withColumns(full_scan)
                depth = self.longest
                work = metrics["work_in_full"]
            probe_stats = slices.filter("ceiling = 1").select(
                *_PROBE_COLUMNS, "to_read"
            )
            settled_dfs.append(top_items.join(probe_stats, "probe", "left_anti"))
            counts = _count_overlaps(
                slices.filter("open"),
                self._chunks(depth),
                probe_stats,
                work,
                excluded,
                k,
            )
            scores = self._add_closed_lists(counts, slices.filter("NOT open"))
            # An item that is also in a short list either has its full score in ``top_items`` or was already pruned.
            candidates = (
                top_items.join(probe_stats, "probe", "left_semi")
                .drop("rank")
                .unionByName(scores)
                .repartition("probe")
            )
            top_items = materialize(
                _get_top_items(
                    candidates.groupBy("probe", "item").agg(
                        F.max("score").alias("score")
                    ),
                    k,
                )
            )
            if depth >= self.longest:
                break
            unfinished = slices.filter("until IS NOT NULL")
            pending = unfinished.selectExpr(
                "probe", "key", "length", "bit", "ceiling", "until AS done"
            )
            depth *= _SLICE_GROWTH_FACTOR
        return reduce(DataFrame.unionByName, settled_dfs, top_items)

    def _next_slices(
        self, pending: DataFrame, top_items: DataFrame, k: int, depth: int, share: float
    ) -> DataFrame:
        """Return the long lists of probes that still have an ``open`` list, with the next range to scan.

        Earlier passes scanned up to item ``done``. All open lists of a probe are now scanned up to the same
        item, ``until``, so that their counts are complete. ``until`` is null if they can be scanned to the end.
        """
        if share < 1:
            pending = pending.join(
                _find_approx_settled_probes(pending, top_items, k, share),
                "probe",
                "left_anti",
            )
        thresholds = top_items.filter(f"rank = {k:d}").selectExpr(
            "probe", "score AS bar", "item AS bar_item"
        )
        slice_ends = self.long_entries.filter(f"position = {depth:d}").selectExpr(
            "key", "item AS stop"
        )
        probe_window = Window.partitionBy("probe")
        return (
            pending.join(slice_ends, "key", "left")
            .join(thresholds, "probe", "left")
            .fillna({"bar": 0})
            .withColumn(
                "open",
                F.expr(
                    "ceiling > bar OR (ceiling = bar AND (done IS NULL OR done < bar_item))"
                ),
            )
            .withColumns(
                {
                    "until": F.min(
                        F.expr(f"if(open AND length > {depth:d}, stop, NULL)")
                    ).over(probe_window),
                    **{
                        name: F.expr(agg_sql).over(probe_window)
                        for name, agg_sql in _CLOSED_LIST_AGGS.items()
                    },
                    "to_read": F.sum(
                        F.expr(f"if(open, least(length, {depth:d}), 0)")
                    ).over(probe_window),
                    "n_open": F.count_if("open").over(probe_window),
                    "in_full": F.sum(F.expr("if(open, length, 0)")).over(probe_window),
                }
            )
            .filter("to_read > 0")
            .withColumn("n_shards", self._n_shards(F.col("to_read")))
            .drop("stop", "bar_item")
        )

    def _chunks(self, depth: int) -> DataFrame:
        """Return the first ``depth`` entries of each long list, in chunks no larger than a short list."""
        chunk_id = F.expr(f"(position - 1) div {self.short_list:d}")
        return _collect_posting_lists(
            self.long_entries.filter(f"position <= {depth:d}").withColumn(
                "chunk", chunk_id
            ),
            "chunk",
        )

    def _add_closed_lists(
        self, counts: DataFrame, closed_lists: DataFrame
    ) -> DataFrame:
        """Compute the final ``score`` by adding matches in closed non-hub lists to the partial counts."""
        if not self.needs_lookups:
            return counts.selectExpr("probe", "item", "count AS score")
        replicated = closed_lists.filter("bit = 0").selectExpr(
            "probe", "key", "explode(sequence(0L, n_shards - 1)) shard"
        )
        return (
            counts.join(replicated, ["probe", "shard"], "left")
            .join(self.long_entries, ["key", "item"], "left")
            .groupBy("probe", "shard", "item", "count")
            .agg(F.count("position").alias("looked_up"))
            .selectExpr("probe", "item", "count + looked_up AS score")
        )


def _assign_item_ids(entries: DataFrame, hubs: list) -> DataFrame:
    """Map each original item (``name``) to an order-preserving integer ID (``item``) and its ``hubs`` bitmask."""
    names = entries.groupBy(F.col("item").alias("name")).agg(
        F.bit_or(_hub_bit(hubs)).alias("hubs")
    )
    return write_with_row_numbers(names, "name", "item")


def _with_hub_mask(entries: DataFrame, hubs: list) -> DataFrame:
    """Add each item's ``hubs`` bitmask to the entries. The join's lookup side holds only items that are in a hub."""
    if not hubs:
        return entries.withColumn("hubs", F.expr("0L"))
    masks = (
        entries.filter(F.col("key").isin(hubs))
        .groupBy("item")
        .agg(F.bit_or(_hub_bit(hubs)).alias("hubs"))
    )
    masks, metrics = materialize_and_measure(masks, n=F.count("*"))
    return entries.join(
        broadcast_if_few_rows(masks, metrics["n"]), "item", "left"
    ).fillna({"hubs": 0})


def _collect_posting_lists(entries: DataFrame, *chunk_cols: str) -> DataFrame:
    """Return one row per ``key``, or per chunk of a key, with ``item`` and ``hubs`` arrays sorted by item."""
    sorted_entries = F.expr("sort_array(collect_list(struct(item, hubs))) AS entries")
    # Repartition first to avoid partial aggregation before the shuffle, which saves nothing here.
    lists = (
        entries.repartition("key", *chunk_cols)
        .groupBy("key", *chunk_cols)
        .agg(sorted_entries)
    )
    return lists.select("key", "entries.item", "entries.hubs")


def _hub_bit(hubs: list) -> Column:
    """Return the bit flag for the position of ``key`` in ``hubs``, or 0 if it is not a hub."""
    if not hubs:
        return F.expr("0L")
    position = F.array_position(F.lit(hubs), F.col("key")).cast("int")
    return F.when(
        position > 0, F.call_function("shiftleft", F.expr("1L"), position - 1)
    ).otherwise(0)


def _with_settled_flag(
    top_items: DataFrame, probe_stats: DataFrame, k: int
) -> DataFrame:
    """Flag probes as ``settled`` if no unseen item can reach their threshold. Probes with no items get a null item."""
    threshold = F.max(F.expr(f"if(rank = {k:d}, score, 0)")).over(
        Window.partitionBy("probe")
    )
    upper_bounds = probe_stats.selectExpr(
        "probe", "n_closed + bit_count(closed_hubs) AS ceiling"
    )
    joined = top_items.withColumn("bar", threshold).join(upper_bounds, "probe", "full")
    return joined.selectExpr(
        *top_items.columns, "(ceiling < greatest(bar, 1)) IS TRUE AS settled"
    )


def _find_approx_settled_probes(
    pending: DataFrame, top_items: DataFrame, k: int, share: float
) -> DataFrame:
    """Return probes whose total score is at least ``share`` of its upper bound (``k`` unseen items in every list)."""
    upper_bounds = pending.groupBy("probe").agg(F.max("ceiling").alias("ceiling"))
    max_sum = f"sum(greatest(score, ceiling)) + ({k:d} - count(*)) * max(ceiling)"
    ratios = (
        top_items.join(upper_bounds, "probe")
        .groupBy("probe")
        .agg(F.expr(f"sum(score) / ({max_sum})").alias("share"))
    )
    return ratios.filter(F.col("share") >= share).select("probe")


def _is_heavy_probe(to_read: Column) -> Column:
    return to_read > _MAX_SHARDS_IN_BLOCK * _ENTRIES_PER_SHARD


def _count_overlaps(
    reads: DataFrame,
    lists: DataFrame,
    probe_stats: DataFrame,
    work: Row,
    excluded: DataFrame | None,
    k: int,
) -> DataFrame:
    """Count each probe's open lists and closed hubs containing each ``item``, pruning items that cannot make the top k.

    Each row of ``reads`` requests the entries of ``lists`` for a ``key`` in the range (``done``, ``until``].
    ``work`` holds the workload metrics collected while ``probe_stats`` was materialized.
    """
    reads = reads.select("probe", "key", "done", "until")
    probe_stats = probe_stats.filter("to_read > 0")
    probe_stats = probe_stats.withColumn("is_heavy", _is_heavy_probe(F.col("to_read")))
    n_probes, n_sharded, n_heavy, n_blocks = work
    n_blocks = max(
        math.ceil(n_blocks or 0), reads.sparkSession.sparkContext.defaultParallelism
    )
    if excluded is not None and n_probes <= MAX_BROADCAST_ROWS:
        excluded = excluded.join(
            F.broadcast(probe_stats.select("probe")), "probe", "left_semi"
        )
    spread = probe_stats.filter("n_shards > 1").selectExpr(
        "probe", "if(is_heavy, 0, n_shards) AS n_copies"
    )
    spread = broadcast_if_few_rows(spread, n_sharded) if n_sharded else None
    counts = _count_overlaps_in_blocks(
        reads, lists, probe_stats, excluded, spread, k, n_blocks
    )
    if not n_heavy:
        return counts
    heavy_probes = broadcast_if_few_rows(probe_stats.filter("is_heavy"), n_heavy)
    in_range = (
        "(done IS NULL OR entry.item > done) AND (until IS NULL OR entry.item <= until)"
    )
    postings = SaltedRows(reads.join(heavy_probes, "probe"), "key", "probe").expand(
        lists
    )
    postings = postings.withColumn(
        "entries", F.expr(f"filter(arrays_zip(item, hubs), entry -> {in_range})")
    )
    return counts.union(
        _count_heavy_probe_overlaps(postings, heavy_probes, excluded, k)
    )


def _count_overlaps_in_blocks(
    reads: DataFrame,
    lists: DataFrame,
    probe_stats: DataFrame,
    excluded: DataFrame | None,
    spread: DataFrame | None,
    k: int,
    n_blocks: int,
) -> DataFrame:
    """Count overlaps per block. Hashing (probe, shard) co-locates reads, exclusions and stats without a join.

    ``spread`` lists the probes whose rows are replicated to ``n_copies`` shards instead of one.
    """

    def assign_blocks(df: DataFrame) -> DataFrame:
        shard = F.expr("0L")
        if spread is not None:
            df = df.join(spread, "probe", "left").filter("n_copies IS DISTINCT FROM 0")
            shard = F.expr("explode(sequence(0L, nvl(n_copies, 1) - 1))")
        block = F.pmod(F.xxhash64("probe", "shard"), F.lit(n_blocks)).cast("int")
        return df.withColumn("shard", shard).withColumn("block", block).drop("n_copies")

    exclusions = (
        reads.selectExpr("probe", "done AS item").limit(0)
        if excluded is None
        else excluded
    )
    totals = probe_stats.select("probe", F.struct(*_PROBE_COLUMNS[1:]).alias("totals"))
    requests = reads.unionByName(exclusions.toDF("probe", "veto"), True).unionByName(
        totals, True
    )
    key_blocks = (
        assign_blocks(reads)
        .selectExpr("key", "block AS reader")
        .repartition("key")
        .distinct()
    )
    packed = lists.mapInArrow(
        packed_lists,
        lists.selectExpr("key", "binary(NULL) gaps", "binary(NULL) hubs").schema,
    )
    block_lists = packed.join(key_blocks.hint("merge"), "key")
    grouped = (
        df.repartitionById(n_blocks, block_col).groupBy(block_col)
        for df, block_col in (
            (assign_blocks(requests), "block"),
            (block_lists, "reader"),
        )
    )
    schema = reads.selectExpr(
        "probe", "0L AS shard", "done AS item", "0L AS count"
    ).schema
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(
            lambda left, right: count_block_candidates(left, right, k), schema
        )
    )


def _count_heavy_probe_overlaps(
    postings: DataFrame, probe_stats: DataFrame, excluded: DataFrame | None, k: int
) -> DataFrame:
    """Count overlaps for probes too large for a block. Each row of ``postings`` holds the entries of one list.

    For probes with several shards, the lists are exploded before the shuffle so that each item goes to one ``shard``.
    """
    split_entries = F.explode(
        F.expr(
            "if(n_shards = 1, array(entries), transform(entries, entry -> array(entry)))"
        )
    )
    records = postings.select(
        *_PROBE_COLUMNS, split_entries.alias("entries"), F.lit(False).alias("vetoed")
    )
    if excluded is not None:
        # Union the exclusions into the same shuffle; an anti join would need a second one.
        exclusions = excluded.join(probe_stats, "probe")
        records = records.union(
            exclusions.selectExpr(
                *_PROBE_COLUMNS, "array(struct(item, 0L AS hubs))", "true"
            )
        )
    records = records.withColumn(
        "shard", F.expr("pmod(xxhash64(get(entries, 0).item), n_shards)")
    )
    schema = records.selectExpr(
        "probe", "shard", "get(entries, 0).item AS item", "0L AS count"
    ).schema
    return (
        records.repartition(
            get_shuffle_partitions(postings.sparkSession), "probe", "shard"
        )
        .sortWithinPartitions("probe", "shard")
        .mapInArrow(lambda batches: count_candidates(batches, k), schema)
    )


def _get_top_items(scores: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(scores, ["probe"], [F.desc("score"), "item"], k)
