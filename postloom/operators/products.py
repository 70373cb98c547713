"""Exact top-k inner product search over sparse vectors, without materializing a row per (probe, item) pair.

A naive join on the key would pair every probe with all items that share any of its keys. Instead, items are split
into shards of bounded size, and each task scores a block of probes against one shard and emits only their top k.

For large item sets, a probe is first scored against the head of each key's posting list: its highest-weight items.
If weights decay quickly, few candidates remain, and lookups complete their scores at a cost independent of item count.

The remaining probes are scored against a subset of the shards. The top items of each key give a threshold (``bar``)
that ``k`` items are guaranteed to reach. Common keys are then pruned as long as they alone cannot reach that threshold
(Turtle and Flood, 1995; Bayardo, Ma and Srikant, 2007), and only shards with enough weight on the other keys are read.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.operators.heads import select_top_k_candidates
from postloom.operators.joins import (
    SaltedRows,
    broadcast_if_few_rows,
    join_lookup_table,
)
from postloom.operators.ranking import top_k_per_group
from postloom.session import (
    default_settings,
    measured_broadcasts,
    get_shuffle_partitions,
)
from postloom.storage.scratch import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    materialize,
    materialize_and_measure,
)

SHARD_ENTRIES = 1 << 18
_BLOCK_ENTRIES = 1 << 16
_PRODUCTS_AT_ONCE = 1 << 19
# List head sizes to try in order, and the approximate limit on products computed per block of probes.
_HEAD_DEPTHS = (32, 128, 512)
_HEAD_PRODUCTS_PER_BLOCK = 1 << 24
# If the items fill less than this fraction of a shard, computing all products is cheaper than trying the list heads.
_HEADS_FROM_SHARDS = 0.25
# Scores are rounded so that summation order cannot decide a tie. Bounds include a tolerance for the rounding.
_ROUNDING_DIGITS = 9
_SCORE_TOLERANCE = 1e-8


def find_top_dot_products(
    probes: DataFrame, items: DataFrame, k: int, shard_entries: int = SHARD_ENTRIES
) -> DataFrame:
    """Return ``probe``, ``item``, ``score`` and ``rank`` for the top ``k`` items that share a key with each probe.

    Both inputs hold (id, key, weight) rows, unique by id and key, with positive weights. Ties go to the smaller item.
    """
    spark = probes.sparkSession
    with default_settings(spark, EAGER_SHUFFLE_CLEANUP_CONF):
        probes, probe_metrics = materialize_and_measure(
            probes.toDF("probe", "key", "weight"), n=F.count("*")
        )
        items, item_metrics = materialize_and_measure(
            items.toDF("item", "key", "held"), n=F.count("*")
        )
        n_shards = item_metrics["n"] // shard_entries + 1
        score_dfs = []
        for depth in _HEAD_DEPTHS:
            if (
                item_metrics["n"] > shard_entries * _HEADS_FROM_SHARDS
                and probe_metrics["n"]
                and k <= depth < shard_entries
            ):
                with measured_broadcasts(spark):
                    settled, unsettled = _score_by_list_heads(
                        probes, probe_metrics["n"], items, k, depth
                    )
                    probes, probe_metrics = materialize_and_measure(
                        probes.join(unsettled, "probe", "left_semi"), n=F.count("*")
                    )
                score_dfs.append(settled)
        if probe_metrics["n"] or not score_dfs:
            score_dfs.append(_score_by_shards(probes, items, k, n_shards))
    return top_k_per_group(
        reduce(DataFrame.union, score_dfs), ["probe"], [F.desc("score"), "item"], k
    )


def _score_by_list_heads(
    probes: DataFrame, n_entries: int, items: DataFrame, k: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Score probes against each key's top ``depth`` items. Return the final results and the unresolved probes."""
    top_postings = top_k_per_group(items, ["key"], [F.desc("held"), "item"], depth + 1)
    heads = top_postings.groupBy("key").agg(
        F.expr(
            f"collect_list(struct(item, held)) FILTER (WHERE rank <= {depth:d}) AS head"
        ),
        F.expr(f"double(max(if(rank > {depth:d}, held, 0))) AS tail"),
    )
    n_tasks = probes.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_entries * depth // _HEAD_PRODUCTS_PER_BLOCK + 1, n_tasks)
    block_probes = probes.withColumn("block", F.pmod(F.hash("probe"), F.lit(n_blocks)))
    block_heads = heads.join(
        block_probes.selectExpr("key", "block AS reader").distinct().hint("merge"),
        "key",
    )
    grouped = (
        df.repartitionById(n_blocks, block_col).groupBy(block_col)
        for df, block_col in (
            (block_probes.withColumn("weight", F.expr("double(weight)")), "block"),
            (
                block_heads.select("reader", "key", "head.item", "head.held", "tail"),
                "reader",
            ),
        )
    )
    schema = StructType(
        [probes.schema["probe"], items.schema["item"], probes.schema["key"]]
    ).add("weight", "double")
    cogrouped = next(grouped).cogroup(next(grouped))
    candidates = cogrouped.applyInArrow(
        lambda left, right: select_top_k_candidates(
            left, right, k, depth, _SCORE_TOLERANCE
        ),
        schema,
    )
    candidates, metrics = materialize_and_measure(
        candidates, n_unsettled=F.count_if(F.isnull("item"))
    )
    partials = candidates.join(items, ["item", "key"]).selectExpr(
        "probe", "item", "weight * held AS weight"
    )
    partials = partials.union(
        candidates.filter("item IS NOT NULL AND key IS NULL").drop("key")
    ).repartition("probe")
    scores = partials.groupBy("probe", "item").agg(
        F.expr(
            f"rint(sum(weight) * 1e{_ROUNDING_DIGITS}) / 1e{_ROUNDING_DIGITS} AS score"
        )
    )
    top_items = materialize(
        top_k_per_group(scores, ["probe"], [F.desc("score"), "item"], k).drop("rank")
    )
    return top_items, broadcast_if_few_rows(
        candidates.filter("item IS NULL").select("probe"), metrics["n_unsettled"]
    )


def _score_by_shards(
    probes: DataFrame, items: DataFrame, k: int, n_shards: int
) -> DataFrame:
    """Return each probe's top ``k`` items from each of its candidate shards."""
    items = items.withColumn("shard", F.pmod(F.hash("item"), F.lit(n_shards)))
    if n_shards == 1:
        routed = probes.withColumn("shard", F.lit(0))
    else:
        routed = materialize(
            SaltedRows(probes, "probe", "key").join(
                materialize(hopeful_shards(probes, items, k))
            )
        )
    block_counts = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / _BLOCK_ENTRIES).alias("n_blocks")
    )
    routed = join_lookup_table(routed, block_counts, "shard").withColumn(
        "block", F.pmod(F.hash("probe"), "n_blocks")
    )
    requested_keys = materialize(routed.select("shard", "block", "key").distinct())
    grouped = (
        df.repartition(
            get_shuffle_partitions(probes.sparkSession), "shard", "block"
        ).groupBy("shard", "block")
        for df in (routed, items.join(requested_keys, ["shard", "key"]))
    )
    schema = StructType([probes.schema["probe"], items.schema["item"]]).add(
        "score", "double"
    )
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(_make_tile_search_fn(k), schema)
    )


def hopeful_shards(probes: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the (``probe``, ``shard``) pairs where the shard may contain one of the probe's top ``k`` items."""
    top_postings = materialize(
        top_k_per_group(items.drop("shard"), ["key"], [F.desc("held"), "item"], k).drop(
            "rank"
        )
    )
    lower_bounds = (
        probes.join(top_postings, "key")
        .groupBy("probe", "item")
        .agg(F.expr("sum(weight * held)").alias("sure"))
    )
    thresholds = top_k_per_group(lower_bounds, ["probe"], [F.desc("sure")], k).filter(
        F.col("rank") == k
    )
    max_norm = (
        items.groupBy("item")
        .agg(F.expr("sqrt(sum(held * held))").alias("norm"))
        .agg(F.max("norm"))
        .first()[0]
    )
    max_weights = materialize(
        items.groupBy("key", "shard").agg(F.max("held").alias("peak"))
    )
    key_stats = max_weights.groupBy("key").agg(
        F.max("peak").alias("highest"), F.count("*").alias("n_shards")
    )

    prune_order = Window.partitionBy("probe").orderBy(
        F.expr("weight * highest / n_shards"), "key"
    )
    weight_bound, sum_squares = (
        F.sum(F.col("weight") * F.col(name)).over(prune_order)
        for name in ("highest", "weight")
    )
    key_bounds = materialize(
        join_lookup_table(
            join_lookup_table(probes, key_stats, "key"),
            thresholds.select("probe", "sure"),
            "probe",
            "left",
        )
        .withColumn("bar", F.coalesce("sure", F.lit(0.0)) - _SCORE_TOLERANCE)
        .withColumn("at_most", F.least(weight_bound, F.sqrt(sum_squares) * max_norm))
    )
    min_scores = key_bounds.groupBy("probe").agg(
        F.expr("max(bar) - max(if(at_most < bar, at_most, 0D))").alias("need")
    )
    shard_bounds = SaltedRows(
        key_bounds.filter("at_most >= bar"), "key", "probe"
    ).expand(max_weights)
    shard_bounds = shard_bounds.groupBy("probe", "shard").agg(
        F.expr("sum(weight * peak)").alias("offer")
    )
    return (
        join_lookup_table(shard_bounds, min_scores, "probe")
        .filter("offer >= need")
        .select("probe", "shard")
    )


def _make_tile_search_fn(k: int):
    """Build the per-tile search function as a closure, so it is pickled by value and executors need not import it."""

    def search_tile(probes: pa.Table, items: pa.Table) -> pa.Table:
        probes = probes.sort_by("probe")
        items = items.sort_by("key")
        probe_ids = pc.unique(probes["probe"])
        item_ids = pc.unique(items["item"]).sort()
        keys = pc.unique(items["key"])
        rows = pc.index_in(probes["probe"], probe_ids).to_numpy()
        columns = pc.index_in(items["item"], item_ids).to_numpy()
        probe_weights = probes["weight"].to_numpy()
        item_weights = items["held"].to_numpy()
        # Keys with no matching item map to an empty sentinel list at the end.
        key_idx = pc.index_in(probes["key"], keys).fill_null(len(keys)).to_numpy()
        sizes = np.bincount(
            pc.index_in(items["key"], keys).to_numpy(), minlength=len(keys) + 1
        )
        starts = (sizes.cumsum() - sizes)[key_idx]
        sizes = sizes[key_idx]
        chunk_ids = (np.bincount(rows, sizes).cumsum() // _PRODUCTS_AT_ONCE)[rows]

        top_cells, top_scores = [], []
        for chunk in np.split(
            np.arange(len(rows)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            lengths = sizes[chunk]
            entry_idx = np.arange(lengths.sum()) + np.repeat(
                starts[chunk] - lengths.cumsum() + lengths, lengths
            )
            cells = (
                np.repeat(rows[chunk].astype(np.int64) * len(item_ids), lengths)
                + columns[entry_idx]
            )
            cells, inverse = np.unique(cells, return_inverse=True)
            scores = (
                np.bincount(
                    inverse,
                    np.repeat(probe_weights[chunk], lengths) * item_weights[entry_idx],
                )
                .astype(float)
                .round(_ROUNDING_DIGITS)
            )
            row_starts = np.flatnonzero(
                np.diff(cells // max(len(item_ids), 1), prepend=-1)
            )
            for _ in range(k):
                row_max = np.repeat(
                    np.maximum.reduceat(scores, row_starts),
                    np.diff(row_starts, append=len(cells)),
                )
                max_idx = np.flatnonzero(scores == row_max)
                max_idx = max_idx[np.searchsorted(max_idx, row_starts)]
                max_idx = max_idx[scores[max_idx] >= 0]
                top_cells.append(cells[max_idx])
                top_scores.append(scores[max_idx])
                scores[max_idx] = -1
        rows, columns = np.divmod(np.concatenate(top_cells), max(len(item_ids), 1))
        scores = np.concatenate(top_scores)
        return pa.table(
            {
                "probe": probe_ids.take(rows),
                "item": item_ids.take(columns),
                "score": scores,
            }
        )

    return search_tile
