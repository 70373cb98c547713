"""Exact inner-product search over an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised to the nearest centroid in that half's codebook, and the pair of codes
identifies the vector's cell. A half's score is within ``|query half| * radius`` of its centroid's score, so
summing the two half bounds gives a bound for the cell. A heap yields cells in descending bound order, and
the search terminates once no remaining cell can change the results for any score window.

Cells are laid out contiguously across equal-sized shards, so a skewed cell spans several shards. A query is
routed only to shards that can overlap its score windows. Each shard is cogrouped with a bounded block of
queries to form a tile, in which nearby queries share one matrix product for each cell any of them visits.
Codebook quality affects only how much data is scanned, never the results.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import lengths_to_offsets, concat_ranges, to_struct_array
from postloom.llm.vectors import to_matrix
from postloom.operators.joins import join_lookup_table
from postloom.operators.ranking import top_k_per_group
from postloom.storage.scratch import materialize

SAMPLE_ROWS = 10_000
# Approximate maximum number of vector elements in a shard or a query block.
TILE_VALUES = 1 << 21
# The cell directory has at most MAX_CODES ** 2 entries and is held by the driver and every task.
MAX_CODES = 256
_ROWS_PER_CELL = 64
_LLOYD_STEPS = 8
_FIRST_READ, _LARGEST_READ = 64, 2_048
_QUERY_BATCH_SIZE = 64
# Pads every bound by far more than the floating-point rounding error of a score.
_SCORE_TOLERANCE = 1e-9
_RESULT_SCHEMA = "query_id bigint, window bigint, id bigint, score double"


class RangeQuery(NamedTuple):
    """A query for the top-scoring rows in each inclusive score window ``[lows[i], highs[i]]``."""

    id: int
    label: int
    vector: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class MultiIndex:
    """An index over ``rows`` with a unique integer ``id``, an integer ``label`` and a ``vector`` of ``width`` doubles.

    The codebooks are trained on at most ``sample_rows`` rows, sampled by the hash of their id.
    """

    def __init__(
        self,
        rows: DataFrame,
        width: int,
        sample_rows: int = SAMPLE_ROWS,
        tile_values: int = TILE_VALUES,
    ):
        spark, n_rows = rows.sparkSession, rows.count()
        # Prefilter to about twice the sample size so that each task does not return a full sample of its own.
        presampled_df = rows.filter(
            F.pmod(F.xxhash64("id"), F.lit(max(n_rows, 1))) < 2 * sample_rows
        )
        sample = to_matrix(
            presampled_df.orderBy(F.xxhash64("id"))
            .limit(sample_rows)
            .toArrow()["vector"],
            width,
        )
        self.codebooks = codebooks = Codebooks.fitted(
            sample, min(MAX_CODES, math.isqrt(n_rows // _ROWS_PER_CELL) + 1)
        )
        encode_udf = F.arrow_udf(
            lambda vectors: codebooks.encode(vectors),
            "cell bigint, left double, right double",
        )
        encoded_df = materialize(
            rows.select("*", encode_udf("vector").alias("code")).select(
                *rows.columns, "code.*"
            )
        )
        cell_stats = (
            encoded_df.groupBy("cell")
            .agg(F.count("*"), F.max("left"), F.max("right"))
            .toArrow()
            .sort_by("cell")
        )
        cell_ids, sizes, *radii = (column.to_numpy() for column in cell_stats.columns)

        self.block_rows = max(1, tile_values // max(width, 1))
        shard_rows = min(
            self.block_rows, n_rows // spark.sparkContext.defaultParallelism + 1
        )
        starts = lengths_to_offsets(sizes)[:-1]
        self.cells = _CellDirectory(
            cell_ids, radii, starts // shard_rows, (starts + sizes - 1) // shard_rows
        )
        cell_offsets = spark.createDataFrame(
            pa.table({"cell": cell_ids, "start": starts, "size": sizes})
        )
        shard = F.expr(f"(start + pmod(xxhash64(id), size)) div {shard_rows}")
        self.rows = encoded_df.join(F.broadcast(cell_offsets), "cell").select(
            *encoded_df.columns, shard.alias("shard")
        )

    def search(
        self, queries: DataFrame, k: int, same_label: bool, home_only: bool = False
    ) -> DataFrame:
        """Return the top ``k`` rows per query and score window, excluding the query's own id.

        ``queries`` has the fields of ``RangeQuery`` as columns. The output columns are ``query_id``, ``window``
        (zero-based), ``id``, ``score`` and ``rank``. ``same_label`` selects whether a row's label must match or
        differ from the query's. Ties are broken by the smaller id. ``home_only`` scans a single shard of the
        query's own cell; the result is approximate, but its scores are lower bounds for the exact search.
        """
        codebooks, cells = self.codebooks, self.cells

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch[start : start + _QUERY_BATCH_SIZE]
                    shards = [
                        cells.shards_for(query, codebooks, home_only)
                        for query in _parse_queries(chunk, codebooks)
                    ]
                    ids = np.repeat(chunk["id"].to_numpy(), list(map(len, shards)))
                    yield pa.record_batch({"id": ids, "shard": np.concatenate(shards)})

        def search_tile(rows: pa.Table, query_block: pa.Table) -> pa.Table:
            results = [(*np.zeros((3, 0), np.int64), np.zeros(0))]
            if len(rows) and len(query_block):
                tile_queries = list(_parse_queries(query_block, codebooks))
                for query, windows, ids, scores in IndexShard(rows, codebooks).search(
                    tile_queries, k, same_label
                ):
                    results.append((np.full(len(ids), query.id), windows, ids, scores))
            return pa.table(
                list(map(np.concatenate, zip(*results, strict=True))),
                ["query_id", "window", "id", "score"],
            )

        queries = materialize(queries.select(*RangeQuery._fields))
        routes = materialize(
            queries.mapInArrow(route_queries, "id bigint, shard bigint")
        )
        block_counts = materialize(
            routes.groupBy("shard").agg(
                F.ceil(F.count("*") / self.block_rows).alias("n_blocks")
            )
        )
        replicated_shards = self.rows.join(block_counts, "shard").withColumn(
            "block", F.expr("explode(sequence(0L, n_blocks - 1))")
        )
        routed_queries = join_lookup_table(routes, block_counts, "shard").join(
            queries, "id"
        )
        routed_queries = routed_queries.withColumn(
            "block", F.pmod(F.xxhash64("id"), "n_blocks")
        )
        tiles = replicated_shards.groupBy("shard", "block").cogroup(
            routed_queries.groupBy("shard", "block")
        )
        candidates_df = tiles.applyInArrow(search_tile, _RESULT_SCHEMA)
        return top_k_per_group(
            candidates_df, ["query_id", "window"], [F.desc("score"), "id"], k
        )


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized sets of centroids (``centres``), for the left and right halves of the dimensions."""

    centres: tuple[np.ndarray, ...]

    @classmethod
    def fitted(cls, sample: np.ndarray, size: int) -> Codebooks:
        """Run Lloyd's k-means on each half, initialised from the first rows of the sample."""
        codebooks = []
        for half in _split_halves(sample):
            centres = np.resize(half, (size, half.shape[1]))
            for _ in range(_LLOYD_STEPS):
                membership = (
                    _assign_nearest_centroids(half, centres) == np.arange(size)[:, None]
                )
                counts = membership.sum(axis=1, keepdims=True)
                centres = np.where(
                    counts > 0, membership @ half / np.maximum(counts, 1), centres
                )
            codebooks.append(centres)
        return cls(tuple(codebooks))

    @property
    def size(self) -> int:
        return len(self.centres[0])

    @property
    def width(self) -> int:
        return sum(centres.shape[1] for centres in self.centres)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = map(
            _assign_nearest_centroids, _split_halves(vectors), self.centres
        )
        return left * self.size + right

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's ``cell`` and the distances of its ``left`` and ``right`` halves to their centroids."""
        matrix = to_matrix(vectors, self.width)
        cells = self.cells_of(matrix)
        halves = zip(
            _split_halves(matrix), self.centres, divmod(cells, self.size), strict=True
        )
        left, right = (
            np.linalg.norm(half - centres[codes], axis=1)
            for half, centres, codes in halves
        )
        return to_struct_array(cell=cells, left=left, right=right)


@dataclass(frozen=True)
class _CellDirectory:
    """The sorted non-empty cells, with the ``radii`` of both halves and the shard range of each cell."""

    numbers: np.ndarray
    radii: list[np.ndarray]
    first_shards: np.ndarray
    last_shards: np.ndarray

    def shards_for(
        self, query: RangeQuery, codebooks: Codebooks, home_only: bool
    ) -> np.ndarray:
        n_shards = self.last_shards - self.first_shards + 1
        if home_only:
            cell_index = np.searchsorted(
                self.numbers[:-1], codebooks.cells_of(query.vector[None])
            )
            return self.first_shards[cell_index] + query.id % n_shards[cell_index]
        lower_bounds = upper_bounds = 0.0
        parts = (
            _split_halves(query.vector),
            codebooks.centres,
            self.radii,
            divmod(self.numbers, codebooks.size),
        )
        for half, centres, radii, codes in zip(*parts, strict=True):
            low, high = _compute_half_bounds(half, centres, codes, radii)
            lower_bounds = lower_bounds + low
            upper_bounds = upper_bounds + high
        overlaps_window = (
            (upper_bounds >= query.lows[:, None])
            & (lower_bounds <= query.highs[:, None])
        ).any(axis=0)
        return np.unique(
            concat_ranges(self.first_shards[overlaps_window], n_shards[overlaps_window])
        )


class IndexShard:
    """One shard of the index, sorted by cell. Per-code radii cover only this shard's rows, for tighter bounds."""

    def __init__(self, rows: pa.Table, codebooks: Codebooks):
        rows = rows.sort_by("cell")
        self.codebooks = codebooks
        self.ids, self.labels, cells = (
            rows[name].to_numpy() for name in ("id", "label", "cell")
        )
        self.vectors = to_matrix(rows["vector"], codebooks.width)
        self.codes, self.radii, code_indices = [], [], []
        for codes, side in zip(
            divmod(cells, codebooks.size), ("left", "right"), strict=True
        ):
            unique_codes, inverse = np.unique(codes, return_inverse=True)
            radii = np.zeros(len(unique_codes))
            np.maximum.at(radii, inverse, rows[side].to_numpy())
            self.codes.append(unique_codes)
            self.radii.append(radii)
            code_indices.append(inverse)
        _, starts, sizes = np.unique(cells, return_index=True, return_counts=True)
        entries = np.column_stack(
            (code_indices[0][starts], code_indices[1][starts], starts, sizes)
        ).tolist()
        self.spans = {
            (left, right): (start, size) for left, right, start, size in entries
        }
        self.n_scored = 0

    def search(
        self, queries: Sequence[RangeQuery], k: int, same_label: bool
    ) -> Iterator[tuple]:
        """Yield each query with its results from ``best``.

        Queries are batched by cell, because those in the same cell scan mostly the same cells.
        """
        vectors = np.array([query.vector for query in queries])
        order = np.argsort(self.codebooks.cells_of(vectors))
        max_norm = np.linalg.norm(self.vectors, axis=1).max()
        batch_size = min(_QUERY_BATCH_SIZE, TILE_VALUES // len(self.ids) + 1)
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            scorer = _BatchScorer(self.vectors, vectors[batch], max_norm)
            for batch_position, query_index in enumerate(batch):
                prefilter = functools.partial(scorer.within, batch_position)
                yield queries[query_index], *self.best(
                    queries[query_index], k, same_label, prefilter
                )

    def best(
        self,
        query: RangeQuery,
        k: int,
        same_label: bool,
        prefilter: Callable[..., np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, id and score of the top ``k`` rows in each window.

        A window's threshold is its lower limit until it has ``k`` rows, and then its k-th best score. The window
        is final once the next cell's bound is strictly below the threshold; an equal bound could still yield a tie
        with a smaller id. ``prefilter`` narrows the scanned rows to those that may score between two limits.
        """
        cells = self._cells_by_bound(query)
        thresholds = query.lows
        windows, positions, ids = np.zeros((3, 0), np.int64)
        scores = np.zeros(0)
        read_size = _FIRST_READ
        cell = next(cells, None)
        while cell and cell[0] >= (min_threshold := float(thresholds.min())):
            spans, n_rows = [], 0
            while cell and cell[0] >= min_threshold and n_rows < read_size:
                spans.append(cell[1])
                n_rows = n_rows + cell[1][1]
                cell = next(cells, None)
            rows = concat_ranges(*np.array(spans).T)
            self.n_scored += len(rows)
            if prefilter:
                rows = prefilter(rows, min_threshold, query.highs.max())
            rows = rows[
                ((self.labels[rows] == query.label) == same_label)
                & (self.ids[rows] != query.id)
            ]
            new_scores = np.einsum(
                "ij,j->i", self.vectors.take(rows, axis=0), query.vector
            )
            retained = np.unique(positions)
            is_candidate = new_scores >= min_threshold
            ids = np.append(ids[retained], self.ids[rows[is_candidate]])
            scores = np.append(scores[retained], new_scores[is_candidate])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            in_window = (scores >= query.lows[:, None]) & (
                scores <= query.highs[:, None]
            )
            in_top_k = in_window & (in_window.cumsum(axis=1) <= k)
            kth_scores = np.where(in_top_k, scores, np.inf).min(axis=1, initial=np.inf)
            thresholds = np.where(in_top_k.sum(axis=1) == k, kth_scores, query.lows)
            windows, positions = np.nonzero(in_top_k)
            read_size = min(4 * read_size, _LARGEST_READ)
        return windows, ids[positions], scores[positions]

    def _cells_by_bound(
        self, query: RangeQuery
    ) -> Iterator[tuple[float, tuple[int, int]]]:
        """Yield each cell's upper bound and row span by descending bound, skipping cells above all windows."""
        half_bounds = []
        for parts in zip(
            _split_halves(query.vector),
            self.codebooks.centres,
            self.codes,
            self.radii,
            strict=True,
        ):
            low, high = _compute_half_bounds(*parts)
            order = np.argsort(-high)
            half_bounds.append(
                (order.tolist(), low[order].tolist(), high[order].tolist())
            )
        (left_order, left_lows, left_highs), (right_order, right_lows, right_highs) = (
            half_bounds
        )
        max_score = float(query.highs.max())
        for bound, left, right in multi_sequence(left_highs, right_highs):
            span = self.spans.get((left_order[left], right_order[right]))
            if span and left_lows[left] + right_lows[right] <= max_score:
                yield bound, span


class _BatchScorer:
    """Lazily scores a query batch against a shard. On first access, a row's scores are cached for all queries.

    Rounding in a matrix product depends on its shape, so identical vectors would not always tie. These scores
    are therefore used only for pruning, with an error margin that covers vectors up to ``max_norm``.
    """

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, max_norm: float):
        self.vectors, self.queries = vectors, queries
        self.margins = _SCORE_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)
        self.scores = np.empty((len(queries), len(vectors)))
        self.known = np.zeros(len(vectors), bool)

    def within(
        self, query_index: int, rows: np.ndarray, low: float, high: float
    ) -> np.ndarray:
        if len(unscored := rows[~self.known[rows]]):
            self.scores[:, unscored] = (
                self.queries @ self.vectors.take(unscored, axis=0).T
            )
            self.known[unscored] = True
        scores = self.scores[query_index].take(rows)
        margin = self.margins[query_index]
        return rows[(scores >= low - margin) & (scores <= high + margin)]


def multi_sequence(
    left_values: list[float], right_values: list[float]
) -> Iterator[tuple[float, int, int]]:
    """Yield the pairwise sums of two descending sequences with their indices, largest sum first.

    The heap holds only the search frontier.
    """
    heap = [(-(left_values[0] + right_values[0]), 0, 0)]
    while heap:
        negated_sum, left, right = heapq.heappop(heap)
        yield -negated_sum, left, right
        if right == 0 and left + 1 < len(left_values):
            heapq.heappush(
                heap, (-(left_values[left + 1] + right_values[0]), left + 1, 0)
            )
        if right + 1 < len(right_values):
            heapq.heappush(
                heap, (-(left_values[left] + right_values[right + 1]), left, right + 1)
            )


def _compute_half_bounds(
    query_half: np.ndarray, centres: np.ndarray, codes: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return lower and upper score bounds for a query half and any point within ``radii`` of each code's centroid."""
    centroid_scores = (centres @ query_half)[codes]
    margin = np.linalg.norm(query_half) * (
        radii + _SCORE_TOLERANCE * (radii + np.linalg.norm(centres))
    )
    return centroid_scores - margin, centroid_scores + margin


def _split_halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mid = (vectors.shape[-1] + 1) // 2
    return vectors[..., :mid], vectors[..., mid:]


def _assign_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _parse_queries(
    rows: pa.Table | pa.RecordBatch, codebooks: Codebooks
) -> Iterator[RangeQuery]:
    window_limits = (
        map(np.array, rows[name].to_pylist()) for name in ("lows", "highs")
    )
    vectors = to_matrix(rows["vector"], codebooks.width)
    return map(
        RangeQuery,
        rows["id"].to_pylist(),
        rows["label"].to_pylist(),
        vectors,
        *window_limits,
    )
