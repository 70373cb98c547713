"""Broadcast and salting helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.session import get_shuffle_partitions
from postloom.storage.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024
# Keys with fewer rows than this are not worth salting.
MIN_HOT_KEY_ROWS = 2_000


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they exceed ``max_rows`` or the broadcast size limit."""
    collected = rows.limit(max_rows + 1).toArrow()
    return (
        collected
        if collected.num_rows <= max_rows and collected.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Evaluate one side of a join up front: broadcast it if small, otherwise materialize it for a shuffle join."""
    collected = collect_if_small(rows, max_rows)
    if collected is None:
        return materialize(rows)
    return F.broadcast(rows.sparkSession.createDataFrame(collected, rows.schema))


def broadcast_if_few_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known row count is small, to avoid shuffling the other side."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def join_lookup_table(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a derived lookup table that has one row per join key.

    The lookup table is materialized first. If it is small, Spark broadcasts it and ``rows`` is not
    shuffled. Otherwise both sides feed the join directly from a shuffle, which is the only plan
    shape in which adaptive query execution (AQE) splits a skewed partition.
    """
    return rows.join(materialize(lookup), on if isinstance(on, str) else list(on), how)


class SaltedRows:
    """The skewed side of a join, salted to spread each hot key over several tasks.

    Adaptive query execution detects skew from a partition's input size, so it misses skew in joins
    that multiply rows. This class salts the rows of each hot key by ``spread_by`` and replicates the
    other side's matching rows for every salt. Hot keys are detected once, so iterative jobs can
    reuse an instance across joins.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        spread_by: str,
        min_hot_rows: int = MIN_HOT_KEY_ROWS,
    ):
        self.rows = rows
        self.key = key
        self.spread_by = spread_by
        self.n_tasks = get_shuffle_partitions(rows.sparkSession)
        self.salts = self._count_salts(min_hot_rows)

    def _count_salts(self, min_hot_rows: int) -> DataFrame | None:
        """Return ``n_salts`` for keys with over a quarter of the average rows per task, or None if there are none.

        There are fewer than four such keys per task, which bounds the data collected and broadcast.
        """
        n_splits = 4 * self.n_tasks
        key_counts = (
            self.rows.groupBy(self.key).count().filter(f"count > {min_hot_rows:d}")
        )
        top_keys = key_counts.orderBy(F.desc("count")).limit(n_splits).toArrow()
        if not top_keys.num_rows:
            return None
        rows_per_salt = max(self.rows.count() / n_splits, min_hot_rows)
        if top_keys["count"][0].as_py() <= rows_per_salt:
            return None
        hot_keys = self.rows.sparkSession.createDataFrame(
            top_keys, key_counts.schema
        ).filter(F.col("count") > rows_per_salt)
        return F.broadcast(
            hot_keys.select(
                self.key,
                F.ceil(F.col("count") / rows_per_salt).cast("int").alias("n_salts"),
            )
        )

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.salts is None:
            return self.rows.join(other, self.key, how)
        rows, other = self._salted(other)
        return rows.join(other, [self.key, "salt"], how).drop("salt")

    def expand(self, other: DataFrame) -> DataFrame:
        """Run an inner join whose output is much larger than its inputs.

        The join always uses all of the session's shuffle partitions, because Spark would otherwise
        coalesce small inputs into only a few tasks.
        """
        rows, other = (self.rows, other) if self.salts is None else self._salted(other)
        join_keys = [self.key] if self.salts is None else [self.key, "salt"]
        rows, other = (
            side.repartition(self.n_tasks, *join_keys) for side in (rows, other)
        )
        return rows.join(other.hint("merge"), join_keys).drop("salt")

    def _salted(self, other: DataFrame) -> tuple[DataFrame, DataFrame]:
        n_salts = F.coalesce("n_salts", F.lit(1))
        row_salt = F.pmod(F.hash(self.spread_by), n_salts)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        return (
            self.rows.join(self.salts, self.key, "left").select(
                *self.rows.columns, row_salt.alias("salt")
            ),
            other.join(self.salts, self.key, "left").select(
                *other.columns, all_salts.alias("salt")
            ),
        )
