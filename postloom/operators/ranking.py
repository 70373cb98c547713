"""Per-group ranking for skewed data, where one group may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.storage.scratch import materialize, materialize_and_measure


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, with a 1-based ``rank``.

    Spark plans a filter on ``row_number`` as a group limit before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Each task then emits at most ``k`` rows per
    group, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("rank", row_number)
        .filter(f"rank <= {k:d}")
        .withColumn("rank", F.col("rank").cast("bigint"))
    )


def top_counts(
    counts: DataFrame, key_col: str, score_col: str = "n", k: int | None = None
) -> DataFrame:
    """Sort by ``score_col`` descending, then by ``key_col``. Return the first ``k`` rows, or all if ``k`` is None."""
    ranked = counts.orderBy(F.desc(score_col), key_col)
    return ranked if k is None else ranked.limit(k)


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum ``value_cols`` tuple for each key, compared lexicographically with nulls lowest.

    Unlike a window function, this allows partial aggregation before the shuffle.
    """
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*value_cols)).alias("greatest"))
        .select(*key_cols, "greatest.*")
    )


def with_position(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add a 1-based row number within each group as ``position``. ``order_col`` must be unique within a group.

    Rows are range-partitioned, numbered within each partition, and offset by the group's row count in
    preceding partitions. The partitions are materialized first so that retried tasks see the same boundaries.
    """
    ranged = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - F.col("count")
    offsets = (
        ranged.groupBy(group_col, "range")
        .count()
        .select(group_col, "range", preceding_count.alias("offset"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "range").orderBy(order_col)
    )
    return ranged.join(offsets, [group_col, "range"]).select(
        *df.columns, (F.col("offset") + local_rank).alias("position")
    )


def write_with_row_numbers(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Write a scratch table with 1-based row numbers by the unique ``order_col``, as int if they fit, else bigint."""
    df, metrics = materialize_and_measure(df, n=F.count("*"))
    position = (
        F.col("position")
        .cast("int" if metrics["n"] < 2**31 else "bigint")
        .alias(output_col)
    )
    return materialize(
        with_position(df.withColumn("all", F.lit(0)), "all", order_col).select(
            *df.columns, position
        )
    )
