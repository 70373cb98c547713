"""Per-key temporal operators: previous value, validity intervals and the as-of join.

A window partitioned by key would put a hot key's whole timeline into one task, and a join on the key with a
time condition would pair each of its rows with each of its versions. These operators instead range-partition
by key and time into equal-sized partitions, so a hot key is split by time and small keys share a partition.
Earlier values are carried across partition boundaries using one summary row from each preceding partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.storage.scratch import materialize


def with_validity_end(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Add ``end``: the ``start`` of the key's next version, or null for its last. ``start`` must be unique per key."""
    events = versions.select(
        F.col(key).alias("key"),
        F.col(start).alias("place"),
        F.col(start).alias("value"),
        _to_struct(versions).alias("row"),
    )
    return _with_previous_value(events, backwards=True).select(
        "row.*", F.col("before").alias(end)
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    event_time: Column,
    valid_from: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join each row to ``columns`` of its key's latest version with ``valid_from <= event_time``.

    The columns come from a single version, nulls included, and replace any of the same name. They are all null
    if no version matches, or if the row's key or time is null. Ties on time go to the version with the greatest
    ``columns``, and versions with a null key or time are ignored. Both sides may have a hot key.
    """
    value_struct = F.struct(*(versions[f"`{name}`"] for name in columns))
    row_struct = _to_struct(rows)
    version_events = versions.select(
        F.col(on).alias("key"), valid_from.alias("time"), value_struct.alias("value")
    ).dropna()
    row_events = rows.select(
        F.col(on).alias("key"), event_time.alias("time"), row_struct.alias("row")
    )
    # Versions sort before rows with the same timestamp. The hash lets such rows be split across partitions.
    hashable_cols = (
        F.col("row")[name]
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    sort_key = F.struct(
        "time",
        F.isnotnull("row").alias("asks"),
        "value",
        F.xxhash64(*hashable_cols).alias("spread"),
    )
    events = version_events.unionByName(row_events, allowMissingColumns=True).select(
        "key", sort_key.alias("place"), "value", "row"
    )
    keep_cols = (
        F.col("row")[name].alias(name) for name in rows.columns if name not in columns
    )
    return (
        _with_previous_value(events)
        .filter("row IS NOT NULL")
        .select(*keep_cols, "before.*")
    )


def _to_struct(rows: DataFrame) -> Column:
    return F.struct(*(rows[f"`{name}`"] for name in rows.columns))


def _with_previous_value(events: DataFrame, backwards: bool = False) -> DataFrame:
    """Add ``before``: the last non-null ``value`` among the preceding events of the ``key``, ordered by ``place``.

    The range partitions are materialized first, so that a retried task sees the same boundaries.
    """
    direction, last_agg = (F.desc, F.min) if backwards else (F.asc, F.max)
    partitioned = events.repartitionByRange(
        direction("key"), direction("place")
    ).withColumn("range", F.spark_partition_id())
    partitioned = materialize(partitioned)
    last_event = last_agg(
        F.when(F.isnotnull("value"), F.struct("key", "place", "value"))
    ).alias("closing")
    # This stays small: one row per range, and no more ranges than shuffle partitions.
    last_per_range = partitioned.groupBy("range").agg(last_event)
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = last_per_range.select(
        "range",
        F.last("closing", ignorenulls=True).over(preceding_ranges).alias("carried"),
    )
    preceding_rows = (
        Window.partitionBy("range", "key")
        .orderBy(direction("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_value = F.when(
        F.col("carried.key").eqNullSafe(F.col("key")), F.col("carried.value")
    )
    return (
        partitioned.withColumn(
            "before", F.last("value", ignorenulls=True).over(preceding_rows)
        )
        .join(F.broadcast(carryover), "range")
        .withColumn("before", F.coalesce("before", carryover_value))
    )
