"""Streaming follow graph jobs: follower counts from an ongoing crawl and on-demand recommendations."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postloom.graph.recommend import SharedFriendSearch
from postloom.operators.joins import SaltedRows
from postloom.session import default_settings
from postloom.sources.user_dump import parse_records
from postloom.storage.scratch import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    materialize,
    materialize_and_measure,
    scratch_scope,
)
from postloom.storage.tables import KeyedTable, BatchTable
from postloom.streaming.jobs import StreamJob, create_foreach_batch_job

NAMES_PER_BUCKET = 5_000
_COUNT_SCHEMA = "friend_id string, n_followers bigint"
_COUNT_COLUMNS = pd.Index(["friend_id", "n_followers"])
# Field order matters: records are compared as tuples to find the latest.
_FRIEND_LIST_STATE_SCHEMA = (
    "dated boolean, last_seen bigint, line_id bigint, friends array<string>"
)
_RECOMMENDATION_SCHEMA = "candidate_id string, shared_friends bigint, rank bigint"


def track_follower_counts(user_lines: DataFrame, output_dir: str) -> StreamJob:
    """Maintain ``n_followers`` for every account from user dump lines that may arrive out of order.

    Each user's latest friend list is kept in keyed state. A newer list replaces it and emits a delta for each
    follow and unfollow. Each batch writes the summed deltas without reading the existing counts. Stale records
    are dropped before the shuffle, so a frequently crawled user does not cause skew.
    """

    def update_friend_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = latest = tuple(state.get) if state.exists else ()
        for batch in batches:
            latest = max(
                latest,
                *(tuple(json.loads(record).values()) for _, record in batch.to_numpy()),
            )
        if latest == previous:
            return
        state.update(latest)
        old_friends = set(previous[-1] if previous else ())
        new_friends = set(latest[-1])
        if deltas := [
            (friend, 1 if friend in new_friends else -1)
            for friend in sorted(old_friends ^ new_friends)
        ]:
            # A single array and a prebuilt column index let pandas skip type inference and column alignment.
            yield pd.DataFrame(
                np.array(deltas, object), columns=_COUNT_COLUMNS, dtype=object
            )

    def sum_deltas(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("friend_id")
            .agg(F.sum("n_followers").alias("n_followers"))
            .where("n_followers != 0")
        )

    record = F.struct("dated", "last_seen", "line_id", "friends")
    follower_deltas = (
        parse_records(user_lines)
        .where("friends IS NOT NULL")
        .selectExpr(
            "user_id",
            "last_seen IS NOT NULL AS dated",
            "nvl(last_seen, 0) AS last_seen",
            "line_id",
            "friends",
        )
        .transform(_preaggregate_latest_lists)
        # Pack into one column: Spark converts each column to pandas per user, which costs far more than diffing the lists.
        .select(
            "user_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("record")
        )
        .groupBy("user_id")
        .applyInPandasWithState(
            update_friend_state,
            _COUNT_SCHEMA,
            _FRIEND_LIST_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    counts_table = KeyedTable(
        BatchTable(user_lines.sparkSession, output_dir, _COUNT_SCHEMA),
        ["friend_id"],
        sum_deltas,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(materialize(sum_deltas(batch_df)), batch_id)

    return create_foreach_batch_job(
        follower_deltas, counts_table.log, process_batch, counts_table.read
    )


def _preaggregate_latest_lists(lists: DataFrame) -> DataFrame:
    """Drop stale friend lists map-side, buffering about two Arrow batches of rows.

    Acts as a combiner, since streaming queries do not allow an aggregation before ``applyInPandasWithState``.
    """

    def keep_latest_per_user(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            rows = pa.Table.from_batches([*buffer, batch])
            rows = rows.sort_by(
                [(name, "descending") for name in ("dated", "last_seen", "line_id")]
            )
            latest = rows.take(pc.index_in(pc.unique(rows["user_id"]), rows["user_id"]))
            buffer = latest.to_batches()
            if latest.nbytes > batch.nbytes:
                yield from buffer
                buffer = []
        yield from buffer

    return lists.mapInArrow(keep_latest_per_user, lists.schema)


def serve_recommendations(
    requests: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    k: int = 20,
    names_per_bucket: int = NAMES_PER_BUCKET,
) -> StreamJob:
    """Append the top ``k`` recommendations by shared friends for each request's ``screen_name``.

    Recommendations for all names are precomputed when the job is first created and persisted under ``output_dir``.
    They are hash-partitioned into buckets of about ``names_per_bucket`` names, so each batch reads only those it needs.
    """
    recommendations, n_buckets = _get_or_build_recommendations(
        accounts, f"{output_dir}/answers", k, names_per_bucket
    )
    table = BatchTable(
        requests.sparkSession,
        output_dir,
        f"request_id bigint, {_RECOMMENDATION_SCHEMA}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_requests, metrics = materialize_and_measure(
            batch_df, buckets=F.collect_set(_bucket_id(n_buckets))
        )
        pruned_recommendations = recommendations.where(
            F.col("bucket").isin(metrics["buckets"])
        )
        table.commit(
            batch_id,
            SaltedRows(batch_requests, "screen_name", "request_id").join(
                pruned_recommendations
            ),
        )

    valid_requests = requests.where("screen_name IS NOT NULL").select(
        "request_id", "screen_name"
    )
    return create_foreach_batch_job(valid_requests, table, process_batch, table.read)


def _bucket_id(n_buckets: int) -> Column:
    return F.pmod(F.hash("screen_name"), F.lit(n_buckets))


def _get_or_build_recommendations(
    accounts: DataFrame, path: str, k: int, names_per_bucket: int
) -> tuple[DataFrame, int]:
    """Return the recommendations per name and the bucket count, which is stored as the label of the table's only batch."""
    spark = accounts.sparkSession
    table = BatchTable(
        spark,
        path,
        f"screen_name string, {_RECOMMENDATION_SCHEMA}, bucket int",
        partition_by=["bucket"],
    )
    if not table.loads(0):
        with scratch_scope(spark), default_settings(spark, EAGER_SHUFFLE_CLEANUP_CONF):
            search = SharedFriendSearch(accounts)
            n_buckets = (
                search.holders.select("screen_name").distinct().count()
                // names_per_bucket
                + 1
            )
            recommendations = search.for_names(k=k)
            table.commit(
                0,
                recommendations.withColumn("bucket", _bucket_id(n_buckets)),
                str(n_buckets),
            )
    return table.read_load(0), int(table.loads(0)[0].label)
