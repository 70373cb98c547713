"""Test helpers for checking a job's shuffle and broadcast volume."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from postloom.storage import scratch
from tests.support import make_accounts_df


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics for the enclosed jobs, set on exit: shuffled ``rows`` and ``bytes``, and input ``rows_read``."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = SimpleNamespace(rows=0, bytes=0, rows_read=0)
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows += attempt.shuffleWriteRecords()
            metrics.bytes += attempt.shuffleWriteBytes()
            metrics.rows_read += attempt.inputRecords()


def session_without_broadcast_joins(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_materialized_plans(monkeypatch) -> list[str]:
    """Return a list that collects the initial physical plan of each scratch table written after this call."""
    plans = []
    original_write_table = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write_table(df, path),
    )
    return plans


def random_friends(n_users: int, n_friends: int) -> dict[str, list[str]]:
    rng = random.Random(n_users)
    user_ids = [f"{i:05d}" for i in range(n_users)]
    return {user_id: rng.sample(user_ids, n_friends) for user_id in user_ids}


def random_accounts(spark: SparkSession, n_users: int, n_friends: int) -> DataFrame:
    return make_accounts_df(spark, random_friends(n_users, n_friends))
