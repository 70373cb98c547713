"""Build a training corpus from raw documents: quality filtering, deduplication, decontamination and mixing.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. Its result is materialized as Parquet, so losing an executor recomputes at
most one stage. Null and empty texts, null and duplicate ids, extra columns and empty tables are
handled as documented by the operators in ``postloom.llm``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.decontamination import drop_contaminated
from postloom.llm.documents import read_table
from postloom.llm.jaccard_join import drop_near_duplicates
from postloom.llm.line_dedup import dedup_lines
from postloom.llm.mixing import mix_sources
from postloom.llm.quality import filter_by_quality, train_quality_model
from postloom.session import default_settings
from postloom.storage.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Arrow batches can reach 64 MB by default and are copied off-heap several times when sent to Python.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _with_small_batches(stage: Stage) -> Stage:
    """Use small Arrow batches to limit the memory of the jobs that a stage runs eagerly."""

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with default_settings(spark, _SMALL_ARROW_BATCH_CONF):
            return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labelled ones. Keep all if there are no labels."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


@_with_small_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sequences of lines, then drop documents that are left blank."""
    return dedup_lines(docs).filter(F.col("text").rlike(r"\S"))


@_with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


@_with_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_small_batches
def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Rebalance the sources, returning one row per document and ``epoch``, to be read in ``shuffle_key`` order."""
    return mix_sources(docs).rows


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
