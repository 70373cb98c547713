"""Mergeable sketches for daily distinct counts and the most frequent terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.times import utc_day
from postloom.operators.ranking import top_k_per_group

# 2**14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%.
_LG_REGISTERS = 14


def hll_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union selects the estimator that is independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_daily_sketches(posts: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` per received ``day`` and ``kind`` (hashtag, URL or author)."""
    values_by_kind = F.create_map(
        F.lit("hashtag"),
        text.extract_hashtags(),
        F.lit("url"),
        text.extract_urls(),
        F.lit("author"),
        F.array("author_id"),
    )
    return (
        posts.withColumn("day", utc_day("received_at"))
        .select("day", F.explode(values_by_kind).alias("kind", "values"))
        .select("day", "kind", F.explode("values").alias("value"))
        .filter("value IS NOT NULL")
        # Hash the values first, since the sketch would skip an empty string.
        .groupBy("day", "kind")
        .agg(F.hll_sketch_agg(F.xxhash64("value"), _LG_REGISTERS).alias("sketch"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate ``n_distinct`` per kind and ``period`` (each day, plus ``all``) without rescanning the posts."""
    period = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        sketches.select(period.alias("period"), "kind", "sketch")
        .groupBy("period", "kind")
        .agg(hll_estimate(F.hll_union_agg("sketch")).alias("n_distinct"))
    )


def merge_frequent_terms(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact ``counts`` (``kind``, ``term``, ``n``) into a Misra-Gries summary of each kind.

    The summary keeps ``capacity + 1`` rows per kind, each with the kind's exact ``total``. The last
    row's count is subtracted from all counts, so ``n`` never overestimates, and underestimates by at
    most ``total / (capacity + 1)``. See Agarwal et al., "Mergeable Summaries" (2012).
    """
    previous_totals = summary.groupBy("kind").agg(F.max("total").alias("n"))
    totals = (
        previous_totals.unionByName(counts.select("kind", "n"))
        .groupBy("kind")
        .agg(F.sum("n").alias("total"))
    )
    merged = (
        summary.drop("total")
        .unionByName(counts)
        .groupBy("kind", "term")
        .agg(F.sum("n").alias("n"))
    )
    top_terms = top_k_per_group(merged, ["kind"], [F.desc("n"), "term"], capacity + 1)
    decrement = F.max(F.when(F.col("rank") > capacity, F.col("n")).otherwise(0)).over(
        Window.partitionBy("kind")
    )
    return top_terms.select("kind", "term", (F.col("n") - decrement).alias("n")).join(
        totals, "kind"
    )
