"""Exact nearest-neighbour search over sparse vectors, avoiding an all-pairs join on frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup_table
from postloom.operators.products import find_top_dot_products
from postloom.operators.ranking import top_k_per_group
from postloom.storage.scratch import materialize


def find_cosine_neighbours(entries: DataFrame, k: int) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``item``, ``other``, ``similarity`` and ``rank``.

    ``entries`` holds (item, key, weight) rows, which must be unique by (item, key) and have positive weights.
    """
    entries = materialize(entries.toDF("item", "key", "weight"))
    norms = entries.groupBy("item").agg(
        F.expr("sqrt(sum(weight * weight))").alias("norm")
    )
    unit_vectors = join_lookup_table(entries, norms, "item").selectExpr(
        "item", "key", "weight / norm AS weight"
    )
    neighbours = (
        find_top_dot_products(unit_vectors, unit_vectors, k + 1)
        .filter("probe != item")
        .drop("rank")
        .toDF("item", "other", "similarity")
    )
    return top_k_per_group(neighbours, ["item"], [F.desc("similarity"), "other"], k)
