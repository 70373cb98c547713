"""Shared helpers for embedding operators: vector validation and conversion to matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str, dim: int | None = None) -> Column:
    """Check that a vector is non-null, non-empty, has no null or non-finite elements, and has length ``dim`` if given."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    dim_matches = F.lit(True) if dim is None else F.size(vector) == dim
    return F.coalesce((F.size(vector) > 0) & dim_matches & all_finite, F.lit(False))


def filter_valid_vectors(df: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """Return rows with a valid vector of the most common dimension (smallest on ties), and that dimension (0 if none)."""
    dim_counts = (
        df.filter(is_valid_vector(vector_col))
        .groupBy(F.size(vector_col).alias("width"))
        .count()
    )
    most_common = dim_counts.orderBy(F.desc("count"), "width").first()
    dim = most_common.width if most_common else 0
    return df.filter(is_valid_vector(vector_col, dim)), dim


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert Arrow vectors to a NumPy matrix with one row per non-null vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)
