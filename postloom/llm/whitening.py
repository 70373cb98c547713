"""PCA whitening for embeddings: centre them, project onto the principal components and scale to unit variance.

The covariance matrix is never formed, since that would square the condition number and lose the low-variance
components. Each task reduces its centred rows to a triangular factor by blockwise QR, and the factors are merged
by tree reduction (Demmel et al., 2012). The final factor has the same singular values and right singular vectors
as the full table, and is the only one collected to the driver. Each block is centred on its own mean, and merging
corrects for the difference in means (Chan, Golub and LeVeque, 1983), so no separate pass is needed for the mean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import lengths_to_offsets
from postloom.llm.bidiagonal import (
    EPSILON,
    bidiagonalise,
    compute_right_singular_vectors,
    compute_singular_values,
)
from postloom.llm.vectors import to_matrix, is_valid_vector, filter_valid_vectors
from postloom.storage.scratch import materialize_and_measure

# Maximum number of factors merged by one task.
FAN_IN = 16
_BLOCK_ROWS = 2_048
_FACTOR_SCHEMA = "place bigint, n bigint, mean array<double>, factor array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``n_rows`` vectors, their principal ``directions`` (unit columns) and descending ``variances``."""

    n_rows: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, relative to the total variance including dropped components."""
        return self.variances / (self.total_variance or 1.0)


def fit_whitening(
    df: DataFrame,
    vector_col: str = "embedding",
    n_components: int | None = None,
    fan_in: int = FAN_IN,
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components (all by default), using population variances (divisor n).

    Duplicate rows are counted, so call ``distinct`` first to exclude them. Vectors that are null, empty, not of
    the most common dimension, or contain a null or non-finite element are skipped, and other columns are ignored.
    Zero-variance components cannot be scaled and are dropped, so an empty table or a single vector yields none.
    Components with equal variance get an arbitrary orthonormal basis. Each component's largest-magnitude entry is positive.
    """
    if fan_in < 2 or n_components is not None and n_components < 1:
        raise ValueError("fan_in must be at least 2, and n_components at least 1")
    vectors, dim = filter_valid_vectors(
        df.select(_to_double_array(vector_col).alias("vector")), "vector"
    )
    n_rows, mean, factor = _compute_centred_factor(vectors, dim, fan_in)
    if not n_rows:
        return WhiteningModel(0, mean, factor, np.zeros(0), 0.0)
    diagonal, superdiagonal, basis = bidiagonalise(factor)
    singular_values = compute_singular_values(diagonal, superdiagonal)
    # Singular values up to this tolerance are rounding error from the factorisation and the mean.
    tolerance = (
        8
        * EPSILON
        * (len(mean) * singular_values[0] + math.sqrt(n_rows) * np.linalg.norm(mean))
    )
    top_values = singular_values[singular_values > tolerance][:n_components]
    directions = basis @ compute_right_singular_vectors(
        diagonal, superdiagonal, top_values
    )
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_values))]
    )
    return WhiteningModel(
        n_rows,
        mean,
        directions,
        top_values**2 / n_rows,
        float(singular_values @ singular_values) / n_rows,
    )


def whiten(model: WhiteningModel, vector: Column | str = "embedding") -> Column:
    """Centre a vector and project it onto the model's components, scaled to unit variance. Invalid vectors yield null."""
    mean = model.mean
    whitening_matrix = model.directions / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        coordinates = (to_matrix(vectors, len(mean)) - mean) @ whitening_matrix
        offsets = lengths_to_offsets(
            vectors.is_valid().to_numpy(zero_copy_only=False)
            * whitening_matrix.shape[1]
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), coordinates.ravel(), mask=vectors.is_null()
        )

    return F.arrow_udf(project, "array<double>")(
        F.when(is_valid_vector(vector, len(mean)), _to_double_array(vector))
    )


def compute_whitening_error(
    model: WhiteningModel, df: DataFrame, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix, or 0 if empty.

    On the training data this measures the accuracy of the fit, and on other data it measures drift.
    """
    vectors = df.filter(is_valid_vector(vector_col, len(model.mean))).select(
        whiten(model, vector_col).alias("vector")
    )
    n_rows, mean, factor = _compute_centred_factor(
        vectors, len(model.variances), FAN_IN
    )
    return float(
        np.abs(factor.T @ factor / max(n_rows, 1) - np.eye(len(mean))).max(initial=0)
    )


def _to_double_array(vector: Column | str) -> Column:
    return (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")


def _compute_centred_factor(
    vectors: DataFrame, dim: int, fan_in: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count and mean of pre-validated vectors, and a square factor R such that R'R is their scatter matrix."""
    first_row = vectors.first() if dim else None
    if first_row is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    # Compute all means relative to one row, so that a large common offset does not cause a loss of precision.
    origin = np.array(first_row.vector)

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        mean = np.zeros(dim)
        factor = np.zeros((dim, dim))
        block_size = max(_BLOCK_ROWS, 4 * dim)
        for batch in batches:
            matrix = to_matrix(batch["vector"], dim)
            partition_id = batch["place"][:1]
            for start in range(0, len(matrix), block_size):
                block = matrix[start : start + block_size] - origin
                block_mean = block.mean(axis=0)
                counts = np.array([n, len(block)])
                means = np.array([mean, block_mean])
                n, mean, factor = _merge_factors(
                    counts, means, np.vstack((factor, block - block_mean))
                )
        if n:
            yield pa.record_batch(
                {
                    "place": partition_id,
                    "n": [n],
                    "mean": [mean],
                    "factor": [factor.ravel()],
                }
            )

    def merge_group(group: pa.Table) -> pa.Table:
        n, mean, factor = _merge_factors(*_unpack_factors(group.sort_by("place"), dim))
        return pa.table(
            {
                "place": group["parent"][:1],
                "n": [n],
                "mean": [mean],
                "factor": [factor.ravel()],
            }
        )

    factors = vectors.withColumn(
        "place", F.spark_partition_id().cast("bigint")
    ).mapInArrow(factorise_partition, _FACTOR_SCHEMA)
    while True:
        factors, metrics = materialize_and_measure(factors, n_parts=F.count("*"))
        if metrics["n_parts"] == 1:
            (n_rows,), (mean,), factor = _unpack_factors(factors.toArrow(), dim)
            return int(n_rows), origin + mean, factor
        with_parent = factors.withColumn("parent", F.expr(f"place div {fan_in:d}"))
        factors = with_parent.groupBy("parent").applyInArrow(
            merge_group, _FACTOR_SCHEMA
        )


def _unpack_factors(
    partials: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counts, means and vertically stacked factors of the partial results."""
    stacked = to_matrix(partials["factor"], dim * dim).reshape(-1, dim)
    return partials["n"].to_numpy(), to_matrix(partials["mean"], dim), stacked


def _merge_factors(
    counts: np.ndarray, means: np.ndarray, stacked: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge locally centred blocks into one count, mean and factor. One extra row per block corrects for the combined mean."""
    mean = counts @ means / counts.sum()
    mean_corrections = np.sqrt(counts)[:, None] * (means - mean)
    return (
        int(counts.sum()),
        mean,
        np.linalg.qr(np.vstack((stacked, mean_corrections)), mode="r"),
    )
