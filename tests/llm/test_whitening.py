"""Tests that the SVD solver matches NumPy and that whitened vectors have zero mean and identity covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from postloom.llm.bidiagonal import (
    bidiagonalise,
    compute_right_singular_vectors,
    compute_singular_values,
)
from postloom.llm.whitening import fit_whitening, compute_whitening_error, whiten
from tests.support import make_df, rows_of

INVALID_VECTORS = [
    None,
    [],
    [None, 1, 1],
    [math.nan, 1, 1],
    [1, math.inf, 1],
    [1, 2, 3, 4, 5],
]


def table(spark, vectors):
    df = make_df(
        spark, "embedding array<double>", [{"embedding": vector} for vector in vectors]
    )
    return df.selectExpr("*", "1 AS vector", "2 AS place", "3 AS factor")


def make_matrix_with_spectrum(values, seed: int = 0) -> np.ndarray:
    left, right = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(2, len(values), len(values)))
    )[0]
    return left * values @ right


def assert_valid_decomposition(matrix: np.ndarray) -> None:
    diagonal, superdiagonal, basis = bidiagonalise(matrix)
    values = compute_singular_values(diagonal, superdiagonal)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert values == pytest.approx(expected, abs=1e-13 * expected[0])
    significant_values = values[values > 1e-9 * values[0]]
    vectors = basis @ compute_right_singular_vectors(
        diagonal, superdiagonal, significant_values
    )
    for columns in (vectors, matrix @ vectors / significant_values):
        assert (
            np.abs(columns.T @ columns - np.eye(len(significant_values))).max(initial=0)
            < 1e-6
        )


@pytest.mark.parametrize(
    "values",
    [
        [3],
        [0, 0],
        [1] * 40,
        [5, 5, 5, 2, 2, 0, 0],
        1 + 1e-14 * np.arange(20),
        1 + 1e-9 * np.arange(20),
    ]
    + [np.logspace(0, -8, 30), 1e200 * np.arange(5), np.linspace(1, 2, 128)],
    ids=len,
)
def test_svd_handles_repeated_clustered_graded_and_zero_singular_values(values):
    assert_valid_decomposition(make_matrix_with_spectrum(np.array(values, float)))


@settings(deadline=None, max_examples=300)
@example(np.pad([[0, 0, 2], [0, 2, 0]], ((0, 3), (0, 2))))
@example(np.pad([[0, -1, 2], [0, 2, 1], [-1, 0, 0]], (0, 2)))
@example(np.diag([1, 2, 2, 1, 2]) + np.diag([1, 1, 0, 0], 1))
@given(st.lists(st.sampled_from([0, 0, 0, 1, -1, 2]), min_size=25, max_size=25))
def test_svd_handles_sparse_integer_matrices_with_exact_zero_pivots(entries):
    assert_valid_decomposition(np.reshape(entries, (5, 5)))


def test_tiny_singular_values_retain_relative_accuracy():
    """Compare the product of the singular values with the determinant; the smallest are below eps times the largest."""
    diagonal = np.logspace(0, -40, 11)
    assert np.prod(
        compute_singular_values(diagonal, diagonal[:-1]) / diagonal
    ) == pytest.approx(1, rel=1e-13)


def test_tree_reduction_of_factors_whitens_ill_conditioned_data(spark):
    """The data has a condition number of 1e7 and a large mean, so a covariance-based fit would lose precision."""
    vectors = (
        np.random.default_rng(1).normal(size=(3_000, 6))
        @ make_matrix_with_spectrum(np.logspace(4, -3, 6))
        + 1e6
    )
    df = table(spark, vectors.tolist())
    model = fit_whitening(df.repartition(7), fan_in=2)
    _, values, components = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    assert model.n_rows == 3_000 and model.variances == pytest.approx(
        values**2 / 3_000, rel=1e-6
    )
    assert np.abs(components @ model.directions) == pytest.approx(np.eye(6), abs=1e-7)
    whitened = np.array(rows_of(df.select(whiten(model))))[:, 0]
    assert np.abs(whitened.mean(axis=0)).max() < 1e-6 and np.cov(
        whitened.T, bias=True
    ) == pytest.approx(np.eye(6), abs=1e-6)
    assert compute_whitening_error(model, df) < 1e-6
    assert compute_whitening_error(
        model, table(spark, (2 * vectors).tolist())
    ) == pytest.approx(3, abs=1e-4)
    assert fit_whitening(df, n_components=2).explained == pytest.approx(
        values[:2] ** 2 / (values @ values)
    )


def test_invalid_vectors_become_null_and_zero_variance_components_are_dropped(spark):
    coplanar_points = [[1, 0, 7], [-1, 0, 7], [0, 1, 7], [0, -1, 7]]
    df = table(spark, coplanar_points * 2 + INVALID_VECTORS)
    model = fit_whitening(df)
    assert model.n_rows == 8 and model.variances == pytest.approx([0.5, 0.5])
    actual = [vector for (vector,) in rows_of(df.select(whiten(model)))]
    assert actual[8:] == [None] * len(INVALID_VECTORS) and np.linalg.norm(
        actual[:8], axis=1
    ) == pytest.approx([2**0.5] * 8)


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS[:-1], [[0.1, 1e6 / 3]] * 7], ids=len
)
def test_input_without_variance_yields_no_components(spark, vectors):
    df = table(spark, vectors)
    model = fit_whitening(df)
    assert not len(model.explained) and compute_whitening_error(model, df) == 0
    assert not any(vector for (vector,) in rows_of(df.select(whiten(model))))


def test_centres_partitions_on_global_mean_without_extra_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    drifting_mean_expr = "array(1e6 + id div 2500, 1e6 + sin(id), id % 7) AS embedding"
    df = spark.range(20_000, numPartitions=8).selectExpr(drifting_mean_expr)
    vectors = np.array([vector for (vector,) in rows_of(df)])
    model = fit_whitening(df.mapInArrow(count_rows, df.schema), fan_in=3)
    assert model.n_rows == 20_000 and rows_read.value < 2.5 * 20_000
    assert model.mean - vectors[0] == pytest.approx(
        (vectors - vectors[0]).mean(axis=0), abs=1e-9
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1], rel=1e-10
    )
