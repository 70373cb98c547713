"""Singular values and right singular vectors of a small square matrix, without forming the Gram matrix.

Householder reflections reduce the matrix to bidiagonal form (Golub and Kahan, 1965). The differential
quotient-difference algorithm with shifts (dqds) computes the singular values to high relative accuracy (Fernando
and Parlett, 1994), and a twisted factorization gives each singular vector (Parlett and Dhillon, 1997).
``q`` and ``e`` are the squared diagonal and superdiagonal entries.
"""

from __future__ import annotations

import math

import numpy as np

EPSILON = float(np.finfo(float).eps)
# A shift at this relative distance from an eigenvalue cluster still weights all its eigenvalues about equally.
_SHIFT_PERTURBATION = 2.0**-42


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize the matrix as U B V' with orthogonal U and V. Return B's diagonal, B's superdiagonal and V."""
    work = matrix.astype(float)
    basis = np.eye(len(matrix))
    for step in range(len(work)):
        normal = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * normal, normal @ work[step:, step:])
        normal = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], basis[:, step + 1 :]):
            columns -= np.outer(columns @ normal, 2 * normal)
    return work.diagonal().copy(), work.diagonal(1).copy(), basis


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal that reflects the vector onto the first axis, or zeros if it is already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def compute_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return all singular values of a bidiagonal matrix in descending order.

    Each dqds step lowers all eigenvalues by a shift that keeps them positive. The last ``e`` then converges
    quickly to zero, and the problem splits into two subproblems wherever an ``e`` is negligible.
    """
    scale = _max_abs_entry(diagonal, superdiagonal)
    pending = [
        (
            ((diagonal / scale) ** 2).tolist(),
            ((superdiagonal / scale) ** 2).tolist(),
            0.0,
        )
    ]
    eigenvalues = []
    while pending:
        q, e, total_shift = pending.pop()
        if not e:
            eigenvalues += [total_shift + value for value in q]
        elif split := _find_deflation_index(q, e, total_shift):
            pending += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            shift = _compute_newton_shift(q, e)
            while (transformed := _dqds_step(q, e, shift)) is None:
                shift /= 4
            pending.append((*transformed, total_shift + shift))
    return scale * np.sqrt(sorted(eigenvalues, reverse=True))


def _find_deflation_index(q: list[float], e: list[float], total_shift: float) -> int:
    """Return the row index at which a negligible ``e`` splits the matrix, or 0 if there is none."""
    if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
        return len(e)
    min_e = min(e)
    return e.index(min_e) + 1 if min_e <= EPSILON**2 * total_shift else 0


def _compute_newton_shift(q: list[float], e: list[float]) -> float:
    """Return the Newton step towards the smallest eigenvalue, 1 / trace of the inverse. It never overshoots."""
    if not all(q):
        return 0.0
    term = trace = 1 / q[0]
    for q_next, e_i in zip(q[1:], e, strict=True):
        term = (1 + e_i * term) / q_next
        trace += term
    return (1 - _SHIFT_PERTURBATION) / trace


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform, or return None if the shift is too large. Only the shift is ever subtracted."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for q_next, e_i in zip(q[1:], e, strict=True):
        if pivot < 0:
            return None
        total = pivot + e_i
        new_q.append(total)
        new_e.append(q_next * (e_i / total))
        pivot = q_next * (pivot / total) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


def compute_right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the right singular vectors of a bidiagonal matrix as orthonormal columns.

    ``values`` must be the largest singular values of the matrix, and all positive.
    """
    scale = _max_abs_entry(diagonal, superdiagonal)
    diagonal = diagonal / scale
    superdiagonal = superdiagonal / scale
    vectors = np.zeros((len(diagonal), len(values)))
    for index, eigenvalue in enumerate((values / scale) ** 2):
        basis = vectors[:, :index]
        lower, upper, twist_pivots = _twisted_factorization(
            diagonal, superdiagonal, eigenvalue
        )
        solution = _solve_twisted(
            lower, upper, np.abs(twist_pivots).argmin(keepdims=True)
        )[:, 0]
        norm = np.linalg.norm(solution)
        vector = _orthogonalize(solution / norm, basis)
        residual = np.abs(twist_pivots).min() / norm
        if np.linalg.norm(vector) < 0.5 or residual > _SHIFT_PERTURBATION * eigenvalue:
            # Repeated singular values yield the same vector, or cancel so that no twist pivot is small. The solutions
            # at all twist indices are the columns of the shifted inverse, so they span the rest of the eigenspace.
            lower, upper, twist_pivots = _twisted_factorization(
                diagonal, superdiagonal, eigenvalue * (1 + _SHIFT_PERTURBATION)
            )
            inverse = _orthogonalize(
                _solve_twisted(lower, upper, np.arange(len(twist_pivots)))
                / twist_pivots,
                basis,
            )
            vector = inverse @ inverse[:, np.linalg.norm(inverse, axis=0).argmax()]
        vector = _orthogonalize(vector, basis)
        vectors[:, index] = vector / np.linalg.norm(vector)
    return vectors


def _twisted_factorization(
    diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top-down (LDL') and bottom-up (UDU') multipliers of B'B - shift, and the twist pivots."""
    q = (diagonal**2).tolist()
    e = (superdiagonal**2).tolist()
    tiny = EPSILON**2 * shift

    def qd_transform(
        initial: float, addends: list[float], factors: list[float]
    ) -> tuple[list[float], list[float]]:
        auxiliary, pivots = [initial], []
        for addend, factor in zip(addends, factors, strict=True):
            pivot = addend + auxiliary[-1]
            pivots.append(pivot or tiny)
            auxiliary.append(
                factor * (auxiliary[-1] / pivot if pivot else 1 - addend / tiny) - shift
            )
        return auxiliary, pivots

    stationary, top_pivots = qd_transform(-shift, q[:-1], e)
    progressive, bottom_pivots = qd_transform(q[-1] - shift, e[::-1], q[-2::-1])
    products = diagonal[:-1] * superdiagonal
    twist_pivots = np.add(stationary, progressive[::-1]) + shift
    return (
        products / top_pivots,
        products / bottom_pivots[::-1],
        np.where(twist_pivots == 0, tiny, twist_pivots),
    )


def _solve_twisted(
    lower: np.ndarray, upper: np.ndarray, twist_indices: np.ndarray
) -> np.ndarray:
    """Return one solution column per twist index, set to 1 at that index and filled outwards by substitution."""
    columns = (np.arange(len(lower) + 1)[:, None] == twist_indices).astype(float)
    for row in range(twist_indices.max() - 1, -1, -1):
        columns[row, twist_indices > row] = (
            -lower[row] * columns[row + 1, twist_indices > row]
        )
    for row in range(twist_indices.min(), len(upper)):
        columns[row + 1, twist_indices <= row] = (
            -upper[row] * columns[row, twist_indices <= row]
        )
    return columns


def _orthogonalize(vectors: np.ndarray, orthonormal_basis: np.ndarray) -> np.ndarray:
    return vectors - orthonormal_basis @ (orthonormal_basis.T @ vectors)


def _max_abs_entry(diagonal: np.ndarray, superdiagonal: np.ndarray) -> float:
    return np.abs(np.append(diagonal, superdiagonal)).max(initial=0) or 1.0
