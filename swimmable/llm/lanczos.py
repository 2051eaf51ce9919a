"""Compute the top singular values and right singular vectors of a tall distributed matrix X.

Golub-Kahan-Lanczos bidiagonalisation builds orthonormal bases U and V with X V = U B by alternating
the products X v and X^T u. B is small and bidiagonal, and its SVD gives that of X.

A left vector u has one entry per table row, so it is represented by a short vector w with u = X w,
from which each task recomputes its own slice. Both products of a step then take a single pass, and
executors stay stateless. To keep the norm of w small when X is rank-deficient, a multiple of the
identity is stacked below X. This shifts all squared singular values equally and leaves the right
singular vectors unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Residual tolerance for convergence and zero cutoff for squared values, relative to the largest.
TOLERANCE = 1e-14
NEGLIGIBLE_SQUARE = 1e-11

# Maps w to (u^T u, X^T u), where u = X w.
Products = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _Step(NamedTuple):
    """Lanczos state: the current B, V as rows, and the entry coupling B to the next right vector."""

    bidiagonal: np.ndarray
    right: np.ndarray
    coupling: float


def leading_singular_pairs(
    products: Products, n_columns: int, sum_of_squares: float, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_components`` positive singular values, descending, and right vectors as rows.

    A single starting vector finds only one singular vector for a repeated value. The iteration
    therefore restarts, orthogonal to all vectors found so far, until it finds no larger value.
    """
    values = np.empty(0)
    vectors = np.empty((0, n_columns))
    if not sum_of_squares:
        return values, vectors
    shift = sum_of_squares / n_columns
    rng = np.random.default_rng(0)
    while len(values) < n_columns:
        threshold = (
            values[n_components - 1] * (1 + NEGLIGIBLE_SQUARE)
            if len(values) >= n_components
            else 0.0
        )
        steps = _bidiagonalise(products, shift, rng.standard_normal(n_columns), vectors)
        new_values, new_vectors = _iterate_until_converged(
            steps, n_columns - len(values), n_components, threshold
        )
        if new_values[0] <= threshold:
            break
        values = np.append(values, new_values)
        vectors = np.vstack([vectors, new_vectors])
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
    squares = values[:n_components] ** 2 - shift
    n_nonzero = np.count_nonzero(squares > NEGLIGIBLE_SQUARE * squares[0])
    return np.sqrt(squares[:n_nonzero]), vectors[:n_nonzero]


def _bidiagonalise(
    products: Products,
    shift: float,
    initial_vector: np.ndarray,
    converged_vectors: np.ndarray,
) -> Iterator[_Step]:
    """Extend both bases by one vector per step, with full reorthogonalisation."""
    right = left = back_projections = np.empty((0, len(initial_vector)))
    alphas, betas = [], []
    v = _orthogonalise(converged_vectors, initial_vector)
    recurrence_term = 0.0
    while True:
        v = v / np.linalg.norm(v)
        w = v - recurrence_term
        squared_norm, xt_u = products(w)
        squared_norm = squared_norm + shift * (w @ w)
        xt_u = xt_u + shift * w
        overlaps = left @ xt_u
        alphas.append(np.sqrt(squared_norm - overlaps @ overlaps))
        left = np.vstack([left, (w - overlaps @ left) / alphas[-1]])
        back_projections = np.vstack(
            [back_projections, (xt_u - overlaps @ back_projections) / alphas[-1]]
        )
        right = np.vstack([right, v])

        v = _orthogonalise(
            np.vstack([converged_vectors, right]), back_projections[-1] - alphas[-1] * v
        )
        yield _Step(np.diag(alphas) + np.diag(betas, 1), right, np.linalg.norm(v))
        betas.append(np.linalg.norm(v))
        recurrence_term = betas[-1] * left[-1]


def _iterate_until_converged(
    steps: Iterator[_Step], n_remaining_dims: int, n_components: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until the leading singular pairs above ``threshold`` (at least the first) converge."""
    while True:
        step = next(steps)
        left, values, right = np.linalg.svd(step.bidiagonal)
        if len(values) == n_remaining_dims or step.coupling <= TOLERANCE * values[0]:
            return values, right @ step.right
        n_needed = np.clip(np.count_nonzero(values > threshold), 1, n_components)
        residuals = step.coupling * np.abs(left[-1, :n_needed])
        # Past halfway, spanning the remaining subspace takes fewer passes than a restart.
        if (
            residuals.max() <= TOLERANCE * values[0]
            and 2 * len(values) <= n_remaining_dims
        ):
            return values[:n_needed], right[:n_needed] @ step.right


def _orthogonalise(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt twice to correct for cancellation error in the first pass."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
