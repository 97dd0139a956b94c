"""L2-regularised logistic regression on a sparse matrix that fits in a single task."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 50
TOLERANCE = 1e-3


def fit_logistic(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return weights minimising the summed log loss plus `penalty` / 2 times their squared norm.

    The matrix is in coordinate (COO) format. Its first column is the unpenalised intercept. Each
    Newton step is approximated by preconditioned conjugate gradients, then halved until the loss
    does not increase (backtracking line search).
    """
    penalties = np.append(0, np.full(col_idx.max(), penalty))

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values * weights[col_idx], len(labels))

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(col_idx, values * vector[row_idx])

    def compute_loss(weights: np.ndarray) -> float:
        margins = matvec(weights) * (1 - 2 * labels)
        return np.logaddexp(0, margins).sum() + penalties @ weights**2 / 2

    weights = np.zeros(len(penalties))
    for _ in range(MAX_STEPS):
        probabilities = (1 + np.tanh(matvec(weights) / 2)) / 2
        residual = rmatvec(labels - probabilities) - penalties * weights
        gradient_norm = np.linalg.norm(residual)
        if gradient_norm < TOLERANCE:
            break
        curvature = probabilities * (1 - probabilities)
        preconditioner = np.bincount(col_idx, values**2 * curvature[row_idx]) + penalty
        step = np.zeros_like(weights)
        direction = np.zeros_like(weights)
        rho = 1.0
        for _ in range(MAX_STEPS):
            prev_rho = rho
            rho = residual @ (residual / preconditioner)
            direction = residual / preconditioner + rho / prev_rho * direction
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + penalties * direction
            )
            step_size = rho / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if np.linalg.norm(residual) < gradient_norm / 20:
                break
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights
