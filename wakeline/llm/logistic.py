"""L2-regularized logistic regression for a bounded sample of rows."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives the same result for a row regardless of batching.
        return np.einsum("ij,j->i", features, self.weights) + self.bias


def _solve_conjugate_gradient(
    matvec, rhs: np.ndarray, max_iter: int = 25
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    for _ in range(max_iter):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def fit(
    features: np.ndarray, targets: np.ndarray, ridge: float, max_iter: int = 25
) -> LinearModel:
    """Minimize log loss + `ridge` / 2 * ||weights||^2 using the damped Newton method."""
    feature_means = features.mean(axis=0, dtype=np.float64)
    design = np.ones((len(features), features.shape[1] + 1), np.float32)
    design[:, :-1] = features
    design[:, :-1] -= feature_means.astype(np.float32)
    targets = targets.astype(np.float32)
    # Regularize the bias only lightly, to keep it finite when there is only one class.
    penalty = np.append(np.full(features.shape[1], ridge), 1e-2).astype(np.float32)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = (design @ candidate).astype(np.float64)
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty @ candidate**2 / 2
        )

    weights = np.zeros(design.shape[1], np.float32)
    for _ in range(max_iter):
        predicted = sigmoid(design @ weights)
        curvature = predicted * (1 - predicted)
        gradient = (predicted - targets) @ design + penalty * weights
        step = _solve_conjugate_gradient(
            lambda vector: (curvature * (design @ vector)) @ design + penalty * vector,
            gradient,
        )
        if gradient @ step < 1e-2:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    coefficients = weights[:-1].astype(np.float64)
    return LinearModel(coefficients, float(weights[-1] - feature_means @ coefficients))


def calibrate(
    model: LinearModel, features: np.ndarray, is_positive: np.ndarray
) -> LinearModel:
    """Calibrate the logits on held-out rows using Platt scaling (Platt, 1999).

    If the fitted slope is not positive, return a constant model that predicts the base rate.
    """
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    if not n_pos or not n_neg:
        return model
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    calibrator = fit(model.logits(features)[:, None], targets, ridge=1e-2)
    slope = calibrator.weights[0]
    if slope <= 0:
        return LinearModel(np.zeros_like(model.weights), float(np.log(n_pos / n_neg)))
    return LinearModel(slope * model.weights, slope * model.bias + calibrator.bias)
