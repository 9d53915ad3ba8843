"""Newton's method solvers for fitting a linear SVM and Platt scaling on a bounded sample."""

from collections.abc import Callable

import numpy as np

# A loss function returns its value and its first and second derivatives at each example's margin.
_Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS = 50


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a squared-hinge SVM in the primal (Chapelle, 2007) and return its weights and bias."""
    signs = np.where(is_positive, 1.0, -1.0)

    def squared_hinge_loss(
        margins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - signs * margins, 0)
        return slack**2, -2 * signs * slack, 2.0 * (slack > 0)

    return _minimize(features, squared_hinge_loss, 1 / cost)


def fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that map rows of raw scores to calibrated log odds (Platt, 1999)."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )

    def log_loss(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(log_odds)
        return (
            np.logaddexp(0, log_odds) - targets * log_odds,
            probs - targets,
            probs * (1 - probs),
        )

    return _minimize(scores, log_loss, 0.1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize(
    features: np.ndarray, loss: _Loss, l2_penalty: float
) -> tuple[np.ndarray, float]:
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], l2_penalty), 1e-6)

    def objective(weights: np.ndarray) -> float:
        return loss(design @ weights)[0].sum() + penalties @ weights**2 / 2

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        _, gradients, hessians = loss(design @ weights)
        active_rows = design[hessians > 0]
        active_rows *= np.sqrt(hessians[hessians > 0])[:, None]
        step = np.linalg.solve(
            active_rows.T @ active_rows + np.diag(penalties),
            design.T @ gradients + penalties * weights,
        )
        prev_objective = objective(weights)
        while (new_objective := objective(weights - step)) > prev_objective:
            step /= 2
        weights = weights - step
        if prev_objective - new_objective <= 1e-6 * prev_objective:
            break
    return weights[:-1], float(weights[-1])
