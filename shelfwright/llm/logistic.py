"""In-memory logistic regression for bounded samples with few features."""

import math
from dataclasses import dataclass

import numpy as np

# L2 regularisation strength for standardised features. It also keeps the fit finite when only one class is present.
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Logistic:
    """Logistic regression model. ``base_log_odds`` is the log odds of the positive class in the training data."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float

    @classmethod
    def constant(cls, n_features: int, log_odds: float) -> "Logistic":
        """Return an intercept-only model that predicts ``log_odds`` for every row."""
        return cls(np.zeros(n_features), log_odds, log_odds)

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray) -> "Logistic":
        """Fit to targets in [0, 1], ignoring rows with a NaN target. If no rows remain, predict even odds."""
        is_labelled = ~np.isnan(targets)
        if not is_labelled.any():
            return cls.constant(features.shape[1], 0.0)
        features = features[is_labelled]
        targets = targets[is_labelled]
        mean = features.mean(axis=0)
        std = features.std(axis=0).clip(0.01)
        design_matrix = np.column_stack(
            [(features - mean) / std, np.ones(len(targets))]
        )
        coefs = np.zeros(design_matrix.shape[1])
        for _ in range(_NEWTON_STEPS):
            predicted = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
            hessian = (
                design_matrix.T * predicted * (1 - predicted)
            ) @ design_matrix + _L2_PENALTY * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (targets - predicted) - _L2_PENALTY * coefs
            )
            coefs += step / max(1.0, np.abs(step).max())
        weights = coefs[:-1] / std
        base_log_odds = math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
        return cls(weights, float(coefs[-1] - weights @ mean), base_log_odds)

    def log_odds(self, features: list[list[float]]) -> np.ndarray:
        """Return the predicted log odds for each feature vector."""
        return np.array(features) @ self.weights + self.intercept
