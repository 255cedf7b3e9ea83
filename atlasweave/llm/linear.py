"""Small linear classifiers, fitted on the driver from bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, rounds: int = 12) -> np.ndarray:
    """Weights of a penalised logistic regression; the last one is the constant.

    With a single class among the labels the constant alone tells it.
    """
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        slope = x.T @ (labels - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def predict_logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(features @ weights[:-1] + weights[-1])


def best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on calling it true gives the best F1 score.

    Without a true label nothing reaches the threshold.
    """
    order = np.argsort(-probabilities, kind="stable")
    ranked, hits = probabilities[order], np.cumsum(labels[order])
    if not len(hits) or not hits[-1]:
        return float("inf")
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    f1[:-1][ranked[:-1] == ranked[1:]] = 0  # equal probabilities are called alike
    best = int(f1.argmax())
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)
