"""Sparse multinomial logistic regression for text features.

Trained with follow-the-regularised-leader: each weight keeps its own step
size, and L1 and L2 penalties (an elastic net) leave most weights at zero.  A
temperature fitted on held-back rows makes the probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A row's features: positions and values.
Features = tuple[np.ndarray, np.ndarray]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class TextClassifier:
    """Classes, one weight per feature and class, a bias per class."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, features: Features) -> np.ndarray:
        at, values = features
        return self.bias + values @ self.weights[at]

    def probabilities(self, features: Features) -> np.ndarray:
        return softmax(self.scores(features) / self.temperature)


def fit(rows: list[Features], labels: list[str], size: int, *, epochs: int = 4, rate: float = 0.3,
        l1: float = 1e-3, l2: float = 1e-3, seed: int = 5) -> TextClassifier:
    """Train on four fifths of the rows and set the temperature on the rest.

    ``size`` is the number of features.  The rows are visited in a seeded random
    order, so equal input gives an equal model."""
    classes = sorted(set(labels))
    wanted = np.array([classes.index(x) for x in labels])
    order = np.random.default_rng(seed).permutation(len(rows))
    held, training = (order[::5], np.delete(order, np.s_[::5])) if len(rows) >= 10 else (order, order)
    z, n = np.zeros((size + 1, len(classes))), np.zeros((size + 1, len(classes)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for k in training:
            at, values = np.append(rows[k][0], size), np.append(rows[k][1], 1.0)
            w = weights(z[at], n[at])
            error = softmax(values @ w)
            error[wanted[k]] -= 1
            gradient = values[:, None] * error
            squared = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / rate * w
            n[at] = squared
    final = weights(z, n)
    model = TextClassifier(classes, final[:size].astype(np.float32), final[size])
    scores = np.array([model.scores(rows[k]) for k in held])

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(held)), wanted[held]] + 1e-12).sum()

    model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model
