"""FTRL-Proximal logistic regression on sparse binary features (McMahan et al., 2013), trained within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import find_sorted, find_run_starts
from tillhouse.llm.labels import sigmoid


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1`` in magnitude. Features that
    occur in fewer than ``min_examples`` examples are dropped.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.05
    epochs: int = 3
    min_examples: int = 3

    def fit(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the features with nonzero weights, their weights and the intercept. Features must be unique per example."""
        vocabulary = self._frequent(features)
        # The intercept is an extra coordinate that is active in every example and has no L1 penalty.
        examples = [
            np.append(find_sorted(vocabulary, features[start:stop])[1], len(vocabulary))
            for start, stop in pairwise(offsets)
        ]
        l1_penalties = np.append(np.full(len(vocabulary), self.l1), 0.0)
        z = np.zeros_like(l1_penalties)
        grad_norms = np.zeros_like(l1_penalties)
        for epoch in range(self.epochs):
            for index in np.random.default_rng(epoch).permutation(len(examples)):
                active = examples[index]
                active_z = z[active]
                active_norms = grad_norms[active]
                weights = self._weights(active_z, active_norms, l1_penalties[active])
                gradient = sigmoid(weights.sum()) - labels[index]
                grad_norms[active] = updated_norms = np.sqrt(
                    active_norms * active_norms + gradient * gradient
                )
                z[active] = (
                    active_z
                    + gradient
                    - (updated_norms - active_norms) / self.alpha * weights
                )
        weights = self._weights(z, grad_norms, l1_penalties)
        nonzero = np.flatnonzero(weights[:-1])
        return vocabulary[nonzero], weights[nonzero], float(weights[-1])

    def _frequent(self, features: np.ndarray) -> np.ndarray:
        sorted_features = np.sort(features)
        shifted = sorted_features[self.min_examples - 1 :]
        frequent = shifted[shifted == sorted_features[: len(shifted)]]
        return frequent[find_run_starts(frequent)]

    def _weights(
        self, z: np.ndarray, grad_norms: np.ndarray, l1_penalties: np.ndarray
    ) -> np.ndarray:
        return (np.clip(z, -l1_penalties, l1_penalties) - z) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )
