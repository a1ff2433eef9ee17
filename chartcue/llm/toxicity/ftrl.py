"""Online logistic regression using FTRL-Proximal (follow-the-regularized-leader).

See McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

import math

import numpy as np


class FtrlProximal:
    """FTRL-Proximal optimizer for binary features.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`, so
    frequent features get smaller updates than rare ones. A weight is exactly zero unless the
    magnitude of its adjusted gradient sum exceeds `l1`.
    """

    def __init__(
        self, size: int, alpha: float, beta: float, l1: float, l2: float
    ) -> None:
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._adjusted_sums, self._squared_sums = np.zeros((2, size), np.float32)

    def weights(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset of `features` with nonzero weights, along with those weights."""
        sums = self._adjusted_sums[features]
        active_indices = np.flatnonzero(np.abs(sums) > self._l1)
        active_features = features[active_indices]
        sums = sums[active_indices]
        denominator = (
            self._beta + np.sqrt(self._squared_sums[active_features])
        ) / self._alpha + self._l2
        return active_features, (np.copysign(self._l1, sums) - sums) / denominator

    def learn(self, features: np.ndarray, label: int, offset: float = 0.0) -> None:
        """Train on one example, adding `offset` to its logit. `features` must be distinct."""
        active_features, weights = self.weights(features)
        gradient = 0.5 + 0.5 * math.tanh((offset + weights.sum()) / 2) - label
        squared_sums = self._squared_sums[active_features]
        inverse_rate_delta = (
            np.sqrt(squared_sums + gradient**2) - np.sqrt(squared_sums)
        ) / self._alpha
        self._adjusted_sums[active_features] -= inverse_rate_delta * weights
        self._adjusted_sums[features] += gradient
        self._squared_sums[features] += gradient**2
