"""Gradient-boosted trees for binary classification, trained on a bounded sample and scored in batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored as node arrays, one row per tree. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its `feature` exceeds the `threshold`, which is infinite for nodes that don't split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. Traversal is vectorized over rows and trees, one level per step."""
        num_trees, num_internal_nodes = self.feature.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return self.bias + self.leaf_value[trees, nodes - num_internal_nodes].sum(
            axis=1
        )

    @classmethod
    def mean(cls, ensembles: Sequence[TreeEnsemble]) -> TreeEnsemble:
        return cls(
            np.concatenate([ensemble.feature for ensemble in ensembles]),
            np.concatenate([ensemble.threshold for ensemble in ensembles]),
            np.concatenate([ensemble.leaf_value for ensemble in ensembles])
            / len(ensembles),
            float(np.mean([ensemble.bias for ensemble in ensembles])),
        )


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between each quantile and the next distinct value, padded with infinity."""
    thresholds = np.full(_NUM_BINS, np.inf)
    if (distinct := np.unique(values)).size > 1:
        quantiles = np.quantile(
            values, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower"
        )
        lower_indices = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=distinct.size - 2)
        )
        thresholds[: lower_indices.size] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return thresholds


@dataclass(frozen=True)
class GradientBooster:
    """Histogram-based Newton boosting with logistic loss (Chen and Guestrin, 2016)."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.25
    ridge: float = 1.0
    least_leaf_weight: float = 0.5

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> TreeEnsemble:
        """Fit an ensemble with per-feature monotonic `constraints`: 1 for non-decreasing, -1 for non-increasing."""
        thresholds = np.stack(
            [_compute_bin_thresholds(values) for values in features.T]
        )
        bins = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(thresholds, features.T)
            ]
        )
        bias = float(np.log((labels.sum() + 0.5) / (labels.size - labels.sum() + 0.5)))
        margins = np.full(labels.size, bias)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            feature, split_bin, values, leaves = self._grow(
                bins, labels - probs, probs * (1 - probs), constraints
            )
            margins += self.learning_rate * values[leaves]
            fitted_trees.append(
                (feature, thresholds[feature, split_bin], self.learning_rate * values)
            )
        return TreeEnsemble(*map(np.stack, zip(*fitted_trees)), bias)

    def _grow(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        constraints: Sequence[int],
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level. Return its split features, split bins, leaf values and each row's leaf index.

        A split on a constrained feature propagates the midpoint of its child values as a bound on both
        subtrees, so their leaves cannot violate the monotonic constraint.
        """
        constraints = np.asarray(constraints)
        rows = np.arange(residuals.size)
        nodes = np.zeros(rows.size, np.intp)
        low, high = np.array([-np.inf]), np.array([np.inf])
        split_features, split_bins = [], []

        def compute_value_and_gain(
            residual: np.ndarray, hessian: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            value = np.clip(residual / (hessian + self.ridge), low, high)
            return value, 2 * residual * value - (hessian + self.ridge) * value**2

        def build_cumulative_histogram(weights: np.ndarray) -> np.ndarray:
            sums = [
                np.bincount(column * low.size + nodes, weights, _NUM_BINS * low.size)
                for column in bins
            ]
            return np.reshape(sums, (len(bins), _NUM_BINS, low.size)).cumsum(axis=1)

        for _ in range(self.depth):
            residual, hessian = build_cumulative_histogram(
                residuals
            ), build_cumulative_histogram(hessians)
            left, left_gain = compute_value_and_gain(residual, hessian)
            right, right_gain = compute_value_and_gain(
                residual[:, -1:] - residual, hessian[:, -1:] - hessian
            )
            allowed = (
                np.minimum(hessian, hessian[:, -1:] - hessian) >= self.least_leaf_weight
            )
            allowed &= constraints[:, None, None] * (right - left) >= 0
            gains = np.where(
                allowed, left_gain + right_gain - left_gain[:, -1:], 0
            ).reshape(-1, low.size)
            is_split = gains.max(axis=0) > 1e-9
            feature, split_bin = np.divmod(
                np.where(is_split, gains.argmax(axis=0), _NUM_BINS - 1), _NUM_BINS
            )
            split_features.append(feature)
            split_bins.append(split_bin)

            mid = (left + right)[feature, split_bin, np.arange(low.size)] / 2
            sign = constraints[feature] * is_split
            low = np.column_stack(
                [np.where(sign < 0, mid, low), np.where(sign > 0, mid, low)]
            ).ravel()
            high = np.column_stack(
                [np.where(sign > 0, mid, high), np.where(sign < 0, mid, high)]
            ).ravel()
            nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])

        values, _ = compute_value_and_gain(
            np.bincount(nodes, residuals, low.size),
            np.bincount(nodes, hessians, low.size),
        )
        return np.concatenate(split_features), np.concatenate(split_bins), values, nodes


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing mapping from margins to the observed fraction of positive labels."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm. With no training rows, every margin maps to 0."""
        if not labels.size:
            return cls(np.zeros(1), np.zeros(1))
        distinct, inverse = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, int, float]] = []
        for positives, count, margin in zip(
            np.bincount(inverse, labels), np.bincount(inverse), distinct
        ):
            margin_sum = margin * count
            while pools and pools[-1][0] * count >= positives * pools[-1][1]:
                positives, count, margin_sum = map(
                    sum, zip(pools.pop(), (positives, count, margin_sum))
                )
            pools.append((positives, count, margin_sum))
        positives, count, margin_sum = np.transpose(pools)
        return cls(margin_sum / count, positives / count)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)
