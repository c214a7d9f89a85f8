"""Gradient-boosted trees and isotonic calibration for a bounded in-memory sample.

Trees use histogram-based splits and second-order gradients, as in Chen and Guestrin, "XGBoost" (KDD
2016). Calibration follows Zadrozny and Elkan, "Transforming classifier scores" (KDD 2002).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_LEARNING_RATE = 0.2
_L2_REGULARIZATION = 1.0


class Tree(NamedTuple):
    """A full binary tree, stored as split features and thresholds per level, plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        nodes = np.zeros(len(samples), np.int64)
        for level in self.levels:
            nodes = _get_child_nodes(samples, nodes, *level)
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that estimates the log odds of label 1."""

    prior: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit trees sequentially to minimise the logistic loss."""
        thresholds = np.array([_find_split_thresholds(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, samples.T)
            ],
            axis=1,
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(samples), prior), []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            trees.append(
                _grow_tree(
                    samples,
                    bins,
                    thresholds,
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                )
            )
            margins += trees[-1].predict(samples)
        return cls(prior, trees)

    @classmethod
    def mean(cls, models: list["BoostedTrees"]) -> "BoostedTrees":
        """Return a model that averages the log odds of ``models``."""
        trees = [
            Tree(levels, leaves / len(models))
            for m in models
            for levels, leaves in m.trees
        ]
        return cls(sum(model.prior for model in models) / len(models), trees)

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds for each sample."""
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.prior),
        )


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear mapping from scores to observed positive rates."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit using the pool adjacent violators algorithm. With no labels, all scores map to 0."""
        unique_scores, codes, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            unique_scores, np.bincount(codes, labels), counts
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((low, high, positives, count))
        knots = [
            (bound, positives / count)
            for *bounds, positives, count in pools
            for bound in bounds
        ]
        return cls(*np.array(knots or [(0.0, 0.0)]).T)

    def predict(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each score."""
        return np.interp(scores, self.scores, self.rates)


def _find_split_thresholds(column: np.ndarray) -> np.ndarray:
    """Select midpoints between values: half evenly spaced by rank, half in the widest gaps."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        uniform_indices = np.linspace(0, len(midpoints) - 1, _NUM_BINS // 2).astype(int)
        midpoints = midpoints[
            np.union1d(
                uniform_indices, np.argsort(np.diff(values))[1 - _NUM_BINS // 2 :]
            )
        ]
    return np.append(midpoints, np.full(_NUM_BINS - len(midpoints), np.inf))


def _grow_tree(
    samples: np.ndarray,
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    nodes, levels = np.zeros(len(samples), np.int64), []
    for level in range(depth):
        shape = (2**level, *thresholds.shape)
        histogram_indices = (
            (nodes[:, None] * len(thresholds) + np.arange(len(thresholds))) * _NUM_BINS
            + bins
        ).ravel()
        residual_sums, hessian_sums = (
            np.bincount(
                histogram_indices, values.repeat(len(thresholds)), np.prod(shape)
            )
            .reshape(shape)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        left_gain = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
        right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
            hessian_sums[..., -1:] - hessian_sums + _L2_REGULARIZATION
        )
        features, split_bins = np.divmod(
            (left_gain + right_gain).reshape(2**level, -1).argmax(1), _NUM_BINS
        )
        levels.append((features, thresholds[features, split_bins]))
        nodes = _get_child_nodes(samples, nodes, *levels[-1])
    residual_sums, hessian_sums = (
        np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
    )
    return Tree(
        levels, _LEARNING_RATE * residual_sums / (hessian_sums + _L2_REGULARIZATION)
    )


def _get_child_nodes(
    samples: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
    )
