"""Histogram-based gradient-boosted trees for binary classification, fitted on a bounded sample."""

from dataclasses import dataclass

import numpy as np

from broadsheet.llm.trees import FlatForest, Split


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss. Split candidates come from quantile bins."""

    n_trees: int = 60
    max_depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.25
    min_leaf_rows: int = 3
    l2: float = 1.0
    # Fraction of features sampled per tree, so that no single feature dominates the prediction.
    feature_share: float = 0.5

    def fit(
        self, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> FlatForest:
        """Fit trees whose outputs sum to the log-odds of label 1. The first is a base-rate leaf."""
        base_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        trees: list[Split | float] = [base_log_odds]
        if len(labels) == 0:
            return FlatForest(trees)
        edges = [self._bin_edges(column) for column in features.T]
        bins = np.array(list(map(np.searchsorted, edges, features.T)), np.int16)
        log_odds = np.full(len(labels), base_log_odds)
        rng = np.random.default_rng(seed)
        n_sampled_features = max(1, round(self.feature_share * len(edges)))
        for _ in range(self.n_trees):
            probabilities = sigmoid(log_odds)
            grad_stats = np.array(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            sampled_edges = {
                int(f): edges[f]
                for f in rng.permutation(len(edges))[:n_sampled_features]
            }
            trees.append(self._grow(bins, grad_stats, sampled_edges, self.max_depth))
            log_odds += FlatForest(trees[-1:]).total(features)
        return FlatForest(trees)

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
        values = np.unique(column)
        n_gaps = self.n_bins // 8
        quantiles = np.linspace(0, 1, self.n_bins - n_gaps - 1)
        quantile_indices = np.searchsorted(
            values, np.quantile(column, quantiles, method="lower")
        )
        lower_indices = np.union1d(
            quantile_indices, np.argsort(-np.diff(values), kind="stable")[:n_gaps]
        )
        lower_indices = lower_indices[lower_indices < len(values) - 1]
        return (values[lower_indices] + values[lower_indices + 1]) / 2

    def _grow(
        self,
        bins: np.ndarray,
        grad_stats: np.ndarray,
        edges: dict[int, np.ndarray],
        depth: int,
    ) -> Split | float:
        """Grow a tree from binned features, residuals and Hessians, with one column per example."""
        residual, hessian = grad_stats.sum(axis=1)
        best_score = residual**2 / (hessian + self.l2) + 1e-6
        best_split = None
        for feature in edges if depth else ():
            histograms = (
                np.bincount(bins[feature], weights, self.n_bins)
                for weights in (*grad_stats, None)
            )
            left_residual, left_hessian, left_count = map(np.cumsum, histograms)
            scores = left_residual**2 / (left_hessian + self.l2)
            scores += (residual - left_residual) ** 2 / (
                hessian - left_hessian + self.l2
            )
            scores[
                np.minimum(left_count, left_count[-1] - left_count) < self.min_leaf_rows
            ] = 0
            if scores.max() > best_score:
                tied_bins = np.flatnonzero(scores == scores.max())
                best_score = scores.max()
                best_split = (feature, tied_bins[len(tied_bins) // 2])
        if best_split is None:
            return float(self.learning_rate * residual / (hessian + self.l2))
        feature, split_bin = best_split
        right_mask = bins[feature] > split_bin
        children = (
            self._grow(bins[:, mask], grad_stats[:, mask], edges, depth - 1)
            for mask in (~right_mask, right_mask)
        )
        return Split(feature, edges[feature][split_bin], *children)
