"""Sparse logistic regression for labels that depend on a few features out of millions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Feature selection thresholds: the minimum odds ratio for the positive label, and the minimum
# log-likelihood ratio against the association being due to chance.
_MIN_ODDS_RATIO = 4.0
_MIN_EVIDENCE = 6.0
_MIN_POSITIVE_ROWS = 2

# The lasso penalty for a feature at the selection threshold, and the ridge penalty for all weights.
_L1_PENALTY, _L2_PENALTY = 0.2, 0.04
_ITERATIONS = 300
_STEP = 0.3


@dataclass(frozen=True)
class BinaryRows:
    """A sparse binary matrix in CSR layout with ``width`` columns.

    Row ``i`` contains the distinct feature ids ``features[offsets[i]:offsets[i + 1]]``.
    """

    features: np.ndarray
    offsets: np.ndarray
    width: int

    def entries(self, feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and the index in ``feature_ids`` for each occurrence of those features."""
        is_selected = np.zeros(self.width, bool)
        is_selected[feature_ids] = True
        positions = np.flatnonzero(is_selected[self.features])
        row_idx = np.searchsorted(self.offsets, positions, side="right") - 1
        return row_idx, np.searchsorted(feature_ids, self.features[positions])

    def counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Count how many of the rows selected by ``row_mask`` contain each feature."""
        counts = np.zeros(self.width, np.int32)
        np.add.at(
            counts,
            self.features[np.repeat(row_mask, np.diff(self.offsets))],
            np.int32(1),
        )
        return counts


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with ``weights`` for the sorted binary ``features``, then the dense inputs."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: BinaryRows,
        dense: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> LogisticModel:
        """Fit boolean ``labels`` on the rows in ``train_mask``, with an adaptive elastic net.

        Binary feature weights are constrained to be non-negative, so padding a positive row with
        benign text cannot hide it. ``dense`` must include a column of ones for the intercept.
        """
        features, llr = _select_features(rows, labels & train_mask, train_mask)
        row_idx, col_idx = rows.entries(features)
        sparse_slice = slice(len(features))
        weights, first_moment, second_moment = np.zeros(
            (3, len(features) + dense.shape[1])
        )
        l1_penalty = _L1_PENALTY * (_MIN_EVIDENCE / llr) ** 2
        # Full-batch Adam, projected onto non-negative feature weights.
        for step in range(1, _ITERATIONS + 1):
            errors = (
                _probabilities(weights, row_idx, col_idx, dense) - labels
            ) * train_mask
            sparse_gradient = (
                np.bincount(col_idx, errors[row_idx], len(features)) + l1_penalty
            )
            gradient = (
                np.concatenate((sparse_gradient, errors @ dense))
                + _L2_PENALTY * weights
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            weights -= (
                _STEP
                * (1 - step / _ITERATIONS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-9)
            )
            weights[sparse_slice] = np.maximum(weights[sparse_slice], 0)
        return cls(features, weights)

    def probabilities(self, rows: BinaryRows, dense: np.ndarray) -> np.ndarray:
        return _probabilities(self.weights, *rows.entries(self.features), dense)


def _probabilities(
    weights: np.ndarray, row_idx: np.ndarray, col_idx: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    logits = (
        np.bincount(row_idx, weights[col_idx], len(dense))
        + dense @ weights[-dense.shape[1] :]
    )
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _select_features(
    rows: BinaryRows, positive_mask: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features unlikely to just fit noise, and their log-likelihood ratios (LLR)."""
    positive_counts = rows.counts(positive_mask)
    total_counts = rows.counts(train_mask)
    base_rate = positive_counts.sum() / (total_counts.sum() + 1)
    candidates = np.flatnonzero(positive_counts >= _MIN_POSITIVE_ROWS)
    n_positive = positive_counts[candidates]
    n_total = total_counts[candidates]
    n_negative = n_total - n_positive
    llr = n_positive * np.log(n_positive / (base_rate * n_total))
    llr += n_negative * np.log(np.maximum(n_negative, 1) / ((1 - base_rate) * n_total))
    meets_odds_ratio = (
        n_positive * (1 - base_rate) >= _MIN_ODDS_RATIO * n_negative * base_rate
    )
    is_selected = meets_odds_ratio & (llr >= _MIN_EVIDENCE)
    return candidates[is_selected], llr[is_selected]
