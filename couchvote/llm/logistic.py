"""Sparse logistic regression for the quality classifier's bounded training samples.

Each feature is packed into a uint32, with the hashed index in the high bits and a quantized value
from 0 to 1 in the low bits.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from couchvote.functions.matrices import ArrowColumn
from couchvote.llm.arrays import from_binary_array, owners, to_binary_array

INDEX_BITS, _AMOUNT_BITS = 22, 10
_MAX_QUANTIZED_VALUE = 2**_AMOUNT_BITS - 1

# Minimum absolute z-score of a feature's association with the label for it to be selected.
_MIN_SIGNIFICANCE = 3.5
_PENALTY = 0.004
_STEPS = 100
_REMEMBERED_STEPS = 10
_ROWS_PER_BATCH = 500


def pack_features(
    indices: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Pack a ragged array of features into a binary column."""
    quantized = np.rint(np.clip(values, 0, 1) * _MAX_QUANTIZED_VALUE).astype(np.uint32)
    return to_binary_array(
        indices.astype(np.uint32) << _AMOUNT_BITS | quantized, offsets
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Weights(NamedTuple):
    """The intercept and the non-zero weights of a linear model."""

    intercept: float
    indices: np.ndarray
    values: np.ndarray

    def margins(self, features: ArrowColumn) -> np.ndarray:
        """Return the predicted log-odds for each row of packed features."""
        rows, columns, feature_values = _filter_features(features, self.indices)
        return self.intercept + np.bincount(
            rows, feature_values * self.values[columns], len(features)
        )


def _filter_features(
    features: ArrowColumn, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the selected features in COO format: row, position in ``indices`` and value."""
    packed, offsets = from_binary_array(features, np.uint32)
    column_lookup = np.zeros(2**INDEX_BITS, np.min_scalar_type(len(indices)))
    column_lookup[indices] = np.arange(1, len(indices) + 1)
    columns = column_lookup.take(packed >> _AMOUNT_BITS)
    selected = np.flatnonzero(columns != 0)
    values = (packed[selected] & _MAX_QUANTIZED_VALUE) / _MAX_QUANTIZED_VALUE
    return (
        owners(np.searchsorted(selected, offsets)),
        columns[selected].astype(np.intp) - 1,
        values,
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective``, which returns its value and gradient, by L-BFGS."""
    loss, gradient = objective(x)
    history = []
    for _ in range(_STEPS):
        if np.abs(gradient).max() < 1e-3:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = step + delta_x * (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            )
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if trial[0] >= loss:
            break
        history = [*history[1 - _REMEMBERED_STEPS :], (step, trial[1] - gradient)]
        x, (loss, gradient) = x + step, trial
    return x


def _log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    return (
        np.sum(np.logaddexp(0, margins) - labels * margins),
        sigmoid(margins) - labels,
    )


def _select_significant_features(
    features: pa.ChunkedArray, labels: np.ndarray
) -> np.ndarray:
    """Return the indices of features significantly associated with the labels by a score test."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    sums, sum_squares, covariance = np.zeros((3, 2**INDEX_BITS), np.float32)
    for start in range(0, len(labels), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        packed, offsets = from_binary_array(features[rows], np.uint32)
        indices = packed >> _AMOUNT_BITS
        values = (packed & _MAX_QUANTIZED_VALUE).astype(np.float32)
        residuals = np.repeat(
            (labels[rows] - base_rate).astype(np.float32), np.diff(offsets)
        )
        np.add.at(sums, indices, values)
        np.add.at(sum_squares, indices, values * values)
        np.add.at(covariance, indices, values * residuals)
    seen = np.flatnonzero(sums)
    centered_squares = np.maximum(
        sum_squares[seen] - sums[seen] ** 2 / len(labels), 1e-3 * sum_squares[seen]
    )
    z_scores = np.abs(covariance[seen]) / np.sqrt(
        base_rate * (1 - base_rate) * centered_squares
    )
    return seen[z_scores >= _MIN_SIGNIFICANCE]


def fit_weights(features: pa.ChunkedArray, labels: np.ndarray) -> Weights:
    """Fit an L2-regularised logistic regression on the statistically significant features."""
    indices = _select_significant_features(features, labels)
    rows, columns, values = _filter_features(features, indices)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = weights[-1] + np.bincount(
            rows, values * weights[columns], len(labels)
        )
        loss, errors = _log_loss(margins, labels)
        gradient = np.append(
            np.bincount(columns, values * errors[rows], len(indices)), errors.sum()
        )
        return loss + _PENALTY / 2 * weights @ weights, gradient + _PENALTY * weights

    weights = _minimise_lbfgs(objective, np.zeros(len(indices) + 1))
    return Weights(weights[-1], indices, weights[:-1])


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, returning one coefficient per column of ``margins``, then the intercept.

    With few labels, regularisation keeps the result close to an unweighted mean of the columns.
    """
    design_matrix = np.column_stack([margins, np.ones(len(labels))])
    prior = np.append(np.full(margins.shape[1], 1 / margins.shape[1]), 0)

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(design_matrix @ coefficients, labels)
        deviation = coefficients - prior
        return loss + deviation @ deviation / 2, errors @ design_matrix + deviation

    return _minimise_lbfgs(objective, prior)
