"""Loss computation and optimization for logistic regression on one-hot features.

Tasks call :func:`accumulate_loss_sums` on their blocks of examples. Spark sums the results, and
:class:`LbfgsOptimizer` uses the total to compute the next trial weights.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-8
SUFFICIENT_DECREASE = 1e-4
MAX_STEP_SIZE = 4.0


class ExampleBlock(NamedTuple):
    """Distinct feature vectors with their example and positive label counts.

    ``positions`` has one row per vector and one column per feature, starting with the bias. Each
    entry is a weight index, or ``len(weights)`` if the feature is inactive.
    """

    positions: np.ndarray
    examples: np.ndarray
    positives: np.ndarray


def accumulate_loss_sums(
    block: ExampleBlock, weights: np.ndarray, sums: np.ndarray | None = None
) -> np.ndarray:
    """Sum the loss and its derivatives over a block, accumulating into ``sums`` in place if given.

    The returned vector holds the log loss, the gradient, the Hessian diagonal, and the flattened
    feature-level Hessian (the curvature when all weights of a feature shift together).
    """
    num_weights = len(weights)
    num_features = block.positions.shape[1]
    if sums is None:
        sums = np.zeros(1 + 2 * num_weights + num_features**2)
    columns = np.ascontiguousarray(block.positions.T, np.intp)
    active_mask = columns < num_weights
    logits = np.zeros(len(block.examples))
    for column, is_active in zip(columns, active_mask):
        logits += weights.take(column, mode="clip") * is_active
    softplus = np.logaddexp(0.0, logits)
    residuals = block.examples * np.exp(logits - softplus) - block.positives
    curvatures = block.examples * np.exp(logits - 2 * softplus)

    sums[0] += (block.examples * softplus - block.positives * logits).sum()
    for acc, values in ((sums[1:], residuals), (sums[1 + num_weights :], curvatures)):
        # Inactive features write to the entry just past the last weight, so save and restore it.
        saved_value = acc[num_weights]
        for column in columns:
            np.add.at(acc, column, values)
        acc[num_weights] = saved_value
    scaled = active_mask * np.sqrt(curvatures)
    sums[1 + 2 * num_weights :] += (scaled @ scaled.T).ravel()
    return sums


class LbfgsOptimizer:
    """Minimize the summed log loss plus ``precision / 2 * (weight - prior_mean) ** 2`` with L-BFGS.

    The caller evaluates :attr:`trial` and passes the sums to :meth:`update` until
    :attr:`converged` is true, so multiple optimizers can share one pass over the data. Data passes
    dominate the cost at scale; Hessian preconditioning keeps them to about ten.
    """

    def __init__(
        self,
        feature_indices: np.ndarray,
        start: np.ndarray,
        precision: np.ndarray,
        prior_mean: np.ndarray | float = 0.0,
        tolerance: float = TOLERANCE,
    ):
        self._tolerance = tolerance
        self._feature_of = feature_indices
        self._precision = precision
        self._centre = prior_mean
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=LBFGS_HISTORY_SIZE
        )
        self._gradient = np.zeros_like(start)
        self.weights = self.trial = start
        self.curvature = np.zeros_like(start)
        self.objective = np.inf
        self.converged = False

    def update(self, sums: np.ndarray) -> None:
        """Accept the trial weights or backtrack, given their :func:`accumulate_loss_sums` result."""
        num_weights = len(self.weights)
        (loss,), loss_gradient, curvature, feature_hessian = np.split(
            sums, [1, 1 + num_weights, 1 + 2 * num_weights]
        )
        penalty_gradient = self._precision * (self.trial - self._centre)
        objective = float(loss + penalty_gradient @ (self.trial - self._centre) / 2)
        if not np.isfinite(objective):
            raise ArithmeticError("the training objective is not finite")

        step = self.trial - self.weights
        if objective > self.objective + SUFFICIENT_DECREASE * (self._gradient @ step):
            self._propose(step / 3)
            return
        gradient = loss_gradient + penalty_gradient
        if step @ (gradient - self._gradient) > 0:
            self._history.append((step, gradient - self._gradient))
        self.weights, self.objective = self.trial, objective
        self._gradient, self.curvature = gradient, curvature
        self._propose(self._direction(feature_hessian))

    def _propose(self, step: np.ndarray) -> None:
        expected_decrease = -float(self._gradient @ step)
        self.converged = expected_decrease <= self._tolerance * max(self.objective, 1.0)
        max_step = max(MAX_STEP_SIZE, np.abs(self.weights).max())
        self.trial = self.weights + step * (
            max_step / max(max_step, np.abs(step).max())
        )

    def _direction(self, feature_hessian: np.ndarray) -> np.ndarray:
        direction, alphas = -self._gradient, []
        for step, gradient_delta in reversed(self._history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        direction = self._precondition(direction, feature_hessian)
        for (step, gradient_delta), alpha in zip(self._history, reversed(alphas)):
            direction = (
                direction
                + (alpha - gradient_delta @ direction / (step @ gradient_delta)) * step
            )
        return direction

    def _precondition(
        self, vector: np.ndarray, feature_hessian: np.ndarray
    ) -> np.ndarray:
        """Apply an approximate inverse Hessian that assumes independent features.

        Raising all weights of a feature and lowering the bias barely changes the loss. A diagonal
        preconditioner cannot capture this, so the per-feature offsets are solved for jointly.
        """
        num_features = int(np.sqrt(len(feature_hessian)))
        diagonal = self.curvature + self._precision + 1e-12

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(self._feature_of, values, num_features)

        joint_hessian = feature_hessian.reshape(num_features, num_features) + np.diag(
            sum_by_feature(self._precision)
        )
        joint_hessian += np.diag(1e-12 * (1 + joint_hessian.diagonal()))
        totals = sum_by_feature(vector)
        offsets = np.linalg.solve(joint_hessian, totals) - totals / (
            sum_by_feature(diagonal) + 1e-300
        )
        return vector / diagonal + offsets[self._feature_of]
