"""Binary classifiers built on the sigmoid network, trained in few passes over the data.

When only the final network matters and not the training trajectory, BFGS converges in a few dozen passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop

from ripplekit.operators.learning.backprop import training_set
from ripplekit.operators.learning.descent import LEARNING_RATE
from ripplekit.operators.learning.network import Network

# Maximum absolute initial weight, large enough to break symmetry between the hidden units.
_INIT_WEIGHT_RANGE = 2.0

# Coefficient of the L2 penalty added to the mean loss, which keeps the units from saturating.
_WEIGHT_DECAY = 1e-5

# Multiples of the proposed step, evaluated together in one pass instead of a line search.
_STEP_LENGTHS = np.array([[0.25], [1.0], [4.0]])


def fit_network(
    examples: DataFrame,
    n_inputs: int,
    n_hidden: int,
    seed: int,
    n_init: int = 4,
    n_passes: int = 25,
) -> Network:
    """Fit a network by minimizing the squared error on valid (features, y) rows.

    Multiple random initializations guard against stalling. They share each pass, and the best result is returned.
    """
    rng = np.random.default_rng(seed)
    initial_networks = [
        Network.random(n_inputs, n_hidden, rng, -_INIT_WEIGHT_RANGE, _INIT_WEIGHT_RANGE)
        for _ in range(n_init)
    ]
    optimizers = [_BfgsState(network.vector) for network in initial_networks]
    with training_set(examples, n_inputs) as dataset:
        for _ in range(n_passes if dataset.n_examples else 0):
            trials = np.array([optimizer.trials() for optimizer in optimizers])
            losses, gradients = dataset.evaluate(np.vstack(trials))
            losses = losses.reshape(
                trials.shape[:2]
            ) / dataset.n_examples + _WEIGHT_DECAY * (trials**2).sum(axis=2)
            gradients = (
                gradients.reshape(trials.shape) / dataset.n_examples
                + 2 * _WEIGHT_DECAY * trials
            )
            for optimizer, *trial_results in zip(optimizers, trials, losses, gradients):
                optimizer.learn(*trial_results)
    return Network.from_vector(
        min(optimizers, key=lambda optimizer: optimizer.loss).point, n_hidden
    )


@dataclass(frozen=True)
class CountClassifier:
    """Binary classifier over count columns. ``scaling`` holds the mean and standard deviation of each log1p count."""

    scaling: Mapping[str, Sequence[float]]
    network: Network

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        count_cols: Sequence[str],
        target_col: str,
        n_hidden: int,
        seed: int,
    ) -> CountClassifier:
        """Fit a classifier that predicts the boolean ``target_col`` from ``count_cols``."""
        stats = df.agg(
            *(array(avg(log1p(name)), stddev_pop(log1p(name))) for name in count_cols)
        ).first()
        scaling = {
            name: [mean or 0.0, stddev or 1.0]
            for name, (mean, stddev) in zip(count_cols, stats)
        }
        examples = df.select(
            _build_features(scaling), col(target_col).cast("double").alias("y")
        )
        return cls(scaling, fit_network(examples, len(count_cols) + 1, n_hidden, seed))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with values between 0 and 1."""
        scored = self.network.score(df.select("*", _build_features(self.scaling)))
        return scored.select(*df.columns, col("output").alias("score"))


def _build_features(scaling: Mapping[str, Sequence[float]]) -> Column:
    """Build an array of standardized log1p counts, plus a constant 1 because the network has no bias terms."""
    scaled = [(log1p(name) - mean) / stddev for name, (mean, stddev) in scaling.items()]
    return array(*scaled, lit(1.0)).alias("features")


class _BfgsState:
    """State of one BFGS run: the best ``point`` so far and the inverse Hessian approximation."""

    def __init__(self, point: np.ndarray):
        self.point = point
        self.loss = np.inf
        self._gradient = np.zeros_like(point)
        self._inverse_curvature = np.eye(len(point)) * LEARNING_RATE

    def trials(self) -> np.ndarray:
        return self.point - _STEP_LENGTHS * (self._inverse_curvature @ self._gradient)

    def learn(
        self, trials: np.ndarray, losses: np.ndarray, gradients: np.ndarray
    ) -> None:
        """Move to the best trial point, or shrink the next step if none reduces the loss."""
        best_idx = np.argmin(np.nan_to_num(losses, nan=np.inf))
        if not losses[best_idx] < self.loss:
            self._inverse_curvature *= _STEP_LENGTHS.min() / _STEP_LENGTHS.max()
            return
        step = trials[best_idx] - self.point
        gradient_change = gradients[best_idx] - self._gradient
        if (curvature := step @ gradient_change) > 1e-18:
            projection = np.eye(len(step)) - np.outer(step, gradient_change) / curvature
            self._inverse_curvature = (
                projection @ self._inverse_curvature @ projection.T
            )
            self._inverse_curvature += np.outer(step, step) / curvature
        self.point, self.loss, self._gradient = (
            trials[best_idx],
            losses[best_idx],
            gradients[best_idx],
        )
