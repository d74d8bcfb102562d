"""A neural network with one sigmoid hidden layer, one sigmoid output and no biases."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, when

from ripplekit.functions.numeric import dot, is_finite_vector, sigmoid

# Default hidden layer size.
HIDDEN_UNITS = 4

# Weighted sums are computed at this scale and then rescaled. Scaling by a power of two is exact, and very large
# features overflow to a correctly signed infinity instead of producing NaN.
_OVERFLOW_GUARD_SCALE = 2.0**-64


@dataclass(frozen=True)
class Network:
    """Network weights: ``w1[i][j]`` connects input i to hidden unit j, and ``w2[j]`` connects unit j to the output."""

    w1: Sequence[Sequence[float]]
    w2: Sequence[float]

    def __post_init__(self):
        if (
            not self.w1
            or not self.w2
            or any(len(row) != len(self.w2) for row in self.w1)
        ):
            raise ValueError(
                "w1 needs one row per input, each with one weight per entry of w2"
            )

    @classmethod
    def random(
        cls,
        n_inputs: int,
        n_hidden: int,
        rng: np.random.Generator,
        low: float = 0.0,
        high: float = 1.0,
    ) -> Network:
        """Create a network with weights sampled uniformly between ``low`` and ``high``."""
        return cls.from_vector(
            rng.uniform(low, high, (n_inputs + 1) * n_hidden), n_hidden
        )

    @classmethod
    def from_vector(cls, vector: np.ndarray, n_hidden: int) -> Network:
        *w1, w2 = np.reshape(vector, (-1, n_hidden)).tolist()
        return cls(w1, w2)

    @property
    def vector(self) -> np.ndarray:
        """All weights as a flat vector, in the same order as `addresses`."""
        return np.array([*self.w1, self.w2], dtype=float).ravel()

    @property
    def n_inputs(self) -> int:
        return len(self.w1)

    @property
    def n_hidden(self) -> int:
        return len(self.w2)

    def addresses(self) -> Iterator[tuple[int, int, int]]:
        """Yield (layer, from_unit, to_unit) for each weight."""
        yield from (
            (1, i, j) for i in range(self.n_inputs) for j in range(self.n_hidden)
        )
        yield from ((2, j, 0) for j in range(self.n_hidden))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the ``hidden`` activation array and the ``output`` column, both null where ``features`` is invalid."""
        logits = (
            dot("features", [weight * _OVERFLOW_GUARD_SCALE for weight in weights])
            / _OVERFLOW_GUARD_SCALE
            for weights in zip(*self.w1)
        )
        hidden = when(
            is_finite_vector("features", self.n_inputs), array(*map(sigmoid, logits))
        )
        return examples.withColumn("hidden", hidden).withColumn(
            "output", sigmoid(dot("hidden", self.w2))
        )
