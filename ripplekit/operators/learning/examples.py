"""Training examples: rows of (example_id, features, y)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, isnull, least, lit, size, when

from ripplekit.functions.draws import normal
from ripplekit.functions.numeric import all_finite, dot, is_finite, is_finite_vector
from ripplekit.operators.ordering import add_shuffled_index


@dataclass(frozen=True)
class ExampleSpec:
    """Validation rules for examples: ``width`` finite features and a finite target (0 or 1 if ``binary``)."""

    width: int
    binary: bool = False

    def usable(self, examples: DataFrame) -> DataFrame:
        return examples.filter(
            is_finite_vector("features", self.width) & self._has_valid_target()
        )

    def rejected(self, examples: DataFrame) -> DataFrame:
        """Return the invalid examples, each with a rejection ``reason``."""
        reason = (
            when(isnull("features"), "missing_features")
            .when(size("features") != self.width, "wrong_width")
            .when(~all_finite("features"), "feature_not_finite")
            .when(isnull("y"), "missing_target")
            .when(~self._has_valid_target(), "invalid_target")
        )
        return examples.withColumn("reason", reason).filter("reason IS NOT NULL")

    def _has_valid_target(self) -> Column:
        return (col("y") == 0) | (col("y") == 1) if self.binary else is_finite("y")


def generate_examples(
    ids: DataFrame, weights: Sequence[float], bias: float, noise: float, seed: int
) -> DataFrame:
    """Generate one example per ``example_id``, with standard normal features and a linear target plus normal noise."""
    features = array(
        *(normal("example_id", seed, f"feature {i}") for i in range(len(weights)))
    )
    target = (
        dot("features", weights) + bias + noise * normal("example_id", seed, "noise")
    )
    return ids.select("example_id", features.alias("features")).withColumn("y", target)


def shuffle(examples: DataFrame, n_examples: int, seed: int, epoch: int) -> DataFrame:
    """Add ``place``, each example's index in the shuffled order for the given epoch."""
    return add_shuffled_index(
        examples, "example_id", n_examples, seed, f"epoch {epoch}"
    )


def assign_batches(
    indexed_examples: DataFrame, n_examples: int, batch_size: int
) -> DataFrame:
    """Batch examples by consecutive ``place``, adding ``batch_id`` and ``batch_size``. The last may be smaller."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    batched = indexed_examples.withColumn("batch_id", floor(col("place") / batch_size))
    remaining = n_examples - col("batch_id") * batch_size
    return batched.withColumn(
        "batch_size", least(lit(batch_size), remaining).cast("int")
    )
