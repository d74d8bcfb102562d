"""Linear models: scoring, gradients and exact least squares.

With an example written as z = (features, 1, y) and a model as t = (weights, bias, -1), the error is the dot product
z.t. Fitting and evaluating a model requires only the triangular R factor of the examples; see `factors`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, var_pop, when

from ripplekit.functions.numeric import dot, is_finite, is_finite_vector, squared_loss
from ripplekit.operators.frames import create_small_dataframe
from ripplekit.operators.learning.factors import Factors, compute_group_factors


@dataclass(frozen=True)
class LinearModel:
    weights: Sequence[float]
    bias: float = 0.0

    @classmethod
    def from_vector(cls, vector: Sequence[float]) -> LinearModel:
        *weights, bias, _ = map(float, vector)
        return cls(weights, bias)

    @property
    def vector(self) -> np.ndarray:
        return np.array([*self.weights, self.bias, -1.0])

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``prediction``, ``error`` and ``loss`` columns, each null where its inputs are invalid."""
        prediction = when(
            is_finite_vector("features", len(self.weights)),
            dot("features", self.weights) + self.bias,
        )
        return (
            examples.withColumn("prediction", prediction)
            .withColumn("error", when(is_finite("y"), col("prediction") - col("y")))
            .withColumn("loss", squared_loss(col("error")))
        )

    def gradient_sums(self) -> dict[str, Column]:
        """Return aggregate expressions for the total loss and its gradient over scored examples."""
        error = col("error")
        features = col("features")
        weight_gradients = {
            f"g{i}": F.sum(error * features[i]) for i in range(len(self.weights))
        }
        return {"loss_sum": F.sum("loss"), **weight_gradients, "g_bias": F.sum(error)}


def compute_global_factor(examples: DataFrame, width: int) -> Factors:
    """Compute the R factor of all examples in a single pass. The examples must be valid."""
    factor_table = compute_group_factors(examples, lit(0), width).toArrow()
    return (
        Factors.of(factor_table, width)[0]
        if len(factor_table)
        else Factors.empty(width)
    )


def mean_loss(factor: Factors, model: LinearModel) -> float | None:
    """Return half the mean squared error, or None if there are no examples or the result is not finite."""
    return _finite_or_none(factor.mean_loss(model.vector[:-1]))


def parameter_names(width: int) -> list[str]:
    return [*(f"w{i}" for i in range(width)), "bias"]


def fit_groups(factors: DataFrame, width: int, min_examples: int = 1) -> DataFrame:
    """Replace each row's ``factor`` with least-squares parameters and ``mean_loss``, fitting groups in batches.

    Parameters and loss are null for groups with fewer than ``min_examples`` examples.
    """
    result_cols = [*parameter_names(width), "mean_loss"]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_factors = Factors.of(batch, width)
            parameters = batch_factors.least_squares()
            values = np.vstack([parameters.T, batch_factors.mean_loss(parameters)])
            null_masks = ~np.isfinite(values) | (
                batch_factors.n_examples < min_examples
            )
            columns = {
                name: pa.array(value, mask=mask)
                for name, value, mask in zip(result_cols, values, null_masks)
            }
            yield pa.record_batch(
                {"group": batch["group"], "n_examples": batch["n_examples"], **columns}
            )

    base_fields = [f"{name} {dtype}" for name, dtype in factors.drop("factor").dtypes]
    return factors.mapInArrow(
        fit_partition,
        ", ".join([*base_fields, *(f"{name} DOUBLE" for name in result_cols)]),
    )


def fit_all(examples: DataFrame, width: int) -> DataFrame:
    """Return one row with ``n_examples``, the global least-squares parameters, ``mean_loss`` and ``r_squared``."""
    factor = compute_global_factor(examples, width)
    parameters = factor.least_squares()
    loss = _finite_or_none(factor.mean_loss(parameters))
    variance = examples.agg(when(F.min("y") < F.max("y"), var_pop("y"))).first()[0]
    r_squared = 1 - 2 * loss / variance if variance and loss is not None else None
    result_fields = [
        f"{name} DOUBLE" for name in (*parameter_names(width), "mean_loss", "r_squared")
    ]
    row = factor.n_examples, *map(_finite_or_none, parameters), loss, r_squared
    return create_small_dataframe(
        examples.sparkSession, [row], ", ".join(["n_examples BIGINT", *result_fields])
    )


def cross_validate(examples: DataFrame, width: int, n_folds: int) -> DataFrame:
    """Run k-fold cross-validation of least squares in a single pass, assigning folds by ``example_id``.

    Returns the example counts and the train, test and baseline losses for each fold.
    """
    if n_folds < 2:
        raise ValueError("there must be at least 2 folds")
    fold_table = compute_group_factors(
        examples, pmod("example_id", n_folds), width
    ).toArrow()
    factors = Factors.of(fold_table, width)
    empty_factor = Factors.empty(width)
    factors_by_fold = {
        fold: factors[index]
        for index, fold in enumerate(fold_table["group"].to_pylist())
    }
    rows = []
    for fold in range(n_folds):
        test = factors_by_fold.get(fold, empty_factor)
        train = sum(
            (
                factors_by_fold[other]
                for other in sorted(factors_by_fold)
                if other != fold
            ),
            empty_factor,
        )
        params = train.least_squares()
        losses = (
            train.mean_loss(params),
            test.mean_loss(params),
            test.mean_loss(_mean_baseline_parameters(train)),
        )
        rows.append(
            (fold, train.n_examples, test.n_examples, *map(_finite_or_none, losses))
        )
    schema = "fold INT, n_train BIGINT, n_test BIGINT, train_loss DOUBLE, test_loss DOUBLE, baseline_loss DOUBLE"
    return create_small_dataframe(examples.sparkSession, rows, schema)


def _mean_baseline_parameters(factor: Factors) -> np.ndarray:
    """Return the parameters of a baseline model that always predicts the target mean."""
    ones, targets = factor.matrix.T[-2:]
    return np.append(
        np.zeros(len(ones) - 2),
        ones @ targets / factor.n_examples if factor.n_examples else math.nan,
    )


def _finite_or_none(value: float) -> float | None:
    return float(value) if math.isfinite(value) else None
