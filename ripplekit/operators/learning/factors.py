"""Distributed tall-skinny QR (TSQR) factorization and least-squares solving.

Stack the examples z = (features, 1, y) as rows of Z = QR. Because Q preserves norms, the small triangular *factor* R
gives every linear model the same squared error as Z. Factoring stacked R factors yields the factor of their combined
examples, so they support partial aggregation. Unlike the normal equations, this does not square the condition number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit

# After scaling columns to unit norm, singular values at or below this threshold indicate linearly dependent features.
_RANK_TOLERANCE = 1e-13

# A task flushes its partially aggregated factors once it has buffered more than this many groups.
_GROUPS_PER_TASK = 10_000


def compute_group_factors(examples: DataFrame, group: Column, width: int) -> DataFrame:
    """Return (group, n_examples, factor) for each group, where ``factor`` is R in row-major order.

    Requires valid examples and a non-null ``group``.
    """
    z = concat("features", array(lit(1.0), "y"))
    row_factors = examples.select(
        group.alias("group"), lit(1).cast("long").alias("n_examples"), z.alias("factor")
    )
    return merge_factors(row_factors, width)


def merge_factors(factors: DataFrame, width: int) -> DataFrame:
    """Merge factors into one row per group, using map-side aggregation to handle skewed groups."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer = [_merge_factor_batches([*buffer, batch], width + 2)]
            if len(buffer[0]) > _GROUPS_PER_TASK:
                yield buffer.pop()
        yield from buffer

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            merged = _merge_factor_batches([*pending, batch], width + 2)
            pending = [merged[-1:]]
            yield merged[:-1]
        yield from pending

    schema = f"group {factors.schema['group'].dataType.simpleString()}, n_examples BIGINT, factor ARRAY<DOUBLE>"
    partial_factors = factors.mapInArrow(merge_partition, schema)
    return (
        partial_factors.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(merge_sorted, schema)
    )


def compute_cumulative_factors(days: DataFrame, width: int) -> DataFrame:
    """Merge each day's factor with those of all earlier days.

    A single partition is safe here because there is only one row per day.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cumulative = Factors.empty(width)
        for batch in batches:
            daily, totals = Factors.of(batch, width), []
            for day in range(len(batch)):
                totals.append(cumulative := cumulative + daily[day])
            columns = {
                "n_examples": [f.n_examples for f in totals],
                "factor": [f.matrix.ravel() for f in totals],
            }
            yield pa.record_batch({"group": batch["group"], **columns})

    return (
        days.repartition(1)
        .sortWithinPartitions("group")
        .mapInArrow(accumulate, days.schema)
    )


@dataclass(frozen=True)
class Factors:
    """A square R factor and its example count, or a batch of factors and counts."""

    matrix: np.ndarray
    n_examples: np.ndarray | int

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, width: int) -> Factors:
        size = width + 2
        matrices = np.zeros((len(batch), size * size))
        value_mask = (
            np.arange(size * size)
            < pc.list_value_length(batch["factor"]).to_numpy()[:, None]
        )
        matrices[value_mask] = pc.list_flatten(batch["factor"]).to_numpy()
        return cls(matrices.reshape(-1, size, size), batch["n_examples"].to_numpy())

    @classmethod
    def empty(cls, width: int) -> Factors:
        return cls(np.zeros((width + 2, width + 2)), 0)

    def __getitem__(self, index: int) -> Factors:
        return Factors(self.matrix[index], int(self.n_examples[index]))

    def __add__(self, other: Factors) -> Factors:
        return Factors(
            np.linalg.qr(np.vstack([self.matrix, other.matrix]), "r"),
            self.n_examples + other.n_examples,
        )

    def mean_loss(self, parameters: np.ndarray) -> np.ndarray:
        """Return half the mean squared error for the given weights and bias, or NaN if there are no examples."""
        with np.errstate(all="ignore"):
            errors = (self.matrix[..., :-1] @ parameters[..., None])[
                ..., 0
            ] - self.matrix[..., -1]
            return (errors**2).sum(axis=-1) / (2 * self.n_examples)

    def least_squares(self) -> np.ndarray:
        """Return the minimum-norm least-squares solution, or NaN if the factor is empty or non-finite."""
        solvable = np.isfinite(self.matrix).all(axis=(-2, -1)) & (self.n_examples > 0)
        matrix = np.where(solvable[..., None, None], self.matrix, 0)
        inputs = matrix[..., :-1, :-1]
        targets = matrix[..., :-1, -1:]
        column_norms = np.hypot.reduce(inputs, axis=-2, keepdims=True)
        scale = np.where(column_norms > 0, column_norms, 1)
        u, singular_values, vh = np.linalg.svd(inputs / scale)
        directions = (vh / scale).mT
        in_null_space = singular_values <= _RANK_TOLERANCE
        solution = directions @ (
            u.mT @ targets / np.where(in_null_space, np.inf, singular_values)[..., None]
        )
        null_basis = (
            np.linalg.qr(directions[..., ::-1]).Q * in_null_space[..., None, ::-1]
        )
        solution -= null_basis @ (null_basis.mT @ solution)
        return np.where(solvable[..., None], solution[..., 0], np.nan)


def _merge_factor_batches(batches: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    """Merge batches into one row per group, in order of first appearance.

    Groups with similar row counts are zero-padded and factored in a single batched QR call.
    """
    groups, counts, factors = (
        pa.concat_arrays([_normalize_list_type(batch[i]) for batch in batches])
        for i in range(3)
    )
    groups = groups.dictionary_encode()
    group_ids = groups.indices.to_numpy()
    row_groups = np.repeat(group_ids, pc.list_value_length(factors).to_numpy() // size)
    order = np.argsort(row_groups, kind="stable")
    rows, row_groups, heights = (
        factors.flatten().to_numpy().reshape(-1, size)[order],
        row_groups[order],
        np.bincount(row_groups),
    )

    padded_heights = 2 ** np.ceil(np.log2(np.maximum(heights, size))).astype(int)
    merged = np.empty((len(heights), size, size))
    for height in np.unique(padded_heights):
        group_mask = padded_heights == height
        stack = np.zeros((group_mask.sum(), height, size))
        stack[np.arange(height) < heights[group_mask, None]] = rows[
            group_mask[row_groups]
        ]
        merged[group_mask] = np.linalg.qr(stack, "r")

    output_heights = np.minimum(heights, size)
    values = merged[np.arange(size) < output_heights[:, None]].ravel()
    factor_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(output_heights * size)), values
    )
    n_examples = np.bincount(group_ids, counts.to_numpy()).astype(np.int64)
    return pa.record_batch(
        {"group": groups.dictionary, "n_examples": n_examples, "factor": factor_lists}
    )


def _normalize_list_type(column: pa.Array) -> pa.Array:
    """Cast list columns to a common Arrow type.

    Spark uses a different element field name than the lists built here, which Arrow treats as a type mismatch.
    """
    return (
        column.cast(pa.list_(pa.float64())) if pa.types.is_list(column.type) else column
    )
