"""Distributed computation of the sum of squared errors and its gradient for sigmoid networks.

The examples are cached as dense blocks. In each pass, every task backpropagates over its blocks with NumPy and
returns one small array of partial sums, so only weights and gradients ever leave the executors. The blocks are an RDD
because training runs thousands of short passes, and query planning would take longer than the pass itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from ripplekit.session import freeze_gc_objects, partitions_for

# Rows per cached block, and values per temporary NumPy array; the latter keeps the working set in the CPU cache.
_BLOCK_ROWS = 4096
_CHUNK_VALUES = 32_768

# Above this task count, partial sums are pre-aggregated in a shuffle before being collected to the driver.
MAX_FETCHED_PARTIALS = 256


@dataclass(frozen=True)
class TrainingSet:
    """Valid examples stored as dense blocks, each with one row per feature and a final row of targets."""

    blocks: RDD[np.ndarray]
    n_inputs: int
    n_examples: int
    n_tasks: int

    def evaluate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the sum of squared errors and its gradient for each weight vector, in one pass over the examples.

        Partial sums are added in partition order, so results are bitwise reproducible.
        """
        sum_partition = partial(
            _sum_over_blocks, vectors=np.atleast_2d(vectors), n_inputs=self.n_inputs
        )
        partials = self.blocks.mapPartitionsWithIndex(sum_partition)
        if self.n_tasks > MAX_FETCHED_PARTIALS:
            buckets = partials.groupBy(
                lambda kv: kv[0] % MAX_FETCHED_PARTIALS, MAX_FETCHED_PARTIALS
            )
            partials = buckets.mapValues(_add_in_order)
        sums = _add_in_order(partials.collect())
        return sums[:, 0], sums[:, 1:]

    def mean_loss(self, vector: np.ndarray) -> float | None:
        """Return the mean squared error for one weight vector, or None if there are no examples."""
        return (
            float(self.evaluate(vector)[0][0]) / self.n_examples
            if self.n_examples
            else None
        )


@contextmanager
def training_set(examples: DataFrame, n_inputs: int) -> Iterator[TrainingSet]:
    """Repartition valid (features, y) rows evenly and cache them for repeated passes."""
    n_examples = examples.count()
    n_tasks = partitions_for(examples.sparkSession, n_examples)
    packed = (
        examples.select("features", "y")
        .repartition(n_tasks)
        .mapInArrow(_pack_blocks, "block BINARY")
    )
    blocks = packed.rdd.map(
        lambda row: np.frombuffer(row.block).reshape(n_inputs + 1, -1)
    )
    try:
        yield TrainingSet(
            blocks.persist(StorageLevel.MEMORY_AND_DISK), n_inputs, n_examples, n_tasks
        )
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
        columns = np.vstack([features.T, batch["y"].to_numpy()], dtype=float)
        offsets = range(0, batch.num_rows, _BLOCK_ROWS)
        yield pa.record_batch(
            {"block": [columns[:, i : i + _BLOCK_ROWS].tobytes() for i in offsets]}
        )


def _sum_over_blocks(
    task: int, blocks: Iterable[np.ndarray], vectors: np.ndarray, n_inputs: int
) -> Iterator[tuple[int, np.ndarray]]:
    freeze_gc_objects()
    layers = vectors.reshape(len(vectors), n_inputs + 1, -1)
    sums = np.zeros((len(vectors), 1 + vectors.shape[1]))
    for block in blocks:
        chunk_size = max(1, _CHUNK_VALUES // (block.shape[1] * layers.shape[2]))
        for i in range(0, len(vectors), chunk_size):
            sums[i : i + chunk_size] += _back_propagate(
                block[:-1], block[-1], layers[i : i + chunk_size]
            )
    yield task, sums


def _back_propagate(
    inputs: np.ndarray, targets: np.ndarray, layers: np.ndarray
) -> np.ndarray:
    """Compute the loss and gradient of several networks on one block. Axes are (network, unit, example)."""
    w1, w2 = layers[:, :-1], layers[:, -1:]
    hidden = _activate(w1.transpose(0, 2, 1), inputs)
    output = _activate(w2, hidden)
    error = output - targets
    grad_logits = 2 * error * (output - output**2)
    grad_w1 = (inputs * grad_logits) @ (hidden - hidden**2).transpose(0, 2, 1) * w2
    grad_w2 = grad_logits @ hidden.transpose(0, 2, 1)
    loss = error @ error.transpose(0, 2, 1)
    return np.hstack(
        [part.reshape(len(layers), -1) for part in (loss, grad_w1, grad_w2)]
    )


def _activate(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the sigmoid of ``weights @ inputs``, computed with in-place operations."""
    values = -weights @ inputs
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _add_in_order(partials: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(sums for _, sums in sorted(partials, key=lambda kv: kv[0]))
