"""Parallel mini-batch gradient descent for linear models, equivalent to a sequential run.

With t = (weights, bias, -1), each batch applies t <- U t, where U is the identity minus a multiple of the
batch's moments and does not depend on t. An epoch is therefore a product of small matrices. Since the product
is associative, each task multiplies its own consecutive batches, and these *partial updates* are combined in
order. A batch that spans several tasks produces several partial updates, whose moments are summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from ripplekit.operators.learning.examples import shuffle
from ripplekit.operators.learning.linear import LinearModel
from ripplekit.operators.ordering import add_ordered_index

# Default hyperparameters, and the standard deviation for random weight initialization.
LEARNING_RATE = 0.03
BATCH_SIZE = 10
EPOCHS = 3
INIT_STDDEV = 0.01

# ``batch_start`` is the row index at which the partial update's first batch begins.
_PARTIAL_UPDATE_SCHEMA = "schedule INT, batch_start BIGINT, update ARRAY<DOUBLE>"

# Partial updates are tree-reduced over ranges of this many rows, growing by a factor of _FAN_IN at each level.
_ROWS_PER_MERGE = 10_000_000
_FAN_IN = 100


@dataclass(frozen=True)
class Schedule:
    """SGD hyperparameters. Each batch subtracts ``learning_rate / batch_size`` times the gradient of its total loss.

    An incomplete final batch also divides by ``batch_size``, or by its actual size if ``scale_short_batch`` is set.
    """

    learning_rate: float = LEARNING_RATE
    batch_size: int = BATCH_SIZE
    scale_short_batch: bool = False

    def __post_init__(self):
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    def n_batches(self, n_examples: int) -> int:
        return -(-n_examples // self.batch_size)


@dataclass(frozen=True)
class Epoch:
    """The model-independent update matrix for one pass over the examples in a fixed order."""

    update: np.ndarray

    def apply(self, model: LinearModel) -> LinearModel:
        with np.errstate(all="ignore"):
            return LinearModel.from_vector(self.update @ model.vector)


def init_random_model(width: int, seed: int) -> LinearModel:
    """Create a model with small, normally distributed weights and zero bias."""
    return LinearModel(
        np.random.default_rng(seed).normal(0, INIT_STDDEV, width).tolist()
    )


def train_shuffled(
    examples: DataFrame,
    n_examples: int,
    model: LinearModel,
    schedule: Schedule,
    seed: int,
    epochs: Iterable[int],
) -> Iterator[LinearModel]:
    """Train on valid examples, reshuffling for each epoch number in ``epochs``, and yield the model after each."""
    for epoch_no in epochs:
        [epoch] = plan_epochs(
            shuffle(examples, n_examples, seed, epoch_no),
            n_examples,
            len(model.weights),
            [schedule],
        )
        model = epoch.apply(model)
        yield model


def train_in_order(
    examples: DataFrame,
    n_examples: int,
    start: LinearModel,
    schedules: Sequence[Schedule],
    n_epochs: int,
) -> list[list[LinearModel]]:
    """Train on valid examples in ID order and return the model after each epoch for each schedule.

    All schedules and epochs share a single pass over the data.
    """
    indexed_df = add_ordered_index(examples, "example_id", n_examples)
    runs = []
    for epoch in plan_epochs(indexed_df, n_examples, len(start.weights), schedules):
        models = [start]
        for _ in range(n_epochs):
            models.append(epoch.apply(models[-1]))
        runs.append(models[1:])
    return runs


def plan_epochs(
    indexed_df: DataFrame,
    n_examples: int,
    width: int,
    schedules: Sequence[Schedule],
    rows_per_merge: int = _ROWS_PER_MERGE,
) -> list[Epoch]:
    """Compute each schedule's epoch update in one pass over valid examples with a zero-based ``place`` index."""
    size = width + 2
    compute_updates = partial(
        _compute_partial_updates, schedules=schedules, n_examples=n_examples
    )
    updates_df = indexed_df.select("place", "features", "y").mapInArrow(
        compute_updates, _PARTIAL_UPDATE_SCHEMA
    )
    while rows_per_merge < n_examples:
        bucketed_df = updates_df.withColumn(
            "stretch", floor(col("batch_start") / rows_per_merge)
        )
        updates_df = bucketed_df.groupBy("schedule", "stretch").applyInArrow(
            lambda group: _merge_update_group(group, size), _PARTIAL_UPDATE_SCHEMA
        )
        rows_per_merge *= _FAN_IN

    updates = updates_df.toArrow()
    schedule_ids = updates["schedule"].to_numpy()
    return [
        Epoch(_combine_partial_updates(updates.filter(schedule_ids == i), size))
        for i in range(len(schedules))
    ]


def _compute_partial_updates(
    batches: Iterator[pa.RecordBatch], schedules: Sequence[Schedule], n_examples: int
) -> Iterator[pa.RecordBatch]:
    for record_batch in filter(len, batches):
        row_indices = record_batch["place"].to_numpy()
        features = (
            record_batch["features"].flatten().to_numpy().reshape(len(row_indices), -1)
        )
        z = np.column_stack(
            [features, np.ones(len(row_indices)), record_batch["y"].to_numpy()]
        )
        gaps = np.flatnonzero(np.diff(row_indices) != 1) + 1
        partial_updates = [
            (schedule_id, batch_start, update)
            for offset, segment in zip(row_indices[np.r_[0, gaps]], np.split(z, gaps))
            for schedule_id, schedule in enumerate(schedules)
            for batch_start, update in _split_at_batch_boundaries(
                segment, int(offset), schedule, n_examples
            )
        ]
        yield from _to_arrow_table(partial_updates).to_batches()


def _split_at_batch_boundaries(
    z: np.ndarray, offset: int, schedule: Schedule, n_examples: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split consecutive rows into a leading partial batch, full batches and a trailing partial batch.

    Yields (batch_start, update) for each non-empty segment.
    """
    size = schedule.batch_size
    head_end = min(-offset % size, len(z))
    tail_start = head_end + (len(z) - head_end) // size * size
    for start, stop in ((0, head_end), (head_end, tail_start), (tail_start, len(z))):
        if start < stop:
            batch_start = (offset + start) // size * size
            divisor = (
                min(size, n_examples - batch_start)
                if schedule.scale_short_batch
                else size
            )
            mini_batches = z[start:stop].reshape(
                -1, min(size, stop - start), z.shape[1]
            )
            with np.errstate(all="ignore"):
                steps = (
                    mini_batches.transpose(0, 2, 1)
                    @ mini_batches
                    * (schedule.learning_rate / divisor)
                )
            steps[:, -1, :] = 0
            yield batch_start, _compose_updates(np.eye(z.shape[1]) - steps)


def _compose_updates(updates: np.ndarray) -> np.ndarray:
    """Compose a sequence of updates into one matrix by repeatedly multiplying adjacent pairs."""
    with np.errstate(all="ignore"):
        while len(updates) > 1:
            earlier, later = updates[0:-1:2], updates[1::2]
            updates = np.concatenate([later @ earlier, updates[2 * len(later) :]])
    return updates[0]


def _combine_partial_updates(partials: pa.Table, size: int) -> np.ndarray:
    """Combine partial updates into one matrix. Together they must cover complete, consecutive batches."""
    if not partials.num_rows:
        return np.eye(size)
    partials = partials.sort_by("batch_start")
    updates = (
        partials["update"].combine_chunks().flatten().to_numpy().reshape(-1, size, size)
    )
    _, starts, n_parts = np.unique(
        partials["batch_start"].to_numpy(), return_index=True, return_counts=True
    )
    return _compose_updates(
        np.add.reduceat(updates, starts) - (n_parts - 1)[:, None, None] * np.eye(size)
    )


def _merge_update_group(partials: pa.Table, size: int) -> pa.Table:
    batch_start = partials["batch_start"].to_numpy().min()
    return _to_arrow_table(
        [
            (
                partials["schedule"][0].as_py(),
                batch_start,
                _combine_partial_updates(partials, size),
            )
        ]
    )


def _to_arrow_table(partials: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    schedule_ids, batch_starts, updates = zip(*partials)
    return pa.table(
        {
            "schedule": pa.array(schedule_ids, pa.int32()),
            "batch_start": pa.array(batch_starts, pa.int64()),
            "update": pa.array(
                [update.ravel() for update in updates], pa.list_(pa.float64())
            ),
        }
    )
