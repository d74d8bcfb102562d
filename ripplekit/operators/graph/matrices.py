"""Batches of independent graphs stored as dense matrices, with rows of (matrix_id, row_index, cells).

Spark distributes the matrices across tasks, and each small matrix is iterated locally with numpy. A matrix above the
size limit is never collected into a single task: it is converted to a sparse graph for the distributed operators.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from ripplekit.functions.numeric import all_finite
from ripplekit.operators.frames import observe_metrics
from ripplekit.operators.graph import hits, pagerank
from ripplekit.operators.graph.model import Graph
from ripplekit.operators.graph.validation import is_close_to_one
from ripplekit.operators.graph.vectors import SCORE_FLOOR
from ripplekit.operators.lineage import materialize
from ripplekit.operators.skew import salted_join

# Matrices with up to this many rows (2 MB) are processed within a single task.
DENSE_LIMIT = 512

# Maps each orientation to the cell indices used as the edge's (source, destination).
ORIENTATIONS = {
    "column_to_row": ("column_index", "row_index"),
    "row_to_column": ("row_index", "column_index"),
}


@dataclass(frozen=True)
class ValidatedMatrices:
    """Validated matrices. ``verdicts`` holds each matrix's ``n_rows`` and rejection ``reason`` (null if valid)."""

    rows: DataFrame
    verdicts: DataFrame
    largest: int

    @classmethod
    def checked(
        cls, rows: DataFrame, *, require_stochastic: bool = False
    ) -> ValidatedMatrices:
        """Validate that each matrix is square and complete, with finite, non-negative cells."""
        n_rows, n_cols = count("*"), F.size("cells")
        reason = (
            when(
                (F.min("row_index") != 0) | (F.max("row_index") != n_rows - 1),
                "missing_row",
            )
            .when(count("cells") < n_rows, "null_row")
            .when((F.min(n_cols) != n_rows) | (F.max(n_cols) != n_rows), "not_square")
            .when(~bool_and(all_finite("cells")), "cell_not_finite")
            .when(F.min(array_min("cells")) < 0, "negative_cell")
        )
        results = rows.groupBy("matrix_id").agg(
            n_rows.alias("n_rows"), reason.alias("reason")
        )
        if require_stochastic:
            reason = coalesce("reason", when(~col("is_stochastic"), "not_stochastic"))
            results = results.join(_check_column_stochastic(rows), "matrix_id", "left")
            results = results.withColumn("reason", reason).drop("is_stochastic")
        results, metrics = observe_metrics(
            results, F.max(when(isnull("reason"), col("n_rows"))).alias("largest")
        )
        return cls(rows, materialize(results), metrics.get["largest"] or 0)

    def rejected(self) -> DataFrame:
        """Return (matrix_id, n_rows, reason) for each matrix that failed validation."""
        return self.verdicts.filter("reason IS NOT NULL")

    def vertices(self) -> DataFrame:
        """Return (matrix_id, vertex) for the valid matrices, including isolated vertices."""
        return self._rows_of(self._accepted).select(
            "matrix_id", col("row_index").alias("vertex")
        )

    def edges(self, orientation: str = "column_to_row") -> DataFrame:
        """Return one edge per non-zero cell, flagged with whether its matrix is column-stochastic."""
        flagged_rows = self._rows_of(
            materialize(
                self._accepted.join(_check_column_stochastic(self.rows), "matrix_id")
            )
        )
        return _links(flagged_rows, orientation).select(
            "matrix_id", "src", "dst", "weight", "is_stochastic"
        )

    def pagerank(
        self,
        iterations: int = pagerank.ITERATIONS,
        damping: float = pagerank.DAMPING,
        dense_limit: int = DENSE_LIMIT,
    ) -> DataFrame:
        """Return (matrix_id, vertex, rank) for stochastic matrices where cell [i][j] is the edge from j to i."""
        ranks = self._in_tasks(
            partial(_dense_pagerank, iterations=iterations, damping=damping),
            ["rank"],
            dense_limit,
        )
        if self.largest <= dense_limit:
            return ranks
        sparse_ranks = pagerank.run_iterations(
            self._as_graph("column_to_row", dense_limit), iterations, damping
        )
        return ranks.union(sparse_ranks.select("matrix_id", "id", "rank"))

    def hits(
        self, iterations: int = hits.ITERATIONS, dense_limit: int = DENSE_LIMIT
    ) -> DataFrame:
        """Return (matrix_id, vertex, authority, hub) for matrices where cell [i][j] is the edge from i to j."""
        scores = self._in_tasks(
            partial(_dense_hits, iterations=iterations), hits.ROLES, dense_limit
        )
        if self.largest <= dense_limit:
            return scores
        sparse_scores = hits.hits(
            self._as_graph("row_to_column", dense_limit), iterations
        )
        return scores.union(sparse_scores.select("matrix_id", "id", *hits.ROLES))

    @property
    def _accepted(self) -> DataFrame:
        return self.verdicts.filter("reason IS NULL").drop("reason")

    def _rows_of(self, matrices: DataFrame) -> DataFrame:
        return salted_join(self.rows, matrices, "matrix_id")

    def _as_graph(self, orientation: str, dense_limit: int) -> Graph:
        """Combine all matrices above ``dense_limit`` into one graph, with a disjoint subgraph per matrix."""
        rows = self._rows_of(self._accepted.filter(col("n_rows") > dense_limit))
        vertices = rows.select("matrix_id", col("row_index").alias("id"))
        return Graph.of(
            vertices,
            _links(rows, orientation).select("matrix_id", "src", "dst", "weight"),
            ["matrix_id"],
        )

    def _in_tasks(
        self, kernel: Callable, scores: Sequence[str], dense_limit: int
    ) -> DataFrame:
        """Flatten each matrix within ``dense_limit`` into one row, and run ``kernel`` on batches of these rows."""
        rows = self._rows_of(self._accepted.filter(col("n_rows") <= dense_limit))
        sorted_rows = sort_array(collect_list(struct("row_index", "cells")))
        flattened = rows.groupBy("matrix_id", "n_rows").agg(
            flatten(sorted_rows["cells"]).alias("cells")
        )
        schema = ", ".join(
            ["matrix_id BIGINT", "vertex INT", *(f"{name} DOUBLE" for name in scores)]
        )
        return flattened.mapInArrow(
            partial(_score_batches, kernel=kernel, scores=scores), schema
        )


def _links(rows: DataFrame, orientation: str) -> DataFrame:
    if orientation not in ORIENTATIONS:
        raise ValueError(f"orientation must be one of {sorted(ORIENTATIONS)}")
    cells = rows.select(
        "*", posexplode("cells").alias("column_index", "weight")
    ).filter("weight <> 0")
    return cells.withColumnsRenamed(
        dict(zip(ORIENTATIONS[orientation], ("src", "dst")))
    )


def _check_column_stochastic(rows: DataFrame) -> DataFrame:
    """Return (matrix_id, is_stochastic), indicating whether every column of the matrix sums to 1."""
    cells = rows.select("matrix_id", posexplode("cells").alias("column_index", "cell"))
    column_sums = cells.groupBy("matrix_id", "column_index").agg(
        F.sum("cell").alias("total")
    )
    return column_sums.groupBy("matrix_id").agg(
        bool_and(is_close_to_one("total")).alias("is_stochastic")
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], kernel: Callable, scores: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Stack equally sized matrices and score each stack with one vectorized ``kernel`` call."""
    for batch in batches:
        sizes = batch["n_rows"].to_numpy()
        for size in np.unique(sizes):
            size_group = batch.filter(sizes == size)
            values = kernel(
                size_group["cells"].flatten().to_numpy().reshape(-1, size, size)
            )
            yield pa.record_batch(
                {
                    "matrix_id": np.repeat(size_group["matrix_id"].to_numpy(), size),
                    "vertex": np.tile(
                        np.arange(size, dtype=np.int32), size_group.num_rows
                    ),
                    **{name: value.ravel() for name, value in zip(scores, values)},
                }
            )


def _dense_pagerank(
    matrices: np.ndarray, iterations: int, damping: float
) -> list[np.ndarray]:
    n_matrices, size, _ = matrices.shape
    ranks = np.full((n_matrices, size, 1), 1 / size)
    for _ in range(iterations):
        ranks = damping * (matrices @ ranks) + (1 - damping) * ranks.mean(
            axis=1, keepdims=True
        )
    return [ranks]


def _dense_hits(matrices: np.ndarray, iterations: int) -> list[np.ndarray]:
    """Return the authority and hub scores, computed by alternately updating each from the other."""

    def safe_divide(values: np.ndarray, divisor: np.ndarray) -> np.ndarray:
        return values / np.where(divisor > 0, divisor, 1)

    matrices = safe_divide(matrices, matrices.max(axis=(1, 2), keepdims=True))
    scores = [np.ones((*matrices.shape[:2], 1))] * 2
    for adjacency in [matrices.transpose(0, 2, 1), matrices] * iterations:
        sums = adjacency @ scores[-1]
        scores = [scores[-1], safe_divide(sums, sums.sum(axis=1, keepdims=True))]
    return [np.where(score < SCORE_FLOOR, 0.0, score) for score in scores]
