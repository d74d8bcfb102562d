"""Batch jobs on many independent graphs stored as dense adjacency matrices. All write ``rejected_matrices``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplekit.operators.graph.hits import DEFAULT_ITERATIONS
from ripplekit.operators.graph.matrices import ValidatedMatrices
from ripplekit.operators.graph.pagerank import DAMPING, ITERATIONS
from ripplekit.operators.lineage import tidy
from ripplekit.sources.workspace import Workspace


@tidy
def matrix_to_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    orientation: str = "column_to_row",
) -> DataFrame:
    """Write the valid matrices as the sparse tables ``matrix_edges`` and ``matrix_vertices``.

    Edges point from column to row, or the reverse with ``orientation="row_to_column"``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    matrices = ValidatedMatrices.checked(workspace.table("matrix_rows"))
    extra_tables = {
        "matrix_vertices": matrices.vertices(),
        "rejected_matrices": matrices.rejected(),
    }
    return workspace.store(
        "matrix_edges", matrices.edges(orientation), along_with=extra_tables
    )


@tidy
def matrix_pagerank_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run PageRank on each valid column-stochastic matrix. Edges point from column to row."""
    workspace = Workspace(spark, data_dir, output_dir)
    matrices = ValidatedMatrices.checked(
        workspace.table("matrix_rows"), require_stochastic=True
    )
    workspace.store("rejected_matrices", matrices.rejected())
    return matrices.pagerank(iterations, damping)


@tidy
def matrix_hits_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run HITS on each valid matrix. Edges point from row to column."""
    workspace = Workspace(spark, data_dir, output_dir)
    matrices = ValidatedMatrices.checked(workspace.table("matrix_rows"))
    workspace.store("rejected_matrices", matrices.rejected())
    return matrices.hits(iterations)
