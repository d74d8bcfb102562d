"""PageRank and HITS on a raw link table.

A link is *valid* if both endpoints are known vertices and its weight is finite and positive. The weights of
duplicate links are summed.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from ripplekit.functions.draws import uniform
from ripplekit.functions.numeric import is_positive, zero_below
from ripplekit.operators.graph import hits, pagerank, validation
from ripplekit.operators.graph.model import Graph, join_vertex_values, with_probability
from ripplekit.operators.graph.pagerank import DAMPING, ITERATIONS
from ripplekit.operators.graph.vectors import normalize
from ripplekit.operators.lineage import CheckpointedLoop, materialize, tidy
from ripplekit.operators.ordering import top_k
from ripplekit.sources.workspace import Workspace

_INPUT_TABLES = ("link_vertices", "link_edges")
_STATIONARY_RANKS = "stationary_ranks"
_PREVIOUS_RANKS = "earlier_ranks"


@tidy
def pagerank_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run a fixed number of PageRank iterations without redistributing the rank of dangling vertices.

    Writes ``pagerank`` and ``rejected_links``. An interrupted run resumes from its last checkpoint.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    loop = CheckpointedLoop(
        spark, workspace.progress_folder("pagerank", _INPUT_TABLES, damping, iterations)
    )
    ranks = pagerank.run_iterations(
        _load_graph(workspace, loop), iterations, damping, loop=loop
    )
    return _store_scores(
        workspace, "pagerank", _with_rank_share(ranks.select("vertex_id", "rank"))
    )


@tidy
def hits_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = hits.ITERATIONS,
) -> DataFrame:
    """Compute HITS authority and hub scores for every vertex.

    Writes ``hits`` and ``rejected_links``. An interrupted run resumes from its last checkpoint.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    loop = CheckpointedLoop(
        spark, workspace.progress_folder("hits", _INPUT_TABLES, iterations)
    )
    scores = hits.hits(_load_graph(workspace, loop), iterations, loop)
    return _store_scores(
        workspace, "hits", scores.select("vertex_id", "authority", "hub")
    )


@tidy
def hits_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the standard HITS job: ``hits_scores`` with 50 iterations instead of 100."""
    return hits_scores(spark, data_dir, output_dir, iterations=hits.DEFAULT_ITERATIONS)


@tidy
def link_transition_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``link_transitions``: one row per linked pair, with probabilities that sum to 1 for each source."""
    workspace = Workspace(spark, data_dir, output_dir)
    links = materialize(
        validation.aggregate_valid_links(
            _load_vertices(workspace), workspace.table("link_edges")
        )
    )
    return workspace.store("link_transitions", with_probability(links))


@tidy
def link_stochastic_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each vertex's outbound weights sum to 1, and report where rank would leak."""
    workspace = Workspace(spark, data_dir, output_dir)
    audit = validation.audit_outflow(
        _load_vertices(workspace), workspace.table("link_edges")
    )
    return audit.withColumnRenamed("id", "vertex_id")


@tidy
def pagerank_step_from_prior(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
) -> DataFrame:
    """Run one PageRank iteration from prior weights normalized to sum to 1, or uniform ranks if there are none."""
    graph = _load_graph(Workspace(spark, data_dir, output_dir))
    prior = when(is_positive("prior_weight"), col("prior_weight")).otherwise(0.0)
    prior_sum = graph.vertices.agg(F.sum(prior)).first()[0]
    initial_rank = prior / prior_sum if prior_sum else pagerank.uniform_rank(graph)
    return pagerank.run_single_iteration(graph, initial_rank, damping).select(
        "vertex_id", initial_rank.alias("start_rank"), "inflow", "rank"
    )


@tidy
def pagerank_random_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 42,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run PageRank from seeded random ranks to confirm that the ranking does not depend on initialization."""
    workspace = Workspace(spark, data_dir, output_dir)
    vertices = _load_vertices(workspace).withColumn(
        "start_rank", uniform("id", seed, "start rank")
    )
    graph = Graph.of(
        normalize(vertices, "start_rank"),
        _load_weighted_edges(workspace).select("src", "dst", "weight"),
    )
    ranks = pagerank.run_iterations(graph, iterations, damping, start=col("start_rank"))
    return _with_rank_share(ranks.select("vertex_id", "start_rank", "rank"))


@tidy
def pagerank_convergence_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Report PageRank convergence and remaining rank mass per iteration, to help choose an iteration count.

    Changes below 1e-9 are reported as 0.
    """
    trace = pagerank.trace_convergence(
        _load_graph(Workspace(spark, data_dir, output_dir)), iterations, damping
    )
    return trace.withColumn("share_change", zero_below("share_change", 1e-9))


@tidy
def pagerank_converged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
    tolerance: float = pagerank.TOLERANCE,
    max_iterations: int = pagerank.MAX_ITERATIONS,
) -> DataFrame:
    """Run PageRank to convergence, redistributing the rank of dangling vertices uniformly.

    Writes ``stationary_ranks``. The metadata entry of the same name records the iteration count and whether the
    run converged.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    solution = pagerank.solve(
        _load_graph(workspace),
        damping,
        tolerance=tolerance,
        max_iterations=max_iterations,
    )
    return _store_solution(workspace, solution)


@tidy
def pagerank_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: str = "2025-07-01",
    damping: float = DAMPING,
    tolerance: float = pagerank.TOLERANCE,
    max_iterations: int = pagerank.MAX_ITERATIONS,
) -> DataFrame:
    """Update ``stationary_ranks`` for links added at or after ``since``, warm-starting from the pre-cutoff ranks.

    The pre-cutoff ranks are stored in ``earlier_ranks`` and are computed first unless they already exist for this
    cutoff and these links. ``stationary_ranks`` is overwritten only if the refresh converges; otherwise an error
    is raised. Returns each vertex's previous rank, refreshed rank and count of new inbound link rows.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    is_new = col("added_at") >= lit(str(datetime.fromisoformat(since))).cast(
        "timestamp_ntz"
    )
    previous_weight = when(is_new, 0.0).otherwise(col("weight")).alias("earlier_weight")
    edges = _load_weighted_edges(workspace).select(
        "src", "dst", "weight", previous_weight, when(is_new, 1).alias("n_new")
    )
    current_graph = Graph.of(_load_vertices(workspace), edges)

    def solve_with_warm_start(
        ranks_table: str, graph: Graph
    ) -> pagerank.PageRankResult:
        initial_rank = None
        if workspace.is_stored(ranks_table):
            stored_ranks = workspace.table(ranks_table).withColumnRenamed(
                "rank", "rank_before"
            )
            graph = replace(
                graph, vertices=graph.vertices.join(stored_ranks, "vertex_id", "left")
            )
            initial_rank = coalesce("rank_before", pagerank.uniform_rank(graph))
        return pagerank.solve(
            graph,
            damping,
            tolerance=tolerance,
            max_iterations=max_iterations,
            start=initial_rank,
        ).checked()

    fingerprint = workspace.fingerprint(_INPUT_TABLES, since, damping, tolerance)
    if workspace.notes.get(_PREVIOUS_RANKS) != fingerprint:
        previous_links = current_graph.links.filter("earlier_weight > 0").withColumn(
            "weight", col("earlier_weight")
        )
        previous_solution = solve_with_warm_start(
            _STATIONARY_RANKS, replace(current_graph, links=previous_links)
        )
        with workspace.new_version() as version:
            version.replace(
                _PREVIOUS_RANKS, previous_solution.ranks.select("vertex_id", "rank")
            )
            version.notes[_PREVIOUS_RANKS] = fingerprint

    refreshed_solution = solve_with_warm_start(_PREVIOUS_RANKS, current_graph)
    _store_solution(workspace, refreshed_solution)
    ranks = join_vertex_values(
        refreshed_solution.ranks, current_graph.inbound_sum("n_new", "n_new_links")
    )
    return ranks.select(
        "vertex_id", "rank_before", col("rank").alias("rank_after"), "n_new_links"
    )


@tidy
def approx_pagerank_top(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 50,
    damping: float = DAMPING,
    relative_error: float = 0.05,
    max_iterations: int = pagerank.MAX_ITERATIONS,
) -> DataFrame:
    """Return the top ``k`` vertices, stopping once their ranks are guaranteed to be within ``relative_error``.

    Raises an error if that bound is not reached within ``max_iterations``.
    """
    graph = _load_graph(Workspace(spark, data_dir, output_dir))
    solution = pagerank.solve(
        graph,
        damping,
        tolerance=relative_error,
        max_iterations=max_iterations,
        leaders=k,
    )
    ranks = solution.checked().ranks
    return top_k(ranks, k, [desc("rank"), "vertex_id"]).select(
        "vertex_id", "place", col("rank").alias("est_rank")
    )


def _load_vertices(workspace: Workspace) -> DataFrame:
    return workspace.table("link_vertices").withColumn("id", col("vertex_id"))


def _load_weighted_edges(workspace: Workspace) -> DataFrame:
    return validation.filter_valid_weights(workspace.table("link_edges"))


def _load_graph(workspace: Workspace, loop: CheckpointedLoop | None = None) -> Graph:
    return Graph.of(
        _load_vertices(workspace),
        _load_weighted_edges(workspace).select("src", "dst", "weight"),
        loop=loop,
    )


def _with_rank_share(ranks: DataFrame) -> DataFrame:
    return normalize(ranks.withColumn("rank_share", col("rank")), "rank_share")


def _store_scores(
    workspace: Workspace, table_name: str, scores: DataFrame
) -> DataFrame:
    validated_links = validation.validate_links(
        _load_vertices(workspace), workspace.table("link_edges")
    )
    return workspace.store(
        table_name,
        scores,
        along_with={"rejected_links": validated_links.filter("reason IS NOT NULL")},
    )


def _store_solution(
    workspace: Workspace, solution: pagerank.PageRankResult
) -> DataFrame:
    with workspace.new_version() as version:
        version.notes[_STATIONARY_RANKS] = {
            "iterations": solution.iterations,
            "converged": solution.converged,
        }
        return version.replace(
            _STATIONARY_RANKS, solution.ranks.select("vertex_id", "rank")
        )
