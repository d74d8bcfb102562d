"""Test PageRank and HITS against manually calculated values and in-memory reference implementations."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from ripplekit.catalog import get_sql_definition
from ripplekit.operators.graph import hits, pagerank
from ripplekit.operators.graph.adjacency import Adjacency
from ripplekit.operators.graph.matrices import ValidatedMatrices
from ripplekit.operators.graph.model import Graph
from ripplekit.operators.lineage import CheckpointedLoop
from ripplekit.plans.ranking import links, matrices, trade
from ripplekit.plans.ranking import wallet as wallet_jobs
from ripplekit.session import MAX_ROWS_PER_TASK, sql_settings
from ripplekit.sources.workspace import Workspace
from tests.brute_force import wallet
from tests.brute_force.ranking import SmallGraph, matrix_to_graph, get_valid_matrices
from tests.odd_rows import JULY
from tests.support import (
    JobCase,
    Tables,
    with_job_result,
    assert_same_rows,
    stopped_at,
    spy_on,
    with_cases,
)

# Maximum error relative to the exact ranks when solving with the default tolerance.
CONVERGENCE_TOLERANCE = 1e-7


def make_graph(spark, n_vertices, pairs):
    edges_df = spark.createDataFrame(
        [(src, dst, 1.0) for src, dst in pairs], "src BIGINT, dst BIGINT, weight DOUBLE"
    )
    return Graph.of(spark.range(n_vertices), edges_df)


def collect_column(df, column):
    return [row[column] for row in df.orderBy("id").collect()]


def test_pagerank_matches_manual_calculation(spark):
    graph = make_graph(
        spark, 5, [(0, 1), (0, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 0)]
    )
    assert collect_column(pagerank.run_iterations(graph, 2), "rank") == pytest.approx(
        [0.27225, 0.115, 0.115, 0.176625, 0.321125]
    )
    stationary_ranks = [0.25419178, 0.13803151, 0.13803151, 0.20599017, 0.26375504]
    assert collect_column(pagerank.solve(graph).ranks, "rank") == pytest.approx(
        stationary_ranks, abs=1e-8
    )


def test_dangling_vertex_leaks_rank(spark):
    ranks = pagerank.run_iterations(make_graph(spark, 3, [(0, 1), (0, 2), (1, 2)]), 5)
    assert collect_column(ranks, "rank") == pytest.approx(
        [0.002922, 0.005597, 0.016601], abs=1e-6
    )


@pytest.mark.parametrize(
    ("pairs", "damping"),
    [
        ([(a, b) for a in range(3) for b in range(4)], 0.85),
        ([(0, 1), (1, 0), (2, 0), (3, 0)], 1.0),
    ],
    ids=["draining", "swinging"],
)
def test_pagerank_runs_all_iterations_without_early_stopping(spark, pairs, damping):
    with spy_on(Adjacency, "send") as send_spy:
        ranks = pagerank.run_iterations(make_graph(spark, 4, pairs), 103, damping)
    expected = SmallGraph(range(4), [(*pair, 1) for pair in pairs]).rank_history(
        103, damping
    )[-1]
    assert send_spy.call_count == 103
    assert collect_column(ranks, "rank") == pytest.approx(expected, rel=1e-10, abs=0)


def test_relays_do_not_change_ranks(spark, monkeypatch):
    pairs = [(0, 1), (0, 2), (1, 3), (2, 3), (2, 4), (3, 0), (5, 4), (6, 6)]
    graph = make_graph(spark, 9, pairs)
    edges_df = spark.createDataFrame(
        [(part, *pair, 1.0) for part in (0, 1) for pair in pairs[3 * part :]]
    )
    vertices_df = spark.range(16).selectExpr("id DIV 9 AS part", "id % 9 AS id")
    two_graphs = Graph.of(
        vertices_df, edges_df.toDF("part", "src", "dst", "weight"), ["part"]
    )
    personalization = {
        "restart": expr("IF(id < 2, 0.5D, 0)"),
        "start": col("id") / 36,
        "recycle_dead_ends": True,
    }

    def collect_results():
        runs = (
            pagerank.run_iterations(graph, 4, **personalization),
            pagerank.run_iterations(two_graphs, 4),
            pagerank.trace_convergence(graph, 3),
        )
        return [run.collect() for run in runs]

    baseline = collect_results()
    monkeypatch.setattr(pagerank, "MAX_POOL_LINKS", 0)
    for actual, expected in zip(collect_results(), baseline, strict=True):
        assert_same_rows(actual, expected, rel=1e-12)


def test_pagerank_solver_with_relays(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_POOL_LINKS", 0)
    ranks = (
        pagerank.solve(make_graph(spark, 3, [(0, 2), (1, 2)]), damping=0.5)
        .checked()
        .ranks
    )
    assert collect_column(ranks, "rank") == pytest.approx(
        [1 / 4, 1 / 4, 1 / 2], rel=CONVERGENCE_TOLERANCE
    )


@pytest.mark.parametrize(("max_pool_links", "is_hot"), [(900, True), (899, False)])
def test_relays_prevent_pool_node_from_becoming_hot_key(
    spark, as_if_large, monkeypatch, max_pool_links, is_hot
):
    monkeypatch.setattr(pagerank, "MAX_POOL_LINKS", max_pool_links)
    ring = make_graph(spark, 900, [(node, (node + 1) % 900) for node in range(900)])
    with sql_settings(spark, {MAX_ROWS_PER_TASK: 300}), spy_on(
        Adjacency, "send"
    ) as send_spy:
        assert collect_column(
            pagerank.run_iterations(ring, 3), "rank"
        ) == pytest.approx([1 / 900] * 900)
    assert bool(send_spy.call_args.args[0].hot) == is_hot


def test_hits_matches_manual_calculation(spark):
    graph = make_graph(spark, 4, [(0, 1), (0, 2), (1, 2), (3, 2), (3, 0)])
    scores = hits.hits(graph, 1)
    assert collect_column(scores, "authority") == pytest.approx(
        [1 / 5, 1 / 5, 3 / 5, 0]
    )
    assert collect_column(scores, "hub") == pytest.approx([4 / 11, 3 / 11, 0, 4 / 11])
    assert collect_column(hits.hits(graph, 0), "hub") == [1] * 4


def test_hits_runs_all_iterations_despite_immediate_convergence(spark):
    with spy_on(Adjacency, "send") as send_spy:
        scores = hits.hits(make_graph(spark, 3, [(0, 1), (0, 2)]), 50)
    assert send_spy.call_count == 2 * 50 and collect_column(scores, "authority") == [
        0,
        0.5,
        0.5,
    ]


def test_graph_without_edges(spark):
    graph = make_graph(spark, 4, [])
    assert collect_column(pagerank.run_iterations(graph, 3), "rank") == pytest.approx(
        [0.15**3 / 4] * 4
    )
    assert collect_column(pagerank.solve(graph).ranks, "rank") == pytest.approx(
        [1 / 4] * 4
    )
    assert collect_column(hits.hits(graph, 7), "authority") == [0] * 4


def test_interrupted_pagerank_resumes_from_checkpoint(spark, odd, output, as_if_large):
    options = {"damping": 0.7, "iterations": 13}
    with stopped_at(CheckpointedLoop, "save", call=2):
        links.pagerank_run(spark, odd.path, output, **options)
    with spy_on(CheckpointedLoop, "save") as save_spy:
        links.pagerank_run(spark, odd.path, output, **options)
    graph = SmallGraph.of_links(odd)
    workspace = Workspace(spark, odd.path, output)
    ranks = graph.rank_history(**options)[-1]
    assert save_spy.call_count == 1
    assert_same_rows(
        workspace.table("pagerank"), graph.rows(ranks, ranks / ranks.sum())
    )
    assert dict(
        workspace.table("rejected_links").groupBy("reason").sum("n_copies").collect()
    ) == {
        "missing_end": 3,
        "unknown_src": 1,
        "unknown_dst": 1,
        "missing_weight": 1,
        "weight_not_finite": 3,
        "weight_not_positive": 4,
    }


def test_interrupted_hits_resumes_from_checkpoint(spark, odd, output, as_if_large):
    with stopped_at(CheckpointedLoop, "save", call=2):
        links.hits_scores(spark, odd.path, output, iterations=8)
    with spy_on(CheckpointedLoop, "save") as save_spy:
        links.hits_scores(spark, odd.path, output, iterations=8)
    graph = SmallGraph.of_links(odd)
    assert save_spy.call_count == 1
    assert_same_rows(
        Workspace(spark, odd.path, output).table("hits"), graph.rows(*graph.hits(8))
    )


@pytest.mark.parametrize(
    "job",
    [
        trade.trade_graph_hits,
        trade.nation_trade_pagerank,
        wallet_jobs.user_device_hits,
        wallet_jobs.monthly_transfer_leaders,
    ],
)
def test_graph_jobs_match_sql_on_edge_case_rows(spark, odd, as_if_large, job):
    sql = (
        get_sql_definition(job)
        .replace("half_step < 100", "half_step < 6")
        .replace("half_step >= 99", "half_step >= 5")
    )
    three_iteration_sql = re.sub(r"(iteration [<=]) 100", r"\1 3", sql)
    assert_same_rows(
        job(spark, odd.path, iterations=3), odd.sql(three_iteration_sql)[1]
    )


def with_iterative_job_result(job):
    """Parametrize a test with the job's results on the sample and edge-case tables.

    The sample run uses the full iteration count. The edge-case run uses fewer, as each iteration costs two shuffles.
    """
    return with_cases(
        [
            JobCase(job, "sample", {"iterations": 100}),
            JobCase(job, "odd", {"iterations": 7}),
        ]
    )


@with_iterative_job_result(links.pagerank_random_start)
def test_pagerank_random_initialization(case):
    rows_by_vertex = {row.vertex_id: row for row in case.rows}
    graph = SmallGraph.of_links(case.tables)
    initial_ranks = np.array(
        [rows_by_vertex[vertex].start_rank for vertex in graph.vertices]
    )
    assert (
        initial_ranks.sum() == pytest.approx(1)
        and initial_ranks.min() > 0
        and len(set(initial_ranks)) == graph.n
    )
    ranks = graph.rank_history(start=initial_ranks, **case.options)[-1]
    assert_same_rows(
        rows_by_vertex.values(), graph.rows(initial_ranks, ranks, ranks / ranks.sum())
    )


@with_iterative_job_result(links.pagerank_convergence_trace)
def test_convergence_trace(case):
    history = SmallGraph.of_links(case.tables).rank_history(**case.options)
    normalized = [ranks / ranks.sum() for ranks in history]
    l1_deltas = np.abs(np.diff(normalized, axis=0)).sum(axis=1)
    expected = [
        (i, history[i].sum(), normalized[i].max(), delta if delta >= 1e-9 else 0.0)
        for i, delta in enumerate(l1_deltas, 1)
    ]
    assert_same_rows(case.rows, expected, absolute=1e-15)


@with_iterative_job_result(wallet_jobs.label_anchored_pagerank)
def test_label_anchored_pagerank(case):
    labels = wallet.labels(case.tables)
    users = case.tables["wallet_users"]
    whitelisted = {row["user_id"] for row in users if row["is_whitelist"] == 1}
    reversed_edges = [
        (dst, src, n)
        for src, dst, n in wallet.transfers(case.tables)
        if src not in whitelisted
    ]
    graph = SmallGraph(labels | {row["user_id"] for row in users}, reversed_edges)
    is_label = np.array([vertex in labels for vertex in graph.vertices])
    ranks = graph.rank_history(
        restart=is_label / len(labels), recycle=True, **case.options
    )[-1]
    assert_same_rows(
        case.rows, graph.rows(is_label, np.where(ranks < 1e-30, 0.0, ranks))
    )


def test_pagerank_step_falls_back_to_uniform_ranks_without_valid_prior(spark, tmp_path):
    tables = Tables.write(
        tmp_path, link_vertices=[(1, None), (2, -1.0)], link_edges=[(1, 2, 3.0, None)]
    )
    assert_same_rows(
        links.pagerank_step_from_prior(spark, tables.path),
        [(1, 0.5, 0.0, 0.075), (2, 0.5, 0.5, 0.5)],
    )


def test_converged_pagerank(spark, sample, output):
    graph = SmallGraph.of_links(sample)
    assert_same_rows(
        links.pagerank_converged(spark, sample.path, output),
        graph.rows(graph.stationary_ranks()),
        CONVERGENCE_TOLERANCE,
    )
    metadata = Workspace(spark, sample.path, output).notes["stationary_ranks"]
    assert metadata["converged"] and metadata["iterations"] < 100


def test_non_convergence_is_recorded_in_metadata(spark, odd, output):
    links.pagerank_converged(spark, odd.path, output, max_iterations=2)
    assert Workspace(spark, odd.path, output).notes["stationary_ranks"] == {
        "iterations": 2,
        "converged": False,
    }


@pytest.mark.parametrize("name", ["sample", "odd"])
def test_refresh_replaces_stored_ranks_only_on_completion(spark, request, name, output):
    tables = request.getfixturevalue(name)
    current = SmallGraph.of_links(tables)
    previous = SmallGraph.of_links(
        tables, lambda row: row["added_at"] is None or row["added_at"] < JULY
    )
    old_ranks = previous.stationary_ranks()
    new_ranks = current.stationary_ranks()
    with stopped_at(pagerank, "solve", call=2):
        links.pagerank_refresh(spark, tables.path, output)
    assert_same_rows(
        Workspace(spark, tables.path, output).table("earlier_ranks"),
        current.rows(old_ranks),
        CONVERGENCE_TOLERANCE,
    )
    assert not Workspace(spark, tables.path, output).is_stored("stationary_ranks")

    n_new_edges = np.bincount(current.dst, minlength=current.n) - np.bincount(
        previous.dst, minlength=current.n
    )
    assert_same_rows(
        links.pagerank_refresh(spark, tables.path, output),
        current.rows(old_ranks, new_ranks, n_new_edges),
        CONVERGENCE_TOLERANCE,
    )
    assert_same_rows(
        Workspace(spark, tables.path, output).table("stationary_ranks"),
        current.rows(new_ranks),
        CONVERGENCE_TOLERANCE,
    )


def test_refresh_with_existing_output_reports_ranks_before_new_edges(
    spark, tmp_path, output
):
    edges = [(1, 2, 1.0, None), (2, 1, 1.0, JULY)]
    tables = Tables.write(
        tmp_path, link_vertices=[(1, None), (2, None)], link_edges=edges
    )
    links.pagerank_converged(spark, tables.path, output, damping=0.5)
    for expected_calls in (2, 1):
        with spy_on(pagerank, "solve") as solve_spy:
            refreshed_df = links.pagerank_refresh(
                spark, tables.path, output, damping=0.5
            )
        assert_same_rows(
            refreshed_df, [(1, 0.4, 0.5, 1), (2, 0.6, 0.5, 0)], CONVERGENCE_TOLERANCE
        )
        assert solve_spy.call_count == expected_calls


@pytest.mark.parametrize(
    "job",
    [links.pagerank_refresh, links.approx_pagerank_top, wallet_jobs.transfer_pagerank],
)
def test_non_convergence_raises_error(spark, odd, output, job):
    with pytest.raises(ArithmeticError):
        job(spark, odd.path, output, max_iterations=2)
    assert not Workspace(spark, odd.path, output).version.tables


@with_job_result(links.approx_pagerank_top, on=["sample"])
def test_top_ranks(case):
    graph = SmallGraph.of_links(case.tables)
    exact_ranks = dict(graph.rows(graph.stationary_ranks()))
    sorted_rows = sorted(case.rows, key=lambda row: (-row.est_rank, row.vertex_id))
    assert [row.place for row in sorted_rows] == list(range(1, 51))
    assert all(
        row.est_rank == pytest.approx(exact_ranks[row.vertex_id], rel=0.05)
        for row in case.rows
    )
    min_top_rank = min(exact_ranks.pop(row.vertex_id) for row in case.rows)
    assert max(exact_ranks.values()) <= 1.11 * min_top_rank


@with_job_result(wallet_jobs.transfer_pagerank)
def test_transfer_pagerank(case):
    weighted_edges = [
        (row["src"], row["dst"], transaction["amount"])
        for row in case.tables["transfers"]
        for transaction in filter(None, row["transactions"] or ())
    ]
    graph = SmallGraph(
        (row["user_id"] for row in case.tables["wallet_users"]), weighted_edges
    )
    expected = graph.rows(graph.in_weight, graph.stationary_ranks())
    assert_same_rows(case.rows, expected, CONVERGENCE_TOLERANCE)


def matrix_ranks(tables, iterations):
    rows = []
    for matrix_id, matrix in get_valid_matrices(tables).items():
        if np.all(np.abs(matrix.sum(axis=0) - 1) <= 1e-9):
            graph = matrix_to_graph(matrix.T)
            rows += [
                (matrix_id, *row)
                for row in graph.rows(graph.rank_history(iterations)[-1])
            ]
    return rows


def matrix_scores(tables, iterations):
    graphs = {
        matrix_id: matrix_to_graph(matrix)
        for matrix_id, matrix in get_valid_matrices(tables).items()
    }
    return [
        (matrix_id, *row)
        for matrix_id, graph in graphs.items()
        for row in graph.rows(*graph.hits(iterations))
    ]


@with_job_result(matrices.matrix_pagerank_batch)
def test_matrix_pagerank_batch(case):
    assert_same_rows(case.rows, matrix_ranks(case.tables, 100))


@with_job_result(matrices.matrix_hits_batch)
def test_matrix_hits_batch(case):
    assert_same_rows(case.rows, matrix_scores(case.tables, 50))


def test_matrices_above_dense_limit_are_ranked_as_sparse_graphs(
    spark, odd, as_if_large
):
    matrix_df = Workspace(spark, odd.path).table("matrix_rows")
    assert_same_rows(
        ValidatedMatrices.checked(matrix_df, require_stochastic=True).pagerank(
            4, dense_limit=1
        ),
        matrix_ranks(odd, 4),
    )
    assert_same_rows(
        ValidatedMatrices.checked(matrix_df).hits(7, dense_limit=1),
        matrix_scores(odd, 7),
    )


def test_dense_and_sparse_results_match_at_full_iteration_count(spark, odd):
    matrix_df = Workspace(spark, odd.path).table("matrix_rows")
    stochastic = ValidatedMatrices.checked(matrix_df, require_stochastic=True)
    well_formed = ValidatedMatrices.checked(matrix_df)
    assert_same_rows(stochastic.pagerank(100, dense_limit=0), stochastic.pagerank(100))
    assert_same_rows(well_formed.hits(50, dense_limit=0), well_formed.hits(50))


def test_rejected_matrices_include_reason(spark, odd, output):
    matrices.matrix_pagerank_batch(spark, odd.path, output)
    rejected_df = Workspace(spark, odd.path, output).table("rejected_matrices")
    assert Counter(row.reason for row in rejected_df.collect()) == {
        "missing_row": 3,
        "null_row": 1,
        "not_square": 3,
        "cell_not_finite": 3,
        "negative_cell": 1,
        "not_stochastic": 6,
    }


def test_matrix_to_edges_row_to_column_preserves_isolated_vertices(spark, odd, output):
    edges_df = matrices.matrix_to_edges(
        spark, odd.path, output, orientation="row_to_column"
    ).drop("is_stochastic")
    valid_matrices = get_valid_matrices(odd).items()
    cells = [
        (matrix_id, *index, cell)
        for matrix_id, matrix in valid_matrices
        for index, cell in np.ndenumerate(matrix)
        if cell
    ]
    assert_same_rows(edges_df, cells)
    vertices_df = Workspace(spark, odd.path, output).table("matrix_vertices")
    assert_same_rows(
        vertices_df,
        [
            (matrix_id, vertex)
            for matrix_id, matrix in valid_matrices
            for vertex in range(len(matrix))
        ],
    )
