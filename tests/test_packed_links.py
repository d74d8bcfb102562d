"""Test that iterating over packed links matches the unpacked scores with less shuffling."""

import pickle
import random
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from ripplekit.catalog import get_sql_definition
from ripplekit.operators.graph import hits, packed, pagerank
from ripplekit.operators.graph.adjacency import Adjacency
from ripplekit.operators.graph.model import Graph
from ripplekit.operators.lineage import CheckpointedLoop
from ripplekit.plans.ranking import links, trade
from ripplekit.plans.ranking import wallet as wallet_jobs
from ripplekit.session import MIN_ROWS_PER_TASK, sql_settings
from ripplekit.sources.workspace import Workspace
from tests.brute_force.ranking import SmallGraph
from tests.odd_rows import JULY
from tests.support import Tables, assert_same_rows, stopped_at, spy_on


@pytest.fixture(autouse=True)
def _always_packed(monkeypatch, as_if_large):
    monkeypatch.setattr(packed, "MIN_PACKED_LINKS", 0)
    with spy_on(Adjacency, "send") as send_spy:
        yield
    assert not send_spy.called


def both_graphs(spark):
    """Build the same skewed graph in Spark and in memory.

    Vertex 0 has a high out-degree and vertex 1 a high in-degree. Some vertices are dangling, and the last is isolated.
    """
    rng = random.Random(1)
    edges = [
        (rng.randrange(100), rng.randrange(120), rng.uniform(0.1, 3))
        for _ in range(200)
    ]
    edges += [(0, neighbor, 1.0) for neighbor in range(90)] + [
        (neighbor, 1, 0.5) for neighbor in range(80)
    ]
    edges_df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight DOUBLE")
    return Graph.of(spark.range(121), edges_df), SmallGraph(range(121), edges)


def assert_matches_sql(spark, tables, job):
    sql = (
        get_sql_definition(job)
        .replace("half_step < 100", "half_step < 6")
        .replace("half_step >= 99", "half_step >= 5")
    )
    assert_same_rows(job(spark, tables.path, iterations=3), tables.sql(sql)[1])


def test_monthly_graphs_are_scored_independently(spark, odd):
    assert_matches_sql(spark, odd, wallet_jobs.monthly_transfer_leaders)


def test_small_star_graphs_are_colocated_within_shards(spark):
    star_edges_df = spark.range(200).selectExpr(
        "IF(id < 100, id, 100 + id DIV 5) src", "IF(id < 100, id DIV 5, id) dst"
    )
    sharded_df, _, _ = packed.keep_together(star_edges_df, 4)
    assert sharded_df.filter("src_shard = dst_shard").count() == 200
    assert sharded_df.select("src_shard").distinct().count() == 4


def test_interrupted_hits_resumes_with_original_sharding(spark, tmp_path):
    graph, reference = both_graphs(spark)
    with stopped_at(CheckpointedLoop, "save", call=2):
        hits.hits(graph, 12, CheckpointedLoop(spark, str(tmp_path)))
    with sql_settings(spark, {MIN_ROWS_PER_TASK: 1000}), spy_on(
        CheckpointedLoop, "save"
    ) as save_spy:
        scores = hits.hits(graph, 12, CheckpointedLoop(spark, str(tmp_path)))
    assert save_spy.call_count == 1
    assert_same_rows(
        scores.select("id", *hits.ROLES), reference.rows(*reference.hits(12)), rel=1e-12
    )


def test_customer_and_supplier_keys_do_not_collide(spark, odd):
    assert_matches_sql(spark, odd, trade.trade_graph_hits)


def test_dense_graph_is_packed_once_without_colocating_vertices(spark):
    edges = [
        (src, dst, 1.0 + src * dst % 3)
        for src in range(40)
        for dst in range(30)
        if (src + dst) % 7
    ]
    edges += [(0, dst, 2.5) for dst in range(30, 70)]
    graph = Graph.of(
        spark.range(70),
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight DOUBLE"),
    )
    with spy_on(packed, "keep_together") as colocate_spy, spy_on(
        packed, "_dealt"
    ) as shuffle_spy:
        scores = hits.hits(graph, 3)
    assert not colocate_spy.called and shuffle_spy.call_count == 1
    reference = SmallGraph(range(70), edges)
    assert_same_rows(
        scores.select("id", *hits.ROLES), reference.rows(*reference.hits(3)), rel=1e-12
    )


def test_links_with_low_cardinality_weights_serialize_compactly(spark):
    edges_df = spark.range(40_000).selectExpr(
        "id DIV 50 src", "id % 50 dst", "1 + id % 3 weight"
    )
    with ExitStack() as cleanup:
        endpoint_rdds = packed.PackedLinks.of(edges_df, 4, cleanup).ends.values()
        assert (
            sum(len(pickle.dumps(rdd.collect())) for rdd in endpoint_rdds) < 4 * 40_000
        )


def test_order_line_counts_match_with_and_without_skew_handling(spark, tmp_path):
    tables = Tables.write(
        tmp_path,
        orders=[(1, 7), (2, 7), (3, 8)],
        lineitem=[(1, 5)] * 40 + [(2, 5), (3, 6), (4, 6)],
    )
    for min_rows in (2, 1000):
        with sql_settings(spark, {MIN_ROWS_PER_TASK: min_rows}):
            assert_same_rows(
                trade._build_purchase_edges(Workspace(spark, tables.path)),
                [(7, 5, 41), (8, 6, 1)],
            )


def test_pagerank_solver_with_packed_links(spark):
    graph, reference = both_graphs(spark)
    ranks = pagerank.solve(graph).checked().ranks
    assert_same_rows(
        ranks.select("id", "rank"),
        reference.rows(reference.stationary_ranks()),
        rel=1e-7,
    )


def test_pagerank_refresh_with_packed_links(spark, tmp_path):
    edges = [(1, 2, 1.0, None), (2, 1, 1.0, JULY)]
    tables = Tables.write(
        tmp_path, link_vertices=[(1, None), (2, None)], link_edges=edges
    )
    refreshed_df = links.pagerank_refresh(spark, tables.path, damping=0.5)
    assert_same_rows(refreshed_df, [(1, 0.4, 0.5, 1), (2, 0.6, 0.5, 0)], rel=1e-7)


def test_personalized_pagerank_with_relays_runs_all_iterations(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_POOL_LINKS", 0)
    graph, reference = both_graphs(spark)
    with spy_on(packed.PackedLinks, "forwards") as forwards_spy:
        ranks = pagerank.run_iterations(
            graph, 12, restart=expr("IF(id < 2, 0.5D, 0)"), recycle_dead_ends=True
        )
    restart = np.array([0.5 * (vertex < 2) for vertex in reference.vertices])
    history = reference.rank_history(12, restart=restart, recycle=True)
    assert forwards_spy.call_count == 12
    assert_same_rows(ranks.select("id", "rank"), reference.rows(history[-1]), rel=1e-12)


@pytest.mark.parametrize("recycle", [False, True])
def test_single_graph_pagerank_skips_weight_normalization_join(spark, recycle):
    graph, reference = both_graphs(spark)
    with spy_on(pagerank, "with_probability") as probability_spy, spy_on(
        pagerank, "salted_join"
    ) as join_spy:
        ranks = pagerank.run_iterations(graph, 3, recycle_dead_ends=recycle)
    assert not probability_spy.called and not join_spy.called
    history = reference.rank_history(3, recycle=recycle)
    assert_same_rows(ranks.select("id", "rank"), reference.rows(history[-1]), rel=1e-12)


def test_independent_graphs_do_not_share_pool_or_relay_nodes(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_POOL_LINKS", 0)
    vertices_df = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "part INT, id INT")
    edges_df = spark.createDataFrame(
        [(1, 0, 1, 3.0), (2, 0, 0, 1.0)], "part INT, src INT, dst INT, weight DOUBLE"
    )
    ranks = pagerank.run_iterations(
        Graph.of(vertices_df, edges_df, ["part"]), 2, 0.5, recycle_dead_ends=True
    )
    assert_same_rows(
        ranks.select("part", "id", "rank"),
        [(1, 0, 13 / 32), (1, 1, 19 / 32), (2, 0, 1.0)],
        rel=1e-12,
    )


@pytest.mark.parametrize("scale", [1.0, 1e-60])
def test_solver_preserves_accuracy_with_reduced_precision_messages(spark, scale):
    graph, reference = both_graphs(spark)
    with spy_on(packed.PackedLinks, "forwards") as full_precision_spy:
        solution = pagerank.solve(
            graph, 0.5, tolerance=1e-12, start=lit(scale)
        ).checked()
    assert solution.iterations == 12 * full_precision_spy.call_count
    history = reference.rank_history(60, 0.5, recycle=True)
    assert_same_rows(
        solution.ranks.select("id", "rank"), reference.rows(history[-1]), rel=1e-12
    )
