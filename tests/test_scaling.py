"""Test scalability: skew-resistant joins, global ordering without a single partition, and bounded loops."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id, when

from ripplekit.operators.graph import paths
from ripplekit.operators.graph.adjacency import pinned, get_or_create_adjacency
from ripplekit.operators.graph.model import Graph
from ripplekit.operators.graph.sketches import neighbours, estimate_reach
from ripplekit.operators.lineage import CheckpointedLoop, materialize, scratch_space
from ripplekit.operators.ordering import add_shuffled_index, add_ordered_index, top_k
from ripplekit.operators.risk.propagation import propagate
from ripplekit.operators.risk.rules import PropagationRules
from ripplekit.operators.skew import HotKeys, salted_join
from ripplekit.plans.risk.runs import risk_full_run
from ripplekit.plans.risk.stores import STATE_TABLES, load_stored_routes
from ripplekit.plans.wallet.structure import approx_device_neighbours, user_degrees
from ripplekit.session import MAX_ROWS_PER_TASK, get_shared_folder, sql_settings
from ripplekit.sources.folders import Folder
from ripplekit.sources.workspace import Workspace
from tests.brute_force import wallet
from tests.support import assert_same_rows


@pytest.fixture
def many_partitions(spark, as_if_large):
    with sql_settings(
        spark, {"spark.sql.shuffle.partitions": 12, "spark.sql.adaptive.enabled": False}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_across_key_types(
    spark, many_partitions, skewed, how
):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key INT, name STRING"
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark, many_partitions, skewed):
    lookup_df = spark.range(500).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(salted_join(skewed, lookup_df, "key", "left")) < 1 / 6


def test_salt_bucket_count_respects_max_rows_per_task(spark, many_partitions, skewed):
    with sql_settings(spark, {MAX_ROWS_PER_TASK: 10}):
        assert min(HotKeys.find(skewed, ["key"]).slices.values()) >= 2000 / 10


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, "key", "full")


def test_pinned_edges_balance_skewed_sources_and_values(spark, as_if_large, skewed):
    star_edges = spark.range(3000).select(
        lit(7).cast("bigint").alias("src"), col("id").alias("dst")
    )
    with pinned(star_edges) as adjacency:
        assert max_partition_fraction(adjacency.edges) < 1 / 2
        joined = adjacency.reversed().join_many(
            skewed.withColumnRenamed("key", "node"), most_per_node=6000
        )
        assert joined.count() == 4000 and max_partition_fraction(joined) < 1 / 4


def test_each_step_over_pinned_edges_uses_one_stage(spark):
    sc = spark.sparkContext
    with pinned(
        spark.range(50).select(
            col("id").alias("src"), (col("id") * 7 % 50).alias("dst")
        )
    ) as adjacency:
        values = adjacency.edges.select(col("src").alias("node"), lit(1).alias("value"))
        for _ in range(5):
            values = adjacency.send(values, F.sum("value").alias("value"))
        sc.setLocalProperty("spark.jobGroup.id", "five steps")
        try:
            assert len(values.collect()) == 50
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    [job_id] = sc.statusTracker().getJobIdsForGroup("five steps")
    n_repartition_stages, n_collect_stages = 1, 1
    assert (
        len(sc.statusTracker().getJobInfo(job_id).stageIds)
        == n_repartition_stages + 5 + n_collect_stages
    )


@pytest.mark.parametrize("source", ["id", "IF(id % 2 = 0, 7, id)"], ids=["even", "hot"])
def test_join_with_stored_edges_shuffles_only_values_and_added_edges(
    spark, as_if_large, tmp_path, source
):
    folder = Folder(spark, tmp_path / "it's 100% here")
    edges = spark.range(900).selectExpr(f"{source} src", "id dst")
    get_or_create_adjacency(folder, "edges", lambda: edges)
    adjacency = get_or_create_adjacency(folder, "edges", pytest.fail).plus(
        edges.filter("dst < 9")
    )
    assert bool(adjacency.hot) == (source != "id")
    with adjacency.looping():
        joined = (
            adjacency.join(spark.range(10).toDF("node"), "left")
            .select("src", "dst")
            .dropna()
        )
        assert (
            joined._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )
        assert_same_rows(
            joined, edges.union(edges.filter("dst < 9")).filter("src < 10")
        )
    assert not spark.catalog.listTables()


def test_row_indexing_is_exact_and_balanced_across_partitions(spark, many_partitions):
    df = spark.range(3000).select(
        (col("id") * col("id") * col("id") - 1000).alias("key"), "id"
    )
    ordered = add_ordered_index(df, "key", 3000)
    shuffled = add_shuffled_index(df, "key", 3000, 1, "order")
    assert ordered.filter("place = id").count() == 3000
    assert sorted(row.place for row in shuffled.collect()) == list(range(3000))
    assert (
        max(
            max_partition_fraction(ordered.filter("place >= 0")),
            max_partition_fraction(shuffled.filter("place >= 0")),
        )
        < 1 / 4
    )


def test_top_k_applies_group_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_k(skewed, 3, ["id"], within=["key"]), capsys
    )


def test_counting_array_elements_prunes_nested_schema_to_one_field(spark, odd, capsys):
    plan = get_query_plan(user_degrees(spark, odd.path), capsys)
    assert "transactions:array<struct<amount:double>>" in plan and "scoring" not in plan


def test_connected_components_converges_on_long_chains(spark):
    edges = (
        spark.range(2999)
        .filter("id <> 999")
        .select("id", col("id") + 1, lit(1))
        .toDF("src", "dst", "weight")
    )
    actual = (
        paths.connected_components(Graph.of(spark.range(3001), edges))
        .groupBy("component")
        .agg(F.min("id"), F.max("id"))
    )
    assert_same_rows(actual.drop("component"), [(0, 999), (1000, 2999), (3000, 3000)])


def test_sketch_estimates_for_large_overlapping_groups_are_within_tolerance(spark):
    members = spark.range(30_000).withColumn(
        "group", explode(array(col("id") % 2, col("id") % 3 + 2))
    )
    estimates = (
        neighbours(members, "id", "group")
        .select("n_groups", "est_neighbours")
        .distinct()
        .collect()
    )
    assert all(
        n_groups == 2 and estimate == pytest.approx(20_000, rel=0.05)
        for n_groups, estimate in estimates
    )

    hub_edges = members.select((-1 - col("group")).alias("src"), col("id").alias("dst"))
    edges = hub_edges.union(
        spark.createDataFrame([(-9, -1), (-9, -3)], hub_edges.schema)
    )
    [(_, n_direct, estimate)] = estimate_reach(
        spark.range(-9, -8), edges, steps=2
    ).collect()
    assert n_direct == 2 and estimate == pytest.approx(20_003, rel=0.1)


def test_run_recovers_from_lost_cache_and_shuffle_files(spark, odd, monkeypatch):
    jsc = spark.sparkContext._jsc
    save = CheckpointedLoop.save

    def simulate_executor_loss_and_save(*args):
        spark_env = jsc.sc().env()
        for rdd_id in jsc.getPersistentRDDs().keySet():
            spark_env.blockManager().removeRdd(rdd_id)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return save(*args)

    monkeypatch.setattr(CheckpointedLoop, "save", simulate_executor_loss_and_save)
    assert_same_rows(
        risk_full_run(spark, odd.path, max_rounds=3),
        wallet.full_run(odd, max_rounds=3).all_scores(),
    )


def test_job_does_not_leak_settings_caches_or_scratch_data(spark, odd, output):
    def get_session_state():
        n_cached = spark.sparkContext._jsc.getPersistentRDDs().size()
        return (
            spark.conf.getAll,
            n_cached,
            set(Path(get_shared_folder(spark)).iterdir()),
        )

    existing_df = materialize(spark.range(3))
    before = get_session_state()
    risk_full_run(spark, odd.path, output, max_rounds=3)
    with scratch_space():
        report = approx_device_neighbours(spark, odd.path, output)
        assert get_session_state() != before and not report.isEmpty()
    assert get_session_state() == before and existing_df.count() == 3
    assert len(list(Path(output).glob("_progress/*/state/*"))) == 1


def test_propagation_over_stored_routes_uses_one_shuffle_per_round(spark, odd):
    workspace = Workspace(spark, odd.path)
    plans = []
    save = CheckpointedLoop.save

    def capture_plan_and_save(loop, state, steps):
        plans.append(state._jdf.queryExecution().executedPlan().toString())
        return save(loop, state, steps)

    with mock.patch.object(CheckpointedLoop, "save", capture_plan_and_save):
        propagate(
            *workspace.tables(*STATE_TABLES),
            load_stored_routes(workspace),
            PropagationRules(max_rounds=2),
        )
    [plan] = plans
    n_cached_node_shuffles = plan.count("Exchange hashpartitioning(node")
    assert plan.count("Exchange") - n_cached_node_shuffles == 2
