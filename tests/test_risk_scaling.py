"""Test that risk runs process only active nodes and edges."""

from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit

from ripplekit.operators.lineage import CheckpointedLoop
from ripplekit.operators.risk import attribution, feed, propagation
from ripplekit.operators.risk.edges import TRANSFERS
from ripplekit.operators.risk.labels import get_current_labels
from ripplekit.operators.risk.propagation import propagate
from ripplekit.operators.risk.rules import PropagationRules
from ripplekit.operators.risk.scoring import all_scores
from ripplekit.plans.risk import runs, stores
from ripplekit.session import sql_settings
from ripplekit.sources.buckets import read_buckets, write_buckets
from ripplekit.sources.versions import Version
from ripplekit.sources.workspace import Workspace
from tests.brute_force import wallet
from tests.odd_rows import entry
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Tables,
    assert_same_rows,
    stopped_at,
    spy_on,
)


def make_chain_wallet(path):
    """Write a chain of 20 users, each with nine transfers to its predecessor. Only the first user is reported."""
    return Tables.write(
        path,
        wallet_users=[(f"u{i}", 0, None) for i in range(20)],
        devices=[],
        transfers=[(i, f"u{i + 1}", f"u{i}", [entry("t")] * 9) for i in range(19)],
        device_payments=[],
        post_mortem=[("u0", "u0", 0, None, None)],
    )


def load_run_input(spark, tables):
    workspace = Workspace(spark, tables.path)
    labels = get_current_labels(workspace.table("post_mortem"))
    return (
        *runs.build_initial_state(workspace, labels),
        stores.build_wallet_routes(workspace),
        labels,
    )


def test_inactive_nodes_leave_loop_state_but_keep_scores_and_log(spark, tmp_path):
    tables = make_chain_wallet(tmp_path)
    loop = CheckpointedLoop(spark)
    *inputs, _ = load_run_input(spark, tables)
    with sql_settings(spark, LARGE_SCALE_SETTINGS):
        result = propagate(
            *inputs, PropagationRules(max_rounds=6), loop, rounds_per_save=2
        )
    assert loop.state(None).count() == 3 and result.state.count() == 7
    expected = wallet.full_run(tables, max_rounds=6).all_scores()
    assert_same_rows(all_scores(result.users(), result.devices()), expected)
    assert_same_rows(
        result.log(), propagate(*inputs, PropagationRules(max_rounds=6)).log()
    )


def test_attribution_skips_unused_routes_and_sums_received_risk_without_shuffle(
    spark, tmp_path
):
    inputs = load_run_input(spark, make_chain_wallet(tmp_path))
    plans = []
    materialize = attribution.materialize

    def capture_plan_and_materialize(df, *args):
        if df.columns == ["user_id", "number", "amount"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *args)

    with mock.patch.object(attribution, "materialize", capture_plan_and_materialize):
        with spy_on(attribution._RiskFlowSystem, "forwards") as forward_spy:
            report = attribution.attribute_risk(*inputs, PropagationRules(max_rounds=3))
    assert_same_rows(report, [(f"u{i}", "u0", 0.9**i) for i in (1, 2, 3)])
    assert forward_spy.call_args.args[0].links.count() == 3
    [plan] = plans
    assert "Exchange" not in plan


def test_edge_transactions_are_listed_without_shuffle(spark, tmp_path):
    txns_df = feed.get_edge_transactions(
        Workspace(spark, make_chain_wallet(tmp_path).path).table("transfers"), TRANSFERS
    )
    assert "Exchange" not in txns_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        txns_df, [("transfer", f"u{i + 1}", f"u{i}", "t") for i in range(19)]
    )


def test_interrupted_full_run_restores_inactive_nodes(
    spark, tmp_path, output, as_if_large
):
    tables = make_chain_wallet(tmp_path / "tables")
    with stopped_at(CheckpointedLoop, "save", call=4):
        runs.risk_full_run(spark, tables.path, output, max_rounds=5)
    with spy_on(CheckpointedLoop, "save") as save_spy:
        scores = runs.risk_full_run(spark, tables.path, output, max_rounds=5)
    assert (
        save_spy.call_count == 2 and save_spy.call_args.args[0].state(None).count() == 3
    )
    assert_same_rows(scores, wallet.full_run(tables, max_rounds=5).all_scores())


def test_partitions_are_sorted_before_bucketed_write(spark, output):
    df = spark.range(50).selectExpr("CAST(id * 37 % 50 AS STRING) src")
    with spy_on(DataFrameWriter, "saveAsTable") as write_spy:
        write_buckets(df, output, ["src"], 3)
    buckets = write_spy.call_args.args[0]._df.rdd.glom().collect()
    assert len(buckets) == 3 and all(bucket == sorted(bucket) for bucket in buckets)
    assert_same_rows(read_buckets(spark, output, "src STRING", ["src"], 3), df)


def test_unknown_endpoint_check_avoids_sort_merge_join(spark, tmp_path, as_if_large):
    plans, replace = [], Version.replace

    def capture_plan_and_replace(version, name, df):
        if name == "unknown_edge_ends":
            assert not df.collect()
            plans.append(
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("Initial Plan")[0]
            )
        return replace(version, name, df)

    with mock.patch.object(Version, "replace", capture_plan_and_replace):
        runs.risk_full_run(spark, make_chain_wallet(tmp_path).path, max_rounds=1)
    [plan] = plans
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_round_bitsets_decode_across_word_boundaries(spark):
    round_sets = [[], *([n] for n in range(128)), [0, 63], [5, 64], [1, 2, 127]]
    words = [
        F.sum(propagation._bit_in_word(col("member"), word)).alias(f"word_{word}")
        for word in range(2)
    ]
    df = spark.createDataFrame(
        [(members,) for members in round_sets], "members ARRAY<INT>"
    )
    bitsets = (
        df.withColumn("member", explode_outer("members")).groupBy("members").agg(*words)
    )
    rows = bitsets.select(
        "members",
        propagation._decode_bitset([bitsets.word_0, bitsets.word_1], lit(127)),
    ).collect()
    assert len(rows) == len(round_sets) and all(
        members == decoded for members, decoded in rows
    )
