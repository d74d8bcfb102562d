"""Property-based tests that check invariants on generated inputs."""

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ripplekit.operators.graph import pagerank
from ripplekit.operators.graph.model import Graph
from ripplekit.operators.learning.factors import Factors
from ripplekit.plans.risk.runs import risk_incremental_run
from tests.brute_force import wallet
from tests.brute_force.ranking import SmallGraph
from tests.odd_rows import entry
from tests.support import Tables, assert_same_rows

# Each example requires a Spark run, so limit the number of examples and disable shrinking.
spark_property_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

IDS = [str(number) for number in range(12)]
amounts = st.sampled_from([None, -0.3, 0.0, 0.001, 0.1, 0.2, 0.3, 5.0])
flags = st.sampled_from([None, 0, 1, 2])
ends = st.sampled_from([*IDS, "unknown"])
edge_lists = st.lists(
    st.tuples(ends, ends, st.sampled_from([0, 1, 2, 199])), min_size=20, max_size=40
)


def scorings(*prefixes):
    fields = {
        f"{prefix}{field}": amounts
        for prefix in prefixes
        for field in ("share", "pending")
    }
    fields |= {f"{prefix}flag": flags for prefix in prefixes}
    return st.lists(
        st.fixed_dictionaries(fields) | st.none(), min_size=len(IDS), max_size=len(IDS)
    )


@settings(deadline=None, derandomize=True)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 12), st.integers(2, 5)),
        elements=st.integers(-3, 3),
    )
)
def test_factorized_least_squares_returns_minimum_norm_solution(table):
    inputs = np.column_stack([table[:, :-1], np.ones(len(table))])
    targets = table[:, -1]
    examples = np.column_stack([inputs, targets])
    parameters = (
        Factors.empty(table.shape[1] - 1) + Factors(examples, len(examples))
    ).least_squares()
    assert parameters == pytest.approx(
        np.linalg.lstsq(inputs, targets, rcond=1e-10)[0], abs=1e-7
    )


@spark_property_settings
@given(
    users=scorings("transfer_", "device_"),
    devices=scorings(""),
    whitelist=st.sets(ends, max_size=3),
    reported=st.sets(ends, min_size=1, max_size=3),
    transfers=edge_lists,
    payments=edge_lists,
)
def test_risk_propagation_matches_reference_for_any_stored_state(
    spark, tmp_path_factory, users, devices, whitelist, reported, transfers, payments
):
    tables = Tables.write(
        tmp_path_factory.mktemp("generated"),
        wallet_users=[
            (user, int(user in whitelist), risk_state)
            for user, risk_state in zip(IDS, users)
        ],
        devices=list(zip(IDS, devices)),
        transfers=[
            (i, src, dst, [entry("t")] * n) for i, (src, dst, n) in enumerate(transfers)
        ],
        device_payments=[
            (i, src, dst, [entry("p")] * n) for i, (src, dst, n) in enumerate(payments)
        ],
        post_mortem=[(user, user, 0, None, None) for user in reported],
    )
    expected = wallet.Wallet(tables, reported).run(max_rounds=5).all_scores()
    assert_same_rows(
        risk_incremental_run(spark, tables.path, max_rounds=5), expected, absolute=1e-12
    )


@spark_property_settings
@given(
    links=st.lists(
        st.tuples(ends, ends, st.floats(1e-6, 1e6)), min_size=8, max_size=30
    ),
    damping=st.sampled_from([0.5, 0.85, 0.0, 0.9]),
)
def test_pagerank_converges_to_stationary_distribution_on_any_graph(
    spark, links, damping
):
    vertices_df = spark.createDataFrame(zip(IDS), "id STRING")
    edges_df = spark.createDataFrame(links, "src STRING, dst STRING, weight DOUBLE")
    solution = pagerank.solve(Graph.of(vertices_df, edges_df), damping)
    graph = SmallGraph(IDS, links)
    expected = graph.rows(graph.rank_history(500, damping, recycle=True)[-1])
    assert solution.converged
    assert_same_rows(solution.ranks.select("id", "rank"), expected, rel=1e-7)
