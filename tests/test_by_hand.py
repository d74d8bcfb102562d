"""Test report jobs on small synthetic tables against manually calculated results."""

import math
from datetime import date, timedelta

import pytest

from ripplekit.catalog import get_job_options
from ripplekit.plans.ranking import links, trade, wallet
from ripplekit.plans.risk import labels, reports
from ripplekit.plans.wallet import structure
from ripplekit.streaming import ledger
from tests.odd_rows import JULY, entry
from tests.support import Tables, assert_same_rows

HOUR = timedelta(hours=1)
JUNE = JULY - timedelta(days=1)
TRANSFER_TO_ANN = ("t1", "transfer", "bob", "ann", 10.0, JULY, JULY)

TABLES = {
    "wallet_users": [
        ("ann", 0, {"abuse_score": 1.0, "transfer_score": 0.5}),
        ("bob", None, {"transfer_score": 0.4, "device_pending": 0.2}),
        ("cat", 0, {"abuse_score": 1.0, "device_flag": 1}),
        ("shop", 1, {"transfer_score": 0.0, "transfer_pending": 0.9}),
    ],
    "devices": [("phone", {"abuse_score": 0.7}), ("pad", None), ("idle", None)],
    "transfers": [
        (1, "bob", "ann", [entry("a"), entry("b", tx_at=JUNE)]),
        (2, "cat", "ann", [entry("c")]),
        (3, "shop", "ann", [entry("d", tx_at=None)]),
        (4, "bob", "shop", [entry("e")]),
    ],
    "device_payments": [
        (1, "ann", "phone", [entry("p"), None]),
        (2, "bob", "phone", [entry("q")]),
        (3, "bob", "pad", [entry("r")]),
        (4, "cat", "pad", []),
    ],
    "post_mortem": [
        (str(i), user, depth, None, None)
        for i, (user, depth) in enumerate(
            [("ann", 1), ("ann", 0), ("ann", 2), ("bob", 2), ("shop", 1), ("zed", 0)]
        )
    ],
    "label_snapshots": [(JUNE, "bob"), (JULY, "ann"), (JULY, "cat")],
    "wallet_feed": [
        TRANSFER_TO_ANN,
        ("t2", "transfer", "bob", "ann", 5.0, JULY + HOUR / 2, JULY + 2 * HOUR),
        ("t3", "transfer", "shop", "ann", None, JULY, JULY),
        ("t4", "transfer", "ann", "bob", 7.0, JULY + HOUR, JULY + HOUR),
        ("t5", "payment", "cat", "phone", 2.0, JULY, JULY),
        ("t6", "refund", "bob", "ann", 1.0, JULY, JULY),
        TRANSFER_TO_ANN,
    ],
    "link_vertices": [(vertex, None) for vertex in (1, 2, 3, 4)],
    "link_edges": [
        (*link, None)
        for link in [
            (1, 2, 1.0),
            (1, 2, 2.0),
            (1, 3, 1.0),
            (2, 3, 1.0),
            (2, 9, 1.0),
            (3, 1, math.nan),
        ]
    ],
    "nation": [(0, "NORTH"), (1, "SOUTH")],
    "customer": [(1, 0), (2, 1)],
    "supplier": [(1, 0), (2, 1)],
    "orders": [(10, 1), (20, 2)],
    "lineitem": [(10, 1), (10, 2), (10, 2), (10, 2), (20, 1)],
}

# Ranking jobs run for one iteration, so authority scores equal the normalized inbound weights.
EXPECTED_RESULTS = {
    labels.label_status_diff: [
        ("ann", "kept", 2, 0, True),
        ("cat", "withdrawn", 0, None, True),
        ("shop", "new", 1, 1, False),
        ("zed", "new", 1, 0, False),
    ],
    reports.risk_state_audit: [
        ("bob", "survives_reset"),
        ("bob", "pending_left"),
        ("cat", "flag_left"),
        ("cat", "marked_without_label"),
        ("shop", "whitelisted_label"),
        ("shop", "label_not_marked"),
        ("zed", "label_unknown"),
    ],
    reports.risk_direct_contributors: [
        ("bob", 1, "shop", 1, 1.0, 1 + 2 / 5),
        ("bob", 2, "ann", 2, 2 / 5, 1 + 2 / 5),
        ("cat", 1, "ann", 1, 1 / 5, 1 / 5),
    ],
    structure.device_degrees: [
        ("phone", 3, 2, 1, 0.5),
        ("pad", 1, 1, 0, 0.0),
        ("idle", 0, 0, 0, None),
    ],
    links.link_transition_weights: [
        (1, 2, 2, 3.0, 0.75),
        (1, 3, 1, 1.0, 0.25),
        (2, 3, 1, 1.0, 1.0),
    ],
    links.link_stochastic_audit: [
        (1, 3, 0, 0, 4.0, "unscaled"),
        (2, 1, 2, 1, 1.0, "ok"),
        (3, 0, 2, 1, 0.0, "dangling"),
        (4, 0, 0, 0, 0.0, "isolated"),
    ],
    trade.trade_graph_hits: [
        ("supplier", 1, 2, 2 / 5),
        ("supplier", 2, 3, 3 / 5),
        ("customer", 1, 4, 11 / 13),
        ("customer", 2, 1, 2 / 13),
    ],
    trade.nation_trade_pagerank: [
        (0, "NORTH", 2, 0.075 + 0.85 * 5 / 8),
        (1, "SOUTH", 3, 0.075 + 0.85 * 3 / 8),
    ],
    wallet.user_device_hits: [
        ("device", "phone", 3 / 4),
        ("device", "pad", 1 / 4),
        ("user", "ann", 6 / 10),
        ("user", "bob", 4 / 10),
        ("device", "idle", 0.0),
        ("user", "cat", 0.0),
        ("user", "shop", 0.0),
    ],
    wallet.monthly_transfer_leaders: [
        (date(2025, 6, 1), "authority", 1, "ann", 1.0),
        (date(2025, 6, 1), "hub", 1, "bob", 1.0),
        (JULY.date(), "authority", 1, "ann", 2 / 3),
        (JULY.date(), "authority", 2, "shop", 1 / 3),
        (JULY.date(), "hub", 1, "bob", 3 / 5),
        (JULY.date(), "hub", 2, "cat", 2 / 5),
    ],
    ledger.stream_edge_counts: [
        ("transfer", "bob", "ann", 2, 15.0, JULY, JULY + HOUR / 2),
        ("transfer", "shop", "ann", 1, None, JULY, JULY),
        ("transfer", "ann", "bob", 1, 7.0, JULY + HOUR, JULY + HOUR),
        ("payment", "cat", "phone", 1, 2.0, JULY, JULY),
    ],
    ledger.stream_risk_alerts: [
        ("t1", "transfer", "bob", "ann", 10.0, JULY, 0.5),
        ("t2", "transfer", "bob", "ann", 5.0, JULY + HOUR / 2, 0.5),
        ("t5", "payment", "cat", "phone", 2.0, JULY, 0.7),
    ],
    ledger.stream_hourly_label_inflow: [
        (JULY, 3, 1, 3, 2, 15.0),
        (JULY + HOUR, 1, 0, 0, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_manual_calculation(spark, tables, job):
    options = {
        option.name: 1 for option in get_job_options(job) if option.name == "iterations"
    }
    assert_same_rows(job(spark, tables.path, **options), EXPECTED_RESULTS[job])
