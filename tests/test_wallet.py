"""Tests for wallet graph structure, approximate metrics and edge table maintenance."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ripplekit.operators.lineage import materialize
from ripplekit.operators.risk import feed
from ripplekit.operators.risk.edges import EDGE_KINDS, TRANSFERS
from ripplekit.plans.risk import reports
from ripplekit.plans.wallet import structure, upkeep
from ripplekit.sources.schemas import ENTRY_LIST_TYPE, SCHEMAS
from ripplekit.sources.workspace import Workspace
from tests.brute_force import wallet
from tests.support import (
    Tables,
    with_job_result,
    assert_same_rows,
    collect_dicts,
    spy_on,
)


def get_user_device_links(tables, users):
    """Return edges in both directions between the given users and the known devices they paid with."""
    devices = {row["device_id"] for row in tables["devices"]}
    pairs = [
        (("user", u), ("device", d))
        for u, d, _ in wallet.payments(tables)
        if u in users and d in devices
    ]
    return pairs + [(device, user) for user, device in pairs]


@with_job_result(structure.hops_from_labels)
def test_hops_from_labels(case):
    labels = wallet.labels(case.tables)
    users = labels | {
        row["user_id"]
        for row in case.tables["wallet_users"]
        if row["is_whitelist"] != 1
    }
    rev_edges = [
        (("user", dst), ("user", src))
        for src, dst, n in wallet.transfers(case.tables)
        if n and src in users
    ]
    adjacency = wallet.successors(rev_edges + get_user_device_links(case.tables, users))
    visited = wallet.breadth_first(
        {("user", label): label for label in labels}, adjacency
    )
    assert_same_rows(
        case.rows, [(*node, *path_info) for node, path_info in visited.items()]
    )


@with_job_result(structure.shared_device_groups)
def test_shared_device_groups(case):
    users = {row["user_id"] for row in case.tables["wallet_users"]}
    labels = wallet.labels(case.tables)
    adjacency, expected = (
        wallet.successors(get_user_device_links(case.tables, users)),
        {},
    )
    for root in sorted(users):
        if root not in expected:
            group = wallet.breadth_first({("user", root): root}, adjacency)
            members = {node_id for kind, node_id in group if kind == "user"}
            expected |= dict.fromkeys(
                members,
                (root, len(members), len(group) - len(members), len(members & labels)),
            )
    assert_same_rows(case.rows, [(user, *group) for user, group in expected.items()])


def assert_estimates(rows, expected, rel_tol, min_pass_rate, max_rel_error):
    """Check (id, exact count, estimate) rows against {id: (exact count, true value)} within the given error bounds."""
    assert sorted(row[:2] for row in rows) == sorted(
        (key, exact_count) for key, (exact_count, _) in expected.items()
    )
    errors = [
        (abs(estimate - expected[key][1]), expected[key][1])
        for key, _, estimate in rows
    ]
    assert all(
        error <= max(max_rel_error * true_value, 3) for error, true_value in errors
    )
    assert sum(
        error <= max(rel_tol * true_value, 1) for error, true_value in errors
    ) >= min_pass_rate * len(rows)


@with_job_result(structure.approx_device_neighbours)
def test_device_neighbours(case):
    devices_by_user = wallet.successors(
        (user, device) for user, device, _ in wallet.payments(case.tables)
    )
    users_by_device = wallet.successors(
        (device, user) for user, device, _ in wallet.payments(case.tables)
    )
    expected = {
        u: (len(ids), len(set().union(*map(users_by_device.get, ids))))
        for u, ids in devices_by_user.items()
    }
    assert_estimates(case.rows, expected, 0.05, 0.99, 0.25)


@with_job_result(structure.approx_label_reach)
def test_label_reach(case):
    senders = wallet.successors(
        (dst, src) for src, dst, n in wallet.transfers(case.tables) if n
    )
    expected = {}
    for label in wallet.labels(case.tables):
        reached = {label}
        for _ in range(3):
            reached = reached.union(*(senders[user] for user in reached))
        expected[label] = len(senders[label] - {label}), len(reached)
    assert_estimates(case.rows, expected, 0.1, 0.95, 0.3)


@with_job_result(structure.approx_heavy_vertices)
def test_heavy_vertices(case):
    expected = []
    for kind, edges in [
        ("receiver", wallet.transfers(case.tables)),
        ("device", wallet.payments(case.tables)),
    ]:
        counts = Counter()
        for _, target, n in edges:
            counts[target] += n
        total = counts.total()
        expected += [
            (kind, target, n, total)
            for target, n in counts.items()
            if n >= 0.004 * total
        ]
    assert_same_rows(case.rows, expected)


@with_job_result(reports.approx_score_quantiles)
def test_score_quantiles(case):
    sources = {
        "user_transfer": ("wallet_users", "transfer_score"),
        "user_device": ("wallet_users", "device_score"),
        "device": ("devices", "abuse_score"),
    }
    positive_scores = {
        name: [
            score
            for row in case.tables[table]
            if (score := wallet.scoring(row)[field]) > 0
        ]
        for name, (table, field) in sources.items()
    }
    assert (
        len({row[:2] for row in case.rows})
        == len(case.rows)
        == 5 * sum(map(bool, positive_scores.values()))
    )
    for channel, quantile, n_scores, estimate in case.rows:
        scores = positive_scores[channel]
        assert n_scores == len(scores) and estimate in scores
        assert sum(score < estimate for score in scores) / n_scores <= quantile + 0.0005
        assert (
            sum(score <= estimate for score in scores) / n_scores >= quantile - 0.0005
        )


def entries_by_pair(rows, kind):
    """Return a Counter of entries for each (payer, target) pair, asserting that edge IDs are unique."""
    assert len({row["edge_id"] for row in rows}) == len(rows)
    entry_counts = defaultdict(Counter)
    for row in rows:
        entries = (entry and tuple(entry.values()) for entry in row[kind.entries] or ())
        entry_counts[row[kind.payer], row[kind.target]].update(entries)
    return entry_counts


def merged_entries(tables, kind):
    expected = entries_by_pair(tables[kind.table], kind)
    for row in tables["wallet_feed"]:
        pair = row["user_id"], row["target_id"]
        if row["kind"] == kind.kind and None not in pair:
            if all(
                entry is None or entry[0] != row["tx_id"] for entry in expected[pair]
            ):
                expected[pair][row["tx_id"], row["amount"], row["tx_at"]] = 1
    return expected


def test_feed_merge_appends_to_first_edge_per_pair_and_is_idempotent(
    spark, odd, output
):
    upkeep.merge_feed_into_edges(spark, odd.path, output)
    assert (
        upkeep.merge_feed_into_edges(spark, odd.path, output)
        .filter("action <> 'unchanged'")
        .isEmpty()
    )
    workspace = Workspace(spark, odd.path, output)
    for kind in EDGE_KINDS:
        assert (
            workspace.table(kind.table).schema
            == Workspace(spark, odd.path).table(kind.table).schema
        )
        merged_rows = collect_dicts(workspace.table(kind.table))
        assert entries_by_pair(merged_rows, kind) == merged_entries(odd, kind)
        edge_ids = wallet.successors(
            ((row[kind.payer], row[kind.target]), row["edge_id"])
            for row in odd[kind.table]
        )
        first_edge_ids = set(map(min, edge_ids.values()))
        assert all(
            row in merged_rows
            for row in odd[kind.table]
            if row["edge_id"] not in first_edge_ids
        )
        assert len(merged_rows) == len(odd[kind.table]) + len(
            merged_entries(odd, kind)
        ) - len(edge_ids)
    reason_counts = Counter(
        row.reason for row in workspace.table("rejected_feed").collect()
    )
    assert reason_counts == {"unknown_kind": 2, "missing_user": 1, "missing_target": 1}


def distinct_entries(tables):
    entry_counts = entries_by_pair(tables["transfers"], TRANSFERS)
    return {
        pair: Counter(entries.keys() - {None}) for pair, entries in entry_counts.items()
    }


def test_compaction_keeps_one_edge_per_pair_and_is_idempotent(spark, odd, output):
    upkeep.compact_transfer_edges(spark, odd.path, output)
    compacted_df = Workspace(spark, odd.path, output).table("transfers")
    assert compacted_df.schema == Workspace(spark, odd.path).table("transfers").schema
    assert compacted_df.count() == len(distinct_entries(odd))
    assert entries_by_pair(collect_dicts(compacted_df), TRANSFERS) == distinct_entries(
        odd
    )
    assert (
        upkeep.compact_transfer_edges(spark, odd.path, output)
        .filter("n_after < n_before OR n_edges > 1")
        .isEmpty()
    )


def test_compaction_handles_null_endpoints_duplicate_ids_and_empty_arrays(
    spark, tmp_path, output
):
    # Synthetic edges with deliberate data quality issues.
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    early_tx = ("y", 1.0, early)
    late_tx = ("x", 2.0, late)
    blank_tx = (None, None, None)
    transfers = [
        (2, "a", "b", [late_tx, early_tx, late_tx]),
        (2, "a", "b", [late_tx, early_tx, late_tx]),
        (3, "a", "b", [None, blank_tx, blank_tx]),
        (1, "a", "b", []),
        (4, "b", "a", None),
        (5, "b", "a", []),
        (6, "b", "a", [None, None]),
        (7, None, "b", [early_tx]),
        (8, None, "b", [early_tx]),
        (None, None, None, [blank_tx]),
    ]
    tables = Tables.write(tmp_path / "input", transfers=transfers)
    expected = [
        ("a", "b", 1, 4, 9, 3, 3.0, early, late),
        ("b", "a", 4, 3, 2, 0, None, None, None),
        (None, "b", 7, 2, 2, 1, 1.0, early, early),
        (None, None, None, 1, 1, 1, None, None, None),
    ]
    assert_same_rows(
        upkeep.compact_transfer_edges(spark, tables.path, output), expected
    )
    stored_edges = Workspace(spark, tables.path, output).table("transfers").collect()
    assert sorted(stored_edges, key=lambda edge: edge.edge_id or 0) == [
        (None, None, None, [blank_tx]),
        (1, "a", "b", [blank_tx, early_tx, late_tx]),
        (4, "b", "a", []),
        (7, None, "b", [early_tx]),
    ]


def test_only_edges_without_entries_get_placeholder_row(spark):
    rows = [
        (1, "a", "b", [("x", 1.0, None), ("y", 2.0, None)]),
        (2, "a", "c", [("z", 3.0, None)]),
        (3, "a", "d", []),
    ]
    edges_df = spark.createDataFrame(rows, SCHEMAS["transfers"])
    assert (
        feed._deduplicate_entries(feed._to_feed_schema(edges_df, TRANSFERS)).count()
        == 4
    )


def test_compacted_edges_and_report_reuse_one_materialized_row_per_pair(spark, odd):
    with spy_on(feed, "materialize") as materialize_spy:
        compacted = feed.compact_edges(
            Workspace(spark, odd.path).table("transfers"), TRANSFERS
        )
    assert sum(call.args[0].count() for call in materialize_spy.call_args_list) == len(
        distinct_entries(odd)
    )
    for result_df in (compacted.edges, compacted.report):
        assert (
            "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
        )


def test_pair_with_over_a_million_entries_remains_single_edge(spark):
    entries_sql = "transform(sequence(id * 1000, id * 1000 + 1000), n -> struct(string(n), 1D, NULL))"
    input_df = spark.range(1001).selectExpr(
        "id", "'a'", "'b'", f"CAST({entries_sql} AS {ENTRY_LIST_TYPE})"
    )
    edges_df = materialize(
        feed.compact_edges(
            input_df.toDF("edge_id", "src", "dst", "transactions"), TRANSFERS
        ).edges
    )
    feed_rows = [
        (tx_id, "transfer", "a", "b", 1.0, None, None) for tx_id in ("7", "new")
    ]
    merged_df = feed.merge(
        spark.createDataFrame(feed_rows, SCHEMAS["wallet_feed"]), edges_df, TRANSFERS
    ).edges
    assert merged_df.selectExpr("edge_id", "size(transactions)").collect() == [
        (0, 1_001_002)
    ]


@pytest.mark.parametrize(
    "job", [upkeep.merge_feed_into_edges, upkeep.compact_transfer_edges]
)
def test_raises_when_entries_exceed_row_size_limit(
    spark, odd, output, monkeypatch, job
):
    monkeypatch.setattr(feed, "MAX_ROW_BYTES", 100)
    with pytest.raises(OverflowError, match="one edge"):
        job(spark, odd.path, output)
    assert not Workspace(spark, odd.path, output).is_stored("transfers")


@pytest.mark.parametrize("src", ["a", None])
def test_row_size_is_checked_after_deduplication_and_before_building_arrays(
    spark, monkeypatch, src
):
    entries = [("x", 1.0, None), None, ("x", 2.0, None)] * 3
    transfers_df = spark.createDataFrame(
        [(1, src, "b", entries), (2, src, "b", entries)], SCHEMAS["transfers"]
    )
    deduplicated_bytes = 2 * (feed._ENTRY_BYTES + len("x"))
    monkeypatch.setattr(feed, "MAX_ROW_BYTES", deduplicated_bytes)
    assert feed.compact_edges(transfers_df, TRANSFERS).report.select(
        "n_before", "n_after"
    ).collect() == [(18, 2)]
    monkeypatch.setattr(feed, "MAX_ROW_BYTES", deduplicated_bytes - 1)
    with spy_on(feed, "_as_list") as as_list_spy, pytest.raises(
        OverflowError, match="one edge"
    ):
        feed.compact_edges(transfers_df, TRANSFERS)
    as_list_spy.assert_not_called()


def test_collection_round_trip_supports_parquet(spark, odd):
    loaded_df = upkeep.collection_save_and_load(spark, odd.path, file_format="parquet")
    assert_same_rows(loaded_df, [row.values() for row in odd["post_mortem"]])
