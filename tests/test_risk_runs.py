"""Risk runs and the reports on them, against a propagation that goes one edge at a time."""

import pytest

from ripplekit.operators.lineage import CheckpointedLoop
from ripplekit.operators.risk.attribution import _RiskFlowSystem, attribute_risk
from ripplekit.operators.risk.labels import get_current_labels
from ripplekit.operators.risk.rules import PropagationRules
from ripplekit.operators.risk.scoring import all_scores
from ripplekit.plans.risk import reports, runs, stores
from ripplekit.plans.risk.labels import load_saved_labels
from ripplekit.sources.snapshots import SnapshotStore
from ripplekit.sources.workspace import Workspace
from tests.brute_force import wallet
from tests.odd_rows import JULY, entry
from tests.support import (
    Tables,
    with_job_result,
    assert_same_rows,
    collect_dicts,
    stopped_at,
    spy_on,
)


def make_small_wallet(folder, reported=("u1",), **other_tables):
    """Five users and two devices. u4 is whitelisted, and two transfer edges and a payment edge are empty."""
    transfers = [
        ("u2", "u1", 3),
        ("u4", "u1", 1),
        ("u3", "u2", 1),
        ("u5", "u3", 0),
        ("u1", "u1", 0),
    ]
    payments = [("u1", "d1", 2), ("u5", "d1", 1), ("u4", "d1", 1), ("u3", "d2", 0)]
    tables = {
        "wallet_users": [(f"u{i}", int(i == 4), None) for i in range(1, 6)],
        "devices": [("d1", None), ("d2", None)],
        "transfers": [
            (i, a, b, [entry("t")] * n) for i, (a, b, n) in enumerate(transfers)
        ],
        "device_payments": [
            (i, a, b, [entry("p")] * n) for i, (a, b, n) in enumerate(payments)
        ],
        "post_mortem": [(user, user, 0, None, None) for user in reported],
    }
    return Tables.write(folder, **{**tables, **other_tables})


def test_a_wallet_worked_out_by_hand(spark, tmp_path, output):
    scores = runs.risk_incremental_run(
        spark, make_small_wallet(tmp_path / "without history").path, output
    )
    expected = [
        ("user", "u1", 1.0, 1.0, 1.364444),
        ("user", "u2", 0.0, 0.6, 0.0),
        ("user", "u3", 0.0, 0.3, 0.0),
        ("user", "u4", 0.0, 0.0, 0.0),
        ("user", "u5", 0.0, 0.0, 0.182222),
        ("device", "d1", 0.911111, 0.0, 0.0),
        ("device", "d2", 0.0, 0.0, 0.0),
    ]
    assert_same_rows(scores, expected, absolute=1e-6)
    users = {
        row["user_id"]: row["scoring"]
        for row in collect_dicts(Workspace(spark, "", output).table("wallet_users"))
    }
    assert users["u4"] is None
    assert users["u1"]["device_pending"] == pytest.approx(0.097778, abs=1e-6)
    assert (
        users["u1"]["transfer_flag"],
        users["u1"]["device_flag"],
        users["u1"]["avg_abuse_score"],
    ) == (0, 0, None)


def test_a_stopped_full_run_goes_on_and_records_its_work(
    spark, odd, output, as_if_large
):
    rules = {"pending_threshold": 0.07, "share_threshold": 0.004, "max_rounds": 6}
    with stopped_at(CheckpointedLoop, "save", call=4):
        runs.risk_full_run(spark, odd.path, output, **rules)
    assert not Workspace(spark, odd.path, output).is_stored("wallet_users")

    with spy_on(CheckpointedLoop, "save") as saves:
        scores = runs.risk_full_run(spark, odd.path, output, **rules)
    expected = wallet.full_run(odd, **rules)
    assert saves.call_count == 3
    assert_same_rows(scores, expected.all_scores())

    workspace = Workspace(spark, odd.path, output)
    note = workspace.notes["risk_run"]
    assert note["n_labels"] == len(wallet.labels(odd))
    assert [counts["transfer_recipients"] for counts in note["rounds"]] == [
        counts[3] for counts in expected.rounds
    ]
    assert {
        row.user_id for row in load_saved_labels(workspace).collect()
    } == wallet.labels(odd)
    assert {
        row.missing_id for row in workspace.table("unknown_edge_ends").collect()
    } == {"404", "00CC", "ffff"}
    for name in runs.STATE_TABLES:
        assert (
            workspace.table(name).schema
            == Workspace(spark, odd.path).table(name).schema
        )
    assert (
        workspace.table("wallet_users")
        .filter("1 IN (scoring.transfer_flag, scoring.device_flag)")
        .isEmpty()
    )


@with_job_result(runs.risk_incremental_run, on=["sample"])
def test_daily_run(case):
    assert_same_rows(case.rows, wallet.daily_run(case.tables).all_scores())


def test_a_daily_run_that_is_stopped_or_repeated_adds_no_risk_twice(spark, odd, output):
    with stopped_at(SnapshotStore, "add_current"):
        runs.risk_incremental_run(spark, odd.path, output, max_rounds=7)
    expected = wallet.daily_run(odd, max_rounds=7).all_scores()
    for _ in range(2):
        assert_same_rows(
            runs.risk_incremental_run(spark, odd.path, output, max_rounds=7), expected
        )


def test_a_restart_on_another_label_history_starts_afresh(spark, tmp_path, output):
    tables = make_small_wallet(tmp_path / "tables")
    with stopped_at(SnapshotStore, "add_current"):
        runs.risk_incremental_run(spark, tables.path, output, max_rounds=1)
    Tables.write(tables.path, label_snapshots=[(JULY, "u1")])
    assert (
        runs.risk_incremental_run(spark, tables.path, output, max_rounds=1)
        .filter("transfer_score > 0")
        .isEmpty()
    )


def test_the_next_day_imports_only_new_labels(spark, tmp_path, output):
    runs.risk_incremental_run(
        spark, make_small_wallet(tmp_path / "monday").path, output
    )
    scores = runs.risk_incremental_run(
        spark, make_small_wallet(tmp_path / "tuesday", ["u1", "u2", "new"]).path, output
    )
    transfer_scores = {
        row.id: row.transfer_score for row in scores.filter("kind = 'user'").collect()
    }
    assert transfer_scores == pytest.approx(
        {"u1": 1, "u2": 1, "u3": 0.3 + 0.5, "u4": 0, "u5": 0, "new": 1}
    )
    assert Workspace(spark, "", output).notes["risk_run"]["n_imported"] == 2


def test_a_second_run_reads_no_edge_table_and_writes_only_changed_rows(
    spark, tmp_path, output
):
    tables = make_small_wallet(tmp_path / "it's here")
    runs.risk_incremental_run(spark, tables.path, output)
    Tables.write(
        tables.path, post_mortem=[(user, user, 0, None, None) for user in ("u1", "u3")]
    )
    with spy_on(Workspace, "table") as reads:
        runs.risk_incremental_run(spark, tables.path, output)
    assert {call.args[1] for call in reads.call_args_list}.isdisjoint(
        stores.EDGE_TABLES
    )
    written = Workspace(spark, tables.path, output).version.folders("wallet_users")[-1]
    assert {row.user_id for row in spark.read.parquet(written).collect()} == {
        "u3",
        "u5",
    }


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_publishing_twice_leaves_one_document_per_touched_user(
    spark, request, data, output
):
    tables = request.getfixturevalue(data)
    run = wallet.daily_run(tables)
    new = wallet.labels(tables) - wallet.saved_labels(tables)
    touched = new | run.sent_over_transfers
    expected = [
        (user, f"wallet_users/{user}", user in new, *run.user_scores(user))
        for user in touched
    ]
    for _ in range(2):
        assert_same_rows(runs.risk_score_publish(spark, tables.path, output), expected)
    assert spark.read.text(f"{output}/published_scores/*").count() == len(touched)


def test_retracting_the_only_label_undoes_its_run(spark, tmp_path, output):
    runs.risk_incremental_run(
        spark, make_small_wallet(tmp_path / "reported").path, output
    )
    cleared = make_small_wallet(tmp_path / "cleared", reported=[])
    changed = {
        row.id: row
        for row in runs.risk_label_retraction(spark, cleared.path, output).collect()
    }
    assert {name for name, row in changed.items() if row.is_withdrawn} == {"u1"}
    assert changed.keys() == {"u1", "u2", "u3", "u5", "d1"}
    assert changed["u2"].risk_removed == pytest.approx(0.6)
    workspace = Workspace(spark, cleared.path, output)
    for row in collect_dicts(workspace.table("wallet_users")) + collect_dicts(
        workspace.table("devices")
    ):
        assert all(
            value == 0
            for name, value in wallet.scoring(row).items()
            if name.endswith("score")
        )
    assert load_saved_labels(workspace).isEmpty()


@pytest.mark.parametrize(
    "recorded", [True, False], ids=["two recorded runs", "scores without history"]
)
def test_retraction_removes_the_withdrawn_labels_portions(
    spark, data_dir, tmp_path, output, recorded
):
    given = Tables(data_dir / "sf0.01")
    labels = sorted(wallet.labels(given))
    withdrawn = set(labels[::10])
    days = [labels[:70], labels[70:]] if recorded else [labels]
    blank = {
        name: [row | {"scoring": None} for row in given[name]]
        for name in stores.STATE_TABLES
    }
    tables = Tables.write(
        tmp_path, **blank, **{name: given[name] for name in stores.EDGE_TABLES}
    )

    def report(users):
        Tables.write(
            tables.path, post_mortem=[(user, user, 0, None, None) for user in users]
        )

    expected = wallet.Wallet(tables, imported=())
    reported = []
    for new in days:
        report(reported := reported + new)
        runs.risk_incremental_run(spark, tables.path, output, max_rounds=8)
        expected.import_labels(new, trace_origins=True).run(max_rounds=8)
    if not recorded:
        scored = {
            name: collect_dicts(Workspace(spark, tables.path, output).table(name))
            for name in stores.STATE_TABLES
        }
        Tables.write(
            tables.path, **scored, label_snapshots=[(JULY, user) for user in labels]
        )
        output += " elsewhere"

    report(set(labels) - withdrawn)
    with spy_on(runs, "propagate") as reruns:
        runs.risk_label_retraction(spark, tables.path, output, max_rounds=8)
    assert reruns.called != recorded
    for channel in expected.channels.values():
        channel.score -= sum(channel.score_from[label] for label in withdrawn)
    expected.abuse |= dict.fromkeys(withdrawn, 0.0)
    after_retraction = all_scores(
        *Workspace(spark, tables.path, output).tables(*stores.STATE_TABLES)
    )
    assert_same_rows(after_retraction, expected.all_scores(), absolute=1e-9)


def test_retraction_keeps_risk_from_elsewhere_and_the_marks_of_remaining_abusers(
    spark, tmp_path
):
    abuser = {"abuse_score": 1.0, "transfer_score": 1.2, "device_score": 1.0}
    tables = make_small_wallet(
        tmp_path,
        reported=["u2"],
        wallet_users=[
            ("u1", 0, abuser),
            ("u2", 0, abuser),
            ("u3", 0, {"transfer_score": 0.1}),
            ("u5", 0, None),
        ],
        label_snapshots=[(JULY, "u1"), (JULY, "u2"), (JULY, "u3"), (JULY, "gone")],
    )
    expected = [
        ("user", "u1", True, 2.2, 2.0, 0.2),
        ("user", "u2", False, 2.2, 0.2, 2.0),
        ("user", "u3", False, 0.1, 0.1, 0.0),
    ]
    assert_same_rows(runs.risk_label_retraction(spark, tables.path), expected)


@with_job_result(reports.risk_round_metrics)
def test_round_metrics(case):
    assert_same_rows(case.rows, wallet.full_run(case.tables).rounds)


@with_job_result(reports.risk_rescore_preview, on=["sample"])
def test_rescore_preview(case):
    def risks(run):
        users = {("user", user): risk for user, risk in run.risks().items()}
        return users | {
            ("device", device): risk for device, risk in run.device_scores().items()
        }

    before = risks(wallet.Wallet(case.tables, imported=()))
    both = [
        (*key, before.get(key, 0.0), after)
        for key, after in risks(wallet.full_run(case.tables)).items()
    ]
    expected = [row for row in both if abs(row[3] - row[2]) > 1e-9]
    assert_same_rows(case.rows, expected)


@with_job_result(reports.risk_review_queue, on=["sample"])
def test_review_queue(case):
    run = wallet.full_run(case.tables)
    excluded = wallet.labels(case.tables) | run.whitelisted
    risks = {
        user: risk
        for user, risk in run.risks().items()
        if risk > 0 and user not in excluded
    }
    expected = []
    for place, user in enumerate(
        sorted(risks, key=lambda user: (-round(risks[user], 9), user))[:100], 1
    ):
        _, by_transfer, by_device = run.user_scores(user)
        channel = "device" if by_device - by_transfer > 1e-9 else "transfer"
        expected.append((place, user, risks[user], by_transfer, by_device, channel))
    assert_same_rows(case.rows, expected)


@with_job_result(reports.risk_threshold_sweep, on=["sample"])
def test_threshold_sweep(case):
    expected = []
    for threshold in (0.05, 0.1, 0.2):
        run = wallet.full_run(case.tables, pending_threshold=threshold)
        users, devices = run.risks().values(), run.device_scores().values()
        scored = [sum(risk > 0 for risk in risks) for risks in (users, devices)]
        expected.append((threshold, len(run.rounds), *scored, sum(users), sum(devices)))
    assert_same_rows(case.rows, expected)


@with_job_result(reports.whitelist_impact)
def test_whitelist_impact(case):
    honoured = wallet.full_run(case.tables)
    ignored = wallet.full_run(case.tables, whitelist=False).risks()
    expected = [
        (user, user in honoured.whitelisted, risk, ignored[user])
        for user, risk in honoured.risks().items()
    ]
    assert_same_rows(case.rows, expected)


@with_job_result(reports.risk_backtest, on=["sample"])
def test_backtest(case):
    saved = wallet.saved_labels(case.tables)
    run = wallet.Wallet(case.tables, saved, blank=True).run()
    excluded = saved | run.whitelisted
    risks = {user: risk for user, risk in run.risks().items() if user not in excluded}
    positives = risks.keys() & wallet.labels(case.tables)
    expected = []
    for cutoff in (0.0, 0.01, 0.1, 0.25, 0.5, 1.0):
        flagged = {user for user, risk in risks.items() if risk - cutoff > 1e-9}
        hits = len(flagged & positives)
        rates = [hits / len(users) if users else None for users in (flagged, positives)]
        expected.append((cutoff, len(flagged), hits, len(positives), *rates))
    assert_same_rows(case.rows, expected)


def assert_attributed(rows, tables, min_amount=0.05, tolerance=0.01, **rules):
    run = wallet.full_run(tables, trace_origins=True, **rules)
    others = run.abuse.keys() - wallet.labels(tables)
    true = {
        (user, label): amount
        for user in others
        for label, amount in run.origins(user).items()
    }
    found = {(user, label): amount for user, label, amount in rows}
    assert len(found) == len(rows)
    assert {
        pair for pair, amount in true.items() if amount >= min_amount
    } <= found.keys()
    assert all(min_amount - tolerance < amount for amount in found.values())
    assert all(
        -1e-9 <= true[pair] - amount <= tolerance for pair, amount in found.items()
    )


@with_job_result(reports.risk_origin_attribution, on=["sample"])
def test_origin_attribution(case):
    assert_attributed(case.rows, case.tables)


@pytest.mark.parametrize(
    ("resolution", "backwards"), [(0.5, 1000), (0.02, 10), (0.1, 0)]
)
def test_attribution_keeps_its_promise_however_coarsely_it_starts(
    spark, odd, as_if_large, resolution, backwards
):
    workspace = Workspace(spark, odd.path)
    labels = get_current_labels(workspace.table("post_mortem"))
    start = *runs.build_initial_state(workspace, labels), stores.build_wallet_routes(
        workspace
    )
    with spy_on(_RiskFlowSystem, "forwards") as passes:
        report = attribute_risk(
            *start,
            labels,
            PropagationRules(max_rounds=3),
            resolution=resolution,
            max_backward_users=backwards,
        )
    assert_attributed(report.collect(), odd, max_rounds=3)
    whole, *refinements = (call.args[0].links.count() for call in passes.call_args_list)
    assert bool(refinements) == (backwards == 0) and all(
        n_links < whole for n_links in refinements
    )


@pytest.mark.parametrize(
    "options", [{"max_rounds": 0}, {"pending_threshold": -0.1}, {"rounds_per_save": 0}]
)
def test_impossible_options_are_refused(spark, odd, options):
    with pytest.raises(ValueError):
        runs.risk_full_run(spark, odd.path, **options)
