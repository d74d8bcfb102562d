"""Test the state persisted by individual steps and label imports. Their reports are compared with SQL elsewhere."""

from pathlib import Path

from ripplekit.plans.risk import labels, runs, steps
from ripplekit.sources.snapshots import SnapshotStore
from ripplekit.sources.versions import Version
from ripplekit.sources.workspace import Workspace
from tests.brute_force import wallet
from tests.support import Tables, assert_same_rows, collect_dicts, stopped_at


def load_stored_rows(spark, tables, output, name):
    """Return a table's rows keyed by ID, as the next job would read them."""
    return {
        next(iter(row.values())): row
        for row in collect_dicts(Workspace(spark, tables.path, output).table(name))
    }


def test_individual_steps_match_single_round(spark, odd, tmp_path):
    steps_output = str(tmp_path / "stepwise")
    round_output = str(tmp_path / "at once")
    for step in (
        steps.set_user_shares,
        steps.set_device_shares,
        steps.spread_over_transfers,
        steps.spread_devices_to_users,
        steps.spread_users_to_devices,
        steps.clear_flags,
    ):
        step(spark, odd.path, steps_output)
    runs.risk_single_round(spark, odd.path, round_output)

    def load_scores(output, name):
        df = Workspace(spark, odd.path, output).table(name)
        return (
            df.select(df.columns[0], "scoring.*")
            .drop("transfer_flag", "device_flag", "flag")
            .fillna(0.0)
        )

    for name in runs.STATE_TABLES:
        assert_same_rows(
            load_scores(steps_output, name), load_scores(round_output, name)
        )
    counts = Workspace(spark, odd.path, round_output).notes["risk_single_round"]
    step_metrics = Workspace(spark, odd.path, steps_output).notes
    assert step_metrics["spread_over_transfers"] == {
        "n_recipients": counts["transfer_recipients"]
    }
    assert step_metrics["spread_devices_to_users"] == {
        "n_recipients": counts["payment_recipients"]
    }
    assert step_metrics["spread_users_to_devices"] == {
        "n_recipients": counts["device_recipients"]
    }


def test_rerunning_step_is_noop(spark, odd, output):
    for step, flag_col in [
        (steps.set_user_shares, "active"),
        (steps.set_device_shares, "active"),
        (steps.clear_flags, "cleared"),
        (steps.reset_user_scores, "was_reset"),
        (steps.reset_device_scores, "was_reset"),
    ]:
        assert not step(spark, odd.path, output).filter(flag_col).isEmpty()
        assert step(spark, odd.path, output).filter(flag_col).isEmpty()
    assert load_stored_rows(spark, odd, output, "wallet_users")["3"]["scoring"] is None


def test_resetting_all_users_also_clears_propagated_scores(spark, odd):
    report = steps.reset_user_scores(spark, odd.path, everyone=True).drop(
        "user_id", "is_whitelist"
    )
    assert [tuple(row) for row in report.distinct().collect()] == [(True, *[0] * 10)]


def test_round_commits_both_tables_atomically(spark, odd, output):
    with stopped_at(Version, "replace", call=2):
        runs.risk_single_round(spark, odd.path, output)
    assert any(Path(output).glob("*/v*/*.parquet"))
    assert not any(map(Workspace(spark, odd.path, output).is_stored, runs.STATE_TABLES))


def test_repeated_full_import_leaves_stored_users_unchanged(spark, odd, output):
    labels.label_import_full(spark, odd.path, output)
    users = load_stored_rows(spark, odd, output, "wallet_users")
    assert Workspace(spark, odd.path, output).notes["label_import"] == {
        "n_imported": 7,
        "n_inserted": 2,
    }
    assert all(
        users[row["user_id"]] == row
        for row in odd["wallet_users"]
        if row["user_id"] not in wallet.labels(odd)
    )
    labels.label_import_full(spark, odd.path, output)
    assert load_stored_rows(spark, odd, output, "wallet_users") == users
    assert (
        len(labels.get_snapshot_store(Workspace(spark, odd.path, output)).names()) == 2
    )


def test_interruption_between_upsert_and_snapshot_loses_no_labels(spark, odd, output):
    with stopped_at(SnapshotStore, "add_current"):
        labels.label_import_incremental(spark, odd.path, output)
    assert (
        list(load_stored_rows(spark, odd, output, "wallet_users").values())
        == odd["wallet_users"]
    )
    imported = {
        row.user_id
        for row in labels.label_import_incremental(spark, odd.path, output).collect()
    }
    assert imported == wallet.labels(odd) - wallet.saved_labels(odd)
    assert labels.label_import_incremental(spark, odd.path, output).isEmpty()


def test_incremental_import_without_history_imports_all_labels(spark, odd, tmp_path):
    tables = Tables.write(
        tmp_path, wallet_users=odd["wallet_users"], post_mortem=odd["post_mortem"]
    )
    assert {
        row.user_id
        for row in labels.label_import_incremental(spark, tables.path).collect()
    } == wallet.labels(odd)


def test_repeated_archiving_does_not_rewrite_snapshots(spark, odd, output):
    def get_snapshot_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(output).glob("snapshots/*/*.parquet")
        }

    first_report = labels.label_snapshot_history(spark, odd.path, output).collect()
    mtimes = get_snapshot_mtimes()
    assert len({file.parent for file in mtimes}) == len(first_report) == 4
    assert_same_rows(
        labels.label_snapshot_history(spark, odd.path, output), first_report
    )
    assert get_snapshot_mtimes() == mtimes
