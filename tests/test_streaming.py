"""Tests for streaming jobs with interruptions, restarts and late-arriving files."""

from collections import defaultdict
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ripplekit.catalog import get_sql_definition
from ripplekit.plans.risk.runs import risk_incremental_run, risk_label_retraction
from ripplekit.plans.risk.stores import EDGE_TABLES
from ripplekit.sources.folders import Folder
from ripplekit.sources.workspace import Workspace
from ripplekit.streaming import ledger, regression, risk
from ripplekit.streaming.landing import REPLAY_BATCHES, LandingZone
from tests.brute_force import models, wallet
from tests.odd_rows import JULY, entry
from tests.support import (
    Tables,
    with_job_result,
    assert_same_rows,
    stopped_at,
    spy_on,
    write_rows,
)


def test_alerts_for_late_arriving_files_are_appended_exactly_once(
    spark, odd, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    feed = odd["wallet_feed"]
    for i, rows in enumerate([feed[:50], feed[30:], feed]):
        write_rows(landing_dir / f"{i}.parquet", "wallet_feed", rows)
        alerts_df = ledger.stream_risk_alerts(
            spark, odd.path, output, landing_dir=str(landing_dir)
        )
    assert_same_rows(
        alerts_df, odd.sql(get_sql_definition(ledger.stream_risk_alerts))[1]
    )


def test_multi_file_table_is_replayed_in_place(spark, odd, tmp_path, output):
    for i in range(6):
        write_rows(
            tmp_path / "wallet_feed.parquet" / f"{i}.parquet",
            "wallet_feed",
            odd["wallet_feed"][i::6],
        )
    report_df = ledger.stream_edge_counts(spark, str(tmp_path), output)
    assert_same_rows(
        report_df, odd.sql(get_sql_definition(ledger.stream_edge_counts))[1]
    )
    assert not Path(output, "replay").exists()
    assert Workspace(spark, str(tmp_path), output).version.number == REPLAY_BATCHES


def test_hot_key_detection_samples_limited_number_of_files(
    spark, odd, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "long history"
    for i in range(6):
        write_rows(landing_dir / f"{i}.parquet", "wallet_feed", odd["wallet_feed"][:1])
    monkeypatch.setattr("ripplekit.streaming.landing.FILES_PER_BATCH", 2)
    assert (
        LandingZone.of(Workspace(spark, odd.path), "wallet_feed", str(landing_dir))
        .typical_batch()
        .count()
        == 2
    )


def test_empty_landing_dir_returns_empty_result(spark, odd, tmp_path):
    for job in (
        ledger.stream_edge_counts,
        ledger.stream_risk_alerts,
        regression.stream_linreg_daily_refit,
    ):
        assert job(spark, odd.path, landing_dir=str(tmp_path)).isEmpty()


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_daily_models_are_fit_on_cumulative_examples(spark, request, data, output):
    tables = request.getfixturevalue(data)
    rows_by_day = defaultdict(list)
    cumulative_rows = []
    expected = []
    for row in models.usable(tables["regression_examples"], 8):
        if row["observed_at"]:
            rows_by_day[row["observed_at"].date()].append(row)
    for day in sorted(rows_by_day):
        cumulative_rows += rows_by_day[day]
        expected.append((day, *models.fit_least_squares(cumulative_rows)))
    with stopped_at(Folder, "create_json", call=2, error=StreamingQueryException):
        regression.stream_linreg_daily_refit(spark, tables.path, output)
    assert Workspace(spark, tables.path, output).is_stored("daily_models")
    assert_same_rows(
        regression.stream_linreg_daily_refit(spark, tables.path, output),
        expected,
        absolute=1e-11,
    )


@with_job_result(risk.stream_risk_propagation, on=["sample"])
def test_risk_replay_scores_all_labeled_users_and_skips_whitelisted_users(case):
    baseline = wallet.Wallet(case.tables, imported=())
    labels = wallet.labels(case.tables)
    user_scores = {row.id: row[2:] for row in case.rows if row.kind == "user"}
    device_scores = {
        row.id: row.abuse_score for row in case.rows if row.kind == "device"
    }
    assert len(case.rows) == len(baseline.abuse.keys() | labels) + len(
        baseline.device_scores()
    )
    assert all(user_scores[label][0] > 0 for label in labels)
    assert all(
        user_scores[user] == baseline.user_scores(user)
        for user in baseline.whitelisted - labels
    )
    deltas = [
        sum(user_scores[user][1:]) - score
        for user, score in baseline.risks().items()
        if user not in labels
    ]
    deltas += [
        device_scores[device] - score
        for device, score in baseline.device_scores().items()
    ]
    assert (
        max(deltas) > 0 <= min(*device_scores.values(), *map(min, user_scores.values()))
    )


@pytest.fixture
def arrive(spark, tmp_path, output):
    """Return a function that writes user reports and transactions to the landing folders and runs the risk stream."""
    landing_dirs = {
        "reports_dir": str(tmp_path / "reports"),
        "feed_dir": str(tmp_path / "feed"),
    }
    batch_ids = count()

    def ingest_batch(tables, reported_users=(), transactions=()):
        name = f"{next(batch_ids)}.parquet"
        write_rows(
            f"{landing_dirs['reports_dir']}/{name}",
            "post_mortem",
            make_reports(reported_users),
        )
        write_rows(
            f"{landing_dirs['feed_dir']}/{name}",
            "wallet_feed",
            [(*tx, 1.0, JULY, JULY) for tx in transactions],
        )
        return risk.stream_risk_propagation(spark, tables.path, output, **landing_dirs)

    return ingest_batch


def make_reports(users):
    return [(user, user, 0, None, None) for user in users]


def make_unscored_wallet(base_dir, users, transfers=(), devices=()):
    return Tables.write(
        base_dir / "tables",
        wallet_users=[(user, int(user == "shop"), None) for user in users],
        devices=[(device, None) for device in devices],
        transfers=[
            (i, src, dst, [entry(tx_id)])
            for i, (src, dst, tx_id) in enumerate(transfers)
        ],
        device_payments=[],
        post_mortem=make_reports(["abuser"]),
    )


def test_new_transactions_redistribute_risk_across_multiple_hops(
    spark, tmp_path, output, arrive
):
    transfers = [
        ("early", "abuser", "old"),
        ("friend", "late", "gift"),
        ("aunt", "early", "loan"),
    ]
    tables = make_unscored_wallet(
        tmp_path,
        ["early", "late", "friend", "aunt", "shop", "idle"],
        transfers,
        ["phone"],
    )
    assert_same_rows(
        arrive(tables, ["abuser"]), risk_incremental_run(spark, tables.path)
    )

    new_transactions = [
        ("new", "transfer", "late", "abuser"),
        ("sale", "transfer", "shop", "abuser"),
        ("pay", "payment", "abuser", "phone"),
    ]
    with stopped_at(risk, "propagate", error=StreamingQueryException):
        arrive(
            tables,
            ["abuser"],
            [
                *new_transactions,
                *new_transactions,
                ("old", "transfer", "early", "abuser"),
            ],
        )
    expected = [
        ("user", "abuser", 1.0, 1.0, 1 + 1 / 4 + 1 / 16),
        ("user", "early", 0.0, 1 / 4, 0.0),
        ("user", "aunt", 0.0, 1 / 8, 0.0),
        ("user", "late", 0.0, 1 / 4, 0.0),
        ("user", "friend", 0.0, 1 / 8, 0.0),
        ("user", "shop", 0.0, 0.0, 0.0),
        ("user", "idle", 0.0, 0.0, 0.0),
        ("device", "phone", 1 / 2 + 1 / 8, 0.0, 0.0),
    ]
    with spy_on(Workspace, "table") as table_spy:
        assert_same_rows(arrive(tables, ["abuser"], new_transactions), expected)
    assert {call.args[1] for call in table_spy.call_args_list}.isdisjoint(EDGE_TABLES)
    _, *upsert_dirs = Workspace(spark, tables.path, output).version.folders(
        "wallet_users"
    )
    assert spark.read.parquet(*upsert_dirs).count() == 5
    assert_same_rows(risk_incremental_run(spark, tables.path, output), expected)


@pytest.mark.parametrize("with_the_report", [100, 0, 1])
def test_risk_scores_are_independent_of_transfer_batching(
    tmp_path, arrive, with_the_report
):
    tables = make_unscored_wallet(tmp_path, ["sender"])
    transfers = [(str(i), "transfer", "sender", "abuser") for i in range(100)]
    scores_df = arrive(tables, ["abuser"], transfers[:with_the_report])
    if late_transfers := transfers[with_the_report:]:
        scores_df = arrive(tables, [], late_transfers)
    assert_same_rows(
        scores_df,
        [("user", "abuser", 1.0, 1.0, 1.0), ("user", "sender", 0.0, 100 / 101, 0.0)],
    )


def test_retracted_user_is_reimported_when_reported_again(
    spark, tmp_path, output, arrive
):
    tables = make_unscored_wallet(
        tmp_path, ["early", "late"], [("early", "abuser", "old")]
    )
    initial_scores = arrive(
        tables, ["abuser"], [("new", "transfer", "late", "abuser")]
    ).collect()
    Tables.write(tables.path, post_mortem=[])
    retraction_df = risk_label_retraction(spark, tables.path, output).select(
        "id", "risk_removed", "risk_after"
    )
    assert_same_rows(
        retraction_df,
        [("abuser", 2.0, 0.0), ("early", 1 / 3, 0.0), ("late", 1 / 3, 0.0)],
    )
    assert_same_rows(arrive(tables, ["abuser"]), initial_scores)
