"""Test sigmoid networks against reference gradients computed without backpropagation."""

import numpy as np
import pytest

from ripplekit.operators.learning import backprop
from ripplekit.operators.learning.backprop import TrainingSet, training_set
from ripplekit.operators.learning.descent import descend
from ripplekit.operators.learning.examples import ExampleSpec
from ripplekit.operators.learning.network import Network
from ripplekit.plans.learning import networks
from ripplekit.plans.wallet.structure import user_degrees
from ripplekit.sources.workspace import Workspace
from tests.brute_force import models, wallet
from tests.odd_rows import entry
from tests.support import Tables, with_job_result, assert_same_rows, stopped_at, spy_on

INITIAL_NETWORK = Network(networks.W1, networks.W2)


def usable(tables):
    return models.usable(tables["network_examples"], 5, binary=True)


def make_weight_rows(network, *matrices):
    return [
        (*weight_index, *values)
        for weight_index, *values in zip(network.addresses(), *map(np.ravel, matrices))
    ]


def test_learns_xor_from_four_rows(spark):
    rows = [([float(a), float(b), 1.0], float(a != b)) for a in (0, 1) for b in (0, 1)]
    examples_df = spark.createDataFrame(rows, "features ARRAY<DOUBLE>, y DOUBLE")
    initial_network = Network(networks.W1[:3], networks.W2)
    with training_set(examples_df, 3) as cached_set, spy_on(
        TrainingSet, "evaluate"
    ) as evaluate_spy:
        history = dict(descend(cached_set, initial_network, 1500))
    assert history[3].w2 == pytest.approx(
        [0.204573, -0.09431, 0.307344, -0.390753], abs=1e-6
    )
    outputs = [row.output for row in history[1500].score(examples_df).collect()]
    assert evaluate_spy.call_count == 1500 and outputs == pytest.approx(
        [0.026626, 0.976348, 0.973845, 0.027423], abs=1e-5
    )


@with_job_result(networks.network_backprop_step)
def test_backprop_step(case):
    weights = INITIAL_NETWORK.vector.reshape(6, 4)
    delta = -models.network_gradient(
        weights, *models.to_arrays(usable(case.tables), constant=False)
    )
    expected = make_weight_rows(INITIAL_NETWORK, weights, delta, weights + delta)
    assert_same_rows(case.rows, expected)


def test_staged_aggregation_of_partial_sums_matches_direct_collect(
    spark, odd, as_if_large, monkeypatch
):
    examples_df = ExampleSpec(5, binary=True).usable(
        Workspace(spark, odd.path).table("network_examples")
    )
    with training_set(examples_df, 5) as cached_set:
        direct_result = cached_set.evaluate(INITIAL_NETWORK.vector)
        monkeypatch.setattr(backprop, "MAX_FETCHED_PARTIALS", 2)
        assert cached_set.n_tasks > 2
        for actual, expected in zip(
            cached_set.evaluate(INITIAL_NETWORK.vector), direct_result
        ):
            assert actual == pytest.approx(expected, rel=1e-12)


@with_job_result(networks.network_wide_training)
def test_wide_training(case):
    rows = [
        {
            "example_id": row["vec_id"],
            "features": row["embedding"],
            "y": float(row["label"] == 0),
        }
        for row in case.tables["embeddings"]
        if row["label"] is not None
    ]
    i, j = np.indices((64, 4))
    initial = np.vstack([(1 + (7 * i + 3 * j) % 11) / 12, np.arange(1, 5) / 5])
    trained = models.train_network(
        initial, *models.to_arrays(models.usable(rows, 64), constant=False), steps=25
    )
    expected = make_weight_rows(
        Network.from_vector(initial, 4), trained, trained - initial
    )
    assert_same_rows(case.rows, expected, absolute=1e-14)


def test_training_reaches_low_mse(spark, sample, output):
    rows = usable(sample)
    report_df = networks.network_training_run(spark, sample.path, output)
    x, y = models.to_arrays(rows, constant=False)
    outputs = models.network_output(
        networks.load_network(spark, output).vector.reshape(6, 4), x
    )
    assert_same_rows(
        report_df, zip((row["example_id"] for row in rows), y, outputs), absolute=1e-15
    )
    assert np.mean((y - outputs) ** 2) <= 0.05


def test_interrupted_training_resumes_and_matches_stepwise_reference(
    spark, odd, output
):
    options = {
        "seed": 3,
        "hidden_units": 3,
        "steps": 300,
        "steps_per_save": 20,
        "max_starts": 1,
    }
    with stopped_at(Workspace, "new_version", call=3):
        networks.network_training_run(spark, odd.path, output, **options)
    [checkpoint] = (
        Workspace(spark, odd.path, output).notes["network_training"]["starts"].values()
    )
    with spy_on(networks, "descend") as descend_spy, spy_on(
        TrainingSet, "evaluate"
    ) as evaluate_spy:
        networks.network_training_run(spark, odd.path, output, **options)
    assert (
        checkpoint["step"] >= 20
        and descend_spy.call_args.args[2] == 300 - checkpoint["step"]
    )
    assert evaluate_spy.call_count == 300 - checkpoint["step"] + 1

    initial_weights = Network.random(
        5, 3, np.random.default_rng([3, 0])
    ).vector.reshape(6, 3)
    expected = models.train_network(
        initial_weights, *models.to_arrays(usable(odd), constant=False), steps=300
    )
    assert networks.load_network(spark, output).vector == pytest.approx(
        expected.ravel(), abs=1e-7
    )
    scored_df = networks.network_forward(spark, odd.path, model_dir=output)
    assert scored_df.columns == ["example_id", "h0", "h1", "h2", "output"]
    rejected_df = Workspace(spark, odd.path, output).table("rejected_network_examples")
    assert rejected_df.count() == len(odd["network_examples"]) - len(usable(odd))


def test_stalled_training_reinitializes_and_keeps_best_model(spark, odd, output):
    networks.network_training_run(spark, odd.path, output, steps=1, max_starts=3)
    metadata = Workspace(spark, odd.path, output).notes
    x, y = models.to_arrays(usable(odd), constant=False)
    candidates = [
        Network(**run["weights"]).vector.reshape(6, 4)
        for run in metadata["network_training"]["starts"].values()
    ]
    errors = {
        np.mean((y - models.network_output(weights, x)) ** 2) for weights in candidates
    }
    assert len(errors) == 3 and metadata["network"][
        "mean_squared_error"
    ] == pytest.approx(min(errors))


def test_extreme_feature_values_do_not_produce_nan(spark):
    examples_df = spark.createDataFrame(
        [([1.7e308, -1.7e308],), ([1.7e308, 1.7e308],)], "features ARRAY<DOUBLE>"
    )
    scored_df = Network([[4.0, 3.0], [3.0, 4.0]], [1.0, -1.0]).score(examples_df)
    assert [row.hidden for row in scored_df.collect()] == [[1.0, 0.0], [1.0, 1.0]]


def test_rejects_mismatched_weight_shapes():
    with pytest.raises(ValueError):
        Network([[1.0, 2.0]], [1.0])


def test_holdout_accuracy_meets_threshold(spark, sample, output):
    rows = networks.network_holdout_evaluation(spark, sample.path, output).collect()
    holdout_rows = [
        (row["example_id"], row["y"])
        for row in usable(sample)
        if row["example_id"] % 5 == 0
    ]
    assert sorted(row[:2] for row in rows) == holdout_rows
    assert all(row.predicted == (row.output >= 0.5) for row in rows)
    accuracy = np.mean([row.predicted == row.y for row in rows])
    assert accuracy >= (0.93 if len(rows) >= 200 else 0.8)
    metrics = Workspace(spark, sample.path, output).notes["network_holdout_evaluation"]
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert metrics["mean_squared_error"] == pytest.approx(
        np.mean([(row.y - row.output) ** 2 for row in rows])
    )


def test_holdout_targets_do_not_affect_predictions(spark, odd, tmp_path):
    flipped_rows = [
        {**row, "y": 1 - row["y"]} if row["example_id"] % 5 == 0 else row
        for row in usable(odd)
    ]
    reports = (
        networks.network_holdout_evaluation(spark, tables.path).select(
            "example_id", "output"
        )
        for tables in (odd, Tables.write(tmp_path, network_examples=flipped_rows[::-1]))
    )
    assert_same_rows(*reports)


def test_abuse_classifier_learns_pattern_without_label_leakage(spark, tmp_path, output):
    abusive_users = {user for user in range(300) if user % 7 == 0}
    inbound_counts = [
        (user, 3 + user % 3 if user in abusive_users else user % 3)
        for user in range(300)
    ]
    graph = {
        "wallet_users": [(str(user), 0, None) for user in range(300)],
        "transfers": [
            (user, "elsewhere", str(user), [entry("t")] * n)
            for user, n in inbound_counts
        ],
        "device_payments": [],
    }

    def write_tables(name, labels):
        return Tables.write(
            tmp_path / name,
            **graph,
            post_mortem=[(str(u), str(u), 0, None, None) for u in labels]
        )

    fully_labeled = write_tables("all", abusive_users)
    training_only = write_tables("some", (u for u in abusive_users if u % 5))
    report_df = networks.abuse_classifier(spark, fully_labeled.path, output)
    rows = report_df.collect()
    assert {row.user_id: row.is_label for row in rows} == {
        str(u): u in abusive_users for u in range(0, 300, 5)
    }
    assert min(row.score for row in rows if row.is_label) > max(
        row.score for row in rows if not row.is_label
    )
    assert_same_rows(
        networks.abuse_classifier(spark, training_only.path).drop("is_label"),
        report_df.drop("is_label"),
    )
    rescored_df = networks.load_abuse_classifier(spark, output).score(
        user_degrees(spark, fully_labeled.path)
    )
    assert_same_rows(
        rescored_df.join(report_df, "user_id", "left_semi").select("user_id", "score"),
        report_df.drop("is_label"),
    )


def test_abuse_classifier_holdout_auc_meets_threshold(spark, data_dir):
    tables = Tables(data_dir / "sf0.1")
    rows = networks.abuse_classifier(spark, tables.path).collect()
    labels = wallet.labels(tables)
    holdout_users = [
        row["user_id"] for row in tables["wallet_users"] if row["user_id"][-1] in "05"
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (user, user in labels) for user in holdout_users
    )
    assert all(0 <= row.score <= 1 for row in rows)
    positives, negatives = (
        np.array([row.score for row in rows if row.is_label == label])
        for label in (True, False)
    )
    assert len(positives) >= 100
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.75
